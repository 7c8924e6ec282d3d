"""How likely each client is to order again soon, learned from who came back before."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.tables import silver_orders
from tillroll.sinks.files import kept

log = logging.getLogger(__name__)

#: Days after a date within which a client returns or doesn't.
WINDOW = 28
FEATURES = ("order_days", "days_4_weeks", "days_12_weeks", "days_since", "days_between")


def _until(day: dt.date) -> Column:
    """What is known of a client at the end of a day, NULL without an order by then; ``day`` is an order's date."""
    until = F.col("day") <= F.lit(day)
    n = F.count_if(until)
    since = F.datediff(F.lit(day), F.max(F.when(until, F.col("day"))))
    length = F.datediff(F.lit(day), F.min(F.when(until, F.col("day")))) + 1
    recent = [F.count_if(until & (F.col("day") > F.lit(day - dt.timedelta(days=d)))) for d in (WINDOW, 3 * WINDOW)]
    values = (n, *recent, since, length / n)
    return F.when(n > 0, F.struct(*(F.log1p(v.cast("double")).alias(name) for v, name in zip(values, FEATURES))))


def client_activity(lines: DataFrame, last: dt.date, window: int = WINDOW) -> DataFrame:
    """Per client its activity up to ``last``, one window before and two before, and whether it ordered in either window."""
    dates = [last - dt.timedelta(days=k * window) for k in range(3)]
    days = lines.where("client_id >= 1").select("client_id", F.col("order_date").alias("day")).distinct()
    between = lambda a, b: F.coalesce(F.bool_or((F.col("day") > F.lit(a)) & (F.col("day") <= F.lit(b))), F.lit(False))
    return days.groupBy("client_id").agg(
        *(_until(date).alias(name) for date, name in zip(dates, ("now", "before", "long_before"))),
        between(dates[1], dates[0]).alias("returned"), between(dates[2], dates[1]).alias("returned_before"))


def return_chance(activity: DataFrame, known: str, returned: str, asked: str) -> Column:
    """The chance of a return given the activity in column ``asked``, learned from ``known`` and what followed it.

    Without examples of both outcomes all clients get the share of those who returned, counting one of each more.
    """
    rows = activity.where(F.col(known).isNotNull()).select(f"{known}.*", F.col(returned).cast("double").alias("label"))
    n, came = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if came in (0, n):
        return F.when(F.col(asked).isNotNull(), F.lit((came + 1) / (n + 2)))
    examples = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    model = LogisticRegression(maxIter=50, regParam=0.001).fit(examples)
    margin = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray()):
        margin += F.lit(float(weight)) * F.col(asked)[name]
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def ranking(scored: DataFrame, score: str) -> float:
    """How often a client who returned has the higher score than one who didn't; a tie counts half."""
    rows = scored.select(F.col(score).cast("double").alias("score"), F.col("returned").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(rows)


def forecast_quality(forecast: DataFrame) -> dict[str, float]:
    """The past forecast beside what came of it: means, and rankings by it and by the number of order days alone."""
    tested = forecast.where("past_probability is not null")
    mean, share = tested.agg(F.avg("past_probability"), F.avg(F.col("returned").cast("double"))).first()
    if not share or share == 1:
        return {"mean_forecast": mean, "share_returned": share}
    return {"mean_forecast": mean, "share_returned": share, "ranking": ranking(tested, "past_probability"),
            "simple_ranking": ranking(tested, "past_order_days")}


def return_forecast(lines: DataFrame) -> DataFrame:
    """Per client of typed order lines the chance of an order within four weeks after the last line (``return_probability``).

    ``past_probability`` is the same forecast made four weeks earlier from the lines known then, NULL for newer clients,
    and ``returned`` what came of it; ``past_order_days`` is the client's number of order dates up to then, as a logarithm.
    """
    last = lines.where("client_id >= 1").agg(F.max("order_date")).first()[0]
    activity = kept(client_activity(lines, last or dt.date(1970, 1, 1)))
    return activity.select(
        "client_id", return_chance(activity, "before", "returned", "now").alias("return_probability"),
        return_chance(activity, "long_before", "returned_before", "before").alias("past_probability"), "returned",
        F.col("before.order_days").alias("past_order_days"))


def client_return_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each client orders again within four weeks; logs how well the method did four weeks earlier."""
    forecast = return_forecast(silver_orders(spark, root))
    log.info("return forecast: %s", ", ".join(f"{name} {value}" for name, value in forecast_quality(forecast).items()))
    return forecast.drop("past_order_days")
