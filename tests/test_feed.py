"""Decoding feed replies and replaying them into daily files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import feed

NO_ITEMS = '{"message": "No out_of_stock items for this date"}'

# Made-up replies of the out-of-stock service, one per decoding case.
REPLY_CASES = [
    (200, '[{"product_id": 5, "date": "2021-06-01"}]', "records", 1),
    (404, '[{"product_id": 5, "date": "2021-06-01"}]', "records", 1),
    (200, NO_ITEMS, "empty", 0),
    (404, NO_ITEMS, "empty", 0),
    (200, "[]", "empty", 0),
    (200, "{}", "empty", 0),
    (200, '{"message": "other"}', "error", 0),
    (200, "null", "error", 0),
    (200, "", "error", 0),
    (200, "<html><body>down</body></html>", "error", 0),
    (500, '[{"product_id": 5, "date": "2021-06-01"}]', "error", 0),
    (401, '{"error": "Invalid token"}', "error", 0),
    (200, "[1, 2]", "error", 0),
    (200, '[{"product_id": 1, "date": "2021-06-01", "extra": 3}]', "error", 0),
    (200, '[{"product_id": 1}, null]', "error", 0),
    (200, '[{"date":"2021-6-1","product_id":"007"},{"product_id":null},{}]', "records", 3),
]


def _replies(spark, rows):
    return spark.createDataFrame(
        rows, "response_id bigint, request_date date, fetched_at timestamp, status int, body string"
    )


def test_reply_outcomes(spark):
    rows = [(i, dt.date(2021, 6, 1), dt.datetime(2021, 6, 1, 0, i), s, b) for i, (s, b, _, _) in enumerate(REPLY_CASES)]
    decided = feed.with_outcome(_replies(spark, rows)).orderBy("response_id").collect()
    assert [(r["outcome"], r["record_count"]) for r in decided] == [(o, n) for _, _, o, n in REPLY_CASES]


def test_record_text_and_positions(spark):
    body = '[{"date":"2021-6-1","product_id":"007"},{"product_id":12},{"product_id":12, "date": null},{}]'
    rows = feed.reply_records(_replies(spark, [(1, dt.date(2021, 6, 1), dt.datetime(2021, 6, 1), 200, body)]))
    got = [(r["position"], r["product_id"], r["date"]) for r in rows.orderBy("position").collect()]
    assert got == [(1, "007", "2021-6-1"), (2, "12", None), (3, "12", None), (4, None, None)]


def test_last_records_reply_decides_the_day(spark):
    day = dt.date(2021, 6, 1)
    rows = [
        (1, day, dt.datetime(2021, 6, 1, 0, 0), 200, '[{"product_id": 1, "date": "2021-06-01"}]'),
        (2, day, dt.datetime(2021, 6, 1, 1, 0), 200, '[{"product_id": 2, "date": "2021-06-01"}]'),
        (3, day, dt.datetime(2021, 6, 1, 2, 0), 200, NO_ITEMS),
        (4, day, dt.datetime(2021, 6, 1, 3, 0), 500, "oops"),
        # A tie on fetched_at is broken by the larger response id.
        (6, dt.date(2021, 6, 2), dt.datetime(2021, 6, 2), 200, '[{"product_id": 6, "date": "2021-06-02"}]'),
        (5, dt.date(2021, 6, 2), dt.datetime(2021, 6, 2), 200, '[{"product_id": 5, "date": "2021-06-02"}]'),
        (7, dt.date(2021, 6, 3), dt.datetime(2021, 6, 3), 200, "[]"),
    ]
    replies = _replies(spark, rows)
    finals = {r["request_date"]: r["response_id"] for r in feed.final_reply_ids(replies).collect()}
    assert finals == {day: 2, dt.date(2021, 6, 2): 6}
    latest = {r["request_date"]: r["latest_outcome"] for r in feed.latest_reply_outcome(replies).collect()}
    assert latest[day] == "error"
    listed = sorted(tuple(r) for r in feed.listings(replies).collect())
    assert listed == [(2, day), (6, dt.date(2021, 6, 2))]


def test_streaks_match_brute_force(spark, sf01):
    from tillroll.plans.stock import out_of_stock_streaks
    from tillroll.plans.tables import feed_replies

    listed = {(r["product_id"], r["day"]) for r in feed.listings(feed_replies(spark, sf01)).collect()}
    expected = set()
    for product, day in listed:
        if (product, day - dt.timedelta(days=1)) in listed:
            continue
        end = day
        while (product, end + dt.timedelta(days=1)) in listed:
            end += dt.timedelta(days=1)
        expected.add((product, day, end, (end - day).days + 1))
    got = {tuple(r) for r in out_of_stock_streaks(spark, sf01).collect()}
    assert got == expected


def test_conflicting_reruns_compare_multisets(spark):
    day = dt.date(2021, 6, 1)
    a = '[{"product_id": 1, "date": "2021-06-01"}, {"product_id": 2, "date": "2021-06-01"}]'
    b = '[{"date": "2021-06-01", "product_id": 2}, {"product_id": 1, "date": "2021-06-01"}]'
    c = '[{"product_id": 1, "date": "2021-06-01"}]'
    rows = [(1, day, dt.datetime(2021, 6, 1, 0), 200, a), (2, day, dt.datetime(2021, 6, 1, 1), 200, b),
            (3, dt.date(2021, 6, 2), dt.datetime(2021, 6, 2, 0), 200, a),
            (4, dt.date(2021, 6, 2), dt.datetime(2021, 6, 2, 1), 404, c)]
    replies = _replies(spark, rows)
    decided = feed.with_outcome(replies).where(F.col("outcome") == "records")
    answers = decided.groupBy("request_date").agg(
        F.count_distinct(F.sha2(F.to_json(F.array_sort("records")), 256)).alias("n")
    )
    assert {r["request_date"]: r["n"] for r in answers.collect()} == {day: 1, dt.date(2021, 6, 2): 2}


def test_daily_coverage_matches_plain_decoding(spark, sf01):
    import json

    from tillroll.plans.stock import feed_daily_coverage
    from tillroll.plans.tables import feed_replies

    def outcome(status, body):
        """The reply rules written directly in Python."""
        if status not in (200, 404):
            return "error"
        try:
            data = json.loads(body)
        except ValueError:
            return "error"
        if isinstance(data, dict):
            return "empty" if data == {} or data.get("message") == feed.NO_ITEMS_MESSAGE else "error"
        if isinstance(data, list):
            if not data:
                return "empty"
            ok = all(isinstance(x, dict) and set(x) <= {"product_id", "date"} for x in data)
            return "records" if ok else "error"
        return "error"

    rows = feed_replies(spark, sf01).collect()
    expected = {}
    for r in sorted(rows, key=lambda r: (r["fetched_at"], r["response_id"])):
        o = outcome(r["status"], r["body"])
        e = expected.setdefault(r["request_date"], {"replies": 0, "records": 0, "empty": 0, "error": 0})
        e["replies"] += 1
        e[o] += 1
        e["latest"] = o
    got = {r["request_date"]: r for r in feed_daily_coverage(spark, sf01).collect()}
    assert set(got) == set(expected)
    for day, e in expected.items():
        g = got[day]
        assert (g["replies"], g["records_replies"], g["empty_replies"], g["error_replies"], g["latest_outcome"]) == (
            e["replies"], e["records"], e["empty"], e["error"], e["latest"])
        assert g["has_file"] == (e["records"] > 0)


def test_lenient_dates_read_every_array_of_objects(spark):
    from tillroll.operators.feed import array_object_values

    # Made-up bodies: an error status, an extra key and a non-object element.
    rows = [(1, dt.date(2021, 6, 1), dt.datetime(2021, 6, 1), 500, '[{"date": "2021-6-1"}]'),
            (2, dt.date(2021, 6, 1), dt.datetime(2021, 6, 1), 200, '[{"date": "2022-02-31", "x": 1}, {"date": null}]'),
            (3, dt.date(2021, 6, 1), dt.datetime(2021, 6, 1), 200, '[{"date": "2021-06-02"}, 5]'),
            (4, dt.date(2021, 6, 1), dt.datetime(2021, 6, 1), 200, '{"date": "2021-06-03"}')]
    values = array_object_values(_replies(spark, rows), "date").collect()
    assert sorted((r["response_id"], r["value"]) for r in values if r["value"]) == [(1, "2021-6-1"), (2, "2022-02-31")]


def test_conflicting_reruns_match_plain_decoding(spark, data_dir):
    import json
    from collections import Counter, defaultdict

    from tillroll.plans.stock import feed_conflicting_reruns
    from tillroll.plans.tables import feed_replies

    def answer(status, body):
        """A records reply's multiset of (product_id, date) texts, else None."""
        if status not in (200, 404):
            return None
        try:
            data = json.loads(body)
        except ValueError:
            return None
        if not (isinstance(data, list) and data and all(
                isinstance(x, dict) and set(x) <= {"product_id", "date"} for x in data)):
            return None

        def text(v):
            return v if v is None or isinstance(v, str) else json.dumps(v)

        return Counter((text(x.get("product_id")), text(x.get("date"))) for x in data)

    folder = f"{data_dir}/sf0.1"
    replies = sorted(feed_replies(spark, folder).collect(), key=lambda r: (r["fetched_at"], r["response_id"]))
    per_day = defaultdict(list)
    for r in replies:
        a = answer(r["status"], r["body"])
        if a is not None:
            per_day[r["request_date"]].append(a)
    expected = {}
    for day, answers in per_day.items():
        distinct = [a for i, a in enumerate(answers) if a not in answers[:i]]
        if len(distinct) >= 2:
            expected[day] = (len(answers), len(distinct), sum(answers[-1].values()))
    got = {r["request_date"]: (r["record_replies"], r["answers"], r["final_records"])
           for r in feed_conflicting_reruns(spark, folder).collect()}
    assert got == expected and got


def test_payload_rows_and_outcomes_match_plain_decoding(spark, data_dir):
    import json
    from collections import Counter

    from tillroll.plans.stock import api_payload_rows, feed_response_audit
    from tillroll.plans.tables import feed_replies

    def decide(status, body):
        """The reply rules written directly in Python: (outcome, records as text)."""
        if status not in (200, 404):
            return "error", []
        try:
            data = json.loads(body)
        except ValueError:
            return "error", []
        if isinstance(data, dict):
            return ("empty", []) if data == {} or data.get("message") == feed.NO_ITEMS_MESSAGE else ("error", [])
        if isinstance(data, list):
            if not data:
                return "empty", []
            if all(isinstance(x, dict) and set(x) <= {"product_id", "date"} for x in data):
                def text(v):
                    return v if v is None or isinstance(v, str) else json.dumps(v)

                return "records", [(text(x.get("product_id")), text(x.get("date"))) for x in data]
        return "error", []

    folder = f"{data_dir}/sf0.1"
    want_rows, want_outcomes = Counter(), {}
    for r in feed_replies(spark, folder).collect():
        outcome, records = decide(r["status"], r["body"])
        want_outcomes[r["response_id"]] = (outcome, len(records))
        for i, (product, date) in enumerate(records, 1):
            want_rows[(r["response_id"], i, product, date)] += 1
    assert Counter(tuple(r) for r in api_payload_rows(spark, folder).collect()) == want_rows
    got = {r["response_id"]: (r["outcome"], r["record_count"]) for r in feed_response_audit(spark, folder).collect()}
    assert got == want_outcomes
