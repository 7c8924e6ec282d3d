"""Client identity: duplicate registrations and clusters linked by e-mail.

E-mail addresses are compared after trimming surrounding white space and
lower-casing. Clusters are connected components of the id–address graph,
found by min-label propagation over the bipartite edges: each address takes
the smallest label of its ids, each id the smallest label of its addresses,
until nothing changes. Every round is two grouped aggregations and one join
over the edge list; no group is ever expanded into all of its pairs, and the
lineage is cut with a reliable checkpoint every few rounds.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import specs
from tillroll.plans.sql import int_sql
from tillroll.plans.tables import silver
from tillroll.sinks.files import checkpoint_folder

# Rounds between reliable checkpoints of the label table.
CHECKPOINT_EVERY = 4


def _normal_email(c: str = "email") -> F.Column:
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def email_links(clients: DataFrame) -> DataFrame:
    """Distinct (email, id) edges: non-null ids with a non-empty normalised address."""
    return (
        clients.where(F.col("id").isNotNull() & F.col("email").isNotNull())
        .select(_normal_email().alias("email"), F.col("id"))
        .where(F.col("email") != "")
        .distinct()
    )


def client_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """(email, id_low, id_high) for each pair of ids registered with one address."""
    links = email_links(silver(spark, root, specs.CLIENTS))
    low = links.select("email", F.col("id").alias("id_low"))
    high = links.select("email", F.col("id").alias("id_high"))
    return low.join(high, "email").where(F.col("id_low") < F.col("id_high"))


def connected_components(edges: DataFrame, node: str = "id", via: str = "email") -> DataFrame:
    """(node, component) with component the smallest node linked through shared ``via`` values.

    Each round takes the smallest label among linked nodes and then that
    label's own label, so a chain needs about the logarithm of its length in
    rounds. It stops when no label changes. Every
    ``CHECKPOINT_EVERY`` rounds the labels are saved with a reliable
    checkpoint, so a lost executor never replays more than a few rounds.
    """
    can_checkpoint = checkpoint_folder(edges.sparkSession) is not None
    edges = edges.select(node, via).persist()
    labels = edges.groupBy(node).agg(F.col(node).alias("label")).persist()
    for round_no in itertools.count(1):
        via_label = edges.join(labels, node).groupBy(via).agg(F.min("label").alias("label"))
        nearest = edges.join(via_label, via).groupBy(node).agg(F.min("label").alias("near"))
        jump = labels.select(F.col(node).alias("near"), F.col("label").alias("next"))
        new_labels = nearest.join(jump, "near").select(node, F.least("near", "next").alias("label"))
        if round_no % CHECKPOINT_EVERY == 0 and can_checkpoint:
            new_labels = new_labels.checkpoint(eager=True)
        else:
            new_labels = new_labels.persist()
        changed = new_labels.join(labels.withColumnRenamed("label", "old"), node).where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels.unpersist()
        labels = new_labels
        if not changed:
            break
    edges.unpersist()
    return labels.select(node, F.col("label").alias("component"))


def client_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each client id in a cluster of two or more ids linked by shared addresses."""
    links = email_links(silver(spark, root, specs.CLIENTS))
    components = connected_components(links)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        components.join(sizes, "component")
        .where(F.col("cluster_size") >= 2)
        .select(F.col("id").alias("client_id"), F.col("component").alias("cluster_id"), "cluster_size")
    )


_LINKS_SQL = f"""(SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email, id FROM
  (SELECT {int_sql('id')} AS id, NULLIF(email, '') AS email FROM shop_clients)
  WHERE id IS NOT NULL AND email IS NOT NULL AND lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) <> '')"""

CLIENT_DUPLICATE_RECORDS_SQL = f"""
SELECT a.email, a.id AS id_low, b.id AS id_high FROM {_LINKS_SQL} a JOIN {_LINKS_SQL} b
ON a.email = b.email AND a.id < b.id"""
