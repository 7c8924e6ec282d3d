"""Queries without a plain SQL answer, checked against brute force or their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tillroll.plans import approx, baskets, clients, specs
from tillroll.plans.quality import sampled_invalid_rate
from tillroll.plans.sales import product_lookup
from tillroll.plans.tables import raw, silver_orders
from tillroll.operators.refine import any_below_one


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    return groups


def test_identity_clusters_match_union_find(spark, sf01):
    links = clients.email_links(clients.silver(spark, sf01, specs.CLIENTS)).collect()
    by_email = defaultdict(list)
    for r in links:
        by_email[r["email"]].append(r["id"])
    pairs = [(ids[0], other) for ids in by_email.values() for other in ids[1:]]
    expected = {}
    for members in _union_find(pairs).values():
        if len(members) >= 2:
            for m in members:
                expected[m] = (min(members), len(members))
    got = {r["client_id"]: (r["cluster_id"], r["cluster_size"])
           for r in clients.client_identity_clusters(spark, sf01).collect()}
    assert got == expected


def test_components_follow_chains(spark):
    # Made-up addresses linking 5-3-9 through two shared e-mails, and 7 alone.
    edges = spark.createDataFrame([("a", 5), ("a", 3), ("b", 3), ("b", 9), ("c", 7)], "email string, id int")
    got = {r["id"]: r["component"] for r in clients.connected_components(edges).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 7: 7}


def test_itemset_laws(spark, sf01):
    sets = {tuple(r["items"]): r["orders"] for r in baskets.frequent_itemsets(spark, sf01).collect()}
    for items, n in sets.items():
        assert list(items) == sorted(set(items)) and n >= baskets.DEFAULT_MIN_ORDERS
        for drop in range(len(items)):
            sub = items[:drop] + items[drop + 1:]
            if sub:
                assert sub in sets and sets[sub] >= n


def test_sets_in_baskets_of_very_different_size_match_brute_force(spark):
    import random
    from itertools import combinations

    draw = random.Random(5)
    # Two baskets of thousands of products, each of which many small baskets hold too.
    large = [set(range(3000)), set(range(1000, 4000))]
    small = [range(p, p + 4) for p in range(0, 4000, 2)] + [draw.sample(range(990, 1010), 4) for _ in range(60)]
    items = spark.createDataFrame(
        [(o, p) for o, ps in enumerate([*large, *small]) for p in ps], "order_id int, product_id int")
    for least in (3, 6):
        for size, level in enumerate(baskets.frequent_sets(items, least, 3), 1):
            # A set that no small basket holds has two orders at most.
            counts = Counter(s for ps in small for s in combinations(sorted(ps), size))
            counts = {s: n + sum(set(s) <= ps for ps in large) for s, n in counts.items()}
            assert {tuple(r)[:size]: r["orders"] for r in level.collect()} == {s: n for s, n in counts.items() if n >= least}


def test_sample_does_not_depend_on_file_splits(spark, sf01):
    name = "spark.sql.files.maxPartitionBytes"
    before, seen = spark.conf.get(name), []
    for size in ("128m", "64k"):
        spark.conf.set(name, size)
        seen.append(sorted(map(tuple, sampled_invalid_rate(spark, sf01).collect())))
    spark.conf.set(name, before)
    assert seen[0] == seen[1]


def test_distinct_client_estimates_within_bounds(spark, sf01):
    exact = {r["store_id"]: r["n"] for r in silver_orders(spark, sf01).groupBy("store_id").agg(
        F.count_distinct("client_id").alias("n")).collect()}
    est = {r["store_id"]: r["clients_est"] for r in approx.approx_distinct_clients_per_store(spark, sf01).collect()}
    assert set(est) == set(exact)
    for store, n in exact.items():
        assert abs(est[store] - n) <= (2 if n < 40 else 0.05 * n)


def test_quantiles_within_rank_bounds(spark, sf01):
    lines = silver_orders(spark, sf01).where(F.col("quantity").isNotNull())
    joined = lines.join(product_lookup(spark, sf01).select("product_id", "department_id"), "product_id", "left")
    values = defaultdict(list)
    for r in joined.select("department_id", "quantity").collect():
        values[r["department_id"]].append(r["quantity"])
    got = {r["department_id"]: r for r in approx.approx_quantity_quantiles(spark, sf01).collect()}
    assert set(got) == set(values)
    for dep, xs in values.items():
        xs.sort()
        n = len(xs)
        slack = max(1, math.ceil(0.01 * n))
        row = got[dep]
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_heavy_products_bounds(spark, sf01):
    counts = Counter(r["product_id"] for r in silver_orders(spark, sf01).select("product_id").collect())
    total = sum(counts.values())
    got = {r["product_id"]: r["lines_est"] for r in approx.approx_heavy_products(spark, sf01).collect()}
    for p, n in counts.items():
        if p is not None and n >= 0.01 * total:
            assert p in got
    for p, est in got.items():
        assert counts[p] >= 0.009 * total and abs(est - counts[p]) <= 0.001 * total


def test_sampled_rate_within_four_standard_errors(spark, sf01):
    rates = {r["table_name"]: r for r in sampled_invalid_rate(spark, sf01).collect()}
    again = {r["table_name"]: r for r in sampled_invalid_rate(spark, sf01).collect()}
    assert rates == again
    for spec in (specs.ORDERS, specs.CLIENTS, specs.PRODUCTS, specs.STORES):
        table = raw(spark, sf01, spec)
        p = table.where(any_below_one(spec.audit_keys, typed=False)).count() / table.count()
        row = rates[spec.name]
        if row["sampled_rows"]:
            se = math.sqrt(p * (1 - p) / row["sampled_rows"])
            assert abs(row["rate_est"] - p) <= 4 * se + 0.001


def test_lost_units_match_brute_force(spark, sf01):
    import datetime as dt

    from tillroll.operators import feed
    from tillroll.plans.stock import LOST_UNITS_WINDOW_DAYS, out_of_stock_lost_units
    from tillroll.plans.tables import feed_replies

    listed = [(r["product_id"], r["day"]) for r in feed.listings(feed_replies(spark, sf01)).collect()]
    units = defaultdict(int)
    for r in silver_orders(spark, sf01).where(F.col("product_id").isNotNull()).collect():
        units[(r["product_id"], r["order_date"])] += r["quantity"] or 0
    got = {(r["product_id"], r["day"]): r for r in out_of_stock_lost_units(spark, sf01).collect()}
    assert set(got) == set(listed)
    first = min(d for _, d in units)
    for product, day in listed:
        window = [day - dt.timedelta(days=k) for k in range(1, LOST_UNITS_WINDOW_DAYS + 1)]
        window = [d for d in window if d >= first]
        row = got[(product, day)]
        if not window:
            assert row["expected_units"] is None and row["lost_units"] is None
            continue
        expected = sum(units.get((product, d), 0) for d in window) / len(window)
        assert math.isclose(row["expected_units"], expected)
        assert row["sold_units"] == units[(product, day)]
        assert math.isclose(row["lost_units"], max(expected - units[(product, day)], 0.0))


def test_long_chain_crosses_checkpoints(spark):
    # A made-up chain of twelve ids, each sharing an address with the next,
    # needs more rounds than the checkpoint interval.
    edges = [(f"m{i}", 100 - i) for i in range(12)] + [(f"m{i}", 100 - i - 1) for i in range(11)]
    df = spark.createDataFrame(edges, "email string, id int")
    got = {r["id"]: r["component"] for r in clients.connected_components(df).collect()}
    assert set(got) == set(range(89, 101)) and set(got.values()) == {89}


def test_reorder_intervals_match_brute_force(spark, sf01):
    import statistics

    from tillroll.plans.sales import product_reorder_intervals

    days = defaultdict(set)
    for r in silver_orders(spark, sf01).collect():
        if r["product_id"] is not None and r["client_id"] is not None and r["order_date"] is not None:
            days[(r["product_id"], r["client_id"])].add(r["order_date"])
    gaps, clients_of, reordering = defaultdict(list), defaultdict(set), defaultdict(set)
    for (product, client), ds in days.items():
        ds = sorted(ds)
        clients_of[product].add(client)
        for a, b in zip(ds, ds[1:]):
            gaps[product].append((b - a).days)
            reordering[product].add(client)
    got = {r["product_id"]: r for r in product_reorder_intervals(spark, sf01).collect()}
    assert set(got) == set(clients_of)
    for product, row in got.items():
        g = sorted(gaps[product])
        assert (row["clients"], row["reordering_clients"], row["reorders"]) == (
            len(clients_of[product]), len(reordering[product]), len(g))
        if g:
            assert math.isclose(row["mean_gap_days"], statistics.mean(g))
            ranks = [i + 1 for i, x in enumerate(g) if x == row["median_gap_days"]]
            assert ranks and min(abs(k - math.ceil(0.5 * len(g))) for k in ranks) <= max(1, math.ceil(0.01 * len(g)))
        else:
            assert row["median_gap_days"] is None and row["mean_gap_days"] is None
