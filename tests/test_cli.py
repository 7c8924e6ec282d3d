"""The command line runs reports and the daily jobs with the caller's session."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tillroll.cli import arguments, main, reports, source_of, source_tables, warehouse_of
from tillroll.plans import jobs, sales
from tillroll.sinks.warehouse import JdbcWarehouse, PathWarehouse
from tillroll.sources.database import JdbcDatabase, ParquetExport


def test_report_writes_the_plan(spark, sf01, work):
    assert main(["report", "daily_store_volume", "--export", sf01, "--out", f"{work}/volume"]) == 0
    written = Counter(tuple(r) for r in spark.read.parquet(f"{work}/volume").collect())
    assert written == Counter(tuple(r) for r in sales.daily_store_volume(spark, sf01).collect())
    assert "silver_quality_report" in reports() and "frequent_itemsets" in reports()


def test_daily_refresh_from_the_command_line(spark, data_dir, work):
    export = f"{data_dir}/sf0.001"
    code = main([
        "daily-refresh", "--run-date", "2022-06-01", "--export", export,
        "--bronze", f"{work}/bronze", "--warehouse", f"{work}/silver",
        "--feed-log", f"{export}/feed_responses.parquet",
    ])
    assert code == 0
    warehouse = PathWarehouse(f"{work}/silver")
    assert warehouse.read(spark, "orders").count() > 0
    assert warehouse.read(spark, "out_of_stock").count() == 0


def test_one_table_through_single_jobs(spark, data_dir, work):
    day = ["--run-date", "2022-06-01", "--bronze", f"{work}/bronze"]
    assert main(["database-to-bronze", *day, "--export", f"{data_dir}/sf0.001", "--table", "aisles"]) == 0
    assert main(["bronze-to-silver", *day, "--warehouse", f"{work}/silver", "--table", "aisles"]) == 0
    warehouse = PathWarehouse(f"{work}/silver")
    assert warehouse.read(spark, "aisles").count() == spark.read.parquet(f"{data_dir}/sf0.001/aisles.parquet").count()
    assert not warehouse.exists(spark, "orders")


def test_database_options(tmp_path):
    # A password made up for the test.
    (tmp_path / "password").write_text("not-a-secret\n")
    args = arguments().parse_args([
        "daily-refresh", "--run-date", "2022-06-01", "--bronze", "/bronze", "--feed-log", "/log",
        "--jdbc-url", "jdbc:postgresql://db/shop", "--jdbc-user", "etl", "--jdbc-password-file", str(tmp_path / "password"),
        "--partitions", "64", "--split", "orders_2022:order_id:1:900", "--source-table", "orders=orders_2022",
        "--warehouse", "jdbc:postgresql://dwh/shop", "--warehouse-user", "etl"])
    login = {"user": "etl", "password": "not-a-secret"}
    assert source_of(args) == JdbcDatabase("jdbc:postgresql://db/shop", login, partition_columns={"orders_2022": ("order_id", 1, 900)})
    assert warehouse_of(args) == JdbcWarehouse("jdbc:postgresql://dwh/shop", {"user": "etl"})
    assert args.partitions == 64
    args.split = [("orders_2022", "order_id")]
    assert source_of(args).partition_columns == {"orders_2022": "order_id"}
    assert arguments().parse_args(["database-to-bronze", "--run-date", "2022-06-01", "--bronze", "/b", "--jdbc-url", "jdbc:x",
                                   "--split", "shop_orders:order_id"]).split == [("shop_orders", "order_id")]
    assert [t.source for t in source_tables(args)][:2] == ["orders_2022", "shop_clients"]
    args.source_table = [("order", "orders_2022")]
    with pytest.raises(SystemExit):
        source_tables(args)


class AskedSource(ParquetExport):
    """Parquet exports that note how each table was asked for."""

    asked: dict[str, int | None] = {}

    def table(self, spark, name, num_partitions=None):
        self.asked[name] = num_partitions
        return super().table(spark, name)
