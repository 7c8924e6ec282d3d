"""Compacted raw history, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tillroll.plans import compaction
from tillroll.plans.compaction import CompactHistory, compact
from tillroll.sinks.files import FileSystem
from tillroll.sources.bronze import BronzeLayout

DAYS = [dt.date(2022, 6, d) for d in (1, 2, 3, 4)]
ROWS = {
    DAYS[0]: [("1", "a"), ("1", "a"), ("1", "a"), ("2", None), (None, None)],
    DAYS[1]: [("1", "a"), ("2", ""), ("3", "line\nbreak, \"quoted\""), ("3", "line\nbreak, \"quoted\"")],
    DAYS[2]: [],
    DAYS[3]: [("1", "a"), ("1", "a"), ("01", "a")],
}


def counted(rows) -> Counter:
    return Counter(tuple(x or None for x in r) for r in rows)


@pytest.fixture()
def layout(spark, work) -> BronzeLayout:
    layout = BronzeLayout(f"{work}/bronze", "shop")
    for day, rows in ROWS.items():
        layout.land_table(spark, spark.createDataFrame(rows, "id string, note string"), day, "notes")
    return layout


def test_any_day_is_restored(spark, layout):
    history = CompactHistory(layout, "notes")
    got = compact(spark, layout, ("notes",), DAYS[:3]).collect()
    assert [tuple(r)[2:] for r in got] == [(5, 5, 0, 0), (4, 2, 3, 0), (0, 0, 4, 0)]
    files = {p: FileSystem(spark).list_names(f"{history.path}/{p}") for p in FileSystem(spark).list_names(history.path)}
    history.add(spark, DAYS[3])
    assert all(FileSystem(spark).list_names(f"{history.path}/{p}") == names for p, names in files.items())
    for day, rows in ROWS.items():
        assert counted(history.restore(spark, day).collect()) == counted(rows)
        assert not FileSystem(spark).exists(layout.table_path(day, "notes"))
    assert compact(spark, layout, ("notes",), DAYS).count() == 0
    with pytest.raises(ValueError):
        history.restore(spark, dt.date(2022, 7, 1))


def test_a_full_copy_stays_until_its_restored_rows_match(spark, layout, monkeypatch):
    history = CompactHistory(layout, "notes")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="2 wrong rows"):
        patch.setattr(CompactHistory, "_differing", lambda *args: 2)
        history.add(spark, DAYS[0])
    assert history.dates(spark) == [] and layout.read_snapshot(spark, "notes", DAYS[0]).count() == 5
    history.add(spark, DAYS[1])
    with pytest.raises(ValueError):
        history.add(spark, DAYS[0])
    layout.land_table(spark, spark.createDataFrame([("9", "new")], "id string, note string"), DAYS[1], "notes")
    assert history.add(spark, DAYS[1]) is None  # another file for that day is no copy of it
    assert layout.read_snapshot(spark, "notes", DAYS[1]).count() == 1


def test_columns_may_come_and_go(spark, layout):
    history = CompactHistory(layout, "notes")
    history.add(spark, DAYS[0])
    layout.land_table(spark, spark.createDataFrame([("1", "x")], "id string, extra string"), DAYS[1], "notes")
    history.add(spark, DAYS[1])
    assert [r.asDict() for r in history.restore(spark, DAYS[1]).collect()] == [{"id": "1", "note": None, "extra": "x"}]
    assert counted(history.restore(spark, DAYS[0]).select("id", "note").collect()) == counted(ROWS[DAYS[0]])


def test_sound_days_are_checked_without_comparing_rows(spark, layout, monkeypatch):
    def compare(*parts):
        raise AssertionError("rows were shuffled")

    monkeypatch.setattr(compaction, "summed", compare)
    assert CompactHistory(layout, "notes").add(spark, DAYS[0]).added_rows == 5


def test_checksums_tell_rows_apart(spark):
    rows = lambda *rows: compaction.copies(spark.createDataFrame(rows, "id string, note string"))
    total = lambda df: compaction.checksum(df, ["extra", "id", "note"])
    assert total(rows(("1", None), ("2", "b"))) == total(rows(("2", "b"), ("1", "")).repartition(2))
    different = [rows(("1", None)), rows((None, "1")), rows(("1", None), ("1", None)), rows(("11", None)), rows(("1", "1"))]
    assert len({total(df) for df in different}) == len(different)
