"""Pages into archives and back, with payloads made up to look like parts of an archive."""

from __future__ import annotations

import hashlib
import uuid

import pytest

from tillroll.llm import warc

SCHEMA = "page_id long, url string, html string, refers_to string"


def made_up_pages() -> list[tuple]:
    large, tricky = "Ä" * 500, "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\n" * 30
    htmls = [large, large, large, "x" * 999, "x" * 999, tricky, tricky, None, None, "", "\n", "a\r\n\r\n", " b ", "long \r\n" * 40_000, "\x00\x1f" * 600]
    rows = [(k, f"http://example.org/{k}", html, "clash") for k, html in enumerate(htmls)]
    return [*rows, (20, None, "y" * 2000, None), (21, "http://example.org/\r\nX: y", "y" * 2000, None)]


def test_round_trip(spark, work):
    rows = made_up_pages()
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(4), f"{work}/archives")
    records = warc.read_archives(spark, f"{work}/archives")
    payload = {r.page_id: r.payload for r in records.collect()}
    assert all(payload[k] == (html or "") for k, _, html, _ in rows if k not in (0, 1, 5, 20))
    assert [payload[k] for k in (0, 1, 5, 20)] == [None] * 4
    assert {r.page_id: r.url for r in records.collect()}[21] == "http://example.org/X: y"
    expected = set()
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        last = max(k for k, _, other, _ in rows if (other or "") == (html or ""))
        revisit = len(data) >= 1000 and last != page_id
        expected.add((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", last if revisit else None))
    assert set(map(tuple, warc.payload_facts(records).collect())) == expected


def test_lengths_fit_the_records(spark, work):
    warc.write_archives(spark.createDataFrame(made_up_pages(), SCHEMA).coalesce(1), f"{work}/archives")
    found = 0
    for file in spark.sparkContext.binaryFiles(f"{work}/archives/*.txt").values().collect():
        while file:  # read as any WARC reader does, by the lengths alone
            head, _, rest = file.partition(b"\r\n\r\n")
            fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
            assert head.startswith(b"WARC/1.1\r\n") and fields[b"WARC-Date"].endswith(b"Z")
            length = int(fields[b"Content-Length"])
            assert rest[length : length + 4] == b"\r\n\r\n"
            file, found = rest[length + 4 :], found + 1
    assert found == len(made_up_pages()) + 1


def test_odd_tables(spark, work):
    for name, rows in [("none", []), ("repeated", [(1, "u", "z" * 1000, None)] * 3 + [(2, "u", "z" * 1000, None)] * 2), ("no_id", [(None, None, "z" * 1000, None), (3, None, "z" * 1000, None)])]:
        warc.write_archives(spark.createDataFrame(rows, SCHEMA), f"{work}/{name}")
        facts = warc.payload_facts(warc.read_archives(spark, f"{work}/{name}")).collect()
        assert sorted((r.page_id or 0, r.refers_to or 0) for r in facts) == sorted((r[0] or 0, 2 if r[0] == 1 else 0) for r in rows)
        assert all(r.payload_bytes == 1000 for r in facts)


def test_a_record_cut_short_is_an_error(spark, work):
    folder = f"{work}/{uuid.uuid4().hex}"
    # An archive made up for the test, whose record promises more than it has.
    record = "WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:1>\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 50\r\n\r\nHTTP/1.1 200 OK\r\n\r\nabc"
    spark.createDataFrame([(record,)], "value string").write.option("lineSep", "\r\n\r\n").text(folder)
    with pytest.raises(Exception, match="cut short"):
        warc.read_archives(spark, folder).collect()
