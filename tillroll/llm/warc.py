"""Web pages in WARC archives, each payload stored once.

Pages are told apart by the SHA-1 of their payload. Only these short headers
are shuffled: of pages with the same payload one is written whole, the others as
revisit records that name it. Reading joins revisits to what they refer to.

Spark's text source reads and writes the archives, so they can lie in any store
that Spark reaches, and a large archive is read by several tasks. Every record
begins with the id of its archive, which no payload can hold by chance: it is
what the reader splits at.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import shared_folder, stored

#: Smaller payloads, in bytes, are always written whole: a revisit record would save nothing.
LEAST_BYTES = 1000

END = "\r\n"
VERSION = "WARC/1.1"
ARCHIVE = "WARC-Warcinfo-ID"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _block(*lines: Column) -> Column:
    """Header lines, those that are null left out, and the empty line behind them."""
    return F.concat(F.concat_ws(END, *lines), F.lit(2 * END))


def _line(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def find_revisits(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``page_id, refers_to`` of pages whose payload (``html``) another page with a larger id has too.

    They refer to the largest such id. Pages without an id, and payloads below ``least_bytes``, are no revisits.
    """
    payload = F.coalesce("html", F.lit(""))
    headers = pages.where(F.octet_length(payload) >= least_bytes).select("page_id", F.sha1(payload.cast("binary")).alias("digest"))
    headers = stored(headers)
    originals = headers.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    return stored(headers.join(originals, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES) -> None:
    """Writes a record for every page (``page_id, url, html``) into archives in a new folder.

    A null payload is empty, a page without an address gets none. Repeated rows give repeated records. Payloads stay as
    they are, whatever they hold; line ends within an address are removed.
    """
    archive = f"<urn:uuid:{uuid.uuid4()}>"
    revisits = find_revisits(pages, least_bytes).withColumnRenamed("page_id", "revisit")
    small = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    # The revisits' size is known from their files, so Spark sends them to the pages where that is cheaper than a shuffle.
    rows = small.join(revisits, (F.col("page_id") == F.col("revisit")) & (F.octet_length("payload") >= least_bytes), "left")
    original = F.col("refers_to").isNull()
    http = _block(F.lit("HTTP/1.1 200 OK"), _line("Content-Type", "text/html; charset=utf-8"),
                  _line("Content-Length", F.octet_length("payload").cast("string")))
    body = F.concat(http, F.when(original, F.col("payload")).otherwise(""))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    start = [F.lit(VERSION), _line(ARCHIVE, archive)]
    head = _block(
        *start, _line("WARC-Type", F.when(original, "response").otherwise("revisit")), _line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _line("WARC-Date", now), _line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1(F.col("payload").cast("binary")))),
        F.when(~original, F.concat_ws(END, _line("WARC-Profile", PROFILE), _line("WARC-Refers-To", _record_id(F.col("refers_to"))))),
        _line("Content-Type", "application/http; msgtype=response"), _line("Content-Length", F.octet_length("body").cast("string")))
    records = rows.withColumn("body", body).select(F.concat(head, F.col("body")).alias("record"))
    about = F.lit(f"format: WARC File Format 1.1{END}")
    info = pages.sparkSession.range(1).select(F.concat(_block(
        *start, _line("WARC-Type", "warcinfo"), _line("WARC-Record-ID", archive), _line("WARC-Date", now),
        _line("Content-Type", "application/warc-fields"), _line("Content-Length", F.octet_length(about).cast("string"))), about).alias("record"))
    info.union(records).write.option("lineSep", 2 * END).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages' records in a folder: ``page_id, record_type, refers_to, url, payload``; a revisit's payload is null.

    Raises an error for a record that is cut short.
    """
    start = spark.read.text(folder).head(2)
    if len(start) < 2 or start[0][0] != VERSION or not start[1][0].startswith(f"{ARCHIVE}: "):
        raise ValueError(f"no archives written by this library in {folder}")
    records = spark.read.option("lineSep", "".join(line[0] + END for line in start)).text(folder).where("value <> ''")
    records = records.withColumn("head", F.substring_index("value", 2 * END, 1))
    field = F.str_to_map("head", F.lit(END), F.lit(": "))
    body = F.expr("substring(value, length(head) + 5, length(value) - length(head) - 8)")
    page = lambda name: F.regexp_extract(F.col("field")[name], "^<urn:page:(.*)>$", 1).try_cast("long")
    records = records.select(field.alias("field"), body.alias("body")).where("field['WARC-Type'] <> 'warcinfo'")
    whole = F.octet_length("body") == F.col("field")["Content-Length"].cast("long")
    http = F.length(F.substring_index("body", 2 * END, 1))
    payload = F.when(~whole, F.raise_error(F.concat(F.lit("cut short: "), F.col("field")["WARC-Record-ID"]))).when(
        F.col("field")["WARC-Type"] == "response", F.expr("body").substr(http + 5, F.length("body")))
    return records.select(
        page("WARC-Record-ID").alias("page_id"), F.col("field")["WARC-Type"].alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        F.col("field")["WARC-Target-URI"].alias("url"), payload.alias("payload"))


def payload_facts(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of records; revisits have the facts of the response they name."""
    facts = stored(records.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1(F.col("payload").cast("binary")).alias("payload_digest"),
        "record_type", "refers_to"))
    revisits = facts.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    named = facts.where("record_type = 'response'").select(F.col("page_id").alias("named"), "payload_bytes", "payload_digest")
    named = named.join(revisits.select("refers_to").distinct(), F.col("named") == F.col("refers_to"), "left_semi")
    found = revisits.join(named.dropDuplicates(["named"]), F.col("refers_to") == F.col("named"), "left").select(facts.columns)
    return facts.where("record_type = 'response'").unionByName(found)


def archive_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives all pages, reads the archives back and returns what each page's record says of its payload."""
    folder = shared_folder(spark)
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return payload_facts(read_archives(spark, folder))
