"""Writing web pages as WARC archives and reading archives back in parallel.

An uncompressed archive can be read from any place only if it is known where records start, and a payload may itself
hold what looks like a record.  Each task therefore lists all candidates in its part of a file, each with the offset at
which the next record would have to start.  Following these links from the start of the file by pointer jumping leaves
only true records; what merely looks like one inside a payload is never reached.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcraft.session import checkpoint_root, fresh_dir
from tripcraft.sources.tables import read_table

VERSION = "WARC/1.1\r\n"
MAGIC = re.compile(rb"WARC/1\.\d\r\n")
BLANK_LINE = b"\r\n\r\n"
#: Smaller payloads are stored each time, as a reference to them would save nothing.
LEAST_SHARED_BYTES = 100
#: Part of a file that one task searches for records, and most bytes of payloads that it hands over at once.
PART_BYTES = 16 << 20
#: Read beyond a part to see the header of its last record; a longer header is read on demand, up to the limit.
HEADER_BYTES = 64 << 10
LONGEST_HEADER = 16 << 20
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CRAWLED_AT = "1970-01-01T00:00:00Z"
_CANDIDATE = "path string, offset long, next long, block long, type string, record string, refers string, digest string"


def write_archives(pages: DataFrame, folder: str, crawled_at: str = CRAWLED_AT) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archives in the new ``folder``.

    Of equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, that with the smallest page_id is stored as a response and
    the others as revisits that refer to it.  A null html is an empty payload; a null url is left out of the record.  Rows with
    an equal page_id give records with the same name, and null ids one without a number.  An empty table gives no record.
    Spark's text writer ends every line with the two line breaks that end a WARC record.
    """
    payload = F.coalesce("html", F.lit(""))
    named = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    shared = (
        named.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1").select("digest", "first_id")
    )
    known = fresh_dir(pages.sparkSession, "shared-payloads")
    shared.write.mode("append").parquet(known)  # stored first, so that Spark knows its size and need not move the pages if it is small
    shared = pages.sparkSession.read.parquet(known)
    placed = named.join(shared, "digest", "left").withColumn("revisit", F.coalesce(~F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("first_id").isNotNull(), F.lit(False)))
    record_id = lambda page_id: F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    stored = F.when(F.col("revisit"), "").otherwise(F.col("html"))
    url = F.regexp_replace("url", r"[\r\n]", "")
    record = F.concat(
        F.lit(VERSION),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(crawled_at)),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(F.col("revisit"), F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", record_id(F.col("first_id"))))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", (F.octet_length(stored) + len(HTTP_HEADER)).cast("string")),
        F.lit("\r\n" + HTTP_HEADER), stored)
    placed.select(record.alias("value")).write.option("lineSep", BLANK_LINE.decode()).text(folder)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """Path and length of all files in a folder that hold anything."""
    return spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    """Parts (path, start, end) of all files in a folder."""
    files = _files(spark, folder)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(PART_BYTES).cast("long")))
    return files.select("path", "length", starts.alias("start")).select("path", "start", F.least(F.col("start") + PART_BYTES, "length").alias("end"))


def find_candidates(data: bytes, size: int, read_on: Callable[[int], bytes]) -> Iterator[tuple[int, int, int, dict[bytes, bytes]]]:
    """(offset, next record's offset, block's offset, header) of whatever in ``data`` looks like a record's start before ``size``.

    ``read_on`` gives the bytes that follow a given offset, for headers that reach beyond the data.
    """
    for start in MAGIC.finditer(data):
        at = start.start()
        if at >= size:
            break
        end = data.find(BLANK_LINE, at)
        while end < 0 and len(data) - at < LONGEST_HEADER and (more := read_on(len(data))):
            searched = len(data) - len(BLANK_LINE) + 1
            data += more
            end = data.find(BLANK_LINE, max(at, searched))
        header = dict(x.split(b": ", 1) for x in data[at:end].split(b"\r\n")[1:] if b": " in x) if 0 <= end <= at + LONGEST_HEADER else {}
        length = header.get(b"Content-Length", b"")
        if length.isdigit() and len(length) < 18:
            block = end + len(BLANK_LINE)
            yield at, block + int(length) + len(BLANK_LINE), block, header


def record_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Whatever looks like a record: its path and offset, where its block starts and where the next record would."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples():
                store, path = fs.FileSystem.from_uri(part.path)
                text = lambda header, name: header.get(name, b"").decode("utf-8", "replace")
                with store.open_input_file(path) as file:
                    data, length = file.read_at(part.end - part.start + HEADER_BYTES, part.start), file.size()
                    read_on = lambda offset: file.read_at(min(1 << 20, length - part.start - offset), part.start + offset) if part.start + offset < length else b""
                    yield pd.DataFrame([
                        (part.path, part.start + at, part.start + after, part.start + block,
                         text(h, b"WARC-Type"), text(h, b"WARC-Record-ID"), text(h, b"WARC-Refers-To"), text(h, b"WARC-Payload-Digest"))
                        for at, after, block, h in find_candidates(data, part.end - part.start, read_on)
                    ], columns=[x.split()[0] for x in _CANDIDATE.split(", ")])

    parts = _parts(spark, folder)
    return parts.repartition("path", "start").mapInPandas(search, _CANDIDATE)


def reachable_records(candidates: DataFrame) -> DataFrame:
    """The candidates that a chain of records from offset 0 of their file reaches.

    Candidates that directly follow each other form a run, whose members after the point of entry are all reached.  The
    jump from the end of each run is doubled until no further run is reached, which takes a logarithmic number of passes.
    """
    in_file = Window.partitionBy("path").orderBy("offset")
    broken = F.coalesce((F.lag("next").over(in_file) != F.col("offset")).cast("long"), F.lit(0))
    in_runs = candidates.withColumn("broken", broken).withColumn("run", F.sum("broken").over(in_file)).drop("broken").checkpoint()
    exits = in_runs.groupBy("path", "run").agg(F.max_by("next", "offset").alias("exit"))
    entered = in_runs.select("path", F.col("offset").alias("exit"), F.col("run").alias("to_run"))
    jumps = exits.join(entered, ["path", "exit"]).select("path", "run", "to_run", F.col("exit").alias("entry")).checkpoint()
    reached = in_runs.where("offset = 0").select("path", "run", F.col("offset").alias("entry"))
    count = -1
    while True:
        reached = reached.checkpoint()
        count, before = reached.count(), count
        if count == before:
            break
        onward = reached.select("path", "run").join(jumps, ["path", "run"]).select("path", F.col("to_run").alias("run"), "entry")
        reached = reached.union(onward).distinct()
        second = jumps.select("path", F.col("run").alias("to_run"), F.col("to_run").alias("end_run"), F.col("entry").alias("end_entry"))
        jumps = jumps.join(second, ["path", "to_run"]).select("path", "run", F.col("end_run").alias("to_run"), F.col("end_entry").alias("entry")).checkpoint()
    return in_runs.join(reached, ["path", "run"]).where("offset >= entry").drop("run", "entry")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the uncompressed archives in ``folder``: path, offset, type, record, refers, digest, payload.

    ``payload`` is a response's body without its HTTP header; a revisit's is empty.  Any version 1 of the format is read.
    Fails on a file in which the chain of records does not lead from the start to the end, so damage loses nothing silently.
    """
    checkpoint_root(spark)
    records = reachable_records(record_candidates(spark, folder)).checkpoint()
    ends = records.groupBy("path").agg(F.max("next").alias("end"))
    broken = _files(spark, folder).join(ends, "path", "left").where(~F.col("length").eqNullSafe(F.col("end"))).first()
    if broken:
        raise ValueError(f"{broken['path']} has no readable record at byte {broken['end'] or 0} of {broken['length']}")

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, rows in batch.sort_values(["path", "offset"]).groupby("path", sort=False):
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_file(path) as file:
                    held, size = [], 0
                    for row in rows.itertuples():
                        block = file.read_at(row.next - len(BLANK_LINE) - row.block, row.block)
                        body = block.partition(BLANK_LINE)[2] if block.startswith(b"HTTP/") else block
                        held.append((row.path, row.offset, row.type, row.record, row.refers, row.digest, body))
                        size += len(body)
                        if size > PART_BYTES:
                            yield pd.DataFrame(held, columns=columns)
                            held, size = [], 0
                    yield pd.DataFrame(held, columns=columns)

    schema = "path string, offset long, type string, record string, refers string, digest string, payload binary"
    columns = [x.split()[0] for x in schema.split(", ")]
    spread = records.repartition("path", F.floor(F.col("offset") / PART_BYTES))
    return spread.mapInPandas(load, schema)


def _page_id(record: str) -> Column:
    return F.regexp_extract(record, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type, refers_to.

    A revisit's size and digest are those of the response that it refers to.
    """
    records = read_archives(spark, folder).select(
        _page_id("record").alias("page_id"), F.octet_length("payload").cast("long").alias("stored_bytes"), F.sha2("payload", 256).alias("stored_digest"),
        F.col("type").alias("record_type"), _page_id("refers").alias("refers_to"), F.substring_index("digest", ":", -1).alias("named")).checkpoint()
    known = records.where("record_type = 'response'").groupBy(F.col("stored_digest").alias("named")).agg(F.max("stored_bytes").alias("full_bytes"))
    revisits = records.where("record_type = 'revisit'").join(known, "named", "left").select("page_id", F.col("full_bytes").alias("payload_bytes"), F.col("named").alias("payload_digest"), "record_type", "refers_to")
    responses = records.where("record_type = 'response'").select("page_id", F.col("stored_bytes").alias("payload_bytes"), F.col("stored_digest").alias("payload_digest"), "record_type", "refers_to")
    return responses.union(revisits)


def page_archive(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Archive all pages in ``folder`` (a new one by default) and report what the archives hold."""
    folder = folder or f"{fresh_dir(spark, 'warc')}/archives"
    write_archives(read_table(spark, root, "pages"), folder)
    return archived_pages(spark, folder)
