"""Web archives (WARC) with one Zstandard frame per record and a shared dictionary.

An archive begins with a skippable frame that holds the dictionary, so it can be read on
its own, and any record can be read without those before it. Spark's text writer stores
the archives: it reaches every file system that Spark does and commits whole files only.
It ends each row with a line feed, which a skippable frame of one byte takes in.
"""

from __future__ import annotations

import base64
import hashlib
import io
import string
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.llm.tables import may_be_sampled, table
from carespark.session import workspace

DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")
LINE_FEED_FRAME = (0x184D2A50).to_bytes(4, "little") + (1).to_bytes(4, "little")
# The dictionary is built from passages of at most so many pages, spread by hash.
SAMPLE_PAGES, SAMPLE_CHARS = 1000, 8192
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
ROW_BYTES = 1 << 20  # records are handed to the writer in rows of about this size
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def page_of(record: str) -> int | None:
    number = record.removeprefix("<urn:x-page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response, or a revisit of ``refers_to`` that keeps only the HTTP header."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe=string.punctuation)
    if refers_to:
        head |= {"WARC-Refers-To": refers_to, "WARC-Profile": PROFILE}
    else:
        block += payload
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive."""
    if archive[:4] != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary")
    end = 8 + int.from_bytes(archive[4:8], "little")
    words = zstandard.ZstdCompressionDict(archive[8:end])
    frames = zstandard.ZstdDecompressor(dict_data=words).stream_reader(memoryview(archive)[end:], read_across_frames=True)
    stream = io.BufferedReader(frames, 1 << 16)
    while stream.readline():  # the version
        head = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            head[name] = value
        yield head, stream.read(int(head["Content-Length"]))
        stream.read(4)


def build_dictionary(pages: DataFrame, date: str) -> bytes:
    """A dictionary trained on archived records, or some records themselves where they are few."""
    place = F.pmod(F.xxhash64("html"), F.greatest(F.length("html") - SAMPLE_CHARS, F.lit(1)))
    sample = (
        pages.where("html IS NOT NULL")
        .select("page_id", "url", F.substring("html", place.cast("int") + 1, F.lit(SAMPLE_CHARS)).alias("part"), F.xxhash64("page_id", "html").alias("at"))
        .where(may_be_sampled(F.col("at"), SAMPLE_PAGES, pages.count()))
        .orderBy("at", "page_id", "url")
        .limit(SAMPLE_PAGES)
    )
    samples = [record(r["page_id"], r["url"], r["part"].encode(), None, date) for r in sample.collect()]
    samples.append(record(None, None, b"", record_id(None), date))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_archives(pages: DataFrame, path: str, smallest: int = 0, captured: datetime | None = None, archive_rows: int = 64) -> None:
    """Write a record for every page (page_id, url, html) to archives in the new folder ``path``.

    Of pages with equal payloads of at least ``smallest`` bytes, the one with the largest
    page_id is a response and the others revisit it. Rows that repeat this page are
    responses too. A null html is an empty payload, a null page_id ranks lowest. An archive
    holds at most ``archive_rows`` rows of the writer, each of a megabyte or one longer record.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    words = spark.sparkContext.broadcast(build_dictionary(pages, date))
    keyed = pages.withColumn("payload", F.when(F.octet_length("html") >= smallest, F.sha2("html", 256)))
    last = (
        keyed.where("payload IS NOT NULL")
        .groupBy("payload")
        .agg(F.max("page_id").alias("last"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    revisited = F.when(~F.col("last").eqNullSafe(F.col("page_id")), F.col("last"))
    marked = keyed.join(last, "payload", "left").select("page_id", "url", "html", revisited.alias("last"))

    def compress(batches):
        content = zstandard.ZstdCompressionDict(words.value)
        content.precompute_compress(level=LEVEL)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=content)
        opening = [DICTIONARY_FRAME, len(words.value).to_bytes(4, "little"), words.value]
        held, size, rows = [*opening], 0, 0

        def row():
            return pa.RecordBatch.from_arrays([pa.array([b"".join([*held, LINE_FEED_FRAME])], pa.binary())], ["data"])

        for batch in batches:
            for page_id, url, html, last in zip(*batch.columns):
                refers_to = record_id(last.as_py()) if last.is_valid else None
                held.append(compressor.compress(record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to, date)))
                size += len(held[-1])
                if size >= ROW_BYTES:
                    yield row()
                    rows += 1
                    held, size = [] if rows % archive_rows else [*opening], 0
        if size:
            yield row()

    rows = marked.mapInArrow(compress, "data binary").select(F.col("data").cast("string"))
    # The writer starts a new file after so many rows, so archives stay small in partitions of any size.
    rows.write.option("maxRecordsPerFile", archive_rows).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """page_id, url, record_type, refers_to, payload (null for revisits), its size and its digest."""

    def parse(batches):
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for head, block in records(archive.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = head["WARC-Type"] == "revisit"
                    rows.append(
                        {
                            "page_id": page_of(head["WARC-Record-ID"]),
                            "url": head.get("WARC-Target-URI"),
                            "record_type": head["WARC-Type"],
                            "refers_to": page_of(head["WARC-Refers-To"]) if revisit else None,
                            "payload": None if revisit else payload,
                            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload),
                            "payload_digest": head["WARC-Payload-Digest"][5:] if revisit else digest(payload),
                        }
                    )
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, kinds)

    kinds = pa.schema(
        {
            "page_id": pa.int64(),
            "url": pa.string(),
            "record_type": pa.string(),
            "refers_to": pa.int64(),
            "payload": pa.binary(),
            "payload_bytes": pa.int64(),
            "payload_digest": pa.string(),
        }
    )
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(
        parse,
        "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long,"
        " payload_digest string",
    )


def run_archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` and list what the archives hold."""
    path = workspace(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
