"""Web archives (WARC) with an index, and reading chosen records by byte ranges."""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.llm.common import stored
from sellerlens.session import new_run_folder

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
INDEX = "file string, offset long, length long, url string, digest string"


def record_name(page_id: object) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def one_line(value: str) -> str:
    """A header value cannot hold line ends."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def build_record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit that has only the headers of the response."""
    revisit = refers_to is not None
    block = HTTP_HEAD.format(len(payload)).encode() + (b"" if revisit else payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and one_line(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": record_name(refers_to) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The record's headers, its HTTP headers and its payload."""

    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, rest = gzip.decompress(member).split(b"\r\n\r\n", 1)
    warc = fields(head)
    http, payload = rest[: int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    return warc, fields(http), payload


def with_first_copies(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """page_id, url, html, digest, and ``refers_to``: the smallest page_id with the same payload.

    It is null for that page itself (and its repeated rows) and for payloads under
    ``min_bytes``. Null ids rank last; a group without any id has no revisits.
    """
    texts = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    # As a table of its own it lets Spark split the join where one page makes up much of the rows.
    copies = stored(
        texts.where(F.octet_length("html") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1"),
        "copies",
    )
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return texts.join(copies, "digest", "left").select("page_id", "url", "html", "digest", first.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write (page_id, url, html, digest, refers_to) as archives into ``folder``; returns their index.

    The index has page_id, file, offset, length, url and digest per record. Each task
    attempt writes a file of its own name, and only files in the index count, so a
    repeated task does no harm. ``folder`` must be shared by all executors.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, html, digest, refers_to in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                    record = build_record(page_id, url, html.encode(), digest, refers_to, date)
                    out.write(record)
                    rows.append((page_id, name, offset, len(record), url, digest))
                    offset += len(record)
                yield pd.DataFrame(rows, columns=["page_id", "file", "offset", "length", "url", "digest"])

    # Ids travel as text: pandas would round large ones where others are null.
    columns = pages.select(F.col("page_id").cast("string"), "url", "html", "digest", F.col("refers_to").cast("string"))
    index = columns.mapInPandas(write, f"page_id string, {INDEX}")
    return stored(index.withColumn("page_id", F.col("page_id").cast("long")), "archive-index")


def read_records(chosen: DataFrame, folder: str, max_gap: int = 65_536, max_read: int = 8_388_608) -> DataFrame:
    """The records of the chosen index rows, with their payloads.

    Ranges are sorted by file and offset; neighbours at most ``max_gap`` bytes apart
    are fetched in one read of up to ``max_read`` bytes (more for a longer record).
    A response whose payload does not have the stated digest ends the job.

    Columns: page_id, record_type, refers_to, payload_bytes, payload_digest, payload
    (null for a revisit, whose length and digest are those of the full payload).
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name, records in batch.groupby("file", sort=False):
                end = records["offset"] + records["length"]
                far = records["offset"] - end.shift(fill_value=0) > max_gap
                with files.open_input_file(f"{root}/{name}") as file:
                    for _, part in records.groupby([far.cumsum(), records["offset"] // max_read]):
                        first = int(part["offset"].iloc[0])
                        data = file.read_at(int(part["offset"].iloc[-1] + part["length"].iloc[-1]) - first, first)
                        yield pd.DataFrame(
                            [
                                (page_id, *opened(data[at - first : at - first + length]))
                                for page_id, at, length in zip(part["page_id"].astype(object), part["offset"], part["length"], strict=True)
                            ],
                            columns=["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"],
                        )

    def opened(member: bytes) -> tuple:
        warc, http, payload = parse_record(member)
        digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
        if warc["WARC-Type"] == "revisit":
            refers_to = warc["WARC-Refers-To"].removeprefix("<urn:page:").removesuffix(">")
            return "revisit", refers_to, int(http["Content-Length"]), digest, None
        if sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in {warc['WARC-Record-ID']}")
        return "response", None, len(payload), digest, payload

    # The tasks follow the bytes of the archives, which the index is small against.
    tasks = 1 + (chosen.agg(F.sum("length")).first()[0] or 0) // max_read
    ranges = chosen.select(F.col("page_id").cast("string"), "file", "offset", "length").repartitionByRange(tasks, "file", "offset")
    schema = "page_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    records = ranges.sortWithinPartitions("file", "offset").mapInPandas(read, schema)
    return records.withColumns({name: F.col(name).cast("long") for name in ("page_id", "refers_to")})


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and report what the archives say about it."""
    folder = new_run_folder(spark, "archives")
    index = write_archives(with_first_copies(spark.read.parquet(f"{data_dir}/pages.parquet")), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
