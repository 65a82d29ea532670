"""Downloaded report archives: the first CSV member of each ZIP, in long form.

Archives are binary cells of a table; Spark spreads them over tasks and each
task unzips its own archives with ``mapInPandas`` (stdlib ``zipfile`` and
``csv``), streaming the member line by line and emitting Arrow batches of
bounded size. Everything after unzipping (typing, validation, merging) is
done by Spark expressions on the long rows.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.columns import spread_for_cpu

LINE_SCHEMA = "archive_id BIGINT, member STRING, line_no INT, fields ARRAY<STRING>, cells ARRAY<STRING>"
PROBLEM_SCHEMA = "archive_id BIGINT, member STRING, problem STRING"

_BATCH_ROWS = 20_000


def _first_csv_member(zf: zipfile.ZipFile) -> str | None:
    for info in zf.infolist():
        if info.filename.endswith(".csv") and not info.is_dir():
            return info.filename
    return None


def _problem(content: bytes) -> tuple[str | None, str | None]:
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, ValueError, TypeError):
        return None, "not a ZIP archive"
    member = _first_csv_member(zf)
    if member is None:
        return None, "no .csv member"
    try:
        for _ in _rows(zf, member):
            pass
    except UnicodeDecodeError:
        return member, "member is not UTF-8"
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, csv.Error) as error:
        return member, f"member cannot be read: {error}"
    return member, None


def _rows(zf: zipfile.ZipFile, member: str) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)  # a cell may have any length
    with zf.open(member) as raw:
        yield from csv.reader(io.TextIOWrapper(raw, encoding="utf-8", newline=""))


def _lines(archive_id: int, content: bytes) -> Iterator[tuple]:
    member, problem = _problem(content)
    if problem:
        return
    zf = zipfile.ZipFile(io.BytesIO(content))
    header = None
    line_no = 0
    for row in _rows(zf, member):
        if not row:
            continue
        if header is None:
            header = row
            continue
        line_no += 1
        cells = row[: len(header)] + [None] * (len(header) - len(row))
        yield archive_id, member, line_no, header, cells


def _explode_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buf: list[tuple] = []
    cols = ["archive_id", "member", "line_no", "fields", "cells"]
    for pdf in batches:
        for archive_id, content in zip(pdf["archive_id"], pdf["content"]):
            if content is None:
                continue
            for line in _lines(int(archive_id), bytes(content)):
                buf.append(line)
                if len(buf) >= _BATCH_ROWS:
                    yield pd.DataFrame(buf, columns=cols)
                    buf = []
    if buf:
        yield pd.DataFrame(buf, columns=cols)


def _archive_problems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for archive_id, content in zip(pdf["archive_id"], pdf["content"]):
            member, problem = (None, "no content") if content is None else _problem(bytes(content))
            if problem:
                rows.append((int(archive_id), member, problem))
        if rows:
            yield pd.DataFrame(rows, columns=["archive_id", "member", "problem"])


def read_csv_lines(archives: DataFrame) -> DataFrame:
    """Data lines of the first ``.csv`` member of every archive, one row per line.

    Columns: archive_id, member, line_no (data lines counted from 1, blank
    lines skipped), fields (the header) and cells (the line's cells, cut or
    padded with NULL to the header's length). Archives without a CSV member
    give no rows.
    """
    return spread_for_cpu(archives.select("archive_id", "content")).mapInPandas(_explode_archives, LINE_SCHEMA)


def read_zipped_csv(archives: DataFrame) -> DataFrame:
    """Cells of the first ``.csv`` member of every archive, in long form.

    One row per data line and header field: archive_id, member, line_no,
    field (header text) and value (cell text unchanged; NULL when the line
    is shorter than the header; extra cells ignored).
    """
    lines = read_csv_lines(archives)
    return lines.select(
        "archive_id", "member", "line_no", F.posexplode(F.arrays_zip("fields", "cells")).alias("i", "cell")
    ).select(
        "archive_id", "member", "line_no", F.col("cell.fields").alias("field"), F.col("cell.cells").alias("value")
    )


def archive_problems(archives: DataFrame) -> DataFrame:
    """Archives that yield no cells, or fail to decode, with the problem."""
    return spread_for_cpu(archives.select("archive_id", "content")).mapInPandas(_archive_problems, PROBLEM_SCHEMA)


def distinct_archives(archives: DataFrame) -> DataFrame:
    """The archive columns the readers use.

    Downloads are keyed by archive_id and land once each, so no shuffle of
    the (large) archive contents is spent on removing duplicates; a replayed
    download that did land twice yields the same lines twice, and the merge
    by (nm_id, dt_on) keeps one of them.
    """
    return archives.select("archive_id", "loaded_at", "file_name", "content")


__all__ = ["read_csv_lines", "read_zipped_csv", "archive_problems", "distinct_archives"]
