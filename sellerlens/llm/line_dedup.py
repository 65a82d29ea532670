"""Removal of multi-line passages that repeat across documents.

Lines are grouped into chunks whose boundaries depend on the lines themselves: a
rolling hash over the hashes of two lines says whether a chunk ends. A passage that
is pasted elsewhere is therefore cut at the same lines, whatever stands before it.
Every two neighbouring lines are looked up as well: they show the short passages, and
the ends of long ones, that no chunk covers. Repeated runs of lines that are short all
in all, such as the ends of functions in ordinary code, stay.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import count, groupby, pairwise

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from sellerlens.llm.common import documents

MULTIPLIER = 0x9E3779B97F4A7C15
PASSAGE = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("body", T.StringType())])


def line_chunks(text: str, lines_per_chunk: int) -> list[str]:
    """Cut a text after lines where the rolling hash is divisible by ``lines_per_chunk``; a chunk has two lines at least.

    Only the last chunk of a text can be a single line.
    """
    chunks, current, before = [], [], 0
    for line in text.split("\n"):
        here = xxh64_intdigest(line)
        current.append(line)
        rolled = (before * MULTIPLIER + here) % 2**64
        before = here
        if len(current) > 1 and (rolled >> 32) % lines_per_chunk == 0:
            chunks.append("\n".join(current))
            current = []
    return [*chunks, "\n".join(current)] if current else chunks


def digest(chunk: str) -> bytes:
    return blake2b(chunk.encode(), digest_size=16).digest()


def removable(chunk: str) -> bool:
    """Single lines and blank chunks stay wherever they are."""
    return "\n" in chunk and not chunk.isspace()


def passages(chunks: list[str]) -> list[tuple[int, int, str]]:
    """First line, end line and text of all passages of a text that are looked up, in the order of their first lines.

    These are its chunks, and every two neighbouring lines with the blank lines between
    them. So a passage of two lines or more is found whatever stands around it.
    """
    found, at = [], 0
    for chunk in chunks:
        end = at + chunk.count("\n") + 1
        if removable(chunk):
            found.append((at, end, chunk))
        at = end
    lines = "\n".join(chunks).split("\n")
    written = [i for i, line in enumerate(lines) if line and not line.isspace()]
    found += [(i, j + 1, "\n".join(lines[i : j + 1])) for i, j in pairwise(written)]
    return sorted(found)


def without_repeats(text: str, lines_per_chunk: int, repeated: set[bytes], least_characters: int) -> tuple[str, int]:
    """A text without passages whose digest is in ``repeated`` or that it has further up, and how many chunks lost lines.

    Passages that touch or overlap count as one; it stays if it has fewer than ``least_characters``, blanks left out.
    """
    chunks = line_chunks(text, lines_per_chunk)
    found, first_end = set(), {}
    for first, end, passage in passages(chunks):
        if first >= first_end.setdefault(passage, end) or (repeated and digest(passage) in repeated):
            found.update(range(first, end))
    lines, gone, places = text.split("\n"), set(), count()
    for _, run in groupby(sorted(found), key=lambda i: i - next(places)):
        run = list(run)
        if sum(len("".join(lines[i].split())) for i in run) >= least_characters:
            gone.update(run)
    kept, cut, at = [], 0, 0
    for chunk in chunks:
        here = range(at, at + chunk.count("\n") + 1)
        stay = [lines[i] for i in here if i not in gone]
        kept += stay
        cut += len(stay) < len(here)
        at = here.stop
    return "\n".join(kept), cut


def drop_repeated_chunks(docs: DataFrame, lines_per_chunk: int = 3, least_characters: int = 100) -> DataFrame:
    """``docs`` with text without the multi-line passages that a document with a smaller id has too.

    Every row and column stays; a text can become empty. Passages have two lines with
    text at least, or are whole chunks; what repeats without a gap must have
    ``least_characters`` in all, blanks left out, or it stays. Digests tell which ones may repeat; these are
    compared byte by byte. A repeat within one document goes too. The first of equal
    lines always stays. Rows with one id, and all rows with a null id, count as one
    document each; null ids rank last. Null texts stay null. ``removed_chunks`` says how
    many chunks lost lines; it replaces a column of that name.
    """

    @F.pandas_udf(T.ArrayType(T.BinaryType()))
    def digests_of(texts: pd.Series) -> pd.Series:
        def distinct(text: str | None) -> list[bytes]:
            return [digest(p) for p in {p for _, _, p in passages(line_chunks(text or "", lines_per_chunk))}]

        return texts.map(distinct, na_action=None)

    @F.pandas_udf(T.ArrayType(PASSAGE))
    def bodies_of(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        def chosen(text: str, digests: set[bytes]) -> list[tuple[bytes, str]]:
            found = {p for _, _, p in passages(line_chunks(text, lines_per_chunk))}
            return [(key, p) for p in found if (key := digest(p)) in digests]

        return pd.Series([chosen(text or "", set(digests)) for text, digests in zip(texts, wanted, strict=True)], dtype=object)

    @F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("removed", T.IntegerType())]))
    def strip(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = [
            (None, 0) if text is None else without_repeats(text, lines_per_chunk, set(() if digests is None else digests), least_characters)
            for text, digests in zip(texts, repeated, strict=True)
        ]
        return pd.DataFrame(rows, columns=["text", "removed"])

    def by_document(found: DataFrame) -> DataFrame:
        return found.groupBy(F.col("doc_id").alias("of_id"), F.col("null_text").alias("of_text")).agg(
            F.collect_set("digest").alias("digests")
        )

    # Rows without an id are told apart by their texts, so that none has to take the passages of all of them.
    null_text = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("null_text")
    same_document = F.col("doc_id").eqNullSafe(F.col("of_id")) & F.col("null_text").eqNullSafe(F.col("of_text"))
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text", "removed_chunks")]
    # Without other columns both joins below read the texts from one shuffle.
    whole = docs.select("doc_id", null_text, "text", *([F.struct(*others).alias("others")] if others else []))
    found = docs.select("doc_id", null_text, F.explode(digests_of("text")).alias("digest"))
    shared = found.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    bodies = (
        whole.join(by_document(found.join(shared, "digest")), same_document)
        .select("doc_id", F.explode(bodies_of("text", "digests")).alias("passage"))
        .select("doc_id", "passage.*")
    )
    # Equal digests with different bytes would leave two rows here; such passages stay.
    owners = (
        bodies.groupBy("digest", "body")
        .agg(F.min("doc_id").alias("first_id"))
        .groupBy("digest")
        .agg(F.min("first_id").alias("first_id"), F.count("*").alias("contents"))
        .where("contents = 1")
    )
    repeated = found.join(owners, "digest").where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
    stripped = whole.join(by_document(repeated), same_document, "left").withColumn("new", strip("text", "digests"))
    source = {"doc_id": "doc_id", "text": "new.text"}
    return stripped.select(
        *(F.col(source.get(name, f"others.`{name}`")).alias(name) for name in docs.columns if name != "removed_chunks"),
        F.col("new.removed").alias("removed_chunks"),
    )


def document_texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text after the removal of repeated passages."""
    return drop_repeated_chunks(documents(spark, data_dir).select("doc_id", "text"))
