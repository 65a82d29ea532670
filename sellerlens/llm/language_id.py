"""Language identification by compression.

Each language has a dictionary of sample text. A text belongs to the language
whose dictionary lets Zstandard write it in the fewest bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlens.llm.common import documents, held_out

UNDETERMINED = "und"


def learn_dictionaries(
    labelled: DataFrame, sample_rows: int = 640, piece_chars: int = 2_000, sample_bytes: int = 64_000
) -> dict[str, bytes]:
    """Sample text per language from rows (doc_id, text, lang); null texts and languages are left out.

    One pass over the table takes ``sample_rows`` rows of each language at most. Each gives
    ``piece_chars`` characters from a place that differs from text to text (all of a shorter
    one), so what reaches the driver is bounded. Classification itself reads whole texts.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select(
        "lang", "text", F.xxhash64("doc_id", "text").alias("draw")
    )
    # Twice the share that is needed leaves enough rows; the exact number is cut after that.
    shares = known.groupBy("lang").agg((2 * sample_rows / F.count("*") * 1_000_003).alias("share"))  # one row per language
    drawn = known.join(F.broadcast(shares), "lang").where(F.pmod("draw", F.lit(1_000_003)) < F.col("share"))
    start = F.pmod(F.hash("draw"), F.greatest(F.length("text") - piece_chars, F.lit(0)) + 1) + 1
    pieces = drawn.select("lang", "draw", F.lower(F.substring("text", start, F.lit(piece_chars))).alias("piece"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "piece"))
    found: dict[str, list[str]] = {}
    for lang, piece in pieces.withColumn("place", place).where(F.col("place") <= sample_rows).orderBy("lang", "place").select("lang", "piece").collect():
        found.setdefault(lang, []).append(piece)
    return {lang: "\n".join(sample).encode()[:sample_bytes] for lang, sample in found.items()}


class Compressors:
    """One prepared compressor per language; ``sizes`` gives the bytes that each needs for a text."""

    def __init__(self, dictionaries: dict[str, bytes], level: int, piece: int):
        self.piece = piece
        self.languages = sorted(dictionaries)
        self.compressors = []
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            self.compressors.append(
                zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False)
            )

    def sizes(self, text: str) -> list[int]:
        data = text.lower().encode()
        # A long text would become its own dictionary: each piece starts afresh.
        pieces = [data[i : i + self.piece] for i in range(0, len(data), self.piece)]
        return [sum(len(c.compress(piece)) for piece in pieces) for c in self.compressors]


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02, level: int = 6, piece: int = 512
) -> DataFrame:
    """The language of every text: doc_id, lang, best_lang, score, margin.

    ``best_lang`` is the language with the smallest size (the first by name of
    equals), ``margin`` the share of bytes that it saves against the second, and
    ``lang`` is ``best_lang`` or, if the margin is below ``min_margin``, ``und``.
    ``score`` runs from 0 to 1 and is 1/k when k languages are level. A text that
    is null or has no letter is ``und`` with score 0. Other columns are ignored.
    """

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(dictionaries, level, piece) if dictionaries else None
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                if compressors is None or text is None or not any(map(str.isalpha, text)):
                    rows.append((UNDETERMINED, UNDETERMINED, 0.0, 0.0))
                    continue
                sizes = compressors.sizes(text)
                least, *others = sorted(sizes)
                best = compressors.languages[sizes.index(least)]
                margin = 1 - least / others[0] if others else 1.0
                score = 1 / sum(math.exp2(max(least - size, -1_000)) for size in sizes)
                rows.append((best if margin >= min_margin else UNDETERMINED, best, score, margin))
            lang, best_lang, score, margin = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(best_lang, pa.string()),
                 pa.array(score, pa.float64()), pa.array(margin, pa.float64())],
                ["doc_id", "lang", "best_lang", "score", "margin"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, best_lang string, score double, margin double"
    return docs.select("doc_id", "text").mapInArrow(classify, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out.

    ``lang_pred`` is the best guess for every text with a letter; ``reliable`` says
    whether its margin is wide enough.
    """
    docs = documents(spark, data_dir)
    dictionaries = learn_dictionaries(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, dictionaries).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("best_lang").alias("lang_pred"),
        "score",
        (F.col("lang") != UNDETERMINED).alias("reliable"),
    )
