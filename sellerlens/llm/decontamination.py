"""Documents that contain items of a benchmark, also edited or paraphrased copies.

Word pairs of the items that are rare in the corpus seed the search; a local
alignment of the item with the passage around a seed then scores the copy.

An alignment with ``score`` more matches than edits has one run of matches more than
edits at most, so ``score - 1`` word pairs of the item or more are intact in the copy.
The seeds of an item are so many of its rarest pairs that fewer than that remain:
every copy that the alignment accepts has one of them, wherever its edits are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.llm.common import documents

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
TO_SPACES = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))
MIX = np.uint64(0x9E3779B97F4A7C15)
SEED_WORDS = 2
TEXTS_AT_ONCE = 500
COPY_TYPES = {"doc_id": pa.string(), "item_id": pa.string(), "score": pa.float64(), "first_word": pa.int32(), "end_word": pa.int32()}


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time: texts take several times their size as Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def split_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode().translate(TO_SPACES).split()


class Seeds:
    """The word pairs of some items, by codes that the words of a document are quickly turned into."""

    def __init__(self, items: list[tuple[object, str]], min_score: float, min_words: int):
        known, least_words = [], max(min_words, SEED_WORDS)
        #: Items too short for an alignment, which whole lines are compared with.
        self.short: dict[tuple[bytes, ...], list[object]] = {}
        for item_id, text in items:
            if len(words := split_words(text)) >= least_words:
                known.append((item_id, words))
            elif words:
                self.short.setdefault(tuple(words), []).append(item_id)
        self.ids = [item_id for item_id, _ in known]
        self.numbers = {word: i for i, word in enumerate(sorted({w for _, words in known for w in words}))}
        self.items = [self.number(words) for _, words in known]
        codes = [self.codes(item) for item in self.items]
        self.grams = np.unique(np.concatenate(codes)) if codes else np.zeros(0, np.uint64)
        self.grams_of = [np.searchsorted(self.grams, c) for c in codes]
        least = [math.ceil(min_score * len(item) - 1e-9) for item in self.items]
        self.intact = [max(score - 1, 1) for score in least]
        #: Words that the passage of an accepted copy has at most.
        self.widest = [2 * len(item) - score for item, score in zip(self.items, least, strict=True)]

    def number(self, words: list[bytes]) -> np.ndarray:
        """Words as numbers; -1 for a word of no item."""
        return np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))

    def codes(self, numbers: np.ndarray) -> np.ndarray:
        """A code for each pair of neighbouring words, 0 where a word of no item takes part."""
        n = max(len(numbers) - SEED_WORDS + 1, 0)
        code, known = np.zeros(n, np.uint64), np.ones(n, bool)
        for i in range(SEED_WORDS):
            part = numbers[i : i + n]
            code = (code ^ (code >> np.uint64(31))) * MIX + part.astype(np.uint64) + np.uint64(1)
            known &= part >= 0
        return np.where(known, code | np.uint64(1), np.uint64(0))

    def found(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a document where a word pair of an item starts, and its index in ``grams``."""
        codes = self.codes(numbers)
        places = np.flatnonzero(codes)
        index = np.searchsorted(self.grams, codes[places])
        hit = index < len(self.grams)
        hit[hit] = self.grams[index[hit]] == codes[places[hit]]
        return places[hit], index[hit]

    def rare(self, frequency: np.ndarray) -> dict[int, list[int]]:
        """The seeds, each with the items it stands for: of every item the pairs that the fewest documents have."""
        seeded: dict[int, list[int]] = {}
        for i, grams in enumerate(self.grams_of):
            chosen = np.argsort(frequency[grams], kind="stable")[: max(len(grams) - self.intact[i] + 1, 0)]
            for gram in np.unique(grams[chosen]).tolist():
                seeded.setdefault(gram, []).append(i)
        return seeded


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman score of two word sequences (match 1, mismatch and gap -1), and where it ends in ``passage``."""
    row, column, best, end = np.zeros(len(passage) + 1, np.int64), np.arange(len(passage) + 1), 0, 0
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, 1, -1)
        row = np.maximum(row - 1, 0)
        row[1:] = np.maximum(row[1:], diagonal)
        row = np.maximum.accumulate(row + column) - column
        if (top := int(row.argmax())) and row[top] > best:
            best, end = int(row[top]), top
    return best, end


def passages(places: np.ndarray, reach: int, n_words: int) -> list[tuple[int, int]]:
    """Ranges of words within ``reach`` of a place; ranges that meet become one."""
    cuts = np.flatnonzero(np.diff(places) > 2 * reach) + 1
    return [(max(int(p[0]) - reach, 0), min(int(p[-1]) + reach, n_words)) for p in np.split(places, cuts)]


def find_copies(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.6, min_words: int = 4,
                items_per_pass: int = 20_000) -> DataFrame:
    """Copies of benchmark items: doc_id, item_id, score, first_word, end_word.

    ``score`` is the alignment score by the number of words of the item: 1 is a whole
    copy, and each changed, added or missing word takes off up to two words' worth. One row
    per row of ``docs`` and item with the best passage that reaches ``min_score``.

    Items with fewer than ``min_words`` words are too short to tell an edited copy from
    chance: they match a line that has their words and no others. Items without words
    match nothing. Each pass over the corpus looks for
    ``items_per_pass`` items, which bounds what tasks hold; all items get their pass.
    """
    # Ids travel as text, whatever their type.
    texts = docs.select(F.col("doc_id").cast("string"), "text")
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text").distinct().orderBy("item_id", "text")
    columns = "doc_id string, item_id string, score double, first_word int, end_word int"
    found = docs.sparkSession.createDataFrame([], columns)
    block: list[tuple[object, str]] = []
    for item in items.toLocalIterator():
        block.append(tuple(item))
        if len(block) == items_per_pass:
            found, block = found.union(_find_block(texts, block, min_score, min_words, columns)), []
    if block:
        found = found.union(_find_block(texts, block, min_score, min_words, columns))
    types = {"doc_id": docs.schema["doc_id"].dataType, "item_id": benchmark.schema["item_id"].dataType}
    return found.withColumns({name: F.col(name).cast(kind) for name, kind in types.items()})


def _find_block(texts: DataFrame, items: list[tuple[object, str]], min_score: float, min_words: int,
                schema: str) -> DataFrame:
    seeds = Seeds(items, min_score, min_words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(seeds.grams), np.int64)
        for batch in in_parts(batches):
            for text in batch["text"].to_pylist():
                total[np.unique(seeds.found(seeds.number(split_words(text)))[1])] += 1
        gram = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"gram": gram, "n": total[gram]})

    frequency = np.zeros(len(seeds.grams), np.int64)
    for gram, n in texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():
        frequency[gram] = n
    seeded = seeds.rare(frequency)
    is_seed = np.zeros(len(seeds.grams), bool)
    is_seed[list(seeded)] = True
    of_item = np.zeros(len(seeds.grams), bool)

    def copies(numbers: np.ndarray) -> Iterator[tuple]:
        places, index = seeds.found(numbers)
        for i in sorted({i for gram in set(index[is_seed[index]].tolist()) for i in seeded[gram]}):
            item, intact, widest, best = seeds.items[i], seeds.intact[i], seeds.widest[i], (0.0, 0, 0)
            of_item[seeds.grams_of[i]] = True
            at = places[of_item[index]]
            of_item[seeds.grams_of[i]] = False
            # Only where enough pairs of the item stand close together can the alignment accept a copy.
            starts = at[: max(len(at) - intact + 1, 0)]
            at = starts[at[intact - 1 :] - starts < widest]
            for first, end in passages(at, widest, len(numbers)) if len(at) else ():
                score, stop = align(item, numbers[first:end])
                if score / len(item) >= max(min_score, best[0]) and score / len(item) > best[0]:
                    length = align(item[::-1], numbers[first : first + stop][::-1])[1]
                    best = (score / len(item), first + stop - length, first + stop)
            if best[0]:
                yield seeds.ids[i], *best

    def short_copies(text: str | None) -> Iterator[tuple]:
        known, before = set(), 0
        for line in (text or "").splitlines() if seeds.short else ():
            words = tuple(split_words(line))
            for item_id in seeds.short.get(words, ()) if words not in known else ():
                yield item_id, 1.0, before, before + len(words)
            known.add(words)
            before += len(words)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows = [
                (doc_id, *copy)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
                for copy in chain(copies(seeds.number(split_words(text))), short_copies(text))
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), COPY_TYPES.values())], list(COPY_TYPES))

    return texts.mapInArrow(search, schema)


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a copy of a benchmark item, with the item and the score."""
    return find_copies(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
