"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

The search is exact. Each task holds blocks of rows in an inverted multi-index: the two
halves of a vector each have a codebook, and a pair of codes is a cell. For an anchor,
a heap yields the cells by what their rows can score at most, and the search of a block
ends as soon as no cell left can change the answer.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.llm.whitening import as_matrix, finite, whole_steps
from sellerlens.session import new_run_folder

BLOCK_ROWS = 16_384
Answers = list[np.ndarray]


def codebooks(x: np.ndarray, codes: int, rounds: int = 8) -> list[np.ndarray]:
    """Centres of the left and the right half of the vectors, by k-means."""
    rng, books = np.random.default_rng(0), []
    for half in np.split(x, [x.shape[1] // 2], axis=1):
        centres = half[rng.permutation(len(half))[:codes]]
        for _ in range(rounds):
            near = nearest(half, centres)
            centres = np.array([half[near == i].mean(axis=0) if (near == i).any() else c for i, c in enumerate(centres)])
        books.append(centres)
    return books


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


class MultiIndex:
    """A block of rows by cells."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, books: list[np.ndarray]):
        self.ids, self.labels, self.x, self.books = ids, labels, x, books
        self.halves = np.split(x, [x.shape[1] // 2], axis=1)
        near = [nearest(half, book) for half, book in zip(self.halves, books, strict=True)]
        #: The greatest distance of a row from its centre; codes without rows can be passed over.
        self.radii = []
        for half, book, code in zip(self.halves, books, near, strict=True):
            radius = np.full(len(book), -np.inf)
            np.maximum.at(radius, code, np.linalg.norm(half - book[code], axis=1))
            self.radii.append(radius)
        cell = near[0] * len(books[1]) + near[1]
        order = np.argsort(cell, kind="stable")
        self.cells = np.split(order, np.searchsorted(cell[order], np.arange(1, len(books[0]) * len(books[1]))))

    def best_first(self, anchor: np.ndarray, rows: int = 256) -> Iterator[tuple[np.ndarray, float]]:
        """Rows from the most promising cells on, and what all later ones score at most."""
        bounds, orders = [], []
        for half, book, radius in zip(np.split(anchor, [len(anchor) // 2]), self.books, self.radii, strict=True):
            used = np.flatnonzero(radius >= 0)
            bound = book[used] @ half + np.linalg.norm(half) * radius[used]
            order = np.argsort(-bound)
            bounds.append(bound[order].tolist())
            orders.append(used[order].tolist())
        left, right = bounds
        heap, found, n = [(-left[0] - right[0], 0, 0)], [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(right):
                heapq.heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (-left[i + 1] - right[0], i + 1, 0))
            members = self.cells[orders[0][i] * len(self.books[1]) + orders[1][j]]
            if len(members):
                found.append(members)
                n += len(members)
            if n >= rows or not heap:
                # Half a point covers the rounding of bounds; scores are whole numbers.
                yield np.concatenate(found) if found else np.zeros(0, int), -heap[0][0] + 0.5 if heap else -np.inf
                found, n, rows = [], 0, 2 * rows


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` rows of the highest scores, equal ones by smaller id."""
    first = np.lexsort((ids, -scores))[:count]
    return ids[first], scores[first]


def nearest_of_label(index: MultiIndex, anchor: dict, x: np.ndarray, count: int) -> Iterator[tuple]:
    """The block's best rows of the anchor's label: anchor_id, positive_id, score."""
    ids, scores = np.zeros(0, np.int64), np.zeros(0)
    for rows, rest in index.best_first(x):
        rows = rows[(index.labels[rows] == anchor["label"]) & (index.ids[rows] != anchor["vec_id"])]
        ids, scores = best(np.append(ids, index.ids[rows]), np.append(scores, index.x[rows] @ x), count)
        if len(ids) == count and scores[-1] > rest:
            break
    for positive_id, score in zip(ids.tolist(), scores.tolist(), strict=True):
        yield anchor["vec_id"], positive_id, int(score)


def negatives_in_windows(index: MultiIndex, anchor: dict, x: np.ndarray, count: int, percent: int) -> Iterator[tuple]:
    """The block's best rows of other labels up to each positive's score: anchor_id, positive_id, its score, negative_id, score."""
    windows = [(p["id"], p["score"], -(-percent * p["score"] // 100)) for p in anchor["positives"] if p["score"] >= 0]
    found = {positive_id: (np.zeros(0, np.int64), np.zeros(0)) for positive_id, _, _ in windows}
    open_windows = windows
    for rows, rest in index.best_first(x) if windows else ():
        rows = rows[index.labels[rows] != anchor["label"]]
        scores = index.x[rows] @ x
        for positive_id, high, low in open_windows:
            inside = (scores >= low) & (scores <= high)
            if inside.any():
                ids, old = found[positive_id]
                found[positive_id] = best(np.append(ids, index.ids[rows[inside]]), np.append(old, scores[inside]), count)
        # Certified: the rest score below the window, or below all that fill it.
        open_windows = [
            w for w in open_windows if rest >= w[2] and not (len(found[w[0]][0]) == count and found[w[0]][1][-1] > rest)
        ]
        if not open_windows:
            break
    for positive_id, high, _ in windows:
        for negative_id, score in zip(*(part.tolist() for part in found[positive_id]), strict=True):
            yield anchor["vec_id"], positive_id, high, negative_id, int(score)


def search(rows: DataFrame, anchors: DataFrame, books: list[np.ndarray], blocks: int, schema: str,
           answer: Callable[[MultiIndex, dict, np.ndarray], Iterator[tuple]]) -> DataFrame:
    """What ``answer`` gives for every anchor and every block of rows.

    The anchors are written to the shared folder, from where each task reads them a
    batch at a time: neither their number nor that of the rows is limited by memory.
    """
    folder = f"{new_run_folder(rows.sparkSession, 'llm')}/anchors"
    anchors.write.parquet(folder)
    names = [field.split()[0] for field in schema.split(", ")]

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= BLOCK_ROWS:
                yield pa.Table.from_batches(held)
                held, n = [], 0
        if n:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        for block in blocks_of(batches):
            ids, labels = (block[name].to_numpy() for name in ("vec_id", "label"))
            index = MultiIndex(ids, labels, as_matrix(block["x"].combine_chunks()).astype(float), books)
            widest = np.linalg.norm(index.x, axis=1).max()
            for part in ds.dataset(root, filesystem=files, format="parquet").to_batches(batch_size=4_096):
                if not len(part):
                    continue
                x = as_matrix(part.column("x")).astype(float)
                if widest * np.linalg.norm(x, axis=1).max() >= 2.0**52:
                    raise ValueError("vectors are too long for exact scores")
                found = [row for anchor, own in zip(part.drop_columns("x").to_pylist(), x, strict=True) for row in answer(index, anchor, own)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found, strict=True)], names)

    return rows.repartition(blocks, "vec_id").mapInArrow(run, schema)


def first_rows(found: DataFrame, keys: list[str], score: str, tie: str, count: int) -> DataFrame:
    """The ``count`` best rows of each key with their ``rank``; tasks pass on no more than that of each."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, steps: int = 256,
    codes: int = 16, sample_rows: int = 20_000,
) -> DataFrame:
    """Up to ``negatives`` rows of another label for each anchor and each of its ``positives`` nearest rows of its own.

    A negative scores at least ``percent`` per cent of the positive and no more than it.
    Scores are inner products of the vectors in whole steps of 1 / ``steps``; higher
    ones come first, equal ones by smaller id. ``vectors`` has vec_id, label and
    embedding, all embeddings of one length; other columns are ignored. Rows take no part
    that lack an id or a label, or whose vector is null or has a null or an infinite or
    undefined entry. Of rows that share an id, the first by label and vector takes part.
    ``is_anchor`` chooses the anchors by vec_id and label.

    Codebooks are learned from ``sample_rows`` rows at most. They decide how soon a search
    ends, not what it finds: all rows are indexed, and the result is that of comparing all.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("embedding")))
    whole = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole_steps(F.col("embedding"), steps).alias("x"))
    rows = whole.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row")).select("vec_id", "row.*")
    n = usable.count()
    share = int(min(1.0, sample_rows / max(n, 1)) * 1_000_003)
    sample = whole.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) <= share).select("x").limit(2 * sample_rows).toArrow()["x"]
    x = as_matrix(sample.combine_chunks()).astype(float) if len(sample) else np.zeros((1, 2))
    books, blocks = codebooks(x, codes), n // BLOCK_ROWS + 1
    blocks = max(blocks, min(vectors.sparkSession.sparkContext.defaultParallelism, n // 1_024))

    anchors = rows.where(is_anchor)
    near = search(rows, anchors, books, blocks, "anchor_id long, positive_id long, score long",
                  lambda index, anchor, own: nearest_of_label(index, anchor, own, positives))
    chosen = first_rows(near, ["anchor_id"], "score", "positive_id", positives)
    listed = chosen.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives"))
    with_positives = anchors.join(listed, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = search(rows, with_positives, books, blocks,
                   "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
                   lambda index, anchor, own: negatives_in_windows(index, anchor, own, negatives, percent))
    return first_rows(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
