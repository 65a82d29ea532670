"""Removal of byte strings that an earlier document has too, by prefix-free parsing.

A string of ``LENGTH`` bytes goes if it also starts in a document with a smaller id.
To compare all such strings without moving them:

1. Parse: the string of ``TRIGGER`` bytes with the least rolling hash in each window
   of ``LENGTH`` bytes is a trigger. A phrase is the text of the neighbouring windows
   that share a trigger, so equal windows lie in phrases with equal triggers.
2. Dictionary: phrases are sorted by trigger, content and document. A phrase that an
   earlier document has too goes as a whole. For what is left, only phrases whose
   trigger also occurs with other phrases can hold repeated windows.
3. Suffixes: the windows of those phrases are sorted, and those that an earlier
   document has too go.

No text is too common for one task. Copies within a batch of documents are settled
where they are found, so a batch sends one document for each string at most. Triggers
that many documents surround with different text are dealt out by phrase instead.

Corpus order is needed only among equal strings, so sorting by 64-bit hashes stands in
for the lexicographic order of a suffix array. Bytes are not compared again: each of n
compared strings is taken for a different one with a chance of about n / 2^64, which is
1 in 20 billion for a gigabyte and 1 in 200,000 for 100 terabytes. Texts are written once, in compressed
chunks below the shared folder; only hashes and places are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.llm.common import documents, stored, thinned
from sellerlens.session import new_run_folder

LENGTH, TRIGGER = 50, 24
CROWDED = 0
SEGMENT = 1 << 20
LAST = np.iinfo(np.int64).max
PLACE = np.uint64(SEGMENT * 2 - 1)
HASH_OF_BYTE = np.random.default_rng(1).integers(0, 2**63, 256).astype(np.uint64)
A, B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
HALF, THIRD = np.uint64(32), np.uint64(29)


def join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring strings to the hash of both together."""
    mixed = (left ^ (left >> THIRD)) * A + right * B
    return mixed ^ (mixed >> HALF)


def window_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the strings of TRIGGER and of LENGTH bytes that start at each byte."""
    one = HASH_OF_BYTE[data]
    two = join(one[:-1], one[1:])
    four = join(two[:-2], two[2:])
    eight = join(four[:-4], four[4:])
    sixteen = join(eight[:-8], eight[8:])
    trigger = join(sixteen[:-8], eight[16:])
    most = join(trigger[:-24], trigger[24:])
    return trigger, join(most[:-2], two[48:])


def phrases(text: bytes) -> tuple[np.ndarray, ...]:
    """First and last window, trigger hash and content hash of each phrase, and the hash of each window."""
    parts = [_segment(text[at : at + SEGMENT + LENGTH - 1], at) for at in range(0, len(text) - LENGTH + 1, SEGMENT)]
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True)) if parts else (np.zeros(0, np.uint64),) * 5


def _segment(text: bytes, offset: int) -> tuple[np.ndarray, ...]:
    trigger, whole = window_hashes(np.frombuffer(text, np.uint8))
    least = (trigger & ~PLACE) | np.arange(len(trigger), dtype=np.uint64)  # the leftmost of equals
    for width in (1, 2, 4, 8, LENGTH - TRIGGER + 1 - 16):
        least = np.minimum(least[:-width], least[width:])
    place = least & PLACE
    first = np.flatnonzero(np.diff(place, prepend=PLACE))
    last = np.append(first[1:], len(place)) - 1
    kind = join(trigger[place[first]], trigger[place[first]])
    content = join(whole[first], whole[last] + (last - first).astype(np.uint64))
    return first + offset, last + offset, kind, content, whole


def pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(values.astype(np.int64), prepend=0).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.int64))


def deal(chunk: str, keys: np.ndarray, strings: np.ndarray, bucket: np.ndarray, docs: np.ndarray, places: np.ndarray) -> pd.DataFrame:
    """One row per bucket with its keys, documents and places; an empty chunk gives one empty row.

    Of equal ``strings`` only those of the first document are dealt. The places of the
    others, which are known to go, are in ``known`` of the first row.
    """
    later = first_documents(docs, np.unique(strings, return_inverse=True)[1]) < docs
    rest = np.flatnonzero(~later)
    order = rest[np.argsort(bucket[rest], kind="stable")]
    numbers, starts = np.unique(bucket[order], return_index=True)
    parts = np.split(order, starts[1:]) if len(order) else [order]
    rows = [(chunk, keys[p].tobytes(), pack(docs[p]), pack(places[p]), None) for p in parts]
    frame = pd.DataFrame(rows, columns=["chunk", "keys", "docs", "places", "known"])
    frame.loc[0, "known"] = pack(places[later])
    frame.insert(0, "bucket", numbers.astype(np.int64) if len(order) else [0])
    return frame


def gather(rows: pd.DataFrame, key_type: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, documents and source rows of a bucket."""
    keys = np.frombuffer(b"".join(rows["keys"]), key_type)
    docs = [unpack(d) for d in rows["docs"]]
    return keys, np.concatenate(docs), np.repeat(np.arange(len(docs)), [len(d) for d in docs])


def first_documents(docs: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The smallest document of each row's group; groups are numbered from 0."""
    least = np.full(group.max() + 1 if len(group) else 0, LAST)
    np.minimum.at(least, group, docs)
    return least[group]


def answer(rows: pd.DataFrame, source: np.ndarray, **chosen: np.ndarray) -> pd.DataFrame:
    """For each source row the places that are chosen, in the columns' names, and those already known to go."""
    places = [unpack(p) for p in rows["places"]]
    bounds = np.searchsorted(source, np.arange(len(rows) + 1))
    columns = {
        name: [pack(p[mask[a:b]]) for p, a, b in zip(places, bounds, bounds[1:], strict=False)] for name, mask in chosen.items()
    }
    known = rows.loc[rows["known"].notna(), ["chunk", "known"]].rename(columns={"known": "gone"})
    judged = pd.concat([pd.DataFrame({"chunk": rows["chunk"], **columns}), known])
    return judged.where(judged.notna(), None)


def judge_phrases(rows: pd.DataFrame) -> pd.DataFrame:
    """Phrases that go as a whole, and those whose windows have to be compared."""
    keys, docs, source = gather(rows, np.dtype([("trigger", np.uint32), ("content", np.uint64)]))
    _, trigger = np.unique(keys["trigger"], return_inverse=True)
    _, phrase = np.unique(keys["content"], return_inverse=True)
    earlier = first_documents(docs, phrase) < docs
    among = first_documents(docs, trigger)
    elsewhere = -first_documents(-docs, trigger) > among
    several = first_documents(phrase, trigger) < -first_documents(-phrase, trigger)
    return answer(rows, source, gone=earlier, open=~earlier & (elsewhere & several | (keys["trigger"] == CROWDED)))


def judge_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Windows that an earlier document has too."""
    keys, docs, source = gather(rows, np.uint64)
    _, window = np.unique(keys, return_inverse=True)
    return answer(rows, source, gone=first_documents(docs, window) < docs)


class Chunks:
    """Groups of documents in compressed files below a shared folder."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, name: str, batch: pa.RecordBatch) -> None:
        files, root = FileSystem.from_uri(self.folder)
        files.create_dir(root)
        pq.write_table(pa.Table.from_batches([batch]), f"{root}/{name}", filesystem=files, compression="zstd")

    def read(self, name: str) -> tuple[list, list[bytes]]:
        files, root = FileSystem.from_uri(self.folder)
        table = pq.read_table(f"{root}/{name}", filesystem=files)
        return table["doc_id"].to_pylist(), [(text or "").encode() for text in table["text"].to_pylist()]


def numbered(ids: list, lengths: list[int]) -> np.ndarray:
    """The document of each entry; a null id comes after all others."""
    return np.repeat(np.array([LAST - 1 if i is None else i for i in ids], np.int64), lengths)


def crowded_triggers(docs: DataFrame, sample_rows: int = 20_000, min_documents: int = 10) -> np.ndarray:
    """Triggers that ``min_documents`` of about ``sample_rows`` documents have, in order.

    They only decide which task compares a phrase, so the sample has no effect on what is removed.
    """

    def triggers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(phrases((text or "").encode())[2]) for text in batch["text"]]
            kind, n = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
            yield pd.DataFrame({"kind": kind.view(np.int64), "n": n})

    sample = thinned(docs.select("doc_id", "text"), sample_rows, F.col("doc_id"), F.col("text"))
    counts = sample.select("text").mapInPandas(triggers, "kind long, n long").groupBy("kind").agg(F.sum("n").alias("n"))
    return np.sort(counts.where(F.col("n") >= min_documents).select("kind").toPandas()["kind"].to_numpy(np.int64).view(np.uint64))


def parse_batch(chunk: str, ids: list, texts: list[bytes], buckets: int, crowded: np.ndarray) -> pd.DataFrame:
    found = [phrases(text)[:4] for text in texts]
    kind, content = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.uint64) for i in (2, 3))
    spread = np.isin(kind, crowded)
    keys = np.empty(len(kind), [("trigger", np.uint32), ("content", np.uint64)])
    keys["trigger"], keys["content"] = np.where(spread, np.uint64(CROWDED), kind & np.uint64(2**32 - 1)), content
    docs = numbered(ids, [len(f[0]) for f in found])
    bucket = (np.where(spread, content, kind) >> HALF) % np.uint64(buckets)
    return deal(chunk, keys, content, bucket, docs, np.arange(len(kind)))


def open_windows(chunk: str, ids: list, texts: list[bytes], chosen: np.ndarray, buckets: int) -> pd.DataFrame:
    """The windows of the phrases numbered ``chosen``."""
    keys, docs, places, before, offset = [], [], [], 0, 0
    for doc_id, text in zip(ids, texts, strict=True):
        first, last, _, _, hashes = phrases(text)
        own = chosen[np.searchsorted(chosen, before) : np.searchsorted(chosen, before + len(first))] - before
        if len(own):
            size = (last[own] - first[own] + 1).astype(np.int64)
            place = np.repeat(first[own].astype(np.int64) - np.cumsum(size) + size, size) + np.arange(size.sum())
            keys.append(hashes[place])
            places.append(place + offset)
            docs.append(numbered([doc_id], [len(place)]))
        before, offset = before + len(first), offset + len(text)
    if not keys:
        return deal(chunk, *[np.zeros(0, np.uint64)] * 3, *[np.zeros(0, np.int64)] * 2)
    hashes = np.concatenate(keys)
    return deal(chunk, hashes, hashes, (hashes >> HALF) % np.uint64(buckets), np.concatenate(docs), np.concatenate(places))


def covered(texts: list[bytes], gone: np.ndarray, windows: np.ndarray) -> Iterator[np.ndarray]:
    """For each text which of its bytes go, by the phrases and the single windows that do."""
    before, offset = 0, 0
    for text in texts:
        first, last = phrases(text)[:2]
        own = gone[np.searchsorted(gone, before) : np.searchsorted(gone, before + len(first))] - before
        single = windows[np.searchsorted(windows, offset) : np.searchsorted(windows, offset + len(text))] - offset
        step = np.zeros(len(text) + 1, np.int64)
        np.add.at(step, np.concatenate((first[own], single)).astype(np.int64), 1)
        np.subtract.at(step, np.concatenate((last[own], single)).astype(np.int64) + LENGTH, 1)
        yield np.cumsum(step)[:-1] > 0
        before, offset = before + len(first), offset + len(text)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (bytes) of every document.

    Each byte goes that lies in a string of 50 bytes which also starts in a document
    with a smaller id; this is judged on the texts as they came. Ids must be whole
    numbers. Null texts count as empty, null ids as larger than all others, and rows with one id never take from
    each other. Other columns are ignored.
    """
    spark = docs.sparkSession
    chunks = Chunks(new_run_folder(spark, "texts"))
    buckets = max(64, docs.count() // 1_000)
    dealt = "bucket long, chunk string, keys binary, docs binary, places binary, known binary"
    crowded = crowded_triggers(docs)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            # A repeated task writes the same chunk under the same name.
            name = f"{TaskContext.get().partitionId()}-{number}.parquet"
            chunks.write(name, batch)
            ids, texts = batch.column("doc_id").to_pylist(), [(t or "").encode() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pandas(parse_batch(name, ids, texts, buckets, crowded), preserve_index=False)

    def windows(rows: pd.DataFrame) -> pd.DataFrame:
        name = rows["chunk"].iloc[0]
        chosen = np.sort(np.concatenate([unpack(data) for data in rows["open"]]))
        return open_windows(name, *chunks.read(name), chosen, buckets)

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        ids, texts = chunks.read(rows["chunk"].iloc[0])
        gone, single = (
            np.sort(np.concatenate([np.zeros(0, np.int64), *map(unpack, rows.loc[rows["single"] == kind, "gone"])])) for kind in (False, True)
        )
        results = []
        for text, mask in zip(texts, covered(texts, gone, single), strict=True):
            kept = np.frombuffer(text, np.uint8)[~mask].tobytes()
            spans = int(np.count_nonzero(np.diff(mask.astype(np.int8), prepend=0) == 1))
            results.append((len(text), len(text) - len(kept), spans, kept))
        columns = pd.DataFrame(results, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        columns.insert(0, "doc_id", pd.array(ids, "Int64"))
        return columns

    parsed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(parse, dealt)
    judged = stored(parsed.groupBy("bucket").applyInPandas(judge_phrases, "chunk string, gone binary, open binary"), "phrases")
    # A chunk means much work for few shuffled bytes, so the number of tasks follows the chunks.
    tasks = max(1, judged.select("chunk").distinct().count())
    opened = judged.select("chunk", "open").where("open IS NOT NULL").repartition(tasks, "chunk").groupBy("chunk").applyInPandas(windows, dealt)
    single = opened.groupBy("bucket").applyInPandas(judge_windows, "chunk string, gone binary")
    gone = judged.select("chunk", "gone", F.lit(False).alias("single")).union(single.select("chunk", "gone", F.lit(True)))
    return gone.repartition(tasks, "chunk").groupBy("chunk").applyInPandas(finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from every document, and a digest of what is left."""
    return remove_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
