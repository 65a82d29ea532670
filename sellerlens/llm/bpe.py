"""Byte-pair encoding of a corpus by its distinct words, and decoding by its vocabulary.

The tokenizers that this suits never join characters across white space, so the
ids of a text are the ids of its words in order:

1. Spark splits the texts. Each batch of documents keeps, in a file below the shared
   folder, which of its distinct words stands where, and sends out those words once.
2. Words of all batches meet by their hash. This is the table of distinct words; every
   one of them is encoded once.
3. The ids return to the batches and take the positions of their words.

A table covers ``TABLE_PARTITIONS`` partitions of the input, some 8 GB at Spark's usual
partition size, and a larger corpus has several. So a word that stands in every document
brings a bounded number of rows to its task, whatever the size of the corpus.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sellerlens.llm.common import documents, stored
from sellerlens.session import new_run_folder

WORD_GAP = "[ \\t-\\r]+"
WORDS_AT_ONCE = 10_000
TEXTS_AT_ONCE = 1_000
TABLE_PARTITIONS = BUCKETS = 64


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer of a definition in JSON, without truncation and padding."""
    # Spark already runs a task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def worker_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer that all groups of a worker share."""
    return load_tokenizer(tokenizer_json)


def encode_table(tokenizer: Tokenizer, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and how many each word has.

    The tokenizer's results are much larger than the ids, so words go through it in blocks.
    """
    ids, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for at in range(0, len(words), WORDS_AT_ONCE):
        block = [e.ids for e in tokenizer.encode_batch_fast(words[at : at + WORDS_AT_ONCE].to_pylist(), add_special_tokens=False)]
        ids.append(np.fromiter(chain.from_iterable(block), np.int32))
        lengths.append(np.fromiter(map(len, block), np.int64))
    return np.concatenate(ids), np.concatenate(lengths)


def ids_at(positions: np.ndarray, flat: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words at ``positions`` of a table in a row, and where each word's ids end, after a 0.

    ``flat`` has the ids of the table's words in a row, ``length`` how many each word has.
    """
    first = np.cumsum(length) - length
    size = length[positions]
    end = np.concatenate(([0], np.cumsum(size)))
    return flat[np.repeat(first[positions] - end[:-1], size) + np.arange(end[-1])], end


def pack(numbers: np.ndarray) -> bytes:
    """Compress small numbers; bytes of one rank stand together, so the zeros of the upper ones cost nothing."""
    return zstandard.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<i4").ravel()


def lists(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values if isinstance(values, pa.Array) else pa.array(values, pa.int32()))


def bounds_of(column: pa.ListArray) -> np.ndarray:
    """Where the lists of a column begin and end in its flattened values."""
    return column.offsets.to_numpy() - column.offsets[0].as_py()


def encode(docs: DataFrame, tokenizer_json: str, column: str = "ids") -> DataFrame:
    """doc_id and the token ids of every whole text, special tokens in the text included.

    A null or empty text has no ids. Repeated rows stay; other columns are ignored.
    """
    folder = new_run_folder(docs.sparkSession, "positions")

    def send_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column("words")
            found = texts.flatten().dictionary_encode()
            bucket = pd.util.hash_array(found.dictionary.to_numpy(zero_copy_only=False), categorize=False) % BUCKETS
            # Neighbours in alphabetical order compress well.
            by_bucket = pa.table({"bucket": bucket, "word": found.dictionary})
            order = pc.sort_indices(by_bucket, [("bucket", "ascending"), ("word", "ascending")]).to_numpy()
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            positions = lists(place[found.indices.to_numpy(zero_copy_only=False)], bounds_of(texts))
            # A repeated task writes new files; only rows of the finished one name theirs.
            name = f"{uuid.uuid4().hex}.parquet"
            pq.write_table(pa.table({"doc_id": batch.column("doc_id"), "positions": positions}), f"{root}/{name}", filesystem=files, compression="zstd")

            numbers, starts = np.unique(bucket[order], return_index=True)
            words = lists(found.dictionary.take(pa.array(order)), np.append(starts, len(order)))
            packed = [zstandard.compress(joined.as_buffer(), 1) for joined in pc.binary_join(words, "\n")]
            table_number = TaskContext.get().partitionId() // TABLE_PARTITIONS
            yield pa.RecordBatch.from_pydict({
                "chunk": [name] * len(numbers), "part": np.full(len(numbers), table_number, np.int32),
                "bucket": numbers.astype(np.int32), "words": packed,
            })

    def encode_words(rows: pa.Table) -> pa.Table:
        # White space ends words, so none contains a line break.
        batches = [pa.array(zstandard.decompress(data.as_buffer()).decode().split("\n")) for data in rows["words"]]
        table = pa.concat_arrays(batches).dictionary_encode()
        flat, length = encode_table(worker_tokenizer(tokenizer_json), table.dictionary)
        ends = np.cumsum([len(words) for words in batches])
        ids, lengths = [], []
        for positions in np.split(table.indices.to_numpy(zero_copy_only=False), ends[:-1]):
            ids.append(pack(ids_at(positions, flat, length)[0]))
            lengths.append(pack(length[positions]))
        return pa.table({"chunk": rows["chunk"], "bucket": rows["bucket"], "ids": ids, "lengths": lengths})

    def place_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        rows = pa.Table.from_batches(batches).sort_by("bucket")
        flat, length = (np.concatenate([unpack(data) for data in rows[name].to_pylist()]) for name in ("ids", "lengths"))
        with files.open_input_file(f"{root}/{rows['chunk'][0].as_py()}") as chunk:
            # The ids of all texts at once would be the largest thing that a task holds.
            for texts in pq.ParquetFile(chunk).iter_batches(TEXTS_AT_ONCE):
                ids, end = ids_at(texts["positions"].flatten().to_numpy(), flat, length)
                yield pa.RecordBatch.from_arrays([texts["doc_id"], lists(ids, end[bounds_of(texts["positions"])])], ["doc_id", column])

    split = docs.select("doc_id", F.split(F.coalesce("text", F.lit("")), WORD_GAP).alias("words"))
    words = stored(split.mapInArrow(send_words, "chunk string, part int, bucket int, words binary"), "words")
    # Words are much work for few shuffled bytes, so the number of tasks follows the batches.
    tasks = max(1, words.select("chunk").distinct().count())
    encoded = words.repartition(tasks, "part", "bucket").groupBy("part", "bucket").applyInArrow(
        encode_words, "chunk string, bucket int, ids binary, lengths binary"
    )
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {column} array<int>"
    return encoded.repartition(tasks, "chunk").groupBy("chunk").applyInArrow(place_ids, schema)


def decode(encoded: DataFrame, tokenizer_json: str, column: str = "ids") -> DataFrame:
    """Add ``decoded``: the pieces of the ids, special tokens included, joined by spaces.

    Ids meet their pieces in a join with the vocabulary, whose size the tokenizer
    fixes. This is what a tokenizer without a decoder of its own returns.
    """

    # Only this list goes to the tasks: it is far smaller than a loaded tokenizer.
    tokenizer = load_tokenizer(tokenizer_json)
    size = max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1
    pieces = pa.array([tokenizer.id_to_token(i) for i in range(size)])

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                ids = batch.column(column)
                texts = pc.binary_join(lists(pieces.take(ids.flatten()), bounds_of(ids)), " ")
                yield batch.append_column("decoded", texts)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(join_pieces, f"{schema}, decoded string")


def word_tokenizer() -> str:
    """The definition of the lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per document the number of its tokens and the digests of its ids and of its decoded text."""
    return decode(encode(docs, tokenizer_json), tokenizer_json).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return encode_and_decode(documents(spark, data_dir), word_tokenizer())
