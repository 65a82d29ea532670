"""Near duplicates by SimHash fingerprints, found through an index of their bytes.

Two 64-bit fingerprints that differ in at most d bits share at least 8 - d of
their eight bytes at the same positions. That count is the filter: the index has a
posting list for every choice of 8 - d positions and the bytes there, so the
members of a list are exactly the pairs that reach the count. Lists of single bytes
would each hold 1/256 of the corpus. A list leaves d bytes free and therefore never
holds more than 256**d different fingerprints, however large the corpus is.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from sellerlens.llm.common import documents, stored
from sellerlens.llm.components import connected_components

SEED = 42
BLOCK = 65_536


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size)), strict=False))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    total, counts = len(words) - size + 1, np.zeros(64, np.int64)
    for _ in range(0, total, BLOCK):
        block = np.fromiter(islice(hashes, BLOCK), np.dtype(">u8"))
        counts += np.unpackbits(block.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and the fingerprint of every whole text."""

    @F.pandas_udf(T.LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def spanning_links(members: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links within ``max_distance`` bits that connect all members which such links connect.

    A member leaves the search when it is reached, so there are fewer links than members.
    """
    rest, reached, links = members, [], []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        node = reached.pop()
        near = np.bitwise_count((rest ^ node).view(np.uint64)) <= max_distance
        links += [(int(node), int(other)) for other in rest[near]]
        reached += list(rest[near])
        rest = rest[~near]
    return links


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between different fingerprints; they connect whatever lies within ``max_distance`` bits."""

    @F.pandas_udf(T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])))
    def verify(lists: pd.Series) -> pd.Series:
        return lists.map(lambda members: spanning_links(np.array(members, np.int64), max_distance))

    masks = [
        int.from_bytes(bytes(255 * (i in shared) for i in range(8)), "big", signed=True)
        for shared in combinations(range(8), 8 - max_distance)
    ]
    postings = (
        fingerprints.select("fingerprint")
        .distinct()
        .select("fingerprint", F.posexplode(F.array(*map(F.lit, masks))).alias("positions", "mask"))
        .groupBy("positions", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    return postings.select(F.explode(verify("members")).alias("link")).select("link.a", "link.b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    Documents are linked when their fingerprints differ in at most ``max_distance``
    bits (0 to 3), and component_id is the smallest doc_id that links reach. Equal
    fingerprints, also those of texts without words, are one node of the graph, so
    thousands of copies cost no pairs. Null ids are passed over when the smallest
    id is sought; a component without any id has a null component_id.
    """
    marked = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    roots = connected_components(fingerprint_links(marked, max_distance)).withColumnRenamed("node", "fingerprint")
    nodes = (
        marked.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
        .join(roots, "fingerprint", "left")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    smallest = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(nodes.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its component."""
    return near_duplicates(documents(spark, data_dir)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
