"""Exact, near and passage duplicates against brute force."""

from __future__ import annotations

import hashlib
import os
import random

import duckdb
import numpy as np
import pytest
import xxhash

from sellerlens.llm import exact_dedup, line_dedup, repeated_passages, simhash
from sellerlens.llm.components import connected_components
from tests.conftest import data_root


def fold(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_exact_duplicates_on_odd_rows(odd_docs, odd_rows, no_docs):
    found = exact_dedup.exact_duplicates(odd_docs).collect()
    groups = {}
    for doc_id, text in odd_rows:
        groups.setdefault(hashlib.sha256(fold(text).encode()).hexdigest(), []).append(doc_id)
    assert len(found) == len(odd_rows)
    for row in found:
        ids = groups[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == max((i for i in ids if i is not None), default=None)
    kept = [row.text_sha256 for row in found if row.kept]
    assert sorted(kept) == sorted(groups)
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_exact_duplicates_match_the_sql(spark):
    folder = os.path.join(data_root(), "sf0.001")
    found = exact_dedup.exact_duplicate_groups(spark, folder)
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        expected = db.sql(exact_dedup.EXACT_DUPLICATES_SQL)
        assert sorted(map(tuple, found.select(expected.columns).collect())) == sorted(expected.fetchall())


def reference_fingerprint(text, size):
    words = [w for w in fold(text).replace("\n", " ").replace("\t", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("text", ["", "a", "A b", "x y z", "One two\tthree\nfour one two three", "é É ß " * 50, "   "])
def test_fingerprint_by_hand(text):
    assert simhash.fingerprint(text, 3) == reference_fingerprint(text, 3)


def components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = least
    return root


def test_links_connect_what_pairs_connect(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) - 2**63 for _ in range(60)}
    for value in list(values)[:20]:  # chains of changed bits, also across bytes
        for _ in range(12):
            value ^= 1 << rng.randrange(63)
            value ^= 1 << rng.randrange(63)
            values.add(value)
    values = sorted(values)
    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2)
    found = {tuple(sorted(link)) for link in links.collect()}
    assert found <= set(near)
    assert components(values, found) == components(values, near)
    roots = {row.node: row.root for row in connected_components(links).collect()}
    assert roots == {n: r for n, r in components(values, near).items() if n != r}


def test_near_duplicates_on_odd_rows(odd_docs, odd_rows, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == len(odd_rows)
    component = {row.doc_id: row.component_id for row in found if row.doc_id is not None}
    assert component[1] == component[2] == 1
    assert component[4] == component[5] == component[6] == 4  # no words: fingerprint zero
    assert component[11] == 11
    assert simhash.near_duplicates(no_docs).count() == 0


def test_long_chain_has_one_root(spark):
    chain = [(i, i + 1) for i in range(200)]
    random.Random(1).shuffle(chain)
    found = connected_components(spark.createDataFrame(chain, "a long, b long"))
    assert {row.root for row in found.collect()} == {0}


def test_repeated_chunks_go_from_later_documents(odd_docs, odd_rows, no_docs):
    result = line_dedup.drop_repeated_chunks(odd_docs)
    assert sorted(result.columns) == sorted(odd_docs.columns)
    rows = result.collect()
    assert len(rows) == len(odd_rows)
    texts = {row.doc_id: row.text for row in rows if row.doc_id is not None}
    original = dict(odd_rows)
    assert texts[1] == original[1]
    assert texts[2] == "\n".join(c for c in line_dedup.line_chunks(original[2], 3) if not line_dedup.removable(c))
    assert len(texts[2]) < 100
    assert texts[3].startswith("Intro.") and texts[3].endswith("Outro.") and len(texts[3]) < len(original[3]) / 2
    for doc_id in (4, 5, 6, 7, 8, 9, 10, 11, 12):
        assert texts[doc_id] == original[doc_id]
    assert line_dedup.drop_repeated_chunks(no_docs).count() == 0


@pytest.mark.parametrize("n_lines", [2, 3, 5, 10])
def test_short_passages_go_whatever_surrounds_them(spark, n_lines):
    passages = [[f"passage {p}, line {i}" for i in range(n_lines)] for p in range(20)]
    passages[0].insert(1, "")
    rows = []
    for doc_id in range(60):
        own = [f"only in {doc_id}, line {i}" for i in range(4)]
        rows.append((doc_id, own[: doc_id % 4], passages[doc_id % 20], own[doc_id % 4 :]))
    docs = spark.createDataFrame([(i, "\n".join(a + p + b)) for i, a, p, b in rows], "doc_id long, text string")
    texts = {row.doc_id: row.text for row in line_dedup.drop_repeated_chunks(docs, least_characters=1).collect()}
    assert texts == {i: "\n".join(a + (p if i < 20 else []) + b) for i, a, p, b in rows}


def test_single_lines_and_first_copies_stay():
    def shorter(text):
        return line_dedup.without_repeats(text, 3, set(), least_characters=1)[0]

    assert shorter("a\n\nb\n\na\n\nc") == "a\n\nb\n\na\n\nc"
    assert shorter("a\na\na") == "a\na\na"
    assert shorter("a\nb\nc\na\nb\nd") == "a\nb\nc\nd"


def test_ordinary_code_keeps_its_lines(spark):
    def function(name):
        return f"def {name}(value):\n    if value:\n        print({name!r})\n    else:\n        pass\n    return None\n"

    licence = "\n".join(f"# You may use part {i} of this file under the terms below." for i in range(4))
    docs = spark.createDataFrame([(i, f"{licence}\n{function(name)}") for i, name in enumerate(("load", "save", "drop"))], "doc_id long, text string")
    texts = {row.doc_id: row.text for row in line_dedup.drop_repeated_chunks(docs).collect()}
    assert texts == {0: f"{licence}\n{function('load')}", 1: function("save"), 2: function("drop")}


def line_dedup_by_search(rows, least_characters):
    """Every two neighbouring lines with text that an earlier document has too; short runs of them stay."""
    rank = [float("inf") if doc_id is None else doc_id for doc_id, _ in rows]

    def pairs(lines):
        written = [i for i, line in enumerate(lines) if line.strip()]
        return [(a, b, tuple(lines[a : b + 1])) for a, b in zip(written, written[1:])]

    first = {}
    for own, (_, text) in zip(rank, rows):
        for *_, pair in pairs(text.split("\n")):
            first[pair] = min(first.get(pair, own), own)
    for own, (_, text) in zip(rank, rows):
        lines, seen, marks = text.split("\n"), {}, set()
        for a, b, pair in pairs(lines):
            if first[pair] < own or a > seen.setdefault(pair, b):
                marks.update(range(a, b + 1))
        for i in sorted(marks):
            if i - 1 not in marks:
                end = next(j for j in range(i, len(lines) + 1) if j not in marks)
                if len("".join("".join(lines[i:end]).split())) < least_characters:
                    marks -= set(range(i, end))
        yield "\n".join(line for i, line in enumerate(lines) if i not in marks)


def test_repeated_lines_by_brute_force(spark):
    rng = random.Random(3)
    shared = [f"shared line {i} of some length" for i in range(12)]
    rows = []
    for n in range(80):
        lines = []
        for piece in range(rng.randint(1, 5)):
            at = rng.randrange(12)
            lines += shared[at : at + rng.randint(1, 6)] + [f"own {n} {piece}"]
        rows.append((None if n % 5 == 0 else n, "\n".join(lines)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = [(row.doc_id, row.text) for row in line_dedup.drop_repeated_chunks(docs, least_characters=60).collect()]
    expected = [(doc_id, text) for (doc_id, _), text in zip(rows, line_dedup_by_search(rows, 60))]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_chunks_join_to_the_text(odd_rows):
    for _, text in odd_rows:
        assert "\n".join(line_dedup.line_chunks(text or "", 3)) == (text or "")


def without_repeats(rows):
    """Every 50-byte string by its smallest document; later documents lose it."""
    first = {}
    texts = [(np.iinfo(np.int64).max if i is None else i, (t or "").encode()) for i, t in rows]
    for doc_id, text in texts:
        for at in range(len(text) - 49):
            first[text[at : at + 50]] = min(first.get(text[at : at + 50], doc_id), doc_id)
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < doc_id:
                gone[at : at + 50] = True
        yield np.frombuffer(text, np.uint8)[~gone].tobytes(), int((np.diff(gone.astype(int), prepend=0) == 1).sum())


def test_repeated_passages_by_brute_force(spark, odd_docs, odd_rows, no_docs):
    rng = random.Random(5)
    words = [bytes(rng.choices(b"abcde", k=rng.randint(1, 7))).decode() for _ in range(40)]
    base = [" ".join(rng.choices(words, k=120)) for _ in range(6)]
    rows = list(odd_rows)
    for doc_id in range(100, 160):  # texts cut together at random, with single letters changed
        a, b = rng.choice(base), rng.choice(base)
        text = a[rng.randrange(300) :][: rng.randint(40, 200)] + b[rng.randrange(300) :]
        at = rng.randrange(len(text))
        rows.append((doc_id, text[:at] + "é" + text[at + 1 :]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = repeated_passages.remove_repeated_passages(docs).collect()
    expected = [(i, len((t or "").encode()), spans, kept) for (i, t), (kept, spans) in zip(rows, without_repeats(rows), strict=True)]
    actual = [(r.doc_id, r.n_bytes, r.n_spans, bytes(r.kept)) for r in found]

    def order(row):
        return row[0] is None, row[0] or 0, row[1:]

    assert sorted(actual, key=order) == sorted(expected, key=order)
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_segments_of_long_texts_agree(monkeypatch):
    text = (" ".join(str(i * 7919) for i in range(3000))).encode()
    whole = repeated_passages.phrases(text)
    monkeypatch.setattr(repeated_passages, "SEGMENT", 1_000)
    parts = repeated_passages.phrases(text)
    assert (whole[4] == parts[4]).all()
    assert parts[0][0] == 0 and parts[1][-1] == len(text) - 50 and (parts[0][1:] == parts[1][:-1] + 1).all()
