"""Ids beyond 2 ** 53 come out as they went in, also beside null ones."""

from __future__ import annotations

import pytest

from sellerlens.llm import decontamination, exact_dedup, language_id, repeated_passages, warc

BIG = 2**60 + 1
ITEM = "which of the seven rivers crosses the old border twice before the sea"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(BIG, f"{ITEM}\nand so on"), (None, f"{ITEM}\nand so on"), (3, "²½ 12")]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)


def ids(found, name="doc_id"):
    return sorted((row[name] for row in found.select(name).collect()), key=str)


def test_languages(docs):
    found = language_id.identify_languages(docs, {"en": b"the old house and the sea"})
    assert ids(found) == [BIG, 3, None]
    # Digits and fractions are no letters.
    assert {row.doc_id for row in found.where("best_lang = 'und'").collect()} == {3}


def test_repeated_passages_and_groups(docs):
    found = repeated_passages.remove_repeated_passages(docs)
    assert ids(found) == [BIG, 3, None]
    assert {row.doc_id for row in found.where("n_removed > 0").collect()} == {None}
    assert ids(exact_dedup.exact_duplicates(docs), "keep_id") == [BIG, BIG, 3]


def test_benchmark_copies(spark, docs):
    items = spark.createDataFrame([(BIG + 2, ITEM), (None, "And so on!"), (5, "so on")], "item_id long, text string")
    found = sorted((tuple(row) for row in decontamination.find_copies(docs, items).collect()), key=str)
    whole, line = (1.0, 0, 13), (1.0, 13, 16)
    assert found == sorted(((i, *copy) for i in (BIG, None) for copy in ((BIG + 2, *whole), (None, *line))), key=str)


def test_archives(spark, scratch):
    html = "<p>" + "text " * 40
    pages = spark.createDataFrame([(BIG, "a", html), (None, "b", html), (BIG + 1, "c", html), (2, None, None)], "page_id long, url string, html string")
    found = warc.read_records(warc.write_archives(warc.with_first_copies(pages.coalesce(1)), scratch), scratch).collect()
    assert {(row.page_id, row.record_type, row.refers_to) for row in found} == {
        (BIG, "response", None), (None, "revisit", BIG), (BIG + 1, "revisit", BIG), (2, "response", None),
    }
