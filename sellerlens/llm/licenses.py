"""Licenses named in texts, by ordered signatures.

Texts are first brought to lower-case words with one space between them. Only signatures
whose keyword a text holds are searched for in it. Where matches overlap, one that lies
within a stronger or longer one is dropped, so that a license's full wording is not also
reported as the names that occur in it.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlens.llm.common import ascii_lower, documents
from sellerlens.llm.license_rules import RULES

#: Everything but digits, letters from a to z and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that are always reported, wherever their words stand in a row.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: How sure each kind of signature makes a license, the strongest first.
KINDS = {"text": 1.0, "tag": 0.95, "name": 0.8, "mention": 0.5}


def signatures(rules: str = RULES) -> list[tuple[str, str, int, str]]:
    """(license, keyword, strength, pattern) in order; the greatest strength is that of ``text``."""
    strength = {kind: len(KINDS) - i for i, kind in enumerate(KINDS)}
    lines = (line.split(" | ") for line in rules.strip().splitlines())
    return [(name, keyword, strength[kind], pattern) for name, keyword, kind, pattern in lines]


def as_words(text: Column) -> Column:
    """The words of a text, each with a space before it, and a space at the end."""
    words = F.trim(F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS, " "))
    return F.concat(F.when(words == "", "").otherwise(F.concat(F.lit(" "), words)), F.lit(" "))


def n_words(part: Column) -> Column:
    """How many words a part of ``as_words`` has, cut off before a space."""
    return F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))


def with_phrases(texts: DataFrame) -> DataFrame:
    """``texts`` with n_words, and the phrases in ``words``: n_base, first_word, last_word, base_labels."""
    total = n_words(F.col("words")) - 1
    found = {}
    for i, phrase in enumerate(PHRASES):
        inside = F.contains(F.col("words"), F.lit(f" {phrase} "))
        count = F.regexp_count("words", F.lit(f" {phrase}(?= )"))
        after = F.substring_index("words", f" {phrase} ", -1)
        found |= {
            f"n{i}": F.when(inside, count).otherwise(0),
            f"first{i}": F.when(inside, n_words(F.substring_index("words", f" {phrase} ", 1))),
            f"last{i}": F.when(inside, total - n_words(after) - len(phrase.split())),
        }
    each = range(len(PHRASES))
    labels = F.array_compact(F.array(*(F.when(F.col(f"n{i}") > 0, label) for i, label in enumerate(PHRASES.values()))))
    return texts.withColumns({"n_words": total} | found).select(
        *texts.columns,
        F.col("n_words").cast("long"),
        reduce(Column.__add__, (F.col(f"n{i}") for i in each)).cast("long").alias("n_base"),
        F.least(*(F.col(f"first{i}") for i in each)).cast("long").alias("first_word"),
        F.greatest(*(F.col(f"last{i}") for i in each)).cast("long").alias("last_word"),
        labels.alias("base_labels"),
    )


def matches(texts: DataFrame, rules: list[tuple[str, str, int, str]]) -> DataFrame:
    """Every match of every signature in (doc_id, text_key, words): place of the rule, strength, start and end in words."""
    by_keyword: dict[str, list[dict]] = {}
    for i, (_, keyword, strength, pattern) in enumerate(rules):
        by_keyword.setdefault(keyword, []).append({"place": i, "strength": strength, "pattern": f" (?:{pattern})(?= )"})
    groups = json.dumps([{"keyword": keyword, "rules": own} for keyword, own in by_keyword.items()])
    table = F.from_json(F.lit(groups), "array<struct<keyword:string,rules:array<struct<place:int,strength:int,pattern:string>>>>")
    present = F.filter(table, lambda group: F.contains(F.col("words"), group["keyword"]))
    chosen = texts.select("doc_id", "text_key", "words", F.explode(F.flatten(F.transform(present, lambda group: group["rules"]))).alias("rule"))
    found = F.regexp_extract_all("words", F.col("rule.pattern"), F.lit(0)).alias("found")
    pairs = F.arrays_zip(F.split("words", F.col("rule.pattern"), -1).alias("gap"), found)
    parts = (
        chosen.select("doc_id", "text_key", "rule.place", "rule.strength", F.posexplode(pairs).alias("number", "pair"))
        .where("pair.found IS NOT NULL")  # what follows the last match
        .select("doc_id", "text_key", "place", "strength", "number", n_words(F.col("pair.gap")).alias("gap"), n_words(F.col("pair.found")).alias("size"))
    )
    # Rows with the same id and text have the same matches; once is enough.
    once = parts.distinct().repartition("doc_id", "text_key")
    so_far = Window.partitionBy("doc_id", "text_key", "place").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    return once.withColumn("end", end).select(
        "doc_id", "text_key", "place", "strength", (F.col("end") - F.col("size")).alias("start"), "end"
    )


def without_contained(found: DataFrame) -> DataFrame:
    """Matches that lie in no other one of their text that is stronger, or as strong and longer or earlier in the rules.

    All matches that can contain another stand before it when they are sorted by start
    and falling end, so that one pass over a text with the greatest end so far will do.
    """
    before = (
        Window.partitionBy("doc_id", "text_key")
        .orderBy("start", F.desc("end"), F.desc("strength"), "place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reach = {s: F.max(F.when(F.col("strength") >= s, F.col("end"))).over(before) for s in range(1, len(KINDS) + 1)}
    own = F.coalesce(*(F.when(F.col("strength") == s, end) for s, end in reach.items()))
    return found.withColumn("reach", own).where(F.col("reach").isNull() | (F.col("reach") < F.col("end"))).drop("reach")


def find_licenses(docs: DataFrame, rules: str = RULES) -> DataFrame:
    """The licenses that every whole text names or contains; one row per row of ``docs``.

    A null text counts as empty and has no words. Words count from 0. Columns other than
    doc_id and text are ignored.

    Columns: doc_id, n_words, n_base (places of the fixed phrases), first_word and last_word
    (where the first and the last of them start, or null), base_labels (theirs), licenses
    (of the signatures that remain), score (of the surest one; 0 without any).
    """
    known = signatures(rules)
    texts = docs.select("doc_id", as_words(F.col("text")).alias("words")).withColumn("text_key", F.xxhash64("words"))
    names = F.split(F.lit(",".join(name for name, _, _, _ in known)), ",")
    sure = F.array(*(F.lit(score) for score in reversed(KINDS.values())))
    found = (
        without_contained(matches(texts, known))
        .groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"))
        .agg(F.collect_set(F.get(names, F.col("place"))).alias("licenses"), F.max("strength").alias("strength"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    by_phrase = F.when(F.col("n_base") > 0, KINDS["mention"]).otherwise(0.0)
    return with_phrases(texts).drop("words").join(found, same, "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
        F.array_sort(F.coalesce("licenses", F.array().cast("array<string>"))).alias("licenses"),
        F.greatest(by_phrase, F.get(sure, F.col("strength") - 1)).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses of every document, their labels joined by commas."""

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return find_licenses(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        joined(F.col("base_labels")).alias("base_labels"),
        joined(F.concat("base_labels", "licenses")).alias("labels"),
        "score",
    )
