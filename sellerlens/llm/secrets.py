"""Secrets in texts, found through a trigram index.

Every rule is a regular expression. The trigrams that any match of it must contain
form a Boolean query, which the index answers with the documents worth searching.
Rules without such trigrams search every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.llm.common import ascii_lower, documents, stored

ANYTHING = "\0"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost first and without overlap, whose ``group`` has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = False


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        base=True,
    ),
    # A run that is too short holds no longer run, so the least length can stand in the pattern.
    Rule("access", r"AKIA[A-Z0-9]{12,}", base=True),
    Rule("hex", r"[0-9a-f]{32,}", base=True),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("git_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match contains completely; an empty set demands nothing."""

    def texts(items) -> list[str]:
        return ["".join(parts) for parts in product(*(one(op, value) for op, value in items))]

    def one(op, value) -> list[str]:
        match str(op):
            case "LITERAL":
                return [chr(value).lower()]
            case "SUBPATTERN":
                return texts(value[-1])
            case "BRANCH":
                return [text for branch in value[1] for text in texts(branch)]
            case "MAX_REPEAT" if value[:2] == (0, 1) and ANYTHING not in "".join(found := texts(value[2])):
                return ["", *found]
            case "MAX_REPEAT" if value[0] > 0:
                return [text + ANYTHING for text in texts(value[2])]
        return [ANYTHING]

    runs = [text.split(ANYTHING) for text in texts(re._parser.parse(pattern))]
    return [frozenset(run[i : i + 3] for run in text for i in range(len(run) - 2)) for text in runs]


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id) for each of ``trigrams`` in each text, without regard to the case of A-Z."""
    folded = docs.select("doc_id", ascii_lower(F.col("text")).alias("text"))
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda trigram: F.contains(F.col("text"), trigram))
    return folded.select("doc_id", F.explode(present).alias("trigram")).distinct()


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(found_id, kinds): the rules whose query the document answers."""
    terms = [(kind, i, len(q), trigram) for kind, sets in queries.items() for i, q in enumerate(sets) for trigram in q]
    demanded = index.sparkSession.createDataFrame(terms, "kind string, choice int, demanded int, trigram string")
    return (
        index.join(F.broadcast(demanded), "trigram")
        .groupBy("doc_id", "kind", "choice", "demanded")
        .count()
        .where("count = demanded")
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(F.collect_set("kind").alias("kinds"))
    )


def spans(text: Column, matches: Column, rule: Rule, order: int, block: int = 128) -> Column:
    """(start, order, end, kind) of the matches in code points; the text between them gives their places.

    Adding to an array copies it, so spans are gathered in blocks: the time grows with the
    number of matches, not with its square.
    """
    gaps = F.split(text, rule.pattern, -1)
    span_type = "struct<start:int,order:int,end:int,kind:string>"
    none = F.array().cast(f"array<{span_type}>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        long_enough = F.length(F.regexp_extract(pair["match"], rule.pattern, rule.group)) >= rule.min_length
        found = F.when(long_enough, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def block_step(state: Column, pairs: Column) -> Column:
        walked = F.aggregate(pairs, F.struct(state["at"].alias("at"), none.alias("found")), step)
        # The one-element array lets the walk of the block be used twice and run once.
        return F.element_at(
            F.transform(F.array(walked), lambda w: F.struct(w["at"].alias("at"), F.concat(state["found"], F.array(w["found"])).alias("found"))), 1
        )

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"))
    blocks = F.transform(F.array(pairs), lambda all_: F.transform(
        F.sequence(F.lit(1), F.size(all_), F.lit(block)), lambda first: F.slice(all_, first, block)))[0]
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{span_type}>>").alias("found"))
    return F.when(F.size(matches) > 0, F.flatten(F.aggregate(blocks, start, block_step)["found"])).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id, text and ``spans``: the secrets of every whole text by start, then by the order of the rules.

    A span has start, order (of its rule), end (exclusive) and kind; places count code
    points. Rows stay as they are, repeated ones too; a null text counts as empty.
    Other columns of ``docs`` are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    queries = {kind: query for kind, query in queries.items() if all(query)}
    index = stored(trigram_index(texts, sorted({t for query in queries.values() for q in query for t in q})), "trigrams")
    chosen = candidates(index, queries)
    joined = texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")

    def matches(rule: Rule) -> Column:
        found = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
        if rule.kind not in queries:
            return found
        return F.when(F.array_contains("kinds", rule.kind), found).otherwise(F.array().cast("array<string>"))

    searched = joined.select("doc_id", "text", *(matches(rule).alias(f"m{i}") for i, rule in enumerate(rules)))
    found = F.concat(*(spans(F.col("text"), F.col(f"m{i}"), rule, i) for i, rule in enumerate(rules)))
    return searched.select("doc_id", "text", F.array_sort(found).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the numbers of the base kinds of secrets, a digest of their spans, and all spans."""

    def written(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = [rule.kind for rule in RULES if rule.base]
    return find_secrets(documents(spark, data_dir)).select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(written(of(*base)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
