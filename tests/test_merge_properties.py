"""Merge laws on generated batches: any split, any replay, the same stored table."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sellerlens.functions.latest import keep_latest, merge_latest, reduce_batch

KEYS = st.sampled_from([None, "a", "b", "c"])
ROWS = st.lists(st.tuples(KEYS, st.sampled_from([None, 1, 2]), st.integers(0, 6)), min_size=1, max_size=25)
SCHEMA = "k string, n int, arrival_id bigint, v string"
COLS = ("k", "n", "arrival_id", "v")


def _frame(spark, rows):
    # Copies of one arrival are identical, as the landed feeds promise.
    return spark.createDataFrame([(k, n, a, f"{k}-{n}-{a}") for k, n, a in rows], SCHEMA)


def _expected(rows):
    best = {}
    for k, n, a in rows:
        if (k, n) not in best or a > best[(k, n)]:
            best[(k, n)] = a
    return sorted(((k, n, a, f"{k}-{n}-{a}") for (k, n), a in best.items()), key=str)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, cut=st.integers(0, 25), replay=st.booleans())
def test_split_and_replayed_batches_give_the_whole_load(spark, rows, cut, replay):
    first, second = rows[:cut], rows[cut:]
    stored = merge_latest(None, _frame(spark, first), ["k", "n"], ["arrival_id"], COLS) if first else None
    merged = merge_latest(stored, _frame(spark, second), ["k", "n"], ["arrival_id"], COLS) if second else stored
    if replay and first:
        merged = merge_latest(merged, _frame(spark, first), ["k", "n"], ["arrival_id"], COLS)
    got = sorted((tuple(r) for r in merged.collect()), key=str)
    assert got == _expected(rows)
    if stored is not None:
        assert len(got) >= stored.count()


def test_kept_values_do_not_depend_on_batches(spark):
    """Two places in one arrival, and values that arrive between those of another batch."""
    rows = [("a", 3, 0, 6), ("a", 4, 0, 5), ("a", 5, 0, None), ("b", 1, 0, 7), ("b", 1, 1, None), ("b", 2, 0, None), ("c", 2, 0, None), ("c", 3, 0, 1)]
    columns, order = ["k", "arrival_id", "p"], ["arrival_id", "place"]
    expected = [("a", 5, 5), ("b", 2, 7), ("c", 3, 1)]

    def batch(arrivals):
        part = spark.createDataFrame([r for r in rows if r[1] in arrivals], "k string, arrival_id long, place int, p int")
        return reduce_batch(part, ["k"], order, columns, ["p"])

    for cut in ([{1, 2, 3, 4, 5}], [{3, 5}, {1, 2, 4}], [{1, 4}, {2, 3}, {5}], [{5, 1}, {5, 1}, {4, 2}, {3}]):
        stored = batch(cut[0])
        for arrivals in cut[1:]:
            stored = stored.unionByName(batch(arrivals))
        assert sorted(map(tuple, keep_latest(stored, ["k"], ["arrival_id"], columns, ["p"]).collect())) == expected, cut
