"""Deterministic dedup: the survivor is the first row sorted on the other
columns, NULLs last, whatever the partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st

from retailstar.operators.dedup import first_per_key, latest_per_key


def test_whole_row_survives_never_a_blend(spark):
    df = spark.createDataFrame([("k", None, "x"), ("k", "y", None)], "k string, a string, b string")
    assert [tuple(r) for r in first_per_key(df, ["k"]).collect()] == [("k", "y", None)]


def test_null_key_is_one_group(spark):
    df = spark.createDataFrame([(None, "b"), (None, "a"), ("k", "z")], "k string, a string")
    got = sorted(first_per_key(df, ["k"]).collect(), key=lambda r: (r.k is None, r.k))
    assert [tuple(r) for r in got] == [("k", "z"), (None, "a")]


def test_nulls_lose_and_null_keys_form_one_group(spark):
    rows = [("a", None, 1), ("a", 5, None), ("a", 5, 2), (None, 9, 9), (None, 8, None)]
    df = spark.createDataFrame(rows, "k string, x int, y int")
    assert {tuple(r) for r in first_per_key(df, ["k"]).collect()} == {("a", 5, 2), (None, 8, None)}


def test_latest_per_key_prefers_newest_date(spark):
    import datetime as dt
    df = spark.createDataFrame(
        [("k", "old", dt.date(2026, 1, 1)), ("k", "b", dt.date(2026, 1, 2)), ("k", "a", dt.date(2026, 1, 2)),
         (None, "x", dt.date(2026, 1, 3))],
        "k string, v string, ingest_date date")
    assert [tuple(r) for r in latest_per_key(df, "k").collect()] == [("k", "a", dt.date(2026, 1, 2))]


rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.none(), st.integers(-3, 3)),
                          st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))),
                min_size=0, max_size=25)


def _brute(data):
    def sort_key(r):
        return ((r[1] is None, r[1] if r[1] is not None else 0), (r[2] is None, r[2] or ""))
    best = {}
    for r in data:
        if r[0] not in best or sort_key(r) < sort_key(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=lambda r: (r[0] is None, r[0] or ""))


@settings(max_examples=12, deadline=None)
@given(rows, st.sampled_from([1, 3, 7]))
def test_matches_brute_force_for_any_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, "k string, n int, s string").repartition(parts)
    got = sorted((tuple(r) for r in first_per_key(df, ["k"]).collect()),
                 key=lambda r: (r[0] is None, r[0] or ""))
    assert got == _brute(data)
