"""Consecutive gaps per key equal a sorted brute force, also when one key is
spread over many range partitions."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from retailstar.operators.gaps import consecutive_gaps


def _brute(rows):
    by = {}
    for k, t in rows:
        by.setdefault(k, []).append(t)
    out = {}
    for k, ts in by.items():
        ts.sort()
        gaps = [b - a for a, b in zip(ts, ts[1:])]
        out[k] = (len(ts), ts[0], ts[-1], float(min(gaps)) if gaps else None, float(max(gaps)) if gaps else None)
    return out


def _run(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, t long")
    return {r.k: (r.n, r.first_us, r.last_us, r.min_gap, r.max_gap)
            for r in consecutive_gaps(df, "k", "t", parts).collect()}


def test_hot_key_over_many_partitions(spark):
    rnd = random.Random(1)
    rows = [("hot", rnd.randrange(10**9)) for _ in range(3000)]
    rows += [(f"k{i}", rnd.randrange(10**9)) for i in range(300) for _ in range(rnd.randrange(1, 4))]
    rows += [("hot", rows[0][1])]  # a tie: gap 0
    assert _run(spark, rows, 7) == _brute(rows)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 50)), min_size=1, max_size=40),
       st.sampled_from([1, 2, 5]))
def test_matches_brute_force(spark, rows, parts):
    assert _run(spark, rows, parts) == _brute(rows)
