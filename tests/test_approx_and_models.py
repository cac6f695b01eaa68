"""Approximate queries against exact answers, and the models on held-out data
or on series whose answer is known."""

import datetime as dt
import math

import pytest

from compare import duck
from retailstar.operators.enrich import PRODUCT_LOOKUP_SQL
from retailstar.operators.fact import FIRST_LOADED_LINES_SQL
from retailstar.plans import approx


def test_distinct_buyers_within_bounds(spark, small_root):
    got = {r.order_date: (r.approx_buyers, r.lines)
           for r in approx.approx_distinct_buyers_daily(spark, small_root).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(small_root).sql(
        "WITH " + FIRST_LOADED_LINES_SQL + " SELECT CAST(purchase_time AS DATE), count(DISTINCT customer_id), "
        "count(*) FROM f WHERE purchase_time IS NOT NULL GROUP BY 1").fetchall()}
    assert got.keys() == exact.keys()
    within5 = sum(abs(got[d][0] - n) <= 0.05 * n for d, (n, _) in exact.items())
    assert within5 >= 0.95 * len(exact)
    for d, (n, lines) in exact.items():
        assert abs(got[d][0] - n) <= 0.10 * n
        assert got[d][1] == lines
        if n < 100:
            assert got[d][0] == n


def test_price_quantiles_rank_error(spark, small_root):
    got = {r.product_category_name: r for r in approx.approx_price_quantiles(spark, small_root).collect()}
    rows = duck(small_root).sql(
        "WITH " + FIRST_LOADED_LINES_SQL + "," + PRODUCT_LOOKUP_SQL + " SELECT lp.product_category_name, "
        "list(f.price ORDER BY f.price) FROM f LEFT JOIN lp ON f.product_id = lp.product_id "
        "WHERE f.price IS NOT NULL GROUP BY 1").fetchall()
    for cat, prices in rows:
        n, r = len(prices), got[cat]
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n


def test_sample_is_reproducible_and_about_one_percent(spark, small_root):
    a = approx.sample_orders_by_status(spark, small_root, seed=3)
    b = approx.sample_orders_by_status(spark, small_root, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    other = approx.sample_orders_by_status(spark, small_root, seed=4)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, other.collect()))
    totals = {r[0]: r[1] for r in duck(small_root).sql(
        "WITH " + FIRST_LOADED_LINES_SQL + ", fo AS (SELECT order_id, lower(trim(order_status)) s FROM f "
        "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) = 1) "
        "SELECT s, count(*) FROM fo GROUP BY 1").fetchall()}
    kept = {}
    for r in a.collect():
        kept[r.status] = kept.get(r.status, 0) + 1
    for status, n in totals.items():
        sd = math.sqrt(n * 0.01 * 0.99)
        assert abs(kept.get(status, 0) - 0.01 * n) <= 3 * sd + 1e-9
