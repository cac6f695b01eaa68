"""Landing feeds as JSON Lines and reading a run date back."""

import datetime as dt

import pytest

from retailstar.plans.batch import dim_product_of, run_daily_batch
from retailstar.plans.landing import land_feeds_jsonl, run_landing_batch, same_rows
from retailstar.schemas import CUSTOMERS, PRODUCTS
from retailstar.sources import landing

D1, D2 = dt.date(2026, 1, 5), dt.date(2026, 1, 6)


def test_round_trip_keeps_values_exactly(spark, tmp_path):
    rows = [("c1", "u1", "00037", " São Paulo ", "sp ", D1, dt.datetime(2026, 1, 5, 1)),
            ("c1", "u1", "00037", " São Paulo ", "sp ", D1, dt.datetime(2026, 1, 5, 1)),
            ("c2", None, "01234-567", None, "RJ", D2, dt.datetime(2026, 1, 6, 1))]
    df = spark.createDataFrame(rows, CUSTOMERS.table_schema)
    raw = str(tmp_path / "raw")
    landing.land_feed(df, CUSTOMERS, raw, [D1, D2])
    back = landing.read_landing_day(spark, raw, CUSTOMERS, D1)
    assert sorted(tuple(r)[:5] for r in back.collect()) == [r[:5] for r in rows[:2]]
    prods = spark.createDataFrame([("p1", "toys", 0.1 + 0.2, 1e-7, 123456.789, None, D1, dt.datetime(2026, 1, 5))],
                                  PRODUCTS.table_schema)
    landing.land_feed(prods, PRODUCTS, raw, [D1])
    assert tuple(landing.read_landing_day(spark, raw, PRODUCTS, D1).first())[:6] == (
        "p1", "toys", 0.1 + 0.2, 1e-7, 123456.789, None)


def test_rerun_replaces_only_that_date(spark, tmp_path):
    raw = str(tmp_path / "raw")
    first = spark.createDataFrame([("c1", "u", "1", "A", "SP", D1, None), ("c2", "u", "2", "B", "SP", D2, None)],
                                  CUSTOMERS.table_schema)
    landing.land_feed(first, CUSTOMERS, raw, [D1, D2])
    second = spark.createDataFrame([("c9", "u", "9", "Z", "SP", D1, None)], CUSTOMERS.table_schema)
    landing.land_feed(second, CUSTOMERS, raw, [D1])
    assert [r.customer_id for r in landing.read_landing_day(spark, raw, CUSTOMERS, D1).collect()] == ["c9"]
    assert [r.customer_id for r in landing.read_landing_day(spark, raw, CUSTOMERS, D2).collect()] == ["c2"]


def test_dimension_of_a_landed_day_with_missing_fields(spark, tmp_path):
    folder = tmp_path / "raw" / f"dt={D1}" / "products.json"
    folder.mkdir(parents=True)
    (folder / "part-0.json").write_text(
        '{"product_id": "kettle", "product_weight_g": 900.5}\n'
        '{"product_weight_g": 880.0, "product_category_name": "kitchen", "product_id": "kettle"}\n'
        '{"product_category_name": "garden"}\n')
    feed = landing.read_landing_day(spark, str(tmp_path / "raw"), PRODUCTS, D1, schema=PRODUCTS.schema)
    rows = {r.product_id: (r.product_category_name, r.product_weight_g) for r in dim_product_of(feed).collect()}
    assert rows == {"kettle": ("kitchen", 880.0), None: ("garden", None)}


def test_malformed_line_modes(spark, tmp_path):
    path = tmp_path / "c.json"
    path.write_text('{"customer_id": "c1"}\n{"customer_id": \n')
    permissive = landing.read_jsonl(spark, str(path), CUSTOMERS.schema)
    assert permissive.count() == 2
    with pytest.raises(Exception):
        landing.read_jsonl(spark, str(path), CUSTOMERS.schema, mode="FAILFAST").collect()


def test_land_feeds_jsonl_counts_and_checks(spark, small_root, tmp_path):
    out = land_feeds_jsonl(spark, small_root, raw=str(tmp_path / "raw"), run_dates=[dt.date(2026, 1, 5)])
    counts = {(r.feed, r.ingest_date): r.lines for r in out.collect()}
    assert set(f for f, _ in counts) == {"customers", "products", "orders", "order_items"}
    assert all(v > 0 for v in counts.values())


def test_batch_from_the_landing_zone_equals_the_batch_from_tables(spark, small_root, tmp_path):
    raw = str(tmp_path / "raw")
    land_feeds_jsonl(spark, small_root, raw=raw, run_dates=[D1])
    landed = run_landing_batch(spark, raw, D1, str(tmp_path / "landed"))
    assert sorted(map(tuple, landed.collect())) == sorted(
        map(tuple, run_daily_batch(spark, small_root, D1, str(tmp_path / "tables")).collect()))


def test_same_rows_counts_repeats_and_tells_null_from_empty(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "name string, price double, day date")
    a, b, c = ("a", 0.1 + 0.2, D1), ("a", 0.3, D1), (None, 1.0, D2)
    assert same_rows(table(a, a, c), table(c, a, a))
    for other in ((a, c), (a, a, a), (a, a, c, c), (a, b, c), (a, a, ("", 1.0, D2)), (a, a, (None, 1.0, D1))):
        assert not same_rows(table(a, a, c), table(*other))
