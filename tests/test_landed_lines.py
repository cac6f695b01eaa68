"""Landed JSON Lines text: well-formedness, typed fields, quarantine, inference."""

import datetime as dt

from retailstar.plans.landed import bad_lines, quarantine_bad_lines
from retailstar.schemas import CUSTOMERS, ORDER_ITEMS
from retailstar.sources import feed_lines as fl

D = dt.date(2026, 1, 5)
# Made-up landed lines, including deliberately broken ones.
LINES = [
    ("customers", '{"customer_id": "c1", "customer_city": "S\\u00e3o Paulo", "customer_zip_code_prefix": "00037", "channel": "web"}'),
    ("customers", '{"customer_zip_code_prefix": 1234, "customer_id": "c2"}'),
    ("customers", '{"customer_id": null, "customer_city": "X"}'),
    ("customers", '{"customer_id": 7}'),
    ("customers", '{"customer_id": "c3",}'),
    ("customers", '{"customer_id": "c4"'),
    ("customers", ''),
    ("customers", '[{"customer_id": "c5"}]'),
    ("order_items", '{"order_item_id": "i1", "price": "12.50", "freight_value": 3}'),
    ("order_items", '{"order_item_id": "i2", "price": "abc", "freight_value": true}'),
    ("order_items", '{"order_item_id": "i3", "price": 1e2, "freight_value": null}'),
]


def _df(spark):
    return spark.createDataFrame(
        [(f"raw/dt={D}/{feed}-t.json", feed, D, i + 1, line) for i, (feed, line) in enumerate(LINES)],
        "file_name string, feed string, ingest_date date, line_no bigint, line string")


def test_text_fields_only_take_json_strings(spark):
    rows = {r.line_no: r for r in fl.feed_rows(_df(spark), CUSTOMERS).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1].customer_city == "São Paulo" and rows[1].customer_zip_code_prefix == "00037"
    assert rows[2].customer_zip_code_prefix is None
    assert rows[3].customer_id is None and rows[4].customer_id is None


def test_numbers_from_json_numbers_or_numeric_text(spark):
    rows = {r.order_item_id: (r.price, r.freight_value) for r in fl.feed_rows(_df(spark), ORDER_ITEMS).collect()}
    assert rows == {"i1": (12.5, 3.0), "i2": (None, None), "i3": (100.0, None)}


def test_quarantine_reasons(spark):
    got = {r.line_no: r.reason for r in bad_lines(_df(spark)).collect()}
    assert got == {3: "missing_key", 4: "missing_key", 5: "malformed", 6: "malformed",
                   7: "malformed", 8: "malformed"}


def test_fact_from_landed_lines_joins_per_run_date(spark, tmp_path):
    import datetime as dt
    d2 = dt.date(2026, 1, 6)
    # Made-up landed lines: a repeated order with a conflicting status, an
    # item with numeric text, an item landing a day later than its order and
    # a malformed line.
    lines = [
        ("orders", D, '{"order_id": "o1", "customer_id": "c1", "order_status": "shipped", "order_purchase_timestamp": "2026-01-04T10:00:00-03:00"}'),
        ("orders", D, '{"order_status": "delivered", "order_id": "o1", "customer_id": "c1", "order_purchase_timestamp": "2026-01-04T10:00:00-03:00"}'),
        ("order_items", D, '{"order_id": "o1", "order_item_id": "o1_1", "product_id": "p1", "seller_id": "s1", "price": "9.90", "freight_value": 1}'),
        ("order_items", d2, '{"order_id": "o1", "order_item_id": "o1_2", "product_id": "p2", "seller_id": "s1", "price": 5, "freight_value": 1}'),
        ("orders", D, '{"order_id": "o2",'),
    ]
    rows = [(f"raw/dt={d}/{feed}-t.json", feed, d, i + 1, line) for i, (feed, d, line) in enumerate(lines)]
    root = str(tmp_path / "feeds")
    spark.createDataFrame(rows, "file_name string, feed string, ingest_date date, line_no bigint, line string") \
        .write.parquet(f"{root}/feed_lines.parquet")
    from retailstar.plans.landed import fact_from_landed_lines
    rejects = str(tmp_path / "rejects")
    got = [tuple(r) for r in fact_from_landed_lines(spark, root, rejects=rejects).collect()]
    assert got == [(D, "o1_1", "o1", "c1", "p1", "s1", dt.datetime(2026, 1, 4, 13, 0), dt.date(2026, 1, 4),
                    9.9, 1.0, "delivered")]
    assert [r.line_no for r in spark.read.parquet(rejects).collect()] == [5]


def test_only_a_whole_line_of_one_object_is_well_formed(spark):
    # Made-up lines around one good object.
    good = '{"customer_id": "c1"}'
    lines = {good: True, f"\t{good}": True, f"{good}\r": True, f" {good} \n": True, good + good: False, good + "}": False,
             f"{good} x {good}": False, f"{good},{good}": False, f"{good},": False, f"\xa0{good}": False, "": False, "[]": False}
    rows = fl.parsed(spark.createDataFrame([(k,) for k in lines], "line string")).collect()
    assert {r.line: r.well_formed for r in rows} == lines


def test_corrected_lines_leave_no_old_rejects(spark, tmp_path):
    day, schema = dt.date(2026, 1, 5), "file_name string, feed string, ingest_date date, line_no long, line string, landed_at timestamp"
    out = str(tmp_path / "rejects")
    # Lines made up for the test: the first is cut off, the second is its correction.
    for name, line, rejected in (("cut", '{"order_id": "o1"', 1), ("whole", '{"order_id": "o1"}', 0)):
        rows = [("raw/dt=2026-01-05/orders.json", "orders", day, 1, line, dt.datetime(2026, 1, 5, 1))]
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/feed_lines.parquet")
        assert quarantine_bad_lines(spark, f"{tmp_path}/{name}", out).count() == rejected
