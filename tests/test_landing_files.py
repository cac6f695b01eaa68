"""The warehouse from landed text, and the fate of every landed line."""

import datetime as dt
import json

from retailstar.plans.landing_files import rebuild_warehouse_from_files, trace_landed_lines

D1, D2 = dt.date(2026, 1, 5), dt.date(2026, 1, 6)


def _order(order, status="shipped"):
    return {"order_id": order, "customer_id": "c1", "order_status": status, "order_purchase_timestamp": "2026-01-04T10:00:00-03:00"}


def _item(item, order, price=5.0):
    return {"order_id": order, "order_item_id": item, "product_id": "p1", "seller_id": "s1", "price": price, "freight_value": "1"}


# Made-up landed lines with the outcome each should have.
LINES = [
    (D1, "customers", {"customer_id": "c1", "customer_city": "Old", "customer_zip_code_prefix": "01"}, "inserted"),
    (D1, "customers", {"customer_id": "c2", "customer_state": "SPX"}, "rejected"),
    (D1, "customers", {"customer_city": "Nowhere"}, "rejected"),
    (D1, "products", {"product_id": "p1", "product_category_name": "toys", "product_weight_g": 10}, "inserted"),
    (D1, "orders", _order("o1"), "joined"),
    (D1, "orders", _order("o1", "zipped"), "repeat"),
    (D1, "orders", _order("o2"), "no_items"),
    (D1, "orders", _order("o4", "a status of over twenty letters"), "joined"),
    (D1, "order_items", _item("o1_1", "o1"), "inserted"),
    (D1, "order_items", _item("o1_1", "o1"), "repeat"),
    (D1, "order_items", _item("o3_1", "o3"), "no_order"),
    (D1, "order_items", _item("x_1", None), "no_order"),
    (D1, "order_items", _item("o4_1", "o4"), "rejected"),
    (D1, "order_items", '{"order_id": "o1"} {}', "malformed"),
    (D2, "customers", {"customer_id": "c1", "customer_city": "New", "customer_zip_code_prefix": "02"}, "known"),
    (D2, "customers", {"customer_id": "c2", "customer_state": "SP"}, "inserted"),
    (D2, "orders", _order("o1"), "joined"),
    (D2, "order_items", _item("o1_1", "o1", 9.0), "known"),
    (D2, "order_items", _item("o1_2", "o1", "7.5"), "inserted"),
]


def _land(spark, root, through=D2):
    rows = [(f"raw/dt={day}/{feed}.json", feed, day, n, line if isinstance(line, str) else json.dumps(line), dt.datetime(2026, 1, 7))
            for n, (day, feed, line, _) in enumerate(LINES) if day <= through]
    spark.createDataFrame(rows, "file_name string, feed string, ingest_date date, line_no bigint, line string, "
                          "landed_at timestamp_ntz").write.mode("overwrite").parquet(f"{root}/landing_lines.parquet")
    return str(root)


def test_every_line_has_its_outcome(spark, tmp_path):
    got = trace_landed_lines(spark, _land(spark, tmp_path)).collect()
    assert {r.line_no: r.outcome for r in got} == {n: line[3] for n, line in enumerate(LINES)}
    assert len(got) == len(LINES)
