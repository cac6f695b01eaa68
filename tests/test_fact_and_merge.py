"""Order-line fact semantics and the warehouse merge operators."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retailstar.operators.fact import first_loaded_lines, lines_by_item, lines_per_run_date
from retailstar.operators.merge import conform, insert_new, rejection_reason, upsert
from retailstar.schemas import DIM_CUSTOMER

D1, D2 = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
T = dt.datetime(2026, 1, 5, 1, 0)
ORDER = "order_id string, customer_id string, order_status string, order_purchase_timestamp string, ingest_date date, landed_at timestamp_ntz"
ITEM = "order_id string, order_item_id string, product_id string, seller_id string, price double, freight_value double, ingest_date date, landed_at timestamp_ntz"


def test_join_drops_orphans_orderless_and_null_ids(spark):
    orders = spark.createDataFrame([
        ("o1", "c1", "delivered", "2026-01-04T10:00:00", D1, T),
        ("o2", "c2", "canceled", "2026-01-04T11:00:00", D1, T),  # no items
    ], ORDER)
    items = spark.createDataFrame([
        ("o1", "o1_1", "p1", "s1", 10.0, 1.0, D1, T),
        ("o9", "o9_1", "p1", "s1", 10.0, 1.0, D1, T),  # orphan
        (None, "x_1", "p1", "s1", 10.0, 1.0, D1, T),  # missing order id
        ("o1", "o1_2", "p2", "s1", 5.0, 1.0, D2, T),  # its order landed on another date
    ], ITEM)
    got = [r.order_item_id for r in lines_per_run_date(orders, items).collect()]
    assert got == ["o1_1"]


def test_first_loaded_keeps_first_run_date_and_never_updates(spark):
    orders = spark.createDataFrame([
        ("o1", "c1", "shipped", "2026-01-04T10:00:00", D1, T),
        ("o1", "c1", "delivered", "2026-01-04T10:00:00", D2, T),
    ], ORDER)
    items = spark.createDataFrame([
        ("o1", "o1_1", "p1", "s1", 10.0, 1.0, D1, T),
        ("o1", "o1_1", "p1", "s1", 99.0, 1.0, D2, T),
        ("o1", "o1_2", "p2", "s1", 5.0, 1.0, D2, T),
    ], ITEM)
    got = {r.order_item_id: (r.load_date, r.order_status, r.price)
           for r in first_loaded_lines(orders, items).collect()}
    assert got == {"o1_1": (D1, "shipped", 10.0), "o1_2": (D2, "delivered", 5.0)}


def test_upsert_updates_only_update_columns_even_to_null(spark):
    schema = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
    target = spark.createDataFrame([("c1", "u1", "01234", "Old", "SP"), ("c2", "u2", "11111", "Keep", "RJ")], schema)
    source = spark.createDataFrame([("c1", "new", "99999", None, "ZZ"), ("c3", "u3", "22222", "New", "MG")], schema)
    got = {r.customer_id: tuple(r) for r in upsert(target, source, "customer_id",
                                                      DIM_CUSTOMER.update_columns).collect()}
    assert got == {"c1": ("c1", "u1", "01234", None, "ZZ"),
                   "c2": ("c2", "u2", "11111", "Keep", "RJ"),
                   "c3": ("c3", "u3", "22222", "New", "MG")}
    again = upsert(upsert(target, source, "customer_id", DIM_CUSTOMER.update_columns), source,
                   "customer_id", DIM_CUSTOMER.update_columns)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(got.values(), key=str)


def test_insert_new_never_changes_known_keys(spark):
    target = spark.createDataFrame([("i1", "shipped")], "order_item_id string, order_status string")
    source = spark.createDataFrame([("i1", "delivered"), ("i2", "delivered")], "order_item_id string, order_status string")
    assert [tuple(r) for r in insert_new(target, source, "order_item_id").collect()] == [("i2", "delivered")]


def test_conform_matches_by_name(spark):
    df = spark.createDataFrame([("SP", "c1", "extra", "01234")],
                               "customer_state string, customer_id string, junk string, customer_zip_code_prefix string")
    out = conform(df, DIM_CUSTOMER)
    assert out.columns == DIM_CUSTOMER.column_names
    assert tuple(out.first()) == ("c1", None, "01234", None, "SP")


@pytest.mark.parametrize("row,reason", [
    (("c1", "u", "01234", "City", "SP"), None),
    ((None, "u", "01234", "City", "SP"), "null_key"),
    (("c1", "u", "01234", "City", "SPX"), "too_wide:customer_state"),
    (("c1", "u", "01234", "é" * 51, "SP"), "too_wide:customer_city"),
])
def test_rejection_reason(spark, row, reason):
    schema = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
    df = spark.createDataFrame([row], schema)
    assert df.select(rejection_reason(DIM_CUSTOMER)).first()[0] == reason


def test_first_loaded_lines_carry_only_the_columns_asked_for(spark):
    row = "DATE'2026-01-05' AS ingest_date, TIMESTAMP_NTZ'2026-01-05 01:00:00' AS landed_at"
    orders = spark.sql(f"SELECT id AS order_id, 'c' AS customer_id, 'new' AS order_status, '2026-01-04T10:00:00' AS order_purchase_timestamp, {row} FROM range(3)")
    items = spark.sql(f"SELECT id AS order_id, id AS order_item_id, 'p' AS product_id, 's' AS seller_id, rand() AS price, rand() AS freight_value, {row} FROM range(3)")
    prices = first_loaded_lines(orders, items).select("order_item_id", "price")
    plan = prices._jdf.queryExecution().optimizedPlan().toString()
    after_join = plan.split("Join")[0]
    assert "price" in after_join and "freight_value" not in after_join
    assert prices.count() == 3


def test_repeats_are_ordered_by_the_text_of_their_ids(spark):
    uuid = "0a1b2c3d-4e5f-6071-8293-a4b5c6d7e8f9"
    orders = spark.createDataFrame([(o, f"of {o}", "shipped", None, D1, T) for o in (uuid, "zz")], ORDER)
    items = spark.createDataFrame([(o, f"{uuid}_1", "p1", "s1", 10.0, 1.0, D1, T) for o in ("zz", uuid)], ITEM)
    line = first_loaded_lines(orders, items).first()
    assert (line.order_item_id, line.order_id, line.customer_id) == (f"{uuid}_1", uuid, f"of {uuid}")


def test_lines_dealt_by_item_are_not_exchanged_again(spark):
    orders, items = spark.createDataFrame([], ORDER), spark.createDataFrame([], ITEM)
    lines = lines_by_item(orders, items, "item")
    firsts = lines.withColumn("first", F.min("ingest_date").over(Window.partitionBy("item")))
    exchanges = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (lines, firsts)]
    assert exchanges[0] == exchanges[1] > 0
    assert lines.drop("item").columns == lines_per_run_date(orders, items).columns
