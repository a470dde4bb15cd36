"""Facts kept up to date delivery by delivery, and the buckets they lie in."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketlake.contracts import BY_NAME
from marketlake.operators import changes as operators
from marketlake.plans import changes, refresh
from marketlake.sources import lake
from marketlake.sources.buckets import BucketedArea
from marketlake.sources.tables import read_table
from tests.helpers import raw_frame
from tests.oracle import assert_matches

D1, D2, D3 = dt.date(2026, 5, 11), dt.date(2026, 5, 12), dt.date(2026, 5, 13)


def _order(i, day, status="delivered", delivered="2026-04-09 10:00:00"):
    return {"order_id": i, "customer_id": "c", "order_status": status, "order_purchase_timestamp": "2026-04-01 10:00:00",
            "order_delivered_customer_date": delivered, "order_estimated_delivery_date": "2026-04-08 00:00:00", "ingestion_date": day}


def _item(i, n, price, day):
    return {"order_id": i, "order_item_id": n, "product_id": "p", "seller_id": "s", "price": price, "freight_value": "1", "ingestion_date": day}


# Made-up deliveries: items, a payment and a review of "late" arrive before their order, "a" is restated,
# and one of its items gets a new price under another spelling of its number.
ROWS = {
    "orders": [_order("a", D1, "shipped", None), _order("b", D1), _order("a", D2), _order("late", D3), _order("a", D2)],
    "order_items": [_item("a", "1", "10", D1), _item("a", "2", "5.5", D1), _item("b", "1", "7", D1), _item("late", "1", "3", D1),
                    _item("late", "2", "4", D2), _item("a", "1.0", "12", D3), _item("nowhere", "1", "9", D2)],
    "order_payments": [{"order_id": "late", "payment_sequential": "1", "payment_value": "9", "ingestion_date": D1},
                       {"order_id": "a", "payment_sequential": "1", "payment_value": "17.5", "ingestion_date": D1},
                       {"order_id": "a", "payment_sequential": "1", "payment_value": "19.5", "ingestion_date": D2},
                       {"order_id": "a", "payment_sequential": "1", "payment_value": "19.5", "ingestion_date": D2}],
    "order_reviews": [{"order_id": "late", "review_id": "r", "review_score": "2", "ingestion_date": D2},
                      {"order_id": "a", "review_id": "r", "review_score": "5", "ingestion_date": D1},
                      {"order_id": "a", "review_id": "r", "review_score": "1", "ingestion_date": D3}],
}


def _raw(spark, rows=None, until=D3):
    return {t: raw_frame(spark, BY_NAME[t], [r for r in (rows or ROWS)[t] if r["ingestion_date"] <= until], None) for t in ROWS}


def _facts(area):
    facts = {r.order_id: (r.order_status, r.n_items, float(r.items_price), r.payment_value and float(r.payment_value), r.review_sum,
                          r.is_late, r.last_ingestion_date) for r in area.read("fact_orders").collect()}
    items = sorted((r.order_id, r.order_item_id, r.price) for r in area.read("fact_order_items").collect())
    return facts, items


EXPECTED = ({"a": ("delivered", 2, 17.5, 19.5, 1, True, D2), "b": ("delivered", 1, 7.0, None, 0, True, D1),
             "late": ("delivered", 2, 7.0, 9.0, 2, True, D3)},
            [("a", 1, 12.0), ("a", 2, 5.5), ("b", 1, 7.0), ("late", 1, 3.0), ("late", 2, 4.0)])


def test_facts_follow_each_delivery(spark, tmp_path):
    first, _ = _facts(refresh.refresh_facts(spark, _raw(spark, until=D1), str(tmp_path)))
    assert first == {"a": ("shipped", 2, 15.5, 17.5, 5, None, D1), "b": EXPECTED[0]["b"]}
    assert _facts(refresh.refresh_facts(spark, _raw(spark), str(tmp_path))) == EXPECTED
    published = BucketedArea(spark, str(tmp_path), "order_id").tables
    assert _facts(refresh.refresh_facts(spark, _raw(spark), str(tmp_path))) == EXPECTED
    assert BucketedArea(spark, str(tmp_path), "order_id").tables == published  # nothing was applied twice


def test_a_changed_delivery_starts_afresh(spark, tmp_path):
    refresh.refresh_facts(spark, _raw(spark), str(tmp_path))
    fewer = ROWS | {"orders": [r for r in ROWS["orders"] if r["order_id"] != "b"]}
    facts, items = _facts(refresh.refresh_facts(spark, _raw(spark, fewer), str(tmp_path)))
    assert facts == {i: row for i, row in EXPECTED[0].items() if i != "b"}
    assert items == [i for i in EXPECTED[1] if i[0] != "b"]


def test_a_stop_before_publishing_changes_nothing(spark, tmp_path, monkeypatch):
    refresh.refresh_facts(spark, _raw(spark, until=D1), str(tmp_path))
    before = _facts(BucketedArea(spark, str(tmp_path), "order_id"))
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(BucketedArea, "publish", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt()))
        refresh.refresh_facts(spark, _raw(spark), str(tmp_path))
    assert _facts(BucketedArea(spark, str(tmp_path), "order_id")) == before
    assert _facts(refresh.refresh_facts(spark, _raw(spark), str(tmp_path))) == EXPECTED


def test_restatements_add_up(spark, tmp_path):
    month = dt.date(2026, 4, 1)
    refresh.refresh_facts(spark, _raw(spark, until=D1), str(tmp_path))
    area = refresh.refresh_facts(spark, _raw(spark), str(tmp_path))
    got = [tuple(map(lambda x: x if isinstance(x, dt.date) else float(x), r)) for r in refresh.restatements(area).orderBy("ingestion_date").collect()]
    assert got == [(D1, month, 2, 22.5, 1, 0, 0, 0), (D2, month, 2, 22.5, 2, 2, 22.5, 1), (D3, month, 3, 31.5, 3, 2, 22.5, 2)]


def test_restatements_equal_the_difference_of_whole_refreshes(spark, small, tmp_path):
    raw = {t: read_table(spark, small, BY_NAME[t].raw) for t in ROWS}
    got, before = refresh.restatements(refresh.refresh_facts(spark, raw, str(tmp_path / "all"))).collect(), {}
    for date in sorted(r[0] for r in raw["orders"].select("ingestion_date").distinct().collect()):
        upto = {t: rows.where(rows.ingestion_date <= date) for t, rows in raw.items()}
        facts = refresh.refresh_facts(spark, upto, str(tmp_path / "steps")).read("fact_orders")
        now = {r[0]: tuple(r)[1:] for r in facts.groupBy("purchase_month").agg(
            F.count("*"), F.sum("items_price"), F.count_if("is_late")).collect()}
        want = {m: (*now.get(m, (0, 0, 0)), *before.get(m, (0, 0, 0))) for m in now.keys() | before if now.get(m) != before.get(m)}
        assert {r.purchase_month: tuple(r)[2:] for r in got if r.ingestion_date == date} == want
        before = now


def test_a_small_delivery_leaves_other_buckets_in_place(spark, tmp_path):
    many = [_order(f"o{i}", D1) for i in range(200)]
    orders = lambda rows: raw_frame(spark, BY_NAME["orders"], rows, None)
    changes.merge_order_deliveries(spark, orders(many), str(tmp_path), buckets=16)
    before = BucketedArea(spark, str(tmp_path), "order_id").tables[changes.CURRENT_ORDERS]["folders"]
    got = changes.merge_order_deliveries(spark, orders([*many, _order("o7", D2, "canceled")]), str(tmp_path))
    after = BucketedArea(spark, str(tmp_path), "order_id").tables[changes.CURRENT_ORDERS]["folders"]
    assert len(before) == 16 and sum(before[b] != after[b] for b in before) == 1
    assert got.count() == 200 and got.where("order_status = 'canceled'").count() == 1


def test_an_orders_table_changed_in_place_changes_the_answer(spark, tmp_path):
    rows = [_order(f"o{i}", D1) for i in range(20)]
    orders = lambda rows: raw_frame(spark, BY_NAME["orders"], rows, None)
    assert changes.merge_order_deliveries(spark, orders(rows), str(tmp_path)).count() == 20
    assert changes.merge_order_deliveries(spark, orders(rows[:9]), str(tmp_path)).count() == 9


def test_no_deliveries(spark, tmp_path):
    empty = {t: raw_frame(spark, BY_NAME[t], [], None) for t in ROWS}
    assert refresh.refresh_facts(spark, empty, str(tmp_path)).read("fact_orders").count() == 0


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_reference_sql(spark, request, scale):
    source = request.getfixturevalue(scale)
    assert_matches(refresh.facts_incremental_refresh(spark, source), refresh.FACTS_INCREMENTAL_REFRESH_SQL, source)


def test_rows_shuffled_by_key_are_written_without_another_shuffle(spark, tmp_path):
    area = BucketedArea(spark, str(tmp_path), "order_id")
    rows = spark.range(500).select(F.col("id").cast("string").alias("order_id"), F.lit(1).alias("n"))
    summed = rows.repartition("order_id").groupBy("order_id", "n").agg(F.count("*").alias("rows"))
    plan = area.by_bucket(summed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    area.replace("sums", summed, range(area.meta["buckets"]))
    assert all(len(list(Path(folder).glob("part-*"))) == 1 for folder in area.tables["sums"]["folders"].values())


def _exchanges(rows):
    return rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_merged_orders_are_shuffled_once(spark, tmp_path):
    reduced = lambda rows: operators.delivered_orders(operators.reduced_deliveries(
        raw_frame(spark, BY_NAME["orders"], rows, None).repartition("order_id")))
    area = BucketedArea(spark, str(tmp_path), "order_id")
    area.replace("orders", reduced([_order(f"o{i}", D1) for i in range(50)]), range(area.meta["buckets"]))
    merged = operators.merge_orders(area.read("orders"), reduced([_order(f"o{i}", D2) for i in range(40, 60)]))
    assert _exchanges(area.by_bucket(merged)) == 2  # the rows before and the delivered ones, each once
    assert merged.groupBy("first_ingestion_date", "last_ingestion_date").count().orderBy("count").collect() == [
        (D1, D2, 10), (D2, D2, 10), (D1, D1, 40)]


def test_ids_that_a_delivery_names_are_written_without_a_shuffle(spark, tmp_path, monkeypatch):
    found, write = {}, lake.write_version
    monkeypatch.setattr(lake, "write_version", lambda rows, root, table: (found.update({table: _exchanges(rows)}), write(rows, root, table))[1])
    assert _facts(refresh.refresh_facts(spark, _raw(spark), str(tmp_path))) == EXPECTED
    assert found["changed"] == 0


def test_an_area_published_with_other_buckets_keeps_them(spark, tmp_path):
    rows = spark.range(100).select(F.col("id").cast("string").alias("order_id"))
    area = BucketedArea(spark, str(tmp_path), "order_id", 16)
    del area.meta["hash"]  # as areas were published before they noted their hash
    area.replace("ids", rows, range(16))
    area.publish()
    again = BucketedArea(spark, str(tmp_path), "order_id")
    one = rows.where("order_id = '7'")
    assert one.exceptAll(again.read("ids", again.buckets_of(one))).isEmpty()
    again.replace("ids", again.read("ids"), range(16))
    assert again.read("ids").count() == 100
