"""Merging deliveries: idempotent, order-free, and the same through a restarted stream."""

from __future__ import annotations

import datetime as dt

from marketlake.contracts import ORDERS
from marketlake.plans import changes
from marketlake.sources.buckets import BucketedArea
from marketlake.streaming import orders as stream_orders
from tests.helpers import raw_frame

D1, D2, D3 = dt.date(2026, 5, 11), dt.date(2026, 5, 12), dt.date(2026, 5, 13)


def _rows():
    # Made-up deliveries for the test: o1 is restated with a newer status, o2 repeats unchanged,
    # o3 arrives late, and one row without a purchase time is ignored.
    def o(oid, status, d, purchase="2026-04-01 10:00:00"):
        return {"order_id": oid, "customer_id": "c", "order_status": status, "order_purchase_timestamp": purchase,
                "order_estimated_delivery_date": "2026-04-20 00:00:00", "ingestion_date": d}
    return [o("o1", "shipped", D1), o("o2", "delivered", D1), o("o1", "delivered", D2), o("o2", "delivered", D2),
            o("o2", "delivered", D2), o("o3", "created", D3, "2024-01-05 09:00:00"), o("o4", "created", D3, "")]


def _state(df):
    return sorted((r.order_id, r.order_status, r.first_ingestion_date, r.last_ingestion_date) for r in df.collect())


EXPECTED = [("o1", "delivered", D1, D2), ("o2", "delivered", D1, D2), ("o3", "created", D3, D3)]


def test_merge_is_idempotent_and_resumes(spark, tmp_path):
    raw = raw_frame(spark, ORDERS, _rows(), None)
    first_two = raw.where(raw.ingestion_date < D3)
    changes.merge_order_deliveries(spark, first_two, str(tmp_path))
    assert _state(changes.merge_order_deliveries(spark, raw, str(tmp_path))) == EXPECTED
    assert _state(changes.merge_order_deliveries(spark, raw, str(tmp_path))) == EXPECTED


def test_merge_keeps_rows_without_order_id_and_the_newest_delivery(spark):
    # Made-up orders: two deliveries hold a row without an id, and the older delivery is merged last.
    def delivered(day, *ids):
        rows = [_rows()[0] | {"order_id": i, "order_status": f"of {day}", "ingestion_date": day} for i in ids]
        return changes.changes.delivered_orders(changes.changes.reduced_deliveries(raw_frame(spark, ORDERS, rows, None)))
    merged = changes.changes.merge_orders(delivered(D2, "o1", None), delivered(D1, "o1", "o2", None, None))
    got = {(r.order_id, r.order_status, r.first_ingestion_date, r.last_ingestion_date) for r in merged.collect()}
    assert merged.count() == 4 and got == {("o1", f"of {D2}", D1, D2), ("o2", f"of {D1}", D1, D1),
                                           (None, f"of {D1}", D1, D1), (None, f"of {D2}", D2, D2)}


def test_change_capture(spark):
    raw = raw_frame(spark, ORDERS, _rows(), None)
    got = sorted(tuple(r) for r in changes.changes.change_capture(raw).collect())
    assert got == [(D1, "o1", "insert", None, "shipped"), (D1, "o2", "insert", None, "delivered"),
                   (D2, "o1", "update", "shipped", "delivered"), (D2, "o2", "same", "delivered", "delivered"),
                   (D3, "o3", "insert", None, "created")]


def test_stream_restart_is_exactly_once(spark, tmp_path):
    raw = raw_frame(spark, ORDERS, _rows(), None)
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    for d in (D1, D2):
        raw.where(raw.ingestion_date == d).coalesce(1).write.parquet(f"{landing}/d={d}")
    stream_orders.ingest_orders(spark, landing, work)
    # A new delivery and a replayed copy of an old one arrive before the restart.
    raw.where(raw.ingestion_date == D3).coalesce(1).write.parquet(f"{landing}/d={D3}")
    raw.where(raw.ingestion_date == D1).coalesce(1).write.parquet(f"{landing}/d={D1}-again")
    assert _state(stream_orders.ingest_orders(spark, landing, work)) == EXPECTED
    assert _state(stream_orders.ingest_orders(spark, landing, work)) == EXPECTED
    by_day = stream_orders.orders_by_day(spark, landing, str(tmp_path / "by_day")).collect()
    assert sorted((r.purchase_date, r.n_orders) for r in by_day) == [(dt.date(2024, 1, 5), 1),
                                                                     (dt.date(2026, 4, 1), 2)]


def test_stream_merges_a_delivery_of_many_files_once(spark, tmp_path):
    raw = raw_frame(spark, ORDERS, _rows(), None)
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    raw.repartition(4, "order_id", "order_status").write.parquet(landing)
    assert len(list((tmp_path / "landing").glob("*.parquet"))) > 1
    assert _state(stream_orders.ingest_orders(spark, landing, work)) == EXPECTED
    assert BucketedArea(spark, f"{work}/target", "order_id").meta["last_batch_id"] == 0
