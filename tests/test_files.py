"""Landing, completeness checks, and the schema audit with quarantine, on real files."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from marketlake.operators import audit, copying

D = dt.date(2026, 5, 12)
# A review message with a comma, doubled quotes and a line break (made up for the test).
TRICKY = 'gostei, "muito"\nvoltarei'


def _source(tmp_path, names):
    day = tmp_path / "source" / f"ingestion_date={D}"
    day.mkdir(parents=True)
    for name in names:
        if name == "order_reviews.csv":
            body = 'review_id,order_id,review_comment_message\nr1,o1,"gostei, ""muito""\nvoltarei"\n'
        else:
            body = "id,value\n1,a\n"
        (day / name).write_text(body, encoding="utf-8")
    (day / "notes.txt").write_text("not data\n")
    return str(tmp_path / "source")


def test_landed_files_equal_their_source_byte_for_byte(spark, tmp_path):
    source, target = tmp_path / "source", tmp_path / "target"
    (source / "folder").mkdir(parents=True)
    target.mkdir()
    bodies = {"large.csv": bytes(range(256)) * 40, "empty.csv": b"", "folder/part-0.csv": b"a\r\n\xff\x00"}
    for name, body in bodies.items():
        (source / name).write_bytes(body)
    (target / "empty.csv").write_bytes(b"landed before")
    copying.copy_into(spark, str(source), str(target), ["large.csv", "empty.csv", "folder"], str(tmp_path / "aside"),
                      range_bytes=1000)  # eleven tasks share the large file
    assert {name: (target / name).read_bytes() for name in bodies} == bodies
    assert [p.read_bytes() for p in (tmp_path / "aside").rglob("*.csv")] == [b"landed before"]


def _write(path, fields=None, raw_bytes=None):
    path.parent.mkdir(parents=True, exist_ok=True)
    if raw_bytes is not None:
        path.write_bytes(raw_bytes)
    else:
        pq.write_table(pa.schema(fields).empty_table(), path)


def _orders_fields(extra=(), purchase=pa.timestamp("us")):
    names = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
             "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
             "ingestion_date"]
    types = [pa.string()] * 3 + [purchase] + [pa.timestamp("us")] * 4 + [pa.string()]
    return [pa.field(n, t) for n, t in zip(names, types)] + list(extra)


@pytest.fixture
def drifted(tmp_path):
    base = tmp_path / "base"
    day = base / "lake" / "bronze" / "orders" / f"ingestion_date={D}"
    _write(day / "year=2024" / "month=1" / "good.parquet", _orders_fields())
    _write(day / "year=2024" / "month=1" / "eleven.parquet",
           _orders_fields([pa.field("year", pa.int32()), pa.field("month", pa.int32())]))
    _write(day / "year=2024" / "month=2" / "wrongtype.parquet", _orders_fields(purchase=pa.string()))
    _write(day / "year=2024" / "month=3" / "junk.parquet", raw_bytes=b"not parquet at all")
    _write(day / "year=2024" / "month=4" / "empty.parquet", raw_bytes=b"")
    return base
