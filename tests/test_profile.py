"""Dataset profile and preview on the delivered tables."""

from __future__ import annotations

from marketlake.plans import quality


def test_profile_lists_every_column_in_order(spark, small):
    rows = quality.dataset_profile(spark, small).where("table_name = 'raw_products'").orderBy("position").collect()
    assert [r.column_name for r in rows][:3] == ["product_id", "product_category_name", "product_name_lenght"]
    assert {r.n_columns for r in rows} == {10}
    assert rows[-1].data_type == "date" and rows[0].data_type == "string"
    files = quality.dataset_profile(spark, small).where("table_name = 'lake_files'").collect()
    assert {r.column_name: r.data_type for r in files}["size_bytes"] == "bigint"


def test_profile_counts_repeated_rows(spark, odd):
    from marketlake.sources.tables import read_table
    want = read_table(spark, odd, "raw_orders").count()
    got = {r.n_rows for r in quality.dataset_profile(spark, odd).where("table_name = 'raw_orders'").collect()}
    assert got == {want}
