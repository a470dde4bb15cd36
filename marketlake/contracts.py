"""Table contracts: what each delivered table holds and how it is typed.

One contract drives every layer of a table: the raw text columns read from a
delivery, their target names and kinds (see ``functions.conform``), the natural
key, the columns a bronze row must have, and how bronze is partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    source: str   # column name in the delivered file
    name: str     # column name from bronze on
    kind: str     # text, int, double, strict_time or lenient_time

    @property
    def spark_type(self) -> T.DataType:
        return {
            "text": T.StringType(),
            "int": T.IntegerType(),
            "double": T.DoubleType(),
            "strict_time": T.TimestampNTZType(),
            "lenient_time": T.TimestampNTZType(),
        }[self.kind]


@dataclass(frozen=True)
class TableContract:
    table: str                  # name in reports and in staging (stg.<table>)
    raw: str                    # name of the raw table
    file_name: str              # file name inside a delivery
    bronze: str                 # folder name under bronze/
    fields: tuple[Field, ...]
    key: tuple[str, ...]        # natural key, by raw column name
    required: tuple[str, ...] = ()      # target columns whose NULL drops the row
    partition_by: tuple[str, ...] = ()  # bronze partition columns below the date
    date_as_text: bool = False          # bronze keeps ingestion_date as text in the file

    @property
    def source_columns(self) -> list[str]:
        return [f.source for f in self.fields]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def typed_fields(self) -> list[Field]:
        return [f for f in self.fields if f.kind != "text"]

    def raw_schema(self) -> T.StructType:
        """All-text schema of a delivered file, plus the delivery date."""
        return T.StructType([T.StructField(c, T.StringType()) for c in self.source_columns]
                            + [T.StructField("ingestion_date", T.DateType())])

    def file_schema(self) -> T.StructType:
        """Schema of a bronze Parquet file (partition values live in the path)."""
        fields = [T.StructField(f.name, f.spark_type) for f in self.fields]
        if self.date_as_text:
            fields.append(T.StructField("ingestion_date", T.StringType()))
        return T.StructType(fields)

    def staging_schema(self) -> T.StructType:
        fields = [T.StructField(f.name, f.spark_type) for f in self.fields]
        fields.append(T.StructField("ingestion_date", T.DateType()))
        fields += [T.StructField(c, T.IntegerType()) for c in self.partition_by]
        return T.StructType(fields)


def _fields(*spec: tuple) -> tuple[Field, ...]:
    out = []
    for item in spec:
        if len(item) == 2:
            out.append(Field(item[0], item[0], item[1]))
        else:
            out.append(Field(item[0], item[1], item[2]))
    return tuple(out)


ORDERS = TableContract(
    table="orders", raw="raw_orders", file_name="orders.csv", bronze="orders",
    fields=_fields(
        ("order_id", "text"), ("customer_id", "text"), ("order_status", "text"),
        ("order_purchase_timestamp", "strict_time"), ("order_approved_at", "strict_time"),
        ("order_delivered_carrier_date", "strict_time"),
        ("order_delivered_customer_date", "strict_time"),
        ("order_estimated_delivery_date", "strict_time")),
    key=("order_id",), required=("order_purchase_timestamp",),
    partition_by=("year", "month"), date_as_text=True)

ORDER_ITEMS = TableContract(
    table="order_items", raw="raw_order_items", file_name="order_items.csv", bronze="order_items",
    fields=_fields(
        ("order_id", "text"), ("order_item_id", "int"), ("product_id", "text"),
        ("seller_id", "text"), ("shipping_limit_date", "lenient_time"),
        ("price", "double"), ("freight_value", "double")),
    key=("order_id", "order_item_id"))

ORDER_PAYMENTS = TableContract(
    table="order_payments", raw="raw_order_payments", file_name="order_payments.csv",
    bronze="order_payments",
    fields=_fields(
        ("order_id", "text"), ("payment_sequential", "int"), ("payment_type", "text"),
        ("payment_installments", "int"), ("payment_value", "double")),
    key=("order_id", "payment_sequential"))

ORDER_REVIEWS = TableContract(
    table="order_reviews", raw="raw_order_reviews", file_name="order_reviews.csv",
    bronze="order_reviews",
    fields=_fields(
        ("review_id", "text"), ("order_id", "text"), ("review_score", "int"),
        ("review_comment_title", "text"), ("review_comment_message", "text"),
        ("review_creation_date", "strict_time"), ("review_answer_timestamp", "strict_time")),
    key=("review_id",))

CUSTOMERS = TableContract(
    table="customers", raw="raw_customers", file_name="customers.csv", bronze="customers",
    fields=_fields(
        ("customer_id", "text"), ("customer_unique_id", "text"),
        ("customer_zip_code_prefix", "int"), ("customer_city", "text"),
        ("customer_state", "text")),
    key=("customer_id",))

SELLERS = TableContract(
    table="sellers", raw="raw_sellers", file_name="sellers.csv", bronze="sellers",
    fields=_fields(
        ("seller_id", "text"), ("seller_zip_code_prefix", "int"), ("seller_city", "text"),
        ("seller_state", "text")),
    key=("seller_id",))

PRODUCTS = TableContract(
    table="products", raw="raw_products", file_name="products.csv", bronze="products",
    fields=_fields(
        ("product_id", "text"), ("product_category_name", "text"),
        ("product_name_lenght", "product_name_length", "int"),
        ("product_description_lenght", "product_description_length", "int"),
        ("product_photos_qty", "int"), ("product_weight_g", "int"),
        ("product_length_cm", "int"), ("product_height_cm", "int"), ("product_width_cm", "int")),
    key=("product_id",))

CATEGORY_TRANSLATION = TableContract(
    table="category_translation", raw="raw_category_translation",
    file_name="product_category_translation.csv", bronze="product_category_translation",
    fields=_fields(("product_category_name", "text"), ("product_category_name_english", "text")),
    key=("product_category_name",))

# Points of zip prefixes.  A point is repeated for many addresses, so there is no key.
GEOLOCATION = TableContract(
    table="geolocation", raw="raw_geolocation", file_name="geolocation.csv", bronze="geolocation",
    fields=_fields(
        ("geolocation_zip_code_prefix", "int"), ("geolocation_lat", "double"), ("geolocation_lng", "double"),
        ("geolocation_city", "text"), ("geolocation_state", "text")),
    key=())

# The eight data tables of a delivery, in report order.
TABLES: tuple[TableContract, ...] = (
    ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS,
    CUSTOMERS, SELLERS, PRODUCTS, CATEGORY_TRANSLATION,
)
BY_NAME = {c.table: c for c in TABLES}
BY_RAW = {c.raw: c for c in TABLES}

# Files a complete delivery holds: the eight data tables plus geolocation,
# which has bronze but no staging table.
EXPECTED_FILES: tuple[str, ...] = (
    "orders.csv", "order_items.csv", "order_payments.csv", "order_reviews.csv",
    "customers.csv", "sellers.csv", "products.csv", "product_category_translation.csv",
    "geolocation.csv",
)

# Order statuses the marketplace uses; anything else fails the accepted-values test.
ORDER_STATUSES: tuple[str, ...] = (
    "delivered", "shipped", "canceled", "unavailable", "invoiced", "processing",
    "created", "approved",
)

# Other tables a source folder carries.
STATE_REGIONS = "state_regions"
LAKE_FILES = "lake_files"
