"""Declared schemas of the eleven raw source tables.

Sources are always read with these schemas, never inferred, so a drifting upstream
type fails loudly at the scan instead of silently changing a report.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B, TS, DT = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType(), TimestampNTZType(), DateType()

SCHEMAS = {
    "inventory_levels": _schema(
        ("updated_at", S), ("inventory_item_id", L), ("location_id", L), ("available", L),
        ("current_indicator", S), ("schema_src", S), ("_sdc_received_at", TS),
    ),
    "product_variants": _schema(
        ("_sdc_source_key_id", L), ("id", L), ("inventory_item_id", L), ("sku", S),
        ("title", S), ("price", D), ("_sdc_batched_at", TS),
    ),
    "products": _schema(
        ("id", L), ("title", S), ("product_type", S), ("vendor", S), ("created_at", TS), ("_sdc_batched_at", TS),
    ),
    "locations": _schema(
        ("id", L), ("name", S), ("schema_src", S), ("address_city", S), ("active", B), ("_sdc_batched_at", TS),
    ),
    "wrong_inventory_records": _schema(
        ("inventory_location", S), ("variant_id", L), ("inventory_update_utc_timestamp", S), ("noted_at", TS),
    ),
    "inventory_backfill": _schema(
        ("inventory_update_utc_timestamp", S), ("inventory_update_local_timestamp", TS), ("inventory_location", S),
        ("location_id", L), ("variant_id", L), ("sku_id", S), ("product_type", S), ("product_title", S),
        ("inventory_quantity", L), ("current_inventory_indicator", S), ("schema_src", S),
    ),
    "calendar_dates": _schema(("date", DT), ("fiscal_week", I), ("is_holiday", B)),
    "catalog_loads": _schema(
        ("load_date", TS), ("variant_id_shopify", L), ("product_name", S), ("macro_category", S),
        ("micro_category", S), ("target_selection", S), ("qty_per_bin", I), ("qty_of_bins", I), ("msa", S),
    ),
    "shop_orders": _schema(
        ("id", L), ("created_at", TS), ("cancelled_at", TS), ("schema_src", S), ("location_id", L),
        ("customer__first_name", S), ("customer__last_name", S), ("financial_status", S), ("_sdc_batched_at", TS),
    ),
    "order_line_items": _schema(
        ("_sdc_source_key_id", L), ("id", L), ("variant_id", L), ("quantity", L), ("price", D), ("title", S),
    ),
    "refund_line_items": _schema(
        ("_sdc_source_key_id", L), ("id", L), ("line_item_id", L), ("quantity", L), ("restock_type", S),
    ),
}

SOURCE_TABLES = tuple(SCHEMAS)
