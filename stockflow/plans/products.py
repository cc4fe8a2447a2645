"""Product identity across shops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.graph import connected_components


def sku_identity_groups(variants: DataFrame) -> DataFrame:
    """Group variants that are one product across shops: linked through the same SKU
    text (exact) or the same stock item, transitively.  The group id is the smallest
    variant id of the group."""
    v = variants.where(F.col("id").isNotNull())
    links = (
        v.select(F.col("id").alias("node"), F.concat(F.lit("self:"), F.col("id").cast("string")).alias("attribute"))
        .unionByName(
            v.where(F.col("sku").isNotNull()).select(F.col("id").alias("node"), F.concat(F.lit("sku:"), F.col("sku")).alias("attribute"))
        )
        .unionByName(
            v.where(F.col("inventory_item_id").isNotNull()).select(
                F.col("id").alias("node"), F.concat(F.lit("item:"), F.col("inventory_item_id").cast("string")).alias("attribute")
            )
        )
    )
    labels = connected_components(links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("variant_id"), F.col("label").alias("group_id"), "group_size"
    )
