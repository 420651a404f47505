"""Build and compare catalogue mappings from product variant to SKU."""

from __future__ import annotations

from pyspark.sql import DataFrame

from profitloom.functions.columns import alias_expressions


def get_latest_variant_skus(
    products: DataFrame, ingestion_order: str = "seq"
) -> DataFrame:
    """Return each variant's latest SKU without normalisation, or "" if it is null."""
    return get_latest_variant_records(products, ingestion_order).drop("seq")


def get_latest_variant_records(products: DataFrame, ingestion_order: str) -> DataFrame:
    """Return the latest SKU and `seq` for each variant."""
    variants = products.selectExpr(
        "*", "posexplode(variants) AS (variant_pos, variant)"
    )
    variant_records = variants.filter("variant.id IS NOT NULL").selectExpr(
        "variant.id AS variant_id",
        "coalesce(variant.sku, '') AS sku",
        f"struct({ingestion_order}, variant_pos) AS seen",
    )
    return variant_records.groupBy("variant_id").agg(
        *alias_expressions(sku="max_by(sku, seen)", seq="max(seen.seq)")
    )


def diff_variants(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the old SKU, new SKU and change type for every variant in either mapping."""
    joined = old.selectExpr("variant_id", "sku AS old_sku").join(
        new.selectExpr("variant_id", "sku AS new_sku"), "variant_id", "full"
    )
    return joined.selectExpr(
        "*",
        """CASE WHEN old_sku IS NULL THEN 'added' WHEN new_sku IS NULL THEN 'removed'
            WHEN old_sku = new_sku THEN 'same' ELSE 'changed' END AS change""",
    )
