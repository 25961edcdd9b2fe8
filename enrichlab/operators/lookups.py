"""Master data and lookups keyed on the canonical tax-id key.

Lookups are returned as stored rows with their key; `distinct_by_key` removes
repeated rows in the shuffle that a join by key needs anyway.

Each lookup is shaped once as (tax_key, values...) and then left-joined to
the master keys.  All joins use the same key column, so once the master side
is hash-partitioned by tax_key every later join and the final DISTINCT reuse
that partitioning instead of shuffling it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichlab.functions.keys import with_tax_key
from enrichlab.functions.text import decode_flag, format_list, full_address, yes_no

FLAG_FIELDS = {
    "is_micro": "micro_flag",
    "is_focus": "focus_flag",
    "is_registry_active": "active_flag",
    "has_potential_skus": "potential_flag",
    "is_cfs_registered": "cfs_flag",
}

MASTER_COPY = [
    "segment",
    "eotm_class",
    "churn_risk",
    "state",
    "main_distributor",
    "nearest_distributor",
    "mesoregion",
    "city",
    "postcode",
    "district",
    "rfm_class",
    "sub_segment",
]


def keyed(df: DataFrame, column: str = "tax_id") -> DataFrame:
    """Rows with a non-null canonical key."""
    return with_tax_key(df, column).filter(F.col("tax_key").isNotNull())


def master_keys(entities: DataFrame) -> DataFrame:
    """Distinct non-null keys of the master."""
    return keyed(entities).select("tax_key").distinct()


def decoded_flags(entities: DataFrame) -> DataFrame:
    """The five Y/N flags as 'Sim'/'Não', one row per master row."""
    return entities.select(
        "tax_id", *[decode_flag(src).alias(dst) for dst, src in FLAG_FIELDS.items()]
    )


def addresses(entities: DataFrame) -> DataFrame:
    return entities.select("tax_id", full_address("street", "street_number").alias("address"))


def master_fields(entities: DataFrame) -> DataFrame:
    """Master columns of the profile per key, one row per master row."""
    return (
        keyed(entities)
        .select(
            "tax_key",
            *MASTER_COPY,
            *[decode_flag(src).alias(dst) for dst, src in FLAG_FIELDS.items()],
            full_address("street", "street_number").alias("address"),
            "stored_status",
        )
    )


def details_by_key(details: DataFrame) -> DataFrame:
    return keyed(details).select("tax_key", "trade_name", "legal_name", "contacts")


def current_portfolio_by_key(portfolio: DataFrame) -> DataFrame:
    """Current assignments (released_on NULL); portfolio_tax_id is the stored id."""
    return (
        keyed(portfolio.filter(F.col("released_on").isNull()))
        .select(
            "tax_key",
            "consultant",
            "portfolio_cluster",
            F.col("tax_id").alias("portfolio_tax_id"),
        )
    )


def scores_by_key(scores: DataFrame) -> DataFrame:
    return keyed(scores).select("tax_key", "win_score", "potential_sku_count")


def registry_by_key(registry: DataFrame, activities: DataFrame, regions: DataFrame) -> DataFrame:
    """Registry rows resolved in two hops to activity text and sales region."""
    reg = keyed(registry).select("tax_key", "activity_code", "city_code")
    return (
        reg.join(activities.select("activity_code", "activity"), "activity_code", "left")
        .join(regions.select("city_code", "sales_region"), "city_code", "left")
        .select("tax_key", "activity", "sales_region")
    )


def suggestions_by_key(suggestions: DataFrame) -> DataFrame:
    return keyed(suggestions).select(
        "tax_key", format_list("suggested_basket").alias("suggested_basket")
    )


def ever_in_portfolio_by_key(keys: DataFrame, registry: DataFrame, portfolio: DataFrame) -> DataFrame:
    """'Sim' when the key has a registry row and some portfolio row, past or current."""
    reg = keyed(registry).select("tax_key").distinct().withColumn("in_registry", F.lit(True))
    port = keyed(portfolio).select("tax_key").distinct().withColumn("in_portfolio", F.lit(True))
    return (
        keys.join(reg, "tax_key", "left")
        .join(port, "tax_key", "left")
        .select(
            "tax_key",
            yes_no(F.col("in_registry").isNotNull() & F.col("in_portfolio").isNotNull()).alias(
                "ever_in_portfolio"
            ),
        )
    )


def distinct_by_key(lookup: DataFrame) -> DataFrame:
    """The distinct rows of a keyed lookup, laid out by key for the join that follows.

    Copies collapse before the only shuffle, so they never multiply in joins.
    """
    values = F.collect_set(F.struct(*[c for c in lookup.columns if c != "tax_key"])).alias("values")
    return lookup.groupBy("tax_key").agg(values).select("tax_key", F.inline("values"))


def attach(keys: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join a keyed lookup to keys and keep distinct rows."""
    return keys.join(lookup, "tax_key", "left").distinct()


def suggested_basket_exact(entities: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Suggested basket matched on the stored id exactly, with no normalization."""
    ids = entities.select("tax_id").distinct()
    sug = suggestions.select("tax_id", "suggested_basket")
    return ids.join(sug, "tax_id", "left").select(
        "tax_id", format_list("suggested_basket").alias("suggested_basket")
    )
