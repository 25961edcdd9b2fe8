"""Sales features per buyer.

All features read `sell_out` through `sale_lines`: lines dated on or before
as_of whose tax id normalizes to a key.  Sums and counts need one row per
line_id, because reloaded lines repeat as exact copies; that de-duplication is
a shuffle on line_id, which spreads evenly even when one buyer holds a large
share of the lines.  Features that are idempotent under repeats (maximum date,
category sets, purchase months) skip it.  Every per-buyer aggregation is a
declarative aggregate with a map-side partial step, so a hot buyer collapses to
one partial row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichlab.functions import dates
from enrichlab.functions.keys import with_tax_key
from enrichlab.functions.text import LIST_SEPARATOR
from enrichlab.operators.params import FeatureParams

LINE_COLUMNS = ["line_id", "tax_key", "seller", "sale_date", "sku", "volume", "revenue"]


def dedupe_lines(df: DataFrame, columns=None) -> DataFrame:
    """One row per line_id.

    Copies of a line are exact, so distinct rows over line_id and the columns
    a job needs are distinct lines.  The DISTINCT aggregates map-side first:
    however many copies one line has, each task forwards at most one of them,
    and the exchange hashes on every kept column, which spreads evenly.
    """
    cols = columns or [c for c in LINE_COLUMNS if c in df.columns]
    return df.select(*cols).distinct()


def sale_lines(
    sell_out: DataFrame,
    as_of: dt.date | None,
    since: dt.date | None = None,
    dedupe: bool = True,
    columns=None,
) -> DataFrame:
    """Lines with a non-null key dated from `since` through `as_of`.

    Date bounds are applied to the scan (Parquet row-group skipping).
    `columns` (line_id and tax_key are always kept) limits what is read and
    shuffled by the de-duplication: a DISTINCT keeps every column it is given.
    Lines that come with a `tax_key` are those of the clean table, which holds each
    line once: neither the key nor the de-duplication is computed again.
    """
    clean = "tax_key" in sell_out.columns
    df = sell_out.filter(dates.between_dates("sale_date", since, as_of))
    keep = None
    if columns is not None:
        keep = ["line_id", "tax_key", *[c for c in columns if c not in ("line_id", "tax_key")]]
        df = df.select(*[c for c in keep if c != "tax_key"], "tax_key" if clean else "tax_id")
    df = with_tax_key(df).filter(F.col("tax_key").isNotNull())
    return dedupe_lines(df, keep) if dedupe and not clean else df


KEY_PARTS = 32


def lines_of_buyers(sell_out: DataFrame, keys: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per line of the buyers in `keys`, dated up to `as_of`.

    The lines of a buyer are spread over KEY_PARTS parts by line_id, and the few
    keys are repeated for each part, so that no task receives all lines of a large
    buyer.  Copies of a line share a part: the DISTINCT reuses the join's exchange.
    The planner's size estimate leaves out that repetition, so the keys are merged
    rather than broadcast: a broadcast would first gather all of them in the driver.
    """
    part = F.pmod(F.xxhash64("line_id"), F.lit(KEY_PARTS)).cast("int").alias("part")
    lines = with_tax_key(sell_out.filter(F.col("sale_date") <= F.lit(as_of))).select(*LINE_COLUMNS, part)
    wanted = keys.select("tax_key").distinct().select(
        "tax_key", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))).alias("part")
    )
    return lines.join(wanted.hint("merge"), ["tax_key", "part"], "left_semi").distinct().drop("part")


def with_product(lines: DataFrame, products: DataFrame, how: str = "left") -> DataFrame:
    """Attach commodity and category by SKU.

    The product master is a small dimension; the planner broadcasts it only
    when its measured size is under the broadcast threshold.
    """
    return lines.join(products.select("sku", "commodity", "category"), "sku", how)


def commodity_lines(lines: DataFrame, products: DataFrame, commodity: str) -> DataFrame:
    """Lines whose SKU belongs to `commodity` (exact text; unknown SKUs drop out)."""
    prod = products.filter(F.col("commodity") == F.lit(commodity)).select("sku", "commodity")
    return lines.join(prod, "sku", "inner")


def listed_category_lines(lines: DataFrame, products: DataFrame, categories) -> DataFrame:
    prod = products.filter(F.col("category").isin(list(categories))).select("sku", "category")
    return lines.join(prod, "sku", "inner")


# ---------------------------------------------------------------- sellers --
def seller_volume(lines: DataFrame) -> DataFrame:
    """Sum and maximum of volume and distinct lines per (key, seller)."""
    return lines.groupBy("tax_key", "seller").agg(
        F.sum("volume").alias("volume_sum"),
        F.max("volume").alias("volume_max"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def seller_order() -> list[Column]:
    """Summed volume descending (NULL last), then seller ascending (NULL last)."""
    return [F.col("volume_sum").desc_nulls_last(), F.col("seller").asc_nulls_last()]


def rank_sellers(seller_volumes: DataFrame) -> DataFrame:
    """Number each key's sellers 1, 2, 3... in `seller_order`.

    The window holds one row per (key, seller) pair, so even the largest buyer
    only sorts its own sellers.
    """
    w = Window.partitionBy("tax_key").orderBy(*seller_order())
    return seller_volumes.select(
        "tax_key", "seller", "volume_sum", F.row_number().over(w).alias("rank")
    )


def best_seller_struct(volume: Column, seller: Column) -> Column:
    """A struct whose minimum is the rank-1 seller under `seller_order`."""
    return F.struct(
        volume.isNull().alias("v_null"),
        (-volume).alias("v_neg"),
        seller.isNull().alias("s_null"),
        seller.alias("seller"),
        volume.alias("volume"),
    )


def top_seller(lines: DataFrame) -> DataFrame:
    """The rank-1 seller of each key over `lines` and that seller's volume.

    Two aggregations instead of a full ranking: volume per (key, seller), then
    the minimum of an ordering struct per key.
    """
    per_seller = lines.groupBy("tax_key", "seller").agg(F.sum("volume").alias("v"))
    best = per_seller.groupBy("tax_key").agg(
        F.min(best_seller_struct(F.col("v"), F.col("seller"))).alias("best")
    )
    return best.select(
        "tax_key",
        F.col("best.seller").alias("top_seller"),
        F.col("best.volume").alias("seller_volume"),
    )


SELLER_COLUMNS = ["seller", "volume"]


def top_seller_trailing(sell_out: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Top seller over as_of minus `days` days through as_of (both included)."""
    return top_seller(sale_lines(sell_out, as_of, dates.days_back(as_of, days), columns=SELLER_COLUMNS))


def top_seller_since(sell_out: DataFrame, as_of: dt.date, year: int) -> DataFrame:
    """Top seller from January 1 of `year` through as_of, ranked by summed volume."""
    return top_seller(sale_lines(sell_out, as_of, dt.date(year, 1, 1), columns=SELLER_COLUMNS))


# ----------------------------------------------------------- trailing sums --
def trailing_sums(sell_out: DataFrame, as_of: dt.date, measure: str) -> DataFrame:
    """Sum of `measure` per key over 90 and 365 days; NULL (not 0) when empty."""
    lines = sale_lines(sell_out, as_of, dates.days_back(as_of, 365), columns=["sale_date", measure])
    in_90 = F.col("sale_date") >= F.lit(dates.days_back(as_of, 90))
    return lines.groupBy("tax_key").agg(
        F.sum(F.when(in_90, F.col(measure))).alias(f"{measure}_90d"),
        F.sum(measure).alias(f"{measure}_365d"),
    )


def trailing_volume(sell_out: DataFrame, as_of: dt.date) -> DataFrame:
    return trailing_sums(sell_out, as_of, "volume")


def trailing_revenue(sell_out: DataFrame, as_of: dt.date) -> DataFrame:
    return trailing_sums(sell_out, as_of, "revenue")


# ------------------------------------------------------ commodity features --
def last_purchase(sell_out: DataFrame, products: DataFrame, as_of: dt.date, commodity: str) -> DataFrame:
    """Latest sale date of `commodity` per key, with no lower bound."""
    lines = commodity_lines(sale_lines(sell_out, as_of, dedupe=False), products, commodity)
    return lines.groupBy("tax_key").agg(F.max("sale_date").alias("last_purchase_date"))


def category_basket(
    sell_out: DataFrame,
    products: DataFrame,
    as_of: dt.date,
    months: int,
    categories,
    as_text: bool = True,
) -> DataFrame:
    """Distinct listed categories bought over the last `months` calendar months.

    The set per key is bounded by the length of the category list.
    """
    since = dates.add_months(as_of, -months)
    lines = listed_category_lines(sale_lines(sell_out, as_of, since, dedupe=False), products, categories)
    sets = lines.groupBy("tax_key").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    if not as_text:
        return sets
    return sets.select("tax_key", F.array_join("categories", LIST_SEPARATOR).alias(f"basket_{months}m"))


def commodity_purchase_months(sell_out: DataFrame, products: DataFrame, p: FeatureParams) -> DataFrame:
    """Distinct (key, purchase month) of commodity lines up to as_of."""
    lines = commodity_lines(sale_lines(sell_out, p.as_of, dedupe=False), products, p.commodity)
    return (
        lines.select("tax_key", dates.year_month("sale_date").alias("purchase_month"))
        .distinct()
        .withColumn("ref_month", F.lit(p.ref_month).cast("int"))
    )


def purchase_month_flags(months: DataFrame, p: FeatureParams) -> DataFrame:
    """Flag months inside the 3 and the 12 whole months ending at ref_month."""
    pm, ref = F.col("purchase_month"), F.col("ref_month")
    return months.select(
        "tax_key",
        "purchase_month",
        "ref_month",
        F.lit(p.minus_2).cast("int").alias("minus_2"),
        F.lit(p.minus_11).cast("int").alias("minus_11"),
        F.when(pm.between(F.lit(p.minus_2), ref), 1).otherwise(0).cast("int").alias("in_3m"),
        F.when(pm.between(F.lit(p.minus_11), ref), 1).otherwise(0).cast("int").alias("in_12m"),
    )


def status_from_flags(any_3m: Column, any_12m: Column, any_line: Column) -> Column:
    """'Ativo' with a 3-month purchase, else 'Churn' with a 12-month one, else 'Inativo'."""
    return (
        F.when(any_3m, F.lit("Ativo"))
        .when(any_12m, F.lit("Churn"))
        .when(any_line, F.lit("Inativo"))
    )


def lifecycle_status(flags: DataFrame) -> DataFrame:
    """One status per key present in the purchase-month flags."""
    agg = flags.groupBy("tax_key").agg(
        F.max("in_3m").alias("a3"), F.max("in_12m").alias("a12")
    )
    return agg.select(
        "tax_key",
        status_from_flags(F.col("a3") == 1, F.col("a12") == 1, F.lit(True)).alias("status"),
    )


def lifecycle_at(p: FeatureParams) -> Column:
    """Aggregate over a buyer's commodity lines: the status at p.as_of, NULL before the first line."""
    day = F.col("sale_date")

    def bought_since(month: int) -> Column:
        return F.max(day.between(F.lit(dates.month_start(month)), F.lit(min(p.ref_end, p.as_of))))

    return status_from_flags(bought_since(p.minus_2), bought_since(p.minus_11), F.max(day <= F.lit(p.as_of)))


def lifecycle_from_lines(sell_out: DataFrame, products: DataFrame, p: FeatureParams) -> DataFrame:
    """Lifecycle status straight from commodity lines, in one aggregation."""
    lines = commodity_lines(sale_lines(sell_out, p.as_of, dedupe=False), products, p.commodity)
    return lines.groupBy("tax_key").agg(lifecycle_at(p).alias("status"))


# ------------------------------------------------------------- fused pass --
BITS_PER_MASK = 62


def _mask_groups(ordered: list[str]) -> list[list[str]]:
    """The listed categories in groups that fit one bit mask each; at least one group."""
    return [ordered[i:i + BITS_PER_MASK] for i in range(0, len(ordered), BITS_PER_MASK)] or [[]]


def _category_bit(category: Column, group: list[str]) -> Column:
    """Bit i set when the category is the i-th one of the group."""
    bit = F.lit(None)
    for i, name in enumerate(group):
        bit = F.when(category == F.lit(name), F.lit(1 << i)).otherwise(bit)
    return bit.cast("long")


def _decode_bits(prefix: str, ordered: list[str]) -> Column:
    """The ' | '-joined listed categories whose bits are set; NULL for none."""
    chosen = F.array_compact(
        F.array(
            *[
                F.when(F.col(f"{prefix}_{g}").bitwiseAND(F.lit(1 << i)) != 0, F.lit(name))
                for g, group in enumerate(_mask_groups(ordered))
                for i, name in enumerate(group)
            ]
        ).cast("array<string>")
    )
    return F.when(F.size(chosen) > 0, F.array_join(chosen, LIST_SEPARATOR))


FEATURE_COLUMNS = [
    "tax_key",
    "top_seller_90d",
    "top_seller_365d",
    "top_seller_all_time",
    "volume_90d",
    "volume_365d",
    "revenue_90d",
    "revenue_365d",
    "last_purchase_date",
    "basket_3m",
    "basket_12m",
    "status",
]


WINDOWS = ("90d", "365d", "all_time")


def seller_partials(x: DataFrame, p: FeatureParams) -> DataFrame:
    """Per (key, seller) partial aggregates of de-duplicated lines with products.

    Every column is mergeable (sums, counts, maxima, bit-or), so partials of
    disjoint line sets combine with `merge_partials` into the partials of
    their union; the incremental job keeps them as its state.
    """
    d, vol, rev = F.col("sale_date"), F.col("volume"), F.col("revenue")
    cats = p.sorted_categories
    is_fs = F.col("commodity") == F.lit(p.commodity)
    windows = {
        "90d": d >= F.lit(p.from_90d),
        "365d": d >= F.lit(p.from_365d),
        "all_time": d >= F.lit(p.since_date),
    }
    in3 = d.between(F.lit(dates.month_start(p.minus_2)), F.lit(p.ref_end))
    in12 = d.between(F.lit(dates.month_start(p.minus_11)), F.lit(p.ref_end))
    aggs = []
    for name, cond in windows.items():
        aggs += [
            F.count(F.when(cond, 1)).alias(f"n_{name}"),
            F.sum(F.when(cond, vol)).alias(f"v_{name}"),
        ]
    aggs += [
        F.sum(F.when(windows["90d"], rev)).alias("r_90d"),
        F.sum(F.when(windows["365d"], rev)).alias("r_365d"),
        F.max(F.when(is_fs, d)).alias("last_fs"),
        F.max(F.when(is_fs & in3, 1)).alias("s_3m"),
        F.max(F.when(is_fs & in12, 1)).alias("s_12m"),
        F.max(F.when(is_fs, 1)).alias("s_any"),
    ]
    for g, group in enumerate(_mask_groups(cats)):
        bit = _category_bit(F.col("category"), group)
        aggs += [
            F.bit_or(F.when(d >= F.lit(p.from_3m), bit)).alias(f"b_3m_{g}"),
            F.bit_or(F.when(d >= F.lit(p.from_12m), bit)).alias(f"b_12m_{g}"),
        ]
    return x.groupBy("tax_key", "seller").agg(*aggs)


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partial rows of the same (key, seller) into one."""
    aggs = []
    for c in partials.drop("tax_key", "seller").columns:
        if c.startswith(("n_", "v_", "r_")):
            aggs.append(F.sum(c).alias(c))
        elif c.startswith("b_"):
            aggs.append(F.bit_or(c).alias(c))
        else:
            aggs.append(F.max(c).alias(c))
    return partials.groupBy("tax_key", "seller").agg(*aggs)


def rollup_features(per_seller: DataFrame, p: FeatureParams) -> DataFrame:
    """Per-key features from per-(key, seller) partials."""
    cats = p.sorted_categories
    seller = F.col("seller")
    key_aggs = [
        F.min(
            F.when(F.col(f"n_{name}") > 0, best_seller_struct(F.col(f"v_{name}"), seller))
        ).alias(f"best_{name}")
        for name in WINDOWS
    ]
    key_aggs += [
        F.sum("v_90d").alias("volume_90d"),
        F.sum("v_365d").alias("volume_365d"),
        F.sum("r_90d").alias("revenue_90d"),
        F.sum("r_365d").alias("revenue_365d"),
        F.max("last_fs").alias("last_purchase_date"),
        F.max("s_3m").alias("s_3m"),
        F.max("s_12m").alias("s_12m"),
        F.max("s_any").alias("s_any"),
        *[F.bit_or(c).alias(c) for c in per_seller.columns if c.startswith("b_")],
    ]
    per_key = per_seller.groupBy("tax_key").agg(*key_aggs)
    return per_key.select(
        "tax_key",
        F.col("best_90d.seller").alias("top_seller_90d"),
        F.col("best_365d.seller").alias("top_seller_365d"),
        F.col("best_all_time.seller").alias("top_seller_all_time"),
        "volume_90d",
        "volume_365d",
        "revenue_90d",
        "revenue_365d",
        "last_purchase_date",
        _decode_bits("b_3m", cats).alias("basket_3m"),
        _decode_bits("b_12m", cats).alias("basket_12m"),
        status_from_flags(
            F.col("s_3m") == 1, F.col("s_12m") == 1, F.col("s_any") == 1
        ).alias("status"),
    )


def entity_features(
    sell_out: DataFrame,
    products: DataFrame,
    p: FeatureParams,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Every sales feature per key in one pass over the lines.

    Plan: de-duplicate lines on line_id, attach the product, aggregate per
    (key, seller) with window-conditional sums, bit masks of listed categories
    and status flags, then roll up per key.  The roll-up input holds one row
    per (key, seller), so the largest buyer costs as many rows as it has
    sellers.  `keys` (a DataFrame with `tax_key`) restricts the work to those
    buyers first.
    """
    lines = sale_lines(sell_out, p.as_of) if keys is None else lines_of_buyers(sell_out, keys, p.as_of)
    return rollup_features(seller_partials(with_product(lines, products), p), p)
