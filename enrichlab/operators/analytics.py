"""Analytics on buyers: RFM classes, co-purchased categories, contact groups,
basket gaps, status history and transitions, and operational reports."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichlab.functions import dates
from enrichlab.functions.keys import with_tax_key
from enrichlab.functions.text import emails_in
from enrichlab.operators import lookups, ranking, sales
from enrichlab.operators.graph import connected_components
from enrichlab.operators.params import FeatureParams
from enrichlab.session import checkpoint_root


# ------------------------------------------------------------------- RFM --
def rfm_scores(sell_out: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency and monetary value over 365 days, scored in quintiles."""
    lines = sales.sale_lines(sell_out, as_of, dates.days_back(as_of, 365), columns=["sale_date", "revenue"])
    base = lines.groupBy("tax_key").agg(
        F.datediff(F.lit(as_of), F.max("sale_date")).cast("int").alias("recency_days"),
        F.count_distinct("sale_date").alias("frequency"),
        F.sum(F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(18,2)"))).alias("monetary"),
    ).checkpoint(eager=True)
    total = F.lit(base.count())
    r = ranking.global_positions(base, [F.col("recency_days").asc(), F.col("tax_key").asc()], "i_r")
    f = ranking.global_positions(
        base.select("tax_key", "frequency"), [F.col("frequency").desc(), F.col("tax_key").asc()], "i_f"
    )
    m = ranking.global_positions(
        base.select("tax_key", "monetary"), [F.col("monetary").desc(), F.col("tax_key").asc()], "i_m"
    )
    x = r.join(f.select("tax_key", "i_f"), "tax_key").join(m.select("tax_key", "i_m"), "tax_key")
    x = x.select(
        "tax_key",
        "recency_days",
        "frequency",
        "monetary",
        ranking.quantile_score(F.col("i_r"), total).alias("r_score"),
        ranking.quantile_score(F.col("i_f"), total).alias("f_score"),
        ranking.quantile_score(F.col("i_m"), total).alias("m_score"),
    )
    return x.withColumn(
        "rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    )


# ------------------------------------------------------------ co-purchase --
def category_sets(sell_out: DataFrame, products: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Per key, the distinct non-null product categories bought in the window.

    A set is bounded by the number of categories in the product master.
    """
    lines = sales.sale_lines(sell_out, as_of, dates.add_months(as_of, -months), dedupe=False)
    x = lines.join(products.select("sku", "category").filter(F.col("category").isNotNull()), "sku", "inner")
    return x.groupBy("tax_key").agg(F.array_sort(F.collect_set("category")).alias("items"))


def frequent_category_sets(baskets: DataFrame, min_support: float, max_size: int) -> DataFrame:
    """Category sets of 2..max_size items in at least min_support of the baskets.

    Equal baskets are counted once.  Sets grow by one category at a time, only from
    frequent sets and never beyond max_size.
    """
    checkpoint_root(baskets.sparkSession)
    equal = baskets.where(F.size("items") > 0).groupBy("items").agg(F.count("*").alias("n"))
    equal = equal.withColumn("chosen", F.array().cast("array<string>")).checkpoint()
    total = equal.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    grown, found = equal, []
    for _ in range(max_size):
        later = F.filter("items", lambda x: F.coalesce(x > F.get("chosen", F.size("chosen") - 1), F.lit(True)))
        longer = grown.select("items", "n", "chosen", F.explode(later).alias("next")).select(
            "items", "n", F.concat("chosen", F.array("next")).alias("chosen")
        )
        counts = longer.groupBy("chosen").agg(F.sum("n").alias("support_count")).where(
            F.col("support_count") >= F.lit(min_support * total - 1e-9)
        ).checkpoint()
        grown = longer.join(counts, "chosen", "left_semi").checkpoint()
        found.append(counts)
    return functools.reduce(DataFrame.union, found).where(F.size("chosen") > 1).select(
        F.col("chosen").alias("items"), "support_count",
        (F.col("support_count") / F.lit(float(max(total, 1)))).alias("support"),
    )


# ---------------------------------------------------------- contact groups --
def contact_edges(details: DataFrame) -> DataFrame:
    """Distinct (key, e-mail) pairs taken from the contacts text."""
    keyed = lookups.keyed(details)
    return keyed.select("tax_key", F.explode(emails_in("contacts")).alias("email")).distinct()


def contact_groups(details: DataFrame) -> DataFrame:
    """Businesses linked by shared e-mails, however long the chain, with the smallest key as group id.

    Each business is linked to the smallest key of each of its e-mails, so a widely
    shared address adds one link per business.
    """
    pairs = contact_edges(details)
    first = pairs.groupBy("email").agg(F.min("tax_key").alias("first"))
    groups = connected_components(pairs.join(first, "email").select("tax_key", "first"), "tax_key", "first")
    sizes = groups.groupBy("component").agg(F.count("*").alias("others"))
    members = groups.union(sizes.select("component", "component")).distinct().toDF("tax_key", "group_id")
    counted = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return members.join(counted, "group_id").select("tax_key", "group_id", "group_size")


# -------------------------------------------------------------- basket gap --
def basket_gap(entities, suggestions, sell_out, products, p: FeatureParams) -> DataFrame:
    """Suggested categories not bought (among the listed ones) in the last 12 months."""
    keys = lookups.master_keys(entities)
    sug = (
        lookups.keyed(suggestions)
        .select("tax_key", F.explode("suggested_basket").alias("category"))
        .filter(F.col("category").isNotNull())
        .join(keys, "tax_key", "left_semi")
        .distinct()
    )
    bought = sales.listed_category_lines(
        sales.sale_lines(sell_out, p.as_of, p.from_12m, dedupe=False), products, p.categories
    ).select("tax_key", "category").distinct()
    flagged = sug.join(bought.withColumn("bought", F.lit(True)), ["tax_key", "category"], "left")
    out = flagged.groupBy("tax_key").agg(
        F.array_sort(F.collect_set(F.when(F.col("bought").isNull(), F.col("category")))).alias("missing"),
        F.count(F.lit(1)).alias("n_suggested"),
    )
    return out.filter(F.size("missing") > 0).select("tax_key", "missing", "n_suggested")


# ------------------------------------------------------- status over time --
def _month_index(year_month: int) -> int:
    return (year_month // 100) * 12 + (year_month % 100 - 1)


def monthly_status_history(sell_out, products, first_month: int, last_month: int, commodity: str = "FS") -> DataFrame:
    """Lifecycle status of every buyer at the end of each month in the range.

    One aggregation gives each key its purchase months (bounded by the
    calendar); each key then expands to the months of the range in which it
    had bought anything, and the status of a month is read from the set.
    """
    as_of = dates.month_end(last_month)
    lines = sales.commodity_lines(sales.sale_lines(sell_out, as_of, dedupe=False), products, commodity)
    idx = (F.year("sale_date") * 12 + F.month("sale_date") - 1).cast("int")
    per_key = lines.groupBy("tax_key").agg(F.collect_set(idx).alias("months"), F.min(idx).alias("first"))
    lo, hi = _month_index(first_month), _month_index(last_month)
    x = per_key.select(
        "tax_key",
        "months",
        F.explode(F.sequence(F.greatest(F.col("first"), F.lit(lo)), F.lit(hi))).alias("m"),
    )
    active = F.exists("months", lambda p: (p >= F.col("m") - 3) & (p <= F.col("m") - 1))
    churn = F.exists("months", lambda p: (p >= F.col("m") - 12) & (p <= F.col("m") - 1))
    month = (F.floor(F.col("m") / 12) * 100 + F.col("m") % 12 + 1).cast("int")
    return x.select(
        month.alias("month"),
        "tax_key",
        sales.status_from_flags(active, churn, F.lit(True)).alias("status"),
    )


def status_transitions(sell_out, products, as_of_a: dt.date, as_of_b: dt.date, commodity: str = "FS") -> DataFrame:
    """Buyers per pair of statuses at two dates; 'Novo' had bought nothing by the first."""
    lines = sales.sale_lines(sell_out, as_of_b, dedupe=False, columns=["sale_date", "sku"])
    statuses = sales.commodity_lines(lines, products, commodity).groupBy("tax_key").agg(
        F.coalesce(sales.lifecycle_at(FeatureParams(as_of_a)), F.lit("Novo")).alias("from_status"),
        sales.lifecycle_at(FeatureParams(as_of_b)).alias("to_status"),
    )
    return statuses.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n_buyers"))


# ------------------------------------------------------------ reports -----
def unknown_sku_report(sell_out, products) -> DataFrame:
    # Copies of a line are exact, so distinct (line, columns used) rows are lines.
    lines = (
        sell_out.select("line_id", "sku", "volume", "sale_date")
        .join(products.select("sku"), "sku", "left_anti")
        .distinct()
    )
    return lines.groupBy("sku").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("volume").alias("volume"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )


def monthly_category_sales(sell_out, products, as_of: dt.date) -> DataFrame:
    lines = sales.dedupe_lines(
        with_tax_key(sell_out.filter(F.col("sale_date") <= F.lit(as_of))),
        ["line_id", "tax_key", "sale_date", "sku", "volume", "revenue"],
    )
    x = sales.with_product(lines, products)
    return x.groupBy(
        dates.year_month("sale_date").alias("sale_month"), "commodity", "category"
    ).agg(
        F.sum("volume").alias("volume"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("tax_key").alias("n_buyers"),
    )


def approx_distinct_buyers_by_seller(sell_out, as_of: dt.date, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per (sale month, seller).

    Copies of a line share the buyer, so no de-duplication shuffle is needed.
    """
    lines = sales.sale_lines(sell_out, as_of, dedupe=False)
    return lines.groupBy(dates.year_month("sale_date").alias("sale_month"), "seller").agg(
        F.approx_count_distinct("tax_key", rsd=rsd).alias("buyers_approx")
    )


def approx_volume_quantiles_by_segment(sell_out, entities, as_of: dt.date, accuracy: int = 10000) -> DataFrame:
    tv = sales.trailing_volume(sell_out, as_of).filter(F.col("volume_365d").isNotNull())
    seg = lookups.keyed(entities).select("tax_key", F.upper(F.trim("segment")).alias("segment")).distinct()
    x = tv.join(seg, "tax_key")
    q = F.percentile_approx("volume_365d", [0.5, 0.9], accuracy)
    return x.groupBy("segment").agg(F.count(F.lit(1)).alias("n_buyers"), q.alias("q")).select(
        "segment",
        "n_buyers",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
    )


def seller_reach(sell_out, as_of: dt.date) -> DataFrame:
    """Per seller that leads some buyers over 365 days: those buyers and their volume."""
    lines = sales.sale_lines(sell_out, as_of, dates.days_back(as_of, 365), columns=["seller", "volume"])
    per_seller = lines.groupBy("tax_key", "seller").agg(F.sum("volume").alias("v"))
    x = per_seller.groupBy("tax_key").agg(
        F.min(sales.best_seller_struct(F.col("v"), F.col("seller"))).alias("best"), F.sum("v").alias("volume_365d")
    )
    agg = x.groupBy(F.col("best.seller").alias("seller")).agg(
        F.count(F.lit(1)).alias("n_buyers"),
        F.sum("best.volume").cast("decimal(38,3)").alias("led_volume"),
        F.sum("volume_365d").cast("decimal(38,3)").alias("buyers_volume"),
    )
    share = F.when(
        F.col("buyers_volume").isNotNull() & (F.col("buyers_volume") != 0),
        F.col("led_volume").cast("double") / F.col("buyers_volume").cast("double"),
    )
    return agg.withColumn("share", share)


def top_seller_changes(sell_out, as_of: dt.date) -> DataFrame:
    """Buyers whose leading seller over 90 days differs from the one over 365 days."""
    lines = sales.sale_lines(
        sell_out, as_of, dates.days_back(as_of, 365), columns=["sale_date", "seller", "volume"]
    )
    recent = F.col("sale_date") >= F.lit(dates.days_back(as_of, 90))
    per_seller = lines.groupBy("tax_key", "seller").agg(
        F.count(F.when(recent, 1)).alias("n_90d"),
        F.sum(F.when(recent, F.col("volume"))).alias("v_90d"),
        F.sum("volume").alias("v_365d"),
    )
    seller = F.col("seller")
    best = per_seller.groupBy("tax_key").agg(
        F.min(F.when(F.col("n_90d") > 0, sales.best_seller_struct(F.col("v_90d"), seller))).alias("now"),
        F.min(sales.best_seller_struct(F.col("v_365d"), seller)).alias("year"),
    )
    return best.where(F.col("now").isNotNull() & ~F.col("now.seller").eqNullSafe(F.col("year.seller"))).select(
        "tax_key", F.col("now.seller").alias("seller_90d"), F.col("year.seller").alias("seller_365d"),
        F.col("now.volume").alias("volume_90d"),
    )


def status_rows(entities, sell_out, products, p: FeatureParams) -> DataFrame:
    """Per master row: key, state, normalized segment, final status and churned."""
    from enrichlab.functions.text import yes_no

    computed = sales.lifecycle_from_lines(sell_out, products, p).withColumnRenamed("status", "computed")
    rows = lookups.keyed(entities).select(
        "tax_key", "state", F.upper(F.trim("segment")).alias("segment"), "stored_status"
    )
    return rows.join(computed, "tax_key", "left").select(
        "tax_key",
        "state",
        "segment",
        F.coalesce("computed", "stored_status").alias("status"),
        yes_no(F.col("computed") == F.lit("Churn")).alias("churned"),
    )


def lifecycle_status_counts(entities, sell_out, products, p: FeatureParams) -> DataFrame:
    x = status_rows(entities, sell_out, products, p).distinct()
    return x.groupBy("state", "segment", "status").agg(
        F.count_distinct("tax_key").alias("n_businesses"),
        F.count_distinct(F.when(F.col("churned") == F.lit("Sim"), F.col("tax_key"))).alias("n_churned"),
    )


def churned_by_consultant(entities, portfolio, sell_out, products, p: FeatureParams) -> DataFrame:
    current = lookups.current_portfolio_by_key(portfolio).select("tax_key", "consultant").distinct()
    churned = sales.entity_features(sell_out, products, p).where("status = 'Churn'")
    return current.join(lookups.master_keys(entities), "tax_key", "left_semi").join(churned, "tax_key").select(
        "consultant", "tax_key", "last_purchase_date", F.col("volume_365d").cast("decimal(28,3)").alias("volume_365d")
    )


def portfolio_coverage(entities, portfolio, registry, activities, regions, sell_out, products, p) -> DataFrame:
    st = status_rows(entities, sell_out, products, p).filter(F.col("status").isin("Ativo", "Churn"))
    biz = st.select("tax_key", "status").distinct()
    covered = (
        lookups.current_portfolio_by_key(portfolio)
        .filter(F.col("consultant").isNotNull())
        .select("tax_key")
        .distinct()
        .withColumn("covered", F.lit(True))
    )
    reg = lookups.attach(lookups.master_keys(entities), lookups.registry_by_key(registry, activities, regions))
    region = reg.select("tax_key", "sales_region").distinct()
    x = biz.join(region, "tax_key", "left").join(covered, "tax_key", "left")
    out = x.groupBy("sales_region", "status").agg(
        F.count_distinct("tax_key").alias("n_businesses"),
        F.count_distinct(F.when(F.col("covered"), F.col("tax_key"))).alias("n_covered"),
    )
    return out.withColumn("coverage", (F.col("n_covered") / F.col("n_businesses")).cast("double"))


LOOKUP_SOURCES = ["entity_details", "portfolio", "scores", "suggestions", "registry"]


def lookup_key_coverage(tables) -> DataFrame:
    """Per lookup source: rows, NULL keys, keys, raw and normalized matches, repeated keys.

    A spelling has exactly one key, so per-key counts of matched spellings
    add up to the distinct matched spellings; two aggregations, no joins of
    aggregates.
    """
    from enrichlab.operators.requests import union_all

    ent = with_tax_key(tables.entities)
    raw_ids = ent.select(F.col("tax_id").alias("spelling")).distinct().withColumn("raw_hit", F.lit(True))
    ent_keys = ent.filter(F.col("tax_key").isNotNull()).select("tax_key").distinct().withColumn("key_hit", F.lit(True))
    parts = []
    for name in LOOKUP_SOURCES:
        df = with_tax_key(getattr(tables, name)).select(F.col("tax_id").cast("string").alias("spelling"), "tax_key")
        x = df.join(raw_ids, "spelling", "left").join(ent_keys, "tax_key", "left")
        per_key = x.groupBy("tax_key").agg(
            F.count(F.lit(1)).alias("c"),
            F.count_distinct(F.when(F.col("raw_hit"), F.col("spelling"))).alias("raw"),
            F.max("key_hit").alias("key_hit"),
        )
        has_key = F.col("tax_key").isNotNull()
        parts.append(
            per_key.agg(
                F.sum("c").alias("n_rows"),
                F.coalesce(F.sum(F.when(~has_key, F.col("c"))), F.lit(0)).alias("n_null_key"),
                F.count(F.when(has_key, 1)).alias("n_keys"),
                F.coalesce(F.sum("raw"), F.lit(0)).alias("n_matched_raw"),
                F.count(F.when(has_key & F.col("key_hit"), 1)).alias("n_matched_key"),
                F.count(F.when(has_key & (F.col("c") > 1), 1)).alias("n_dup_keys"),
            ).select(F.lit(name).alias("source"), "*")
        )
    return union_all(parts).select(
        "source", *[F.col(c).cast("long").alias(c) for c in
                    ["n_rows", "n_null_key", "n_keys", "n_matched_raw", "n_matched_key", "n_dup_keys"]]
    )


ENTITY_COMPARED = [
    "segment", "sub_segment", "eotm_class", "churn_risk", "rfm_class", "stored_status", "state",
    "mesoregion", "city", "postcode", "district", "street", "street_number", "main_distributor",
    "nearest_distributor", "micro_flag", "focus_flag", "active_flag", "potential_flag", "cfs_flag",
]


def master_conflicts(entities) -> DataFrame:
    """Keys whose master rows differ, and the columns that differ (sorted)."""
    versions = lookups.keyed(entities).select("tax_key", *ENTITY_COMPARED).distinct()
    counts = versions.groupBy("tax_key").agg(F.count(F.lit(1)).alias("n_versions")).filter(F.col("n_versions") >= 2)
    conflicted = versions.join(counts.select("tax_key"), "tax_key", "left_semi")
    cols = sorted(ENTITY_COMPARED)
    per_col = conflicted.groupBy("tax_key").agg(
        *[F.count_distinct(F.struct(F.col(c))).alias(f"d_{c}") for c in cols]
    )
    differing = F.array_compact(F.array(*[F.when(F.col(f"d_{c}") > 1, F.lit(c)) for c in cols]))
    return per_col.join(counts, "tax_key").select("tax_key", "n_versions", differing.alias("differing"))


# ------------------------------------------------------- added reports ----
def consultant_summary(entities, portfolio, sell_out, products, p: FeatureParams) -> DataFrame:
    """Per current consultant and final status: businesses, 365-day volume and revenue.

    A business with several statuses (master versions) counts under each; its
    sales totals count once per (consultant, status).
    """
    current = lookups.current_portfolio_by_key(portfolio).select("tax_key", "consultant").distinct()
    totals = sales.entity_features(sell_out, products, p).select(
        "tax_key", F.col("status").alias("computed"), "volume_365d", "revenue_365d"
    )
    final = lookups.keyed(entities).select("tax_key", "stored_status").join(totals, "tax_key", "left").select(
        "tax_key", F.coalesce("computed", "stored_status").alias("status"), "volume_365d", "revenue_365d"
    )
    x = current.join(final.distinct(), "tax_key")
    return x.groupBy("consultant", "status").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.sum("volume_365d").cast("decimal(38,3)").alias("volume_365d"),
        F.sum("revenue_365d").cast("decimal(38,2)").alias("revenue_365d"),
    )


FEATURE_FIELDS = [
    "top_seller_90d", "top_seller_365d", "top_seller_all_time", "volume_90d", "volume_365d",
    "revenue_90d", "revenue_365d", "last_purchase_date", "basket_3m", "basket_12m", "status",
]


def feature_changes(sell_out, products, as_of_a: dt.date, as_of_b: dt.date) -> DataFrame:
    """Per buyer, the sales features whose values differ between two as-of dates.

    A buyer absent at one date counts with all features NULL there.
    """
    a = sales.entity_features(sell_out, products, FeatureParams(as_of_a))
    b = sales.entity_features(sell_out, products, FeatureParams(as_of_b))
    a = a.select("tax_key", *[F.col(c).alias(f"a_{c}") for c in FEATURE_FIELDS])
    x = b.join(a, "tax_key", "full")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"a_{c}")), F.lit(c)) for c in FEATURE_FIELDS])
    )
    return x.select("tax_key", changed.alias("changed"), F.col("a_status").alias("status_a"), F.col("status").alias("status_b")).filter(
        F.size("changed") > 0
    )
