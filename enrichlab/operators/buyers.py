"""Buyers over time and by territory: retention, overdue buyers, consultants' sales, prospects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichlab.functions import dates
from enrichlab.operators import lookups, sales
from enrichlab.operators.history import assignment_stretches


def buyer_retention(sell_out: DataFrame, as_of: dt.date) -> DataFrame:
    """Per month of first purchase, the buyers that still buy in each later month.

    A buyer's set of months is bounded by the calendar.
    """
    month = F.year("sale_date") * 12 + F.month("sale_date") - 1
    buyers = sales.sale_lines(sell_out, as_of, dedupe=False, columns=["sale_date"]).groupBy("tax_key").agg(
        F.collect_set(month).alias("months")
    )
    start = F.array_min("months")
    active = buyers.select(start.alias("start"), F.explode("months").alias("month")).groupBy("start", "month").agg(
        F.count("*").alias("n_buyers")
    )
    sizes = active.where("month = start").select("start", F.col("n_buyers").alias("cohort_size"))
    return active.join(sizes, "start").select(
        (F.floor(F.col("start") / 12) * 100 + F.col("start") % 12 + 1).cast("int").alias("cohort"),
        (F.col("month") - F.col("start")).cast("int").alias("months_since"),
        "cohort_size", "n_buyers",
        (F.col("n_buyers") / F.col("cohort_size")).alias("retention"),
    )


def overdue_buyers(sell_out: DataFrame, as_of: dt.date) -> DataFrame:
    """Buyers of the last 365 days that have been silent for longer than ever before.

    A buyer's set of purchase dates is bounded by the calendar.
    """
    recent = F.col("sale_date") >= F.lit(dates.days_back(as_of, 365))
    lines = sales.sale_lines(sell_out, as_of, columns=["sale_date", "volume"])
    buyers = lines.groupBy("tax_key").agg(
        F.array_sort(F.collect_set("sale_date")).alias("days"),
        F.sum(F.when(recent, F.col("volume"))).cast("decimal(28,3)").alias("volume_365d"),
    )
    gaps = F.transform(F.slice("days", 2, F.size("days")), lambda day, i: F.datediff(day, F.get("days", i)))
    last = F.element_at("days", -1)
    return buyers.where(F.size("days") >= 2).select(
        "tax_key", last.alias("last_purchase_date"), F.datediff(F.lit(as_of), last).alias("days_silent"),
        F.array_max(gaps).alias("longest_gap"), "volume_365d",
    ).where("days_silent > longest_gap AND days_silent <= 365")


def consultant_sales_history(sell_out: DataFrame, portfolio: DataFrame, as_of: dt.date) -> DataFrame:
    """Monthly sales credited to every consultant who held the buyer on the day of sale.

    Lines are summed per buyer and day before the join, so a large buyer brings at
    most one row per day to it.  A consultant's stretches with a buyer don't overlap, so
    the joined rows need no DISTINCT and shrink at once to one per buyer and month.
    """
    lines = sales.sale_lines(sell_out, as_of, columns=["sale_date", "volume", "revenue"])
    days = lines.groupBy("tax_key", "sale_date").agg(
        F.sum("volume").alias("volume"), F.sum("revenue").alias("revenue"), F.count("*").alias("n_lines")
    )
    held = assignment_stretches(portfolio, as_of).withColumnRenamed("tax_key", "held_key")
    covers = (
        (F.col("tax_key") == F.col("held_key")) & (F.col("sale_date") >= F.col("start")) & (F.col("sale_date") < F.col("end"))
    )
    sums = [F.sum(c).alias(c) for c in ("volume", "revenue", "n_lines")]
    credited = days.join(held, covers, "left").groupBy(
        "tax_key", dates.year_month("sale_date").alias("sale_month"), "consultant"
    ).agg(*sums)
    return credited.groupBy("sale_month", "consultant").agg(
        F.sum("volume").cast("decimal(28,3)").alias("volume"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("n_lines").alias("n_lines"),
        F.count("*").alias("n_buyers"),
    )


def prospect_businesses(registry: DataFrame, activities: DataFrame, regions: DataFrame, entities: DataFrame,
                        sell_out: DataFrame, as_of: dt.date, status: str = "ATIVA") -> DataFrame:
    """Registered businesses outside the master that never bought, with the number of similar buyers nearby.

    Similar buyers bought in the last 365 days and share activity and sales region.
    """
    recent = F.col("sale_date").between(F.lit(dates.days_back(as_of, 365)), F.lit(as_of))
    buyers = lookups.keyed(sell_out).groupBy("tax_key").agg(F.max(recent).alias("recent"))
    peers = (
        lookups.registry_by_key(registry, activities, regions)
        .join(buyers.where("recent"), "tax_key", "left_semi")
        .groupBy("activity", "sales_region").agg(F.count_distinct("tax_key").alias("peers"))
    )
    prospects = (
        lookups.registry_by_key(registry.where(F.col("registration_status") == status), activities, regions)
        .join(lookups.master_keys(entities), "tax_key", "left_anti")
        .join(buyers, "tax_key", "left_anti")
        .distinct()
    )
    known = F.col("activity").isNotNull() & F.col("sales_region").isNotNull()
    return prospects.join(peers, ["activity", "sales_region"], "left").select(
        "tax_key", "activity", "sales_region", F.when(known, F.coalesce("peers", F.lit(0))).alias("peer_buyers")
    )


def changed_fields(before: DataFrame, after: DataFrame, fields: list[str]) -> DataFrame:
    """Per tax_key, the fields whose sets of distinct values differ between two profiles.

    Null counts as a value; a business that one profile lacks has empty sets there.
    """
    rows = before.select("tax_key", *fields, F.lit(False).alias("_after")).unionByName(
        after.select("tax_key", *fields, F.lit(True).alias("_after"))
    )

    def values(field: str, side: str):
        return F.array_sort(F.array_distinct(F.transform(side, lambda row: F.struct(row[field]))))

    new, row = F.col("_after"), F.struct(*fields)
    sides = rows.groupBy("tax_key").agg(
        F.collect_set(F.when(~new, row)).alias("_old"), F.collect_set(F.when(new, row)).alias("_new")
    )
    changed = [F.when(values(f, "_old") != values(f, "_new"), F.lit(f)) for f in fields]
    return sides.select("tax_key", F.array_compact(F.array(*changed)).alias("changed")).where(F.size("changed") > 0)
