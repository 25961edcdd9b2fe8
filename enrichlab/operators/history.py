"""Reports on how sales and assignments developed: completeness, gaps, category order, buyers of any period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichlab.functions import dates
from enrichlab.functions.keys import with_tax_key
from enrichlab.operators.sales import sale_lines

#: Registers of a sketch as a power of two: estimates are off by about half a percent.
SKETCH_BITS = 15


def _month_number(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _year_month(number: Column | str) -> Column:
    number = F.col(number) if isinstance(number, str) else number
    return (F.floor(number / 12) * 100 + number % 12 + 1).cast("int")


def sales_completeness(sell_out: DataFrame, ref_month: int) -> DataFrame:
    """How much of each sale month was loaded by the end of each later month, up to `ref_month`."""
    end = dates.month_end(ref_month)
    lines = sale_lines(sell_out, end, columns=["sale_date", "loaded_at", "volume"])
    # Days of UTC, whatever the time zone of the session.
    loaded = F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(F.unix_timestamp("loaded_at") / 86400).cast("int"))
    by_lag = (
        lines.withColumn("loaded_on", loaded).where(F.col("loaded_on") <= F.lit(end))
        .groupBy(_month_number("sale_date").alias("month"), F.greatest(_month_number("loaded_on") - _month_number("sale_date"), F.lit(0)).alias("months_after"))
        .agg(F.count("*").alias("n"), F.sum("volume").alias("v"))
    )
    last = F.lit(ref_month // 100 * 12 + ref_month % 100 - 1)
    every = by_lag.select("month").distinct().select("month", F.explode(F.sequence(F.lit(0), last - F.col("month"))).alias("months_after"))
    # The windows hold one row per calendar month.
    so_far = Window.partitionBy("month").orderBy("months_after")
    return every.join(by_lag, ["month", "months_after"], "left").select(
        _year_month("month").alias("sale_month"), "months_after",
        F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("n_lines"), F.sum("v").over(so_far).cast("decimal(28,3)").alias("volume"),
        (F.coalesce(F.sum("n").over(so_far), F.lit(0)) / F.sum("n").over(Window.partitionBy("month"))).alias("share_loaded"))


def assignment_stretches(portfolio: DataFrame, as_of: dt.date) -> DataFrame:
    """The days up to `as_of` on which a consultant held a business: from `start` to before `end`.

    Overlapping and adjoining rows of one consultant make one stretch, so that each day lies in one at most.
    """
    after = F.lit(as_of + dt.timedelta(days=1))
    held = (
        with_tax_key(portfolio).where("tax_key IS NOT NULL AND consultant IS NOT NULL")
        .select("tax_key", "consultant", F.col("assigned_on").alias("start"), F.least(F.coalesce("released_on", after), after).alias("end"))
        .where("start < end").distinct()
    )
    own = Window.partitionBy("tax_key", "consultant").orderBy("start", "end")
    before = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    return (
        held.withColumn("new", F.when(F.col("start") <= before, 0).otherwise(1)).withColumn("stretch", F.sum("new").over(own))
        .groupBy("tax_key", "consultant", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def assignment_gaps(portfolio: DataFrame, sell_out: DataFrame, as_of: dt.date) -> DataFrame:
    """Periods in which a business had no consultant after its first one, or several at once, with its sales then."""
    after = F.lit(as_of + dt.timedelta(days=1))
    stretches = assignment_stretches(portfolio, as_of)
    # Between two changes the number of consultants stays the same.
    changes = stretches.select("tax_key", F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("step")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("step")))).alias("c"))
    days = Window.partitionBy("tax_key").orderBy("from_date")
    kind = F.when(F.col("n") == 0, "none").when(F.col("n") > 1, "several").otherwise("one")
    spans = (
        changes.groupBy("tax_key", F.col("c.day").alias("from_date")).agg(F.sum("c.step").alias("step"))
        .withColumn("n", F.sum("step").over(days)).withColumn("kind", kind)
        .withColumn("next", F.coalesce(F.lead("from_date").over(days), after))
        .withColumn("previous", F.lag("kind").over(days))
    )
    runs = (
        spans.withColumn("run", F.sum(F.when(F.col("kind") == F.col("previous"), 0).otherwise(1)).over(days))
        .groupBy("tax_key", "run", "kind").agg(F.min("from_date").alias("from_date"), F.date_sub(F.max("next"), 1).alias("to_date"))
        .where("kind != 'one' AND from_date <= to_date").drop("run")
    )
    present = runs.join(stretches.select("tax_key", "consultant", "start", "end"), "tax_key").where("start <= to_date AND end > from_date")
    names = present.groupBy("tax_key", "from_date").agg(F.array_sort(F.collect_set("consultant")).alias("consultants"))
    daily = sale_lines(sell_out, as_of, columns=["sale_date", "volume"]).groupBy("tax_key", "sale_date").agg(F.sum("volume").alias("v"))
    sold = (
        runs.join(daily, "tax_key").where("sale_date BETWEEN from_date AND to_date")
        .groupBy("tax_key", "from_date").agg(F.sum("v").cast("decimal(28,3)").alias("volume"))
    )
    return runs.join(names, ["tax_key", "from_date"], "left").join(sold, ["tax_key", "from_date"], "left").select(
        "tax_key", "from_date", "to_date", "kind",
        F.when(F.col("kind") == "several", F.col("consultants")).otherwise(F.array().cast("array<string>")).alias("consultants"), "volume")


def category_sequences(sell_out: DataFrame, products: DataFrame, as_of: dt.date, min_support: float = 0.01, max_length: int = 3) -> DataFrame:
    """Orders in which at least `min_support` of all buyers took up categories.

    Buyers who took up the same categories in the same order count as one row with their
    number.  Sequences grow by one category at a time, and only those that enough buyers
    follow go on.
    """
    named = products.where("category IS NOT NULL AND sku IS NOT NULL").select("sku", "category")
    first = (
        sale_lines(sell_out, as_of, dedupe=False, columns=["sale_date", "sku"]).join(named, "sku")
        .groupBy("tax_key", "category").agg(F.min("sale_date").alias("day"))
    )
    # Days become places, so that buyers with the same order are alike.
    day = F.dense_rank().over(Window.partitionBy("tax_key").orderBy("day"))
    orders = (
        first.withColumn("place", day).groupBy("tax_key").agg(F.array_sort(F.collect_list(F.struct("place", "category"))).alias("taken"))
        .groupBy("taken").agg(F.count("*").alias("n")).checkpoint()
    )
    n_buyers = orders.agg(F.sum("n")).first()[0] or 0
    grown = orders.select("taken", "n", F.explode("taken").alias("last")).select(
        "taken", "n", F.col("last.place").alias("place"), F.array("last.category").alias("sequence"))
    shorter = grown.groupBy("sequence").agg(F.sum("n").alias("support_count"))
    found = []
    for _ in range(max_length - 1):
        grown = grown.select("taken", "n", "place", "sequence", F.explode("taken").alias("next")).where("next.place > place").select(
            "taken", "n", F.col("next.place").alias("place"), F.concat("sequence", F.array("next.category")).alias("sequence"))
        counts = grown.groupBy("sequence").agg(F.sum("n").alias("support_count")).where(F.col("support_count") >= F.lit(min_support) * n_buyers).checkpoint()
        found.append(
            counts.withColumn("start", F.slice("sequence", 1, F.size("sequence") - 1))
            .join(shorter.select(F.col("sequence").alias("start"), F.col("support_count").alias("before")), "start")
            .select("sequence", "support_count", (F.col("support_count") / n_buyers).alias("support"), (F.col("support_count") / F.col("before")).alias("confidence")))
        grown, shorter = grown.join(counts.select("sequence"), "sequence", "left_semi"), counts
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def daily_buyers(sell_out: DataFrame, as_of: dt.date) -> DataFrame:
    """Per sale date, a sketch of its distinct buyers that merges with those of other days."""
    return sale_lines(sell_out, as_of, dedupe=False, columns=["sale_date"]).groupBy("sale_date").agg(
        F.hll_sketch_agg("tax_key", SKETCH_BITS).alias("buyers"))


def buyers_between(daily: DataFrame, start: dt.date, end: dt.date) -> int:
    """About how many distinct buyers bought from `start` through `end`."""
    merged = daily.where(F.col("sale_date").between(F.lit(start), F.lit(end))).agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")))
    return merged.first()[0] or 0


def buyers_of_any_period(daily: DataFrame) -> DataFrame:
    """About how many distinct buyers each range of months has, from daily sketches alone."""
    monthly = daily.groupBy(dates.year_month("sale_date").alias("to_month")).agg(F.hll_union_agg("buyers").alias("buyers"))
    starts = monthly.select(F.col("to_month").alias("from_month"))
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    # One row per pair of calendar months.
    return starts.join(F.broadcast(monthly), F.col("from_month") <= F.col("to_month")).select(
        "from_month", "to_month", F.hll_union_agg("buyers").over(so_far).alias("buyers")
    ).select("from_month", "to_month", F.hll_sketch_estimate("buyers").alias("buyers_approx"))
