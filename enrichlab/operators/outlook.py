"""What buyers will do next: expected volume and time to churn.

Both read each buyer's sales month by month.  Lines are added up per buyer and month
before a buyer's months come together, so a large buyer is no longer than a small one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichlab.functions import dates
from enrichlab.operators.sales import commodity_lines, sale_lines

#: Months of history that are read.
HISTORY = 36
#: How fast a forecast may follow changes in how often a buyer buys; the past decides among these.
REACTIONS = (0.1, 0.2, 0.3, 0.5, 0.7)
#: How fast it follows the volume of the months with purchases.
SIZE_REACTION = 0.1


def monthly_history(lines: DataFrame, ref_month: int, months: int, values: dict[str, Column]) -> DataFrame:
    """Per buyer, an array for each value: one element per month, the last one for `ref_month`; null without lines."""
    age = F.lit(ref_month // 100 * 12 + ref_month % 100) - F.year("sale_date") * 12 - F.month("sale_date")
    monthly = lines.withColumn("age", age).where(F.col("age").between(0, months - 1)).groupBy("tax_key", "age").agg(
        *[value.alias(name) for name, value in values.items()])
    by_age = monthly.groupBy("tax_key").agg(F.map_from_entries(F.collect_list(F.struct("age", F.struct(*values)))).alias("by_age"))
    in_order = F.transform(F.sequence(F.lit(months - 1), F.lit(0)), lambda a: F.try_element_at("by_age", a))
    return by_age.select("tax_key", in_order.alias("months")).select("tax_key", *[F.col("months")[name].alias(name) for name in values])


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), float).reshape(len(column), -1)


def smoothed_volume(volume: np.ndarray, reaction: float) -> np.ndarray:
    """Expected volume of the month after the last column; rows are buyers, NaN is a month without lines.

    Two averages that fade with time: how often a month has purchases, which changes every
    month, and how much such a month brings, which changes only with a purchase.
    """
    bought = ~np.isnan(volume)
    volume = np.where(bought, volume, 0)
    often = bought[:, :12].mean(axis=1)
    size = volume.sum(axis=1) / np.maximum(bought.sum(axis=1), 1)
    for month in range(volume.shape[1]):
        often += reaction * (bought[:, month] - often)
        size = np.where(bought[:, month], size + SIZE_REACTION * (volume[:, month] - size), size)
    return np.maximum(often * size, 0)


def volume_forecast(sell_out: DataFrame, ref_month: int, ahead: int = 3) -> DataFrame:
    """Expected volume of every buyer of the last 12 months in each of the `ahead` months after `ref_month`.

    How fast forecasts follow changes is chosen by what would have forecast the last `ahead`
    months best.  Missing volumes count as nothing, and forecasts are never negative.
    """
    lines = sale_lines(sell_out, dates.month_end(ref_month), columns=["sale_date", "volume"])
    volume = F.sum(F.coalesce(F.col("volume").cast("double"), F.lit(0.0)))
    history = monthly_history(lines, ref_month, HISTORY, {"volume": volume})

    def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            volume = _matrix(batch["volume"])
            volume = volume[~np.isnan(volume[:, -12 - ahead : -ahead]).all(axis=1)]
            known, later = volume[:, :-ahead], np.nan_to_num(volume[:, -ahead:])
            yield pd.DataFrame({"reaction": REACTIONS, "error": [
                np.abs(later - smoothed_volume(known, r)[:, None]).sum() for r in REACTIONS]})

    tried = history.mapInPandas(errors, "reaction double, error double").groupBy("reaction").agg(F.sum("error").alias("error")).collect()
    best = min(tried, key=lambda r: (r["error"], r["reaction"]))["reaction"] if tried else REACTIONS[0]

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            volume = _matrix(batch["volume"])
            yield pd.DataFrame({"tax_key": batch["tax_key"], "forecast_volume": smoothed_volume(volume, best)})[
                ~np.isnan(volume[:, -12:]).all(axis=1)]

    months = F.array(*[F.lit(dates.shift_month(ref_month, i + 1)) for i in range(ahead)])
    return history.mapInPandas(forecast, "tax_key string, forecast_volume double").select(
        "tax_key", F.explode(months).alias("month"), "forecast_volume")


# ------------------------------------------------------------------ churn --
#: Last months of the periods in which a buyer may churn.
HORIZONS = (3, 6, 12)
#: A buyer has churned after so many months without a purchase.
SILENT = 3
CHURN_HISTORY = 48


def months_to_churn(bought: np.ndarray) -> np.ndarray:
    """For months after a purchase: the first one that ends `SILENT` months without any; 99 if none does.

    The first `SILENT` - 1 columns are the months before.
    """
    quiet = ~np.lib.stride_tricks.sliding_window_view(bought, SILENT, axis=1).any(axis=2)
    return np.where(quiet.any(axis=1), quiet.argmax(axis=1) + 1, 99)


def churn_traits(days: np.ndarray, silent: np.ndarray) -> np.ndarray:
    """What tells buyers apart at the end of the last month: how often, how regularly and how lately they bought."""
    bought = days > 0
    year = bought[:, -12:]
    known = np.maximum(np.cumsum(bought, axis=1) > 0, 0).sum(axis=1)
    runs = np.stack([~bought[:, -12 + i : days.shape[1] - 9 + i].any(axis=1) for i in range(0, 10)], axis=1)
    return np.column_stack([
        bought[:, -3:].sum(axis=1), bought[:, -6:].sum(axis=1), year.sum(axis=1), bought[:, -24:].sum(axis=1) / np.clip(known, 1, 24),
        np.log1p(days[:, -3:].sum(axis=1)), np.log1p(days[:, -12:].sum(axis=1)), np.minimum(silent, 120) / 30, runs.any(axis=1),
        np.log1p(known), year[:, :-1].sum(axis=1) - (year[:, 1:] & year[:, :-1]).sum(axis=1),
    ]).astype(float)


def _traits_at(days: np.ndarray, last: np.ndarray, back: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are active `back` months before the end, and their traits then."""
    end = days.shape[1] - back
    active = np.flatnonzero((days[:, end - SILENT : end] > 0).any(axis=1))
    # Days from each month's last purchase to the end of the period; months count 30.4 days.
    silent = last[active, :end] + np.arange(end - 1, -1, -1) * 30.4
    return active, churn_traits(days[active, max(0, end - 24) : end], np.nanmin(silent, axis=1))


def time_to_churn(sell_out: DataFrame, products: DataFrame, ref_month: int, commodity: str) -> DataFrame:
    """The chance of every active buyer to churn within 3, 6 and 12 months after `ref_month`.

    Learns from all buyers that were active at the end of earlier quarters.  Each period has
    its own chance to churn in it for those who haven't before, learnt only from quarters
    whose period has ended, so that buyers who are still active count for as long as they
    were seen.  Together the periods give chances that never fall with time.
    """
    lines = commodity_lines(sale_lines(sell_out, dates.month_end(ref_month), dedupe=False), products, commodity)
    history = monthly_history(lines, ref_month, CHURN_HISTORY, {
        "days": F.count_distinct("sale_date").cast("double"),
        "last": F.min(F.datediff(F.last_day("sale_date"), F.col("sale_date"))).cast("double"),
    }).checkpoint()

    def past(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            days, last = np.nan_to_num(_matrix(batch["days"])), _matrix(batch["last"])
            for back in range(HORIZONS[0], CHURN_HISTORY - 24 + 1, 3):
                active, traits = _traits_at(days, last, back)
                churned = months_to_churn(days[active, days.shape[1] - back - SILENT + 1 :] > 0)
                for period, (start, end) in enumerate(zip((0, *HORIZONS), HORIZONS, strict=False)):
                    if end <= back:
                        at_risk = churned > start
                        yield pd.DataFrame({
                            "period": period, "label": (churned[at_risk] <= end).astype(float), "traits": list(traits[at_risk])})

    def now(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            active, traits = _traits_at(np.nan_to_num(_matrix(batch["days"])), _matrix(batch["last"]), 0)
            yield pd.DataFrame({"tax_key": batch["tax_key"].to_numpy()[active], "traits": list(traits)})

    seen = history.mapInPandas(past, "period int, label double, traits array<double>").withColumn("features", array_to_vector("traits")).checkpoint()
    result = history.mapInPandas(now, "tax_key string, traits array<double>").withColumn("features", array_to_vector("traits"))
    labels = {r["period"]: r for r in seen.groupBy("period").agg(F.avg("label").alias("share")).collect()}
    stays = F.lit(1.0)
    for period, end in enumerate(HORIZONS):
        share = labels[period]["share"] if period in labels else 0.0
        if 0 < share < 1:
            model = LogisticRegression(regParam=1e-3, probabilityCol="p", rawPredictionCol="raw", predictionCol="found")
            fitted = model.fit(seen.where(F.col("period") == period).select("features", "label"))
            result = fitted.transform(result).withColumn(f"_{end}", vector_to_array("p")[1]).drop("p", "raw", "found")
        else:
            result = result.withColumn(f"_{end}", F.lit(float(share)))
        stays = stays * (1 - F.col(f"_{end}"))
        result = result.withColumn(f"churn_{end}m", 1 - stays)
    return result.select("tax_key", *[f"churn_{end}m" for end in HORIZONS])
