"""Estimates from stored sketches stay close to exact counts for any dates."""

import datetime as dt
import random

from pyspark.sql import functions as F

from enrichlab.functions import dates
from enrichlab.operators import history, sales
from enrichlab.plans import history as jobs
from enrichlab.sources.tables import Tables
from tests.oracle import data_dir


def test_buyers_of_any_period_are_close(spark):
    as_of = dt.date(2025, 6, 30)
    sell_out = Tables(spark, data_dir("sf0.1")).sell_out
    bought = sales.sale_lines(sell_out, as_of, dedupe=False, columns=["sale_date"]).select("tax_key", "sale_date").distinct().toPandas()
    bought["month"] = bought.sale_date.map(lambda d: d.year * 100 + d.month)
    months = sorted(bought.month.unique())
    got = {(r.from_month, r.to_month): r.buyers_approx for r in jobs.buyers_of_any_period(spark, data_dir("sf0.1")).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), found in got.items():
        exact = bought[(bought.month >= a) & (bought.month <= b)].tax_key.nunique()
        assert abs(found - exact) <= 0.05 * exact, (a, b, found, exact)
    daily = history.daily_buyers(sell_out, as_of).persist()
    rng = random.Random(5)
    for _ in range(10):
        start = dates.days_back(as_of, rng.randrange(1, 1300))
        end = start + dt.timedelta(days=rng.randrange(400))
        exact = bought[(bought.sale_date >= start) & (bought.sale_date <= end)].tax_key.nunique()
        assert abs(history.buyers_between(daily, start, end) - exact) <= 0.05 * exact
    daily.unpersist()
    assert history.buyers_between(daily.where(F.lit(False)), as_of, as_of) == 0
