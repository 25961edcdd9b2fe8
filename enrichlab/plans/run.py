"""Run parameters shared by the jobs.

A scheduled run passes its as-of date through the Spark conf key
`enrichlab.as_of` (ISO date).  Without it, jobs use DEFAULT_AS_OF, the close
of the current sales extract, so that backfills and reruns are reproducible
rather than tied to the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from enrichlab.functions import dates
from enrichlab.operators.params import FeatureParams

DEFAULT_AS_OF = dt.date(2025, 6, 30)
AS_OF_CONF = "enrichlab.as_of"


def run_as_of(spark: SparkSession, as_of=None) -> dt.date:
    if as_of is not None:
        return dates.as_date(as_of)
    conf = spark.conf.get(AS_OF_CONF, None)
    return dates.as_date(conf) if conf else DEFAULT_AS_OF


def feature_params(spark: SparkSession, as_of=None, **kw) -> FeatureParams:
    return FeatureParams(as_of=run_as_of(spark, as_of), **kw)
