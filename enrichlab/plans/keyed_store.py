"""Master and lookups written once as tables bucketed by the canonical key.

The profile joins the master to six lookups on tax_key.  Written with
`bucketBy(n, "tax_key")`, tables with the same bucket count join bucket by
bucket: no lookup is shuffled again when profiles are built day after day,
and only the per-run sales features move.  The tables live in the session
catalog (a metastore on a cluster) with their files under `root`.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlab.functions.text import yes_no
from enrichlab.operators import lookups, sales
from enrichlab.operators.params import FeatureParams
from enrichlab.plans.catalog import FIELD_NAMES
from enrichlab.sources.tables import Tables

DEFAULT_BUCKETS = 64


def store_frames(t: Tables) -> dict[str, DataFrame]:
    keys = lookups.master_keys(t.entities)
    return {
        "master": lookups.master_fields(t.entities),
        "suggestions": lookups.suggestions_by_key(t.suggestions),
        "details": lookups.details_by_key(t.entity_details),
        "portfolio": lookups.current_portfolio_by_key(t.portfolio),
        "scores": lookups.scores_by_key(t.scores),
        "registry": lookups.registry_by_key(t.registry, t.activities, t.regions),
        "ever": lookups.ever_in_portfolio_by_key(keys, t.registry, t.portfolio),
    }


def write_keyed_store(t: Tables, root: str, prefix: str = "keyed", buckets: int = DEFAULT_BUCKETS) -> list[str]:
    """Write every keyed relation as a bucketed, key-sorted table; returns table names."""
    names = []
    for name, df in store_frames(t).items():
        table = f"{prefix}_{name}"
        (
            df.write.mode("overwrite")
            .bucketBy(buckets, "tax_key")
            .sortBy("tax_key")
            .option("path", posixpath.join(root, name))
            .saveAsTable(table)
        )
        names.append(table)
    return names


def profile_from_store(spark: SparkSession, t: Tables, p: FeatureParams, prefix: str = "keyed") -> DataFrame:
    """The full profile from the bucketed tables plus this run's sales features."""
    names = ["master", "suggestions", "details", "portfolio", "scores", "registry", "ever"]
    tab = {n: spark.table(f"{prefix}_{n}") for n in names}
    df = tab["master"]
    for n in names[1:]:
        df = df.join(tab[n], "tax_key", "left")
    feats = sales.entity_features(t.sell_out, t.products, p).withColumnRenamed("status", "computed_status")
    df = df.join(feats, "tax_key", "left")
    extra = {
        "suggested_basket": F.coalesce("suggested_basket", F.lit("")),
        "status": F.coalesce("computed_status", "stored_status"),
        "churned": yes_no(F.col("computed_status") == F.lit("Churn")),
    }
    cols = [extra[f].alias(f) if f in extra else F.col(f) for f in FIELD_NAMES]
    return df.select("tax_key", *cols).distinct()
