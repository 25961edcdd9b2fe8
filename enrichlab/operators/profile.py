"""The 42-field business profile.

The profile starts from the master rows and left-joins only the sources that
the requested fields need (see the field catalog), so a request for names
alone never reads the sales facts.  Several lookup rows or master versions for
one key give one row per distinct combination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichlab.functions.text import yes_no
from enrichlab.operators import lookups, sales
from enrichlab.operators.params import FeatureParams
from enrichlab.plans.catalog import FIELD_NAMES, sources_for
from enrichlab.sources.tables import Tables


def entity_profile(
    t: Tables,
    p: FeatureParams,
    fields=FIELD_NAMES,
    keys: DataFrame | None = None,
) -> DataFrame:
    """tax_key plus `fields` for every master row with a non-null key.

    `keys` (a DataFrame with tax_key) restricts master rows and sale lines to
    those buyers before any shuffle, which is how request enrichment avoids
    building the profile of the whole master.
    """
    fields = list(fields)
    needed = sources_for(fields)
    master = lookups.distinct_by_key(lookups.master_fields(t.entities))
    if keys is not None:
        master = master.join(keys.select("tax_key").distinct(), "tax_key", "left_semi")
    df = master
    master_keys = master.select("tax_key").distinct()

    extra = {}
    if "suggestions" in needed:
        df = df.join(lookups.distinct_by_key(lookups.suggestions_by_key(t.suggestions)), "tax_key", "left")
        extra["suggested_basket"] = F.coalesce("suggested_basket", F.lit(""))
    if "details" in needed:
        df = df.join(lookups.distinct_by_key(lookups.details_by_key(t.entity_details)), "tax_key", "left")
    if "portfolio" in needed:
        df = df.join(lookups.distinct_by_key(lookups.current_portfolio_by_key(t.portfolio)), "tax_key", "left")
    if "scores" in needed:
        df = df.join(lookups.distinct_by_key(lookups.scores_by_key(t.scores)), "tax_key", "left")
    if "registry" in needed:
        df = df.join(lookups.distinct_by_key(lookups.registry_by_key(t.registry, t.activities, t.regions)), "tax_key", "left")
    if "ever" in needed:
        df = df.join(
            lookups.ever_in_portfolio_by_key(master_keys, t.registry, t.portfolio), "tax_key", "left"
        )
    if needed & {"features", "status"}:
        feats = sales.entity_features(t.sell_out, t.products, p, keys=keys)
        df = df.join(feats.withColumnRenamed("status", "computed_status"), "tax_key", "left")
        extra["status"] = F.coalesce("computed_status", "stored_status")
        extra["churned"] = yes_no(F.col("computed_status") == F.lit("Churn"))
    cols = [extra[f].alias(f) if f in extra else F.col(f) for f in fields]
    return df.select("tax_key", *cols).distinct()
