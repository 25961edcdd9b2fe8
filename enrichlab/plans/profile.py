"""Jobs over the business master and its lookups, and the full profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlab.functions.keys import with_tax_key
from enrichlab.functions.text import yes_no
from enrichlab.operators import lookups, profile, sales
from enrichlab.operators.requests import union_all
from enrichlab.plans.catalog import FIELD_NAMES
from enrichlab.plans.features import ENTITY_FEATURES_SQL, KEY_SQL, LIFECYCLE_STATUS_SQL
from enrichlab.plans.run import feature_params
from enrichlab.sources.tables import Tables

KEY_SOURCES = ["sell_out", "entities", "entity_details", "portfolio", "scores", "suggestions", "registry"]


def canonical_tax_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored tax-id spelling per source with its canonical key."""
    t = Tables(spark, data_dir)
    parts = []
    for name in KEY_SOURCES:
        df = getattr(t, name)
        spelling = F.col("tax_id").cast("string")
        parts.append(
            df.select(F.lit(name).alias("source"), spelling.alias("spelling"))
            .filter(F.col("spelling").isNotNull())
            .groupBy("source", "spelling")
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
    out = union_all(parts)
    return with_tax_key(out, "spelling").select("source", "spelling", "tax_key", "n_rows")


CANONICAL_TAX_ID_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS source, CAST(tax_id AS VARCHAR) AS spelling, "
    f"{KEY_SQL.format(c='CAST(tax_id AS VARCHAR)')} AS tax_key, count(*) AS n_rows "
    f"FROM {s} WHERE tax_id IS NOT NULL GROUP BY tax_id"
    for s in KEY_SOURCES
)

ENTITY_KEYS_SQL = f"SELECT DISTINCT {KEY_SQL.format(c='tax_id')} AS tax_key FROM entities WHERE {KEY_SQL.format(c='tax_id')} IS NOT NULL"


def decoded_entity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master's five Y/N flags as 'Sim'/'Não', one row per master row."""
    return lookups.decoded_flags(Tables(spark, data_dir).entities)


DECODED_ENTITY_FLAGS_SQL = "SELECT tax_id, " + ", ".join(
    f"CASE WHEN {src} = 'Y' THEN 'Sim' ELSE 'Não' END AS {dst}"
    for dst, src in lookups.FLAG_FIELDS.items()
) + " FROM entities"


def full_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street and number of each master row joined by ' - '."""
    return lookups.addresses(Tables(spark, data_dir).entities)


FULL_ADDRESS_SQL = "SELECT tax_id, concat_ws(' - ', street, street_number) AS address FROM entities"


def entity_details_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade name, legal name and contacts per master key."""
    t = Tables(spark, data_dir)
    return lookups.attach(lookups.master_keys(t.entities), lookups.details_by_key(t.entity_details))


ENTITY_DETAILS_LOOKUP_SQL = f"""
WITH k AS ({ENTITY_KEYS_SQL}),
d AS (SELECT {KEY_SQL.format(c='tax_id')} AS tax_key, trade_name, legal_name, contacts FROM entity_details)
SELECT DISTINCT k.tax_key, d.trade_name, d.legal_name, d.contacts FROM k LEFT JOIN d USING (tax_key)
"""


def registry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity text and sales region per master key, through the registry."""
    t = Tables(spark, data_dir)
    return lookups.attach(
        lookups.master_keys(t.entities), lookups.registry_by_key(t.registry, t.activities, t.regions)
    )


REGISTRY_LOOKUP_SQL = f"""
WITH k AS ({ENTITY_KEYS_SQL}),
r AS (SELECT {KEY_SQL.format(c='tax_id')} AS tax_key, activity_code, city_code FROM registry)
SELECT DISTINCT k.tax_key, a.activity, g.sales_region
FROM k LEFT JOIN r USING (tax_key) LEFT JOIN activities a ON r.activity_code = a.activity_code
LEFT JOIN regions g ON r.city_code = g.city_code
"""


def suggested_basket_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested basket per stored master id, matched exactly."""
    t = Tables(spark, data_dir)
    return lookups.suggested_basket_exact(t.entities, t.suggestions)


SUGGESTED_BASKET_LOOKUP_SQL = """
SELECT e.tax_id, coalesce(array_to_string(list_filter(s.suggested_basket, lambda x: x IS NOT NULL), ' | '), '') AS suggested_basket
FROM (SELECT DISTINCT tax_id FROM entities) e LEFT JOIN suggestions s ON e.tax_id = s.tax_id
"""


def ever_in_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each master key was ever in a portfolio, tested through the registry."""
    t = Tables(spark, data_dir)
    return lookups.ever_in_portfolio_by_key(lookups.master_keys(t.entities), t.registry, t.portfolio)


EVER_IN_PORTFOLIO_SQL = f"""
WITH k AS ({ENTITY_KEYS_SQL})
SELECT k.tax_key, CASE WHEN k.tax_key IN (SELECT {KEY_SQL.format(c='tax_id')} FROM registry WHERE {KEY_SQL.format(c='tax_id')} IS NOT NULL)
  AND k.tax_key IN (SELECT {KEY_SQL.format(c='tax_id')} FROM portfolio WHERE {KEY_SQL.format(c='tax_id')} IS NOT NULL)
  THEN 'Sim' ELSE 'Não' END AS ever_in_portfolio
FROM k
"""


def current_portfolio_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current consultant, cluster and portfolio id per master key."""
    t = Tables(spark, data_dir)
    return lookups.attach(lookups.master_keys(t.entities), lookups.current_portfolio_by_key(t.portfolio))


CURRENT_PORTFOLIO_LOOKUP_SQL = f"""
WITH k AS ({ENTITY_KEYS_SQL}),
p AS (SELECT {KEY_SQL.format(c='tax_id')} AS tax_key, consultant, portfolio_cluster, tax_id AS portfolio_tax_id
      FROM portfolio WHERE released_on IS NULL)
SELECT DISTINCT k.tax_key, p.consultant, p.portfolio_cluster, p.portfolio_tax_id FROM k LEFT JOIN p USING (tax_key)
"""


def score_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win score and potential SKU count per master key (numeric ids of scores)."""
    t = Tables(spark, data_dir)
    return lookups.attach(lookups.master_keys(t.entities), lookups.scores_by_key(t.scores))


SCORE_LOOKUP_SQL = f"""
WITH k AS ({ENTITY_KEYS_SQL}),
s AS (SELECT {KEY_SQL.format(c='CAST(tax_id AS VARCHAR)')} AS tax_key, win_score, potential_sku_count FROM scores)
SELECT DISTINCT k.tax_key, s.win_score, s.potential_sku_count FROM k LEFT JOIN s USING (tax_key)
"""


def status_with_fallback(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Computed lifecycle status, else the stored one; churned ignores the fallback."""
    t = Tables(spark, data_dir)
    p = feature_params(spark, as_of)
    master = lookups.keyed(t.entities).select("tax_key", "stored_status").distinct()
    computed = sales.lifecycle_from_lines(t.sell_out, t.products, p).withColumnRenamed("status", "computed")
    return master.join(computed, "tax_key", "left").select(
        "tax_key",
        "stored_status",
        F.coalesce("computed", "stored_status").alias("status"),
        yes_no(F.col("computed") == F.lit("Churn")).alias("churned"),
    )


STATUS_WITH_FALLBACK_SQL = f"""
WITH m AS (SELECT DISTINCT {KEY_SQL.format(c='tax_id')} AS tax_key, stored_status FROM entities WHERE {KEY_SQL.format(c='tax_id')} IS NOT NULL),
st AS ({LIFECYCLE_STATUS_SQL})
SELECT m.tax_key, m.stored_status, coalesce(st.status, m.stored_status) AS status,
       CASE WHEN st.status = 'Churn' THEN 'Sim' ELSE 'Não' END AS churned
FROM m LEFT JOIN st USING (tax_key)
"""


def entity_profile(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The 42-field profile of every master business."""
    t = Tables(spark, data_dir)
    return profile.entity_profile(t, feature_params(spark, as_of))


ENTITY_PROFILE_SQL = f"""
WITH m AS (SELECT DISTINCT {KEY_SQL.format(c='tax_id')} AS tax_key, segment, eotm_class, churn_risk,
    CASE WHEN micro_flag = 'Y' THEN 'Sim' ELSE 'Não' END AS is_micro,
    CASE WHEN focus_flag = 'Y' THEN 'Sim' ELSE 'Não' END AS is_focus,
    state, main_distributor, nearest_distributor,
    CASE WHEN active_flag = 'Y' THEN 'Sim' ELSE 'Não' END AS is_registry_active,
    mesoregion, city, postcode, district, concat_ws(' - ', street, street_number) AS address,
    CASE WHEN potential_flag = 'Y' THEN 'Sim' ELSE 'Não' END AS has_potential_skus, rfm_class,
    CASE WHEN cfs_flag = 'Y' THEN 'Sim' ELSE 'Não' END AS is_cfs_registered, sub_segment, stored_status
  FROM entities WHERE {KEY_SQL.format(c='tax_id')} IS NOT NULL),
sg AS (SELECT {KEY_SQL.format(c='tax_id')} AS tax_key,
    coalesce(array_to_string(list_filter(suggested_basket, lambda x: x IS NOT NULL), ' | '), '') AS suggested_basket FROM suggestions),
d AS (SELECT {KEY_SQL.format(c='tax_id')} AS tax_key, trade_name, legal_name, contacts FROM entity_details),
p AS (SELECT {KEY_SQL.format(c='tax_id')} AS tax_key, consultant, portfolio_cluster, tax_id AS portfolio_tax_id
      FROM portfolio WHERE released_on IS NULL),
s AS (SELECT {KEY_SQL.format(c='CAST(tax_id AS VARCHAR)')} AS tax_key, win_score, potential_sku_count FROM scores),
r AS (SELECT {KEY_SQL.format(c='tax_id')} AS tax_key, a.activity, g.sales_region FROM registry
      LEFT JOIN activities a USING (activity_code) LEFT JOIN regions g USING (city_code)),
ev AS ({EVER_IN_PORTFOLIO_SQL}),
f AS ({ENTITY_FEATURES_SQL})
SELECT DISTINCT m.tax_key, m.segment, m.eotm_class, m.churn_risk, m.is_micro, m.is_focus, m.state,
  m.main_distributor, m.nearest_distributor, coalesce(sg.suggested_basket, '') AS suggested_basket,
  m.is_registry_active, m.mesoregion, m.city, m.postcode, m.district, m.address, r.sales_region,
  m.has_potential_skus, m.rfm_class, m.is_cfs_registered, m.sub_segment, d.trade_name, d.legal_name,
  p.consultant, p.portfolio_cluster, p.portfolio_tax_id, r.activity, s.win_score, s.potential_sku_count,
  f.top_seller_90d, f.top_seller_365d, f.top_seller_all_time, d.contacts, f.volume_90d, f.volume_365d,
  f.revenue_365d, f.revenue_90d, f.last_purchase_date, coalesce(f.status, m.stored_status) AS status,
  CASE WHEN f.status = 'Churn' THEN 'Sim' ELSE 'Não' END AS churned, f.basket_12m, f.basket_3m,
  ev.ever_in_portfolio
FROM m LEFT JOIN sg USING (tax_key) LEFT JOIN d USING (tax_key) LEFT JOIN p USING (tax_key)
LEFT JOIN s USING (tax_key) LEFT JOIN r USING (tax_key) LEFT JOIN ev USING (tax_key) LEFT JOIN f USING (tax_key)
"""

PROFILE_COLUMNS = ["tax_key", *FIELD_NAMES]
