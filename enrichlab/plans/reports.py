"""Reports and analytics over buyers, sellers, the master and the requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlab.operators import analytics
from enrichlab.operators import requests as rq
from enrichlab.plans import catalog
from enrichlab.plans.features import (
    CATEGORY_LIST_SQL,
    KEY_SQL,
    LINES_SQL,
    TOP_SELLER_90D_SQL,
    TOP_SELLER_365D_SQL,
    TRAILING_REVENUE_SQL,
    TRAILING_VOLUME_SQL,
    LAST_COMMODITY_PURCHASE_SQL,
)
from enrichlab.plans.profile import (
    CURRENT_PORTFOLIO_LOOKUP_SQL,
    ENTITY_KEYS_SQL,
    REGISTRY_LOOKUP_SQL,
)
from enrichlab.plans.requests import REQUEST_SELECTION_SQL, TRANSLATE_FIELD_LABELS_SQL, MANIFEST_SQL, ANSWERS_SQL
from enrichlab.plans.run import feature_params, run_as_of
from enrichlab.sources.tables import Tables

def unknown_sku_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines whose SKU is missing from the product master, by SKU."""
    t = Tables(spark, data_dir)
    return analytics.unknown_sku_report(t.sell_out, t.products)


UNKNOWN_SKU_REPORT_SQL = """
WITH l AS (SELECT DISTINCT line_id, sku, volume, sale_date FROM sell_out WHERE sku IS NULL OR sku NOT IN (SELECT sku FROM products))
SELECT sku, count(*) AS n_lines, CAST(sum(volume) AS DECIMAL(28,3)) AS volume, min(sale_date) AS first_date,
       max(sale_date) AS last_date FROM l GROUP BY sku
"""


def monthly_category_sales(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Volume, revenue, lines and buyers per sale month and product category."""
    t = Tables(spark, data_dir)
    return analytics.monthly_category_sales(t.sell_out, t.products, run_as_of(spark, as_of))


MONTHLY_CATEGORY_SALES_SQL = f"""
WITH l AS (SELECT DISTINCT line_id, {KEY_SQL.format(c='tax_id')} AS tax_key, sale_date, sku, volume, revenue
           FROM sell_out WHERE sale_date <= DATE '2025-06-30')
SELECT CAST(year(sale_date) * 100 + month(sale_date) AS INTEGER) AS sale_month, p.commodity, p.category,
       CAST(sum(volume) AS DECIMAL(28,3)) AS volume, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue,
       count(*) AS n_lines, count(DISTINCT tax_key) AS n_buyers
FROM l LEFT JOIN products p ON l.sku = p.sku GROUP BY ALL
"""


def seller_reach(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Buyers each seller leads over 365 days and its share of their volume."""
    t = Tables(spark, data_dir)
    return analytics.seller_reach(t.sell_out, run_as_of(spark, as_of))


SELLER_REACH_SQL = f"""
WITH t AS ({TOP_SELLER_365D_SQL}), v AS ({TRAILING_VOLUME_SQL}),
a AS (SELECT t.top_seller AS seller, count(*) AS n_buyers, CAST(sum(t.seller_volume) AS DECIMAL(38,3)) AS led_volume,
             CAST(sum(v.volume_365d) AS DECIMAL(38,3)) AS buyers_volume
      FROM t LEFT JOIN v USING (tax_key) GROUP BY t.top_seller)
SELECT *, CASE WHEN buyers_volume IS NULL OR buyers_volume = 0 THEN NULL
               ELSE CAST(led_volume AS DOUBLE) / CAST(buyers_volume AS DOUBLE) END AS share FROM a
"""


def top_seller_changes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Buyers whose 90-day leading seller differs from the 365-day one."""
    t = Tables(spark, data_dir)
    return analytics.top_seller_changes(t.sell_out, run_as_of(spark, as_of))


TOP_SELLER_CHANGES_SQL = f"""
WITH a AS ({TOP_SELLER_90D_SQL}), b AS ({TOP_SELLER_365D_SQL})
SELECT a.tax_key, a.top_seller AS seller_90d, b.top_seller AS seller_365d, a.seller_volume AS volume_90d
FROM a LEFT JOIN b USING (tax_key) WHERE a.top_seller IS DISTINCT FROM b.top_seller
"""


def approx_distinct_buyers_by_seller(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Estimated distinct buyers per seller and sale month (within 10% of exact)."""
    t = Tables(spark, data_dir)
    return analytics.approx_distinct_buyers_by_seller(t.sell_out, run_as_of(spark, as_of))


EXACT_BUYERS_BY_SELLER_SQL = f"""
WITH {LINES_SQL}
SELECT CAST(year(sale_date) * 100 + month(sale_date) AS INTEGER) AS sale_month, seller, count(DISTINCT tax_key) AS buyers
FROM lines GROUP BY ALL
"""


def approx_volume_quantiles_by_segment(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Approximate median and 90th percentile of 365-day volume per segment."""
    t = Tables(spark, data_dir)
    return analytics.approx_volume_quantiles_by_segment(t.sell_out, t.entities, run_as_of(spark, as_of))


SEGMENT_VOLUMES_SQL = f"""
WITH v AS ({TRAILING_VOLUME_SQL}),
s AS (SELECT DISTINCT {KEY_SQL.format(c='tax_id')} AS tax_key, upper(trim(segment)) AS segment FROM entities)
SELECT s.segment, v.volume_365d FROM v JOIN s USING (tax_key) WHERE v.volume_365d IS NOT NULL
"""


def rfm_scores(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Recency, frequency and monetary quintiles per recent buyer."""
    t = Tables(spark, data_dir)
    return analytics.rfm_scores(t.sell_out, run_as_of(spark, as_of))


RFM_SCORES_SQL = f"""
WITH {LINES_SQL},
b AS (SELECT tax_key, CAST(DATE '2025-06-30' - max(sale_date) AS INTEGER) AS recency_days,
             count(DISTINCT sale_date) AS frequency, CAST(sum(coalesce(revenue, 0)) AS DECIMAL(28,2)) AS monetary
      FROM lines WHERE sale_date >= DATE '2024-06-30' GROUP BY tax_key),
r AS (SELECT *, count(*) OVER () AS n,
        row_number() OVER (ORDER BY recency_days ASC, tax_key ASC) - 1 AS ir,
        row_number() OVER (ORDER BY frequency DESC, tax_key ASC) - 1 AS if_,
        row_number() OVER (ORDER BY monetary DESC, tax_key ASC) - 1 AS im FROM b)
SELECT tax_key, recency_days, frequency, monetary,
  CAST(5 - floor(5 * ir / n) AS INTEGER) AS r_score, CAST(5 - floor(5 * if_ / n) AS INTEGER) AS f_score,
  CAST(5 - floor(5 * im / n) AS INTEGER) AS m_score,
  CAST(5 - floor(5 * ir / n) AS INTEGER)::VARCHAR || CAST(5 - floor(5 * if_ / n) AS INTEGER)::VARCHAR
    || CAST(5 - floor(5 * im / n) AS INTEGER)::VARCHAR AS rfm
FROM r
"""


def category_co_purchase(spark: SparkSession, data_dir: str, as_of=None, min_support: float = 0.01,
                         max_size: int = 3) -> DataFrame:
    """Sets of 2..max_size categories bought together by at least min_support of buyers."""
    t = Tables(spark, data_dir)
    baskets = analytics.category_sets(t.sell_out, t.products, run_as_of(spark, as_of))
    return analytics.frequent_category_sets(baskets, min_support, max_size)


CATEGORY_CO_PURCHASE_SQL = f"""
WITH {LINES_SQL},
b AS (SELECT DISTINCT tax_key, p.category FROM lines l JOIN products p ON l.sku = p.sku
      WHERE l.sale_date >= DATE '2024-06-30' AND p.category IS NOT NULL),
n AS (SELECT count(DISTINCT tax_key) AS n FROM b),
s2 AS (SELECT [x.category, y.category] AS items, count(*) AS c FROM b x JOIN b y
       ON x.tax_key = y.tax_key AND x.category < y.category GROUP BY ALL),
s3 AS (SELECT [x.category, y.category, z.category] AS items, count(*) AS c FROM b x
       JOIN b y ON x.tax_key = y.tax_key AND x.category < y.category
       JOIN b z ON x.tax_key = z.tax_key AND y.category < z.category GROUP BY ALL)
SELECT items, c AS support_count, CAST(c AS DOUBLE) / n AS support
FROM (SELECT * FROM s2 UNION ALL SELECT * FROM s3), n WHERE c >= 0.01 * n - 1e-9
"""


def contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses linked by shared contact e-mails, grouped transitively."""
    return analytics.contact_groups(Tables(spark, data_dir).entity_details)


def basket_gap(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Suggested categories each business has not bought in 12 months."""
    t = Tables(spark, data_dir)
    return analytics.basket_gap(t.entities, t.suggestions, t.sell_out, t.products, feature_params(spark, as_of))


BASKET_GAP_SQL = f"""
WITH k AS ({ENTITY_KEYS_SQL}),
sg AS (SELECT DISTINCT {KEY_SQL.format(c='tax_id')} AS tax_key, unnest(suggested_basket) AS category FROM suggestions),
s AS (SELECT DISTINCT tax_key, category FROM sg JOIN k USING (tax_key) WHERE category IS NOT NULL),
{LINES_SQL},
bought AS (SELECT DISTINCT tax_key, p.category FROM lines l JOIN products p ON l.sku = p.sku
           WHERE l.sale_date >= DATE '2024-06-30' AND p.category IN {CATEGORY_LIST_SQL})
SELECT s.tax_key, list_sort(list(s.category) FILTER (WHERE b.category IS NULL)) AS missing, count(*) AS n_suggested
FROM s LEFT JOIN bought b ON s.tax_key = b.tax_key AND s.category = b.category
GROUP BY s.tax_key HAVING count(*) FILTER (WHERE b.category IS NULL) > 0
"""


def monthly_status_history(spark: SparkSession, data_dir: str, first_month: int = 202401,
                           last_month: int = 202506) -> DataFrame:
    """Every buyer's lifecycle status at each month end of the range."""
    t = Tables(spark, data_dir)
    return analytics.monthly_status_history(t.sell_out, t.products, first_month, last_month)


def status_transitions(spark: SparkSession, data_dir: str, as_of_a=dt.date(2024, 12, 31),
                       as_of_b=None) -> DataFrame:
    """Buyers moving between lifecycle states from one as-of date to another."""
    t = Tables(spark, data_dir)
    return analytics.status_transitions(t.sell_out, t.products, as_of_a, run_as_of(spark, as_of_b))


def _lifecycle_sql(as_of: str, ref: int, minus_2: int, minus_11: int) -> str:
    return f"""
SELECT {KEY_SQL.format(c='tax_id')} AS tax_key,
  CASE WHEN max(CASE WHEN m BETWEEN {minus_2} AND {ref} THEN 1 ELSE 0 END) = 1 THEN 'Ativo'
       WHEN max(CASE WHEN m BETWEEN {minus_11} AND {ref} THEN 1 ELSE 0 END) = 1 THEN 'Churn' ELSE 'Inativo' END AS status
FROM (SELECT tax_id, year(sale_date) * 100 + month(sale_date) AS m FROM sell_out s JOIN products p ON s.sku = p.sku
      WHERE p.commodity = 'FS' AND s.sale_date <= DATE '{as_of}') x
WHERE {KEY_SQL.format(c='tax_id')} IS NOT NULL GROUP BY 1
"""


STATUS_TRANSITIONS_SQL = f"""
WITH a AS ({_lifecycle_sql('2024-12-31', 202411, 202409, 202312)}),
b AS ({_lifecycle_sql('2025-06-30', 202505, 202503, 202406)})
SELECT coalesce(a.status, 'Novo') AS from_status, b.status AS to_status, count(*) AS n_buyers
FROM b LEFT JOIN a USING (tax_key) GROUP BY ALL
"""


def _history_sql(first: int, last: int) -> str:
    months = []
    y, m = divmod(first, 100)
    while y * 100 + m <= last:
        months.append(y * 100 + m)
        m += 1
        if m > 12:
            y, m = y + 1, 1
    parts = []
    for ym in months:
        y, m = divmod(ym, 100)
        ref = (y * 100 + m - 1) if m > 1 else ((y - 1) * 100 + 12)
        idx = y * 12 + m - 1
        m2, m11 = idx - 3, idx - 12
        mm2 = (m2 // 12) * 100 + m2 % 12 + 1
        mm11 = (m11 // 12) * 100 + m11 % 12 + 1
        nxt = dt.date(y + (m // 12), m % 12 + 1, 1) - dt.timedelta(days=1)
        parts.append(f"SELECT {ym} AS month, * FROM ({_lifecycle_sql(nxt.isoformat(), ref, mm2, mm11)})")
    return " UNION ALL ".join(parts)


MONTHLY_STATUS_HISTORY_SQL = f"SELECT CAST(month AS INTEGER) AS month, tax_key, status FROM ({_history_sql(202401, 202506)})"


def lifecycle_status_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Master businesses by state, segment and final status, with the churned."""
    t = Tables(spark, data_dir)
    return analytics.lifecycle_status_counts(t.entities, t.sell_out, t.products, feature_params(spark, as_of))


_LIFECYCLE_B_SQL = _lifecycle_sql("2025-06-30", 202505, 202503, 202406)
STATUS_ROWS_SQL = f"""
SELECT DISTINCT e.tax_key, e.state, upper(trim(e.segment)) AS segment, coalesce(st.status, e.stored_status) AS status,
       CASE WHEN st.status = 'Churn' THEN 'Sim' ELSE 'Não' END AS churned
FROM (SELECT *, {KEY_SQL.format(c='tax_id')} AS tax_key FROM entities) e LEFT JOIN ({_LIFECYCLE_B_SQL}) st USING (tax_key)
WHERE e.tax_key IS NOT NULL
"""

LIFECYCLE_STATUS_COUNTS_SQL = f"""
SELECT state, segment, status, count(DISTINCT tax_key) AS n_businesses,
       count(DISTINCT tax_key) FILTER (WHERE churned = 'Sim') AS n_churned
FROM ({STATUS_ROWS_SQL}) GROUP BY ALL
"""


def churned_by_consultant(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Churned businesses per current consultant with last purchase and yearly volume."""
    t = Tables(spark, data_dir)
    return analytics.churned_by_consultant(t.entities, t.portfolio, t.sell_out, t.products, feature_params(spark, as_of))


CHURNED_BY_CONSULTANT_SQL = f"""
WITH c AS (SELECT DISTINCT {KEY_SQL.format(c='tax_id')} AS tax_key, consultant FROM portfolio
           WHERE released_on IS NULL AND {KEY_SQL.format(c='tax_id')} IS NOT NULL),
ch AS (SELECT DISTINCT tax_key FROM ({STATUS_ROWS_SQL}) WHERE churned = 'Sim'),
lp AS ({LAST_COMMODITY_PURCHASE_SQL}), v AS ({TRAILING_VOLUME_SQL})
SELECT c.consultant, c.tax_key, lp.last_purchase_date, v.volume_365d
FROM c JOIN ch USING (tax_key) LEFT JOIN lp USING (tax_key) LEFT JOIN v USING (tax_key)
"""


def portfolio_coverage(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Share of active and churned businesses with a current consultant, per sales region."""
    t = Tables(spark, data_dir)
    return analytics.portfolio_coverage(
        t.entities, t.portfolio, t.registry, t.activities, t.regions, t.sell_out, t.products,
        feature_params(spark, as_of),
    )


PORTFOLIO_COVERAGE_SQL = f"""
WITH b AS (SELECT DISTINCT tax_key, status FROM ({STATUS_ROWS_SQL}) WHERE status IN ('Ativo', 'Churn')),
r AS (SELECT DISTINCT tax_key, sales_region FROM ({REGISTRY_LOOKUP_SQL})),
c AS (SELECT DISTINCT tax_key FROM ({CURRENT_PORTFOLIO_LOOKUP_SQL}) WHERE consultant IS NOT NULL)
SELECT r.sales_region, b.status, count(DISTINCT b.tax_key) AS n_businesses,
       count(DISTINCT c.tax_key) AS n_covered,
       CAST(count(DISTINCT c.tax_key) AS DOUBLE) / count(DISTINCT b.tax_key) AS coverage
FROM b LEFT JOIN r USING (tax_key) LEFT JOIN c USING (tax_key) GROUP BY ALL
"""


def lookup_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each lookup table's ids match the master, raw and normalized."""
    return analytics.lookup_key_coverage(Tables(spark, data_dir))


LOOKUP_KEY_COVERAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{s}' AS source, count(*) AS n_rows, count(*) FILTER (WHERE k IS NULL) AS n_null_key,
  count(DISTINCT k) AS n_keys,
  (SELECT count(DISTINCT CAST(tax_id AS VARCHAR)) FROM {s} WHERE CAST(tax_id AS VARCHAR) IN (SELECT tax_id FROM entities)) AS n_matched_raw,
  (SELECT count(DISTINCT {KEY_SQL.format(c='CAST(tax_id AS VARCHAR)')}) FROM {s}
     WHERE {KEY_SQL.format(c='CAST(tax_id AS VARCHAR)')} IN ({ENTITY_KEYS_SQL})) AS n_matched_key,
  (SELECT count(*) FROM (SELECT {KEY_SQL.format(c='CAST(tax_id AS VARCHAR)')} AS kk FROM {s} GROUP BY 1 HAVING count(*) > 1 AND kk IS NOT NULL)) AS n_dup_keys
FROM (SELECT {KEY_SQL.format(c='CAST(tax_id AS VARCHAR)')} AS k FROM {s})"""
    for s in analytics.LOOKUP_SOURCES
)


def master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master keys with disagreeing rows and the columns that differ."""
    return analytics.master_conflicts(Tables(spark, data_dir).entities)


MASTER_CONFLICTS_SQL = f"""
WITH v AS (SELECT DISTINCT {KEY_SQL.format(c='tax_id')} AS tax_key, {', '.join(analytics.ENTITY_COMPARED)} FROM entities
           WHERE {KEY_SQL.format(c='tax_id')} IS NOT NULL)
SELECT tax_key, count(*) AS n_versions,
  list_filter([{', '.join(f"CASE WHEN count(DISTINCT row({c})) > 1 THEN '{c}' END" for c in sorted(analytics.ENTITY_COMPARED))}],
              lambda x: x IS NOT NULL) AS differing
FROM v GROUP BY tax_key HAVING count(*) >= 2
"""


def field_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each profile field is requested, plus the select-all count."""
    t = Tables(spark, data_dir)
    accepted = rq.accepted_files(rq.request_manifest(t.request_rows), t.request_rows, t.responses)
    sel = rq.request_selection(accepted)
    per_field = sel.select("file_name", "request_id", F.explode("fields").alias("field"))
    star = accepted.filter(
        F.exists(F.transform("labels", rq.field_of), lambda f: f == F.lit(catalog.SELECT_ALL))
    ).select("file_name", "request_id", F.lit(catalog.SELECT_ALL).alias("field"))
    counts = per_field.unionByName(star).groupBy("field").agg(
        F.count_distinct("file_name").alias("n_files"), F.count_distinct("request_id").alias("n_requests")
    )
    all_fields = t.spark.createDataFrame([(f,) for f in (*catalog.FIELD_NAMES, catalog.SELECT_ALL)], "field string")
    return all_fields.join(counts, "field", "left").select(
        "field",
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("n_requests", F.lit(0)).cast("long").alias("n_requests"),
    )


FIELD_REQUEST_COUNTS_SQL = f"""
WITH s AS ({REQUEST_SELECTION_SQL}),
f AS (SELECT file_name, request_id, unnest(fields) AS field FROM s),
m AS ({MANIFEST_SQL}),
a AS (SELECT request_id, count(DISTINCT (email, selection)) AS n, min(response_id) AS rid FROM ({ANSWERS_SQL}) GROUP BY request_id),
tl AS ({TRANSLATE_FIELD_LABELS_SQL}),
star AS (SELECT DISTINCT s.file_name, s.request_id, '*' AS field FROM s JOIN a USING (request_id)
         JOIN tl ON tl.response_id = a.rid WHERE tl.field = '*'),
c AS (SELECT field, count(DISTINCT file_name) AS n_files, count(DISTINCT request_id) AS n_requests
      FROM (SELECT * FROM f UNION ALL SELECT * FROM star) GROUP BY field),
allf AS (SELECT unnest([{', '.join(repr(n) for n in (*catalog.FIELD_NAMES, catalog.SELECT_ALL))}]) AS field)
SELECT allf.field, coalesce(c.n_files, 0) AS n_files, coalesce(c.n_requests, 0) AS n_requests
FROM allf LEFT JOIN c USING (field)
"""


def consultant_portfolio_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per current consultant and status: businesses held and their yearly volume and revenue."""
    t = Tables(spark, data_dir)
    return analytics.consultant_summary(t.entities, t.portfolio, t.sell_out, t.products, feature_params(spark, as_of))


CONSULTANT_PORTFOLIO_SUMMARY_SQL = f"""
WITH c AS (SELECT DISTINCT {KEY_SQL.format(c='tax_id')} AS tax_key, consultant FROM portfolio
           WHERE released_on IS NULL AND {KEY_SQL.format(c='tax_id')} IS NOT NULL),
s AS (SELECT DISTINCT tax_key, status FROM ({STATUS_ROWS_SQL})),
v AS ({TRAILING_VOLUME_SQL}),
r AS ({TRAILING_REVENUE_SQL})
SELECT c.consultant, s.status, count(*) AS n_businesses, CAST(sum(v.volume_365d) AS DECIMAL(38,3)) AS volume_365d,
       CAST(sum(r.revenue_365d) AS DECIMAL(38,2)) AS revenue_365d
FROM c JOIN s USING (tax_key) LEFT JOIN v USING (tax_key) LEFT JOIN r USING (tax_key) GROUP BY ALL
"""


def feature_changes(spark: SparkSession, data_dir: str, as_of_a=dt.date(2024, 12, 31), as_of_b=None) -> DataFrame:
    """Buyers whose sales features changed between two as-of dates, and which ones."""
    t = Tables(spark, data_dir)
    return analytics.feature_changes(t.sell_out, t.products, as_of_a, run_as_of(spark, as_of_b))
