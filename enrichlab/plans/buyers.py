"""Jobs on buyers over time and by territory, with the same results in plain SQL (DuckDB)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrichlab.operators import buyers, profile
from enrichlab.plans import catalog
from enrichlab.plans.batch import read_profile_snapshot, write_profile_snapshot
from enrichlab.plans.features import KEY_SQL, LINES_SQL
from enrichlab.plans.profile import ENTITY_KEYS_SQL
from enrichlab.plans.run import feature_params, run_as_of
from enrichlab.session import fresh_work_dir
from enrichlab.sources.tables import Tables


def buyer_retention(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How many buyers of each starting month still buy in later months."""
    return buyers.buyer_retention(Tables(spark, data_dir).sell_out, run_as_of(spark, as_of))


BUYER_RETENTION_SQL = f"""
WITH {LINES_SQL},
m AS (SELECT DISTINCT tax_key, date_trunc('month', sale_date) AS month FROM lines),
c AS (SELECT tax_key, min(month) AS start FROM m GROUP BY tax_key),
s AS (SELECT start, count(*) AS cohort_size FROM c GROUP BY start)
SELECT CAST(strftime(start, '%Y%m') AS INTEGER) AS cohort, date_diff('month', start, month) AS months_since,
       cohort_size, count(*) AS n_buyers, count(*) / cohort_size AS retention
FROM m JOIN c USING (tax_key) JOIN s USING (start) GROUP BY start, month, cohort_size
"""


def overdue_buyers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Buyers silent for longer than ever before, to call them before they churn."""
    return buyers.overdue_buyers(Tables(spark, data_dir).sell_out, run_as_of(spark, as_of))


OVERDUE_BUYERS_SQL = f"""
WITH {LINES_SQL},
d AS (SELECT DISTINCT tax_key, sale_date FROM lines),
g AS (SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY tax_key ORDER BY sale_date) AS gap FROM d),
k AS (SELECT tax_key, max(sale_date) AS last_day, max(gap) AS longest_gap FROM g GROUP BY tax_key HAVING count(*) > 1),
v AS (SELECT tax_key, sum(volume) AS volume_365d FROM lines WHERE sale_date >= DATE '2025-06-30' - 365 GROUP BY tax_key)
SELECT tax_key, last_day, DATE '2025-06-30' - last_day AS days_silent, longest_gap, volume_365d
FROM k JOIN v USING (tax_key) WHERE DATE '2025-06-30' - last_day > longest_gap AND last_day >= DATE '2025-06-30' - 365
"""


def consultant_sales_history(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly sales of each consultant from the buyers held on the day of sale."""
    t = Tables(spark, data_dir)
    return buyers.consultant_sales_history(t.sell_out, t.portfolio, run_as_of(spark, as_of))


CONSULTANT_SALES_HISTORY_SQL = f"""
WITH {LINES_SQL},
p AS (SELECT {KEY_SQL.format(c='tax_id')} AS tax_key, consultant, assigned_on, released_on
      FROM portfolio WHERE consultant IS NOT NULL),
x AS (SELECT DISTINCT lines.*, consultant FROM lines LEFT JOIN p ON lines.tax_key = p.tax_key
      AND sale_date >= assigned_on AND (released_on IS NULL OR sale_date < released_on))
SELECT CAST(strftime(sale_date, '%Y%m') AS INTEGER) AS sale_month, consultant, sum(volume) AS volume,
       sum(revenue) AS revenue, count(*) AS n_lines, count(DISTINCT tax_key) AS n_buyers FROM x GROUP BY 1, 2
"""


def prospect_businesses(spark: SparkSession, data_dir: str, as_of=None, status: str = "ATIVA") -> DataFrame:
    """Registered businesses that are neither in the master nor buyers, as leads for consultants."""
    t = Tables(spark, data_dir)
    return buyers.prospect_businesses(
        t.registry, t.activities, t.regions, t.entities, t.sell_out, run_as_of(spark, as_of), status
    )


PROSPECT_BUSINESSES_SQL = f"""
WITH r AS (SELECT {KEY_SQL.format(c='tax_id')} AS tax_key, registration_status, activity, sales_region FROM registry
           LEFT JOIN activities USING (activity_code) LEFT JOIN regions USING (city_code)),
b AS (SELECT DISTINCT {KEY_SQL.format(c='tax_id')} AS tax_key, sale_date FROM sell_out),
n AS (SELECT activity, sales_region, count(DISTINCT tax_key) AS peers FROM r WHERE tax_key IN (
        SELECT tax_key FROM b WHERE sale_date BETWEEN DATE '2025-06-30' - 365 AND DATE '2025-06-30') GROUP BY ALL)
SELECT DISTINCT r.tax_key, r.activity, r.sales_region,
       CASE WHEN r.activity IS NOT NULL AND r.sales_region IS NOT NULL THEN coalesce(peers, 0) END AS peer_buyers
FROM r LEFT JOIN n ON r.activity = n.activity AND r.sales_region = n.sales_region
WHERE registration_status = 'ATIVA' AND r.tax_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM b WHERE b.tax_key = r.tax_key)
  AND NOT EXISTS (SELECT 1 FROM ({ENTITY_KEYS_SQL}) e WHERE e.tax_key = r.tax_key)
"""


def profile_changes(spark: SparkSession, data_dir: str, date_a="2025-05-31", date_b="2025-06-30") -> DataFrame:
    """Per business, the profile fields that differ between two dated slices of the profile table."""
    t = Tables(spark, data_dir)
    table = fresh_work_dir(spark, "profile_changes")
    for day in (date_a, date_b):
        p = feature_params(spark, day)
        write_profile_snapshot(profile.entity_profile(t, p), p.as_of, table)
    slices = [read_profile_snapshot(spark, table, day) for day in (date_a, date_b)]
    return buyers.changed_fields(*slices, list(catalog.FIELD_NAMES))
