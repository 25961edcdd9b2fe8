"""Jobs on how sales and assignments developed, with the same results in plain SQL (DuckDB)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrichlab.operators import history
from enrichlab.plans.batch import SELL_OUT_CLEAN_SQL
from enrichlab.plans.features import KEY_SQL, LINES_SQL
from enrichlab.plans.run import feature_params, run_as_of
from enrichlab.session import checkpoint_root, fresh_work_dir
from enrichlab.sources.tables import Tables


def sales_completeness(spark: SparkSession, data_dir: str, as_of=None, ref_month: int | None = None) -> DataFrame:
    """How much of each sale month was loaded how many months later, to know how far to trust recent volumes."""
    return history.sales_completeness(Tables(spark, data_dir).sell_out, feature_params(spark, as_of, ref_month=ref_month).ref_month)


SALES_COMPLETENESS_SQL = f"""
WITH l AS (SELECT year(sale_date) * 12 + month(sale_date) - 1 AS m, volume,
             greatest(date_diff('month', sale_date, CAST(loaded_at AS DATE)), 0) AS lag
           FROM ({SELL_OUT_CLEAN_SQL}) WHERE sale_date <= DATE '2025-05-31' AND CAST(loaded_at AS DATE) <= DATE '2025-05-31'),
s AS (SELECT m, unnest(range(0, 2025 * 12 + 5 - m)) AS a FROM (SELECT DISTINCT m FROM l))
SELECT CAST(s.m // 12 * 100 + s.m % 12 + 1 AS INTEGER) AS sale_month, s.a AS months_after,
  count(*) FILTER (WHERE lag <= a) AS n_lines, CAST(sum(volume) FILTER (WHERE lag <= a) AS DECIMAL(28,3)) AS volume,
  count(*) FILTER (WHERE lag <= a) / count(*) AS share_loaded
FROM s JOIN l ON s.m = l.m GROUP BY s.m, s.a
"""


def assignment_gaps(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Periods without a consultant or with several, to repair portfolios."""
    t = Tables(spark, data_dir)
    return history.assignment_gaps(t.portfolio, t.sell_out, run_as_of(spark, as_of))


# Looks at every single day.
ASSIGNMENT_GAPS_SQL = f"""
WITH {LINES_SQL},
p AS (SELECT DISTINCT {KEY_SQL.format(c='tax_id')} AS tax_key, consultant, assigned_on AS a, coalesce(released_on, DATE '9999-01-01') AS r
      FROM portfolio WHERE consultant IS NOT NULL AND {KEY_SQL.format(c='tax_id')} IS NOT NULL AND a < r),
d AS (SELECT tax_key, CAST(unnest(generate_series(CAST(min(a) AS TIMESTAMP), TIMESTAMP '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day FROM p GROUP BY tax_key),
n AS (SELECT d.tax_key, d.day, list(DISTINCT consultant) FILTER (WHERE consultant IS NOT NULL) AS who
      FROM d LEFT JOIN p ON d.tax_key = p.tax_key AND day >= a AND day < r GROUP BY d.tax_key, d.day),
k AS (SELECT *, CASE WHEN who IS NULL THEN 'none' WHEN len(who) > 1 THEN 'several' END AS kind FROM n),
i AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY tax_key, kind ORDER BY day) AS INTEGER) AS island FROM k WHERE kind IS NOT NULL),
g AS (SELECT tax_key, min(day) AS from_date, max(day) AS to_date, kind, list_sort(list_distinct(flatten(list(coalesce(who, []))))) AS consultants
      FROM i GROUP BY tax_key, kind, island)
SELECT g.*, (SELECT CAST(sum(volume) AS DECIMAL(28,3)) FROM lines WHERE lines.tax_key = g.tax_key AND sale_date BETWEEN from_date AND to_date) AS volume FROM g
"""


def category_sequences(spark: SparkSession, data_dir: str, as_of=None, min_support: float = 0.01, max_length: int = 3) -> DataFrame:
    """The order in which buyers take up product categories, to know what to offer next."""
    checkpoint_root(spark)
    t = Tables(spark, data_dir)
    return history.category_sequences(t.sell_out, t.products, run_as_of(spark, as_of), min_support, max_length)


CATEGORY_SEQUENCES_SQL = f"""
WITH {LINES_SQL},
f AS (SELECT tax_key, category, min(sale_date) AS day FROM lines JOIN products USING (sku) WHERE category IS NOT NULL GROUP BY tax_key, category),
n AS (SELECT count(DISTINCT tax_key) AS n FROM f),
s AS (SELECT [category] AS sequence, count(*) AS c FROM f GROUP BY category
      UNION ALL SELECT [a.category, b.category], count(*) FROM f a JOIN f b ON a.tax_key = b.tax_key AND a.day < b.day GROUP BY ALL
      UNION ALL SELECT [a.category, b.category, c.category], count(*)
      FROM f a JOIN f b ON a.tax_key = b.tax_key AND a.day < b.day JOIN f c ON b.tax_key = c.tax_key AND b.day < c.day GROUP BY ALL)
SELECT s.sequence, s.c AS support_count, s.c / n AS support, s.c / b.c AS confidence
FROM s, n, s b WHERE len(s.sequence) > 1 AND b.sequence = s.sequence[:-2] AND s.c >= 0.01 * n
"""


def buyers_of_any_period(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Store a sketch of the buyers of every day, and answer every range of months from these alone."""
    table = f"{fresh_work_dir(spark, 'daily_buyers')}/daily"
    history.daily_buyers(Tables(spark, data_dir).sell_out, run_as_of(spark, as_of)).write.parquet(table)
    return history.buyers_of_any_period(spark.read.parquet(table))
