"""Jobs over the sale lines: seller ranking, trailing sums, baskets, status.

Each function takes (spark, data_dir) and optional run parameters and
returns a DataFrame.  The *_SQL constants state the same results in plain
SQL over the input tables (DuckDB dialect) at the default parameters; the
tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlab.functions.keys import with_tax_key
from enrichlab.operators import sales
from enrichlab.plans.run import feature_params, run_as_of
from enrichlab.sources.tables import Tables

# Shared SQL building blocks (DuckDB dialect) for the reference queries.
KEY_SQL = (
    "CASE WHEN length(regexp_replace({c}, '[^0-9]', '', 'g')) BETWEEN 1 AND 14 "
    "THEN lpad(regexp_replace({c}, '[^0-9]', '', 'g'), 14, '0') END"
)
LINES_SQL = f"""lines AS (
  SELECT DISTINCT line_id, {KEY_SQL.format(c='tax_id')} AS tax_key, seller, sale_date, sku, volume, revenue
  FROM sell_out
  WHERE sale_date <= DATE '2025-06-30' AND {KEY_SQL.format(c='tax_id')} IS NOT NULL)"""
CATEGORY_LIST_SQL = (
    "('FS - SAUCE BASES', 'FS - STOCKS', 'FS - POUCHES', 'FS - SINGLE SERVE', "
    "'FS - DRIED TOMATO', 'FS - MASH MIX', 'FS - OTHER')"
)


def sell_out_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale line with its product commodity and category (unknown SKU: NULL)."""
    t = Tables(spark, data_dir)
    joined = sales.with_product(
        t.sell_out.select("line_id", "tax_id", "sale_date", "sku", "volume"), t.products
    )
    return joined.select("line_id", "tax_id", "sale_date", "sku", "volume", "commodity", "category")


SELL_OUT_WITH_PRODUCT_SQL = """
SELECT s.line_id, s.tax_id, s.sale_date, s.sku, s.volume, p.commodity, p.category
FROM sell_out s LEFT JOIN products p ON s.sku = p.sku
"""


def seller_volume(spark: SparkSession, data_dir: str, as_of=None, from_date=dt.date(2022, 1, 1)) -> DataFrame:
    """Total and largest line volume per (buyer, seller) from from_date through as_of."""
    t = Tables(spark, data_dir)
    lines = sales.sale_lines(t.sell_out, run_as_of(spark, as_of), from_date, columns=["seller", "volume"])
    return sales.seller_volume(lines)


SELLER_VOLUME_SQL = f"""
WITH {LINES_SQL}
SELECT tax_key, seller, CAST(sum(volume) AS DECIMAL(28,3)) AS volume_sum,
       max(volume) AS volume_max, count(*) AS n_lines
FROM lines WHERE sale_date >= DATE '2022-01-01'
GROUP BY tax_key, seller
"""


def rank_sellers(spark: SparkSession, data_dir: str, as_of=None, from_date=dt.date(2022, 1, 1)) -> DataFrame:
    """Each buyer's sellers numbered by summed volume over the window."""
    return sales.rank_sellers(seller_volume(spark, data_dir, as_of, from_date))


RANK_SELLERS_SQL = f"""
WITH {LINES_SQL},
sv AS (SELECT tax_key, seller, CAST(sum(volume) AS DECIMAL(28,3)) AS volume_sum
       FROM lines WHERE sale_date >= DATE '2022-01-01' GROUP BY tax_key, seller)
SELECT tax_key, seller, volume_sum,
       CAST(row_number() OVER (PARTITION BY tax_key ORDER BY volume_sum DESC NULLS LAST,
                               seller ASC NULLS LAST) AS INTEGER) AS rank
FROM sv
"""


def _top_seller_sql(from_date: str) -> str:
    return f"""
WITH {LINES_SQL},
sv AS (SELECT tax_key, seller, CAST(sum(volume) AS DECIMAL(28,3)) AS volume_sum
       FROM lines WHERE sale_date >= DATE '{from_date}' GROUP BY tax_key, seller),
r AS (SELECT *, row_number() OVER (PARTITION BY tax_key ORDER BY volume_sum DESC NULLS LAST,
                                   seller ASC NULLS LAST) AS rk FROM sv)
SELECT tax_key, seller AS top_seller, volume_sum AS seller_volume FROM r WHERE rk = 1
"""


def top_seller_90d(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rank-1 seller per buyer over the last 90 days, with that seller's volume."""
    t = Tables(spark, data_dir)
    return sales.top_seller_trailing(t.sell_out, run_as_of(spark, as_of), 90)


TOP_SELLER_90D_SQL = _top_seller_sql("2025-04-01")


def top_seller_365d(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rank-1 seller per buyer over the last 365 days, with that seller's volume."""
    t = Tables(spark, data_dir)
    return sales.top_seller_trailing(t.sell_out, run_as_of(spark, as_of), 365)


TOP_SELLER_365D_SQL = _top_seller_sql("2024-06-30")


def top_seller_since_year(spark: SparkSession, data_dir: str, as_of=None, since_year: int = 2022) -> DataFrame:
    """Rank-1 seller per buyer since January 1 of since_year."""
    t = Tables(spark, data_dir)
    return sales.top_seller_since(t.sell_out, run_as_of(spark, as_of), since_year)


TOP_SELLER_SINCE_YEAR_SQL = _top_seller_sql("2022-01-01")


def trailing_volume(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Volume per buyer over 90 and 365 days, all products."""
    t = Tables(spark, data_dir)
    return sales.trailing_volume(t.sell_out, run_as_of(spark, as_of))


def _trailing_sql(measure: str, scale: int) -> str:
    return f"""
WITH {LINES_SQL}
SELECT tax_key,
  CAST(sum(CASE WHEN sale_date >= DATE '2025-04-01' THEN {measure} END) AS DECIMAL(28,{scale})) AS {measure}_90d,
  CAST(sum({measure}) AS DECIMAL(28,{scale})) AS {measure}_365d
FROM lines WHERE sale_date >= DATE '2024-06-30' GROUP BY tax_key
"""


TRAILING_VOLUME_SQL = _trailing_sql("volume", 3)


def trailing_revenue(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Revenue per buyer over 90 and 365 days, all products."""
    t = Tables(spark, data_dir)
    return sales.trailing_revenue(t.sell_out, run_as_of(spark, as_of))


TRAILING_REVENUE_SQL = _trailing_sql("revenue", 2)


def last_commodity_purchase(spark: SparkSession, data_dir: str, as_of=None, commodity: str = "FS") -> DataFrame:
    """Latest purchase date of the commodity per buyer."""
    t = Tables(spark, data_dir)
    return sales.last_purchase(t.sell_out, t.products, run_as_of(spark, as_of), commodity)


LAST_COMMODITY_PURCHASE_SQL = f"""
WITH {LINES_SQL}
SELECT tax_key, max(sale_date) AS last_purchase_date
FROM lines l JOIN products p ON l.sku = p.sku WHERE p.commodity = 'FS' GROUP BY tax_key
"""


def category_basket_3m(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Listed categories bought in the last 3 calendar months, sorted, as text."""
    p = feature_params(spark, as_of)
    t = Tables(spark, data_dir)
    return sales.category_basket(t.sell_out, t.products, p.as_of, 3, p.categories)


def category_basket_12m(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Listed categories bought in the last 12 calendar months, sorted, as text."""
    p = feature_params(spark, as_of)
    t = Tables(spark, data_dir)
    return sales.category_basket(t.sell_out, t.products, p.as_of, 12, p.categories)


def _basket_sql(months: int, from_date: str) -> str:
    return f"""
WITH {LINES_SQL}
SELECT tax_key, array_to_string(list_sort(list(DISTINCT p.category)), ' | ') AS basket_{months}m
FROM lines l JOIN products p ON l.sku = p.sku
WHERE l.sale_date >= DATE '{from_date}' AND p.category IN {CATEGORY_LIST_SQL}
GROUP BY tax_key
"""


CATEGORY_BASKET_3M_SQL = _basket_sql(3, "2025-03-30")
CATEGORY_BASKET_12M_SQL = _basket_sql(12, "2024-06-30")


def commodity_purchase_months(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Distinct commodity purchase months per buyer, with the run's reference month."""
    p = feature_params(spark, as_of)
    t = Tables(spark, data_dir)
    return sales.commodity_purchase_months(t.sell_out, t.products, p)


COMMODITY_PURCHASE_MONTHS_SQL = f"""
WITH {LINES_SQL}
SELECT DISTINCT tax_key, CAST(year(sale_date) * 100 + month(sale_date) AS INTEGER) AS purchase_month,
       CAST(202505 AS INTEGER) AS ref_month
FROM lines l JOIN products p ON l.sku = p.sku WHERE p.commodity = 'FS'
"""


def purchase_month_flags(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Purchase months flagged inside the 3 and 12 whole months ending at ref_month."""
    p = feature_params(spark, as_of)
    t = Tables(spark, data_dir)
    return sales.purchase_month_flags(sales.commodity_purchase_months(t.sell_out, t.products, p), p)


PURCHASE_MONTH_FLAGS_SQL = f"""
WITH m AS ({COMMODITY_PURCHASE_MONTHS_SQL})
SELECT tax_key, purchase_month, ref_month, CAST(202503 AS INTEGER) AS minus_2, CAST(202406 AS INTEGER) AS minus_11,
  CAST(CASE WHEN purchase_month BETWEEN 202503 AND ref_month THEN 1 ELSE 0 END AS INTEGER) AS in_3m,
  CAST(CASE WHEN purchase_month BETWEEN 202406 AND ref_month THEN 1 ELSE 0 END AS INTEGER) AS in_12m
FROM m
"""


def lifecycle_status(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Active, churned or inactive per commodity buyer."""
    p = feature_params(spark, as_of)
    t = Tables(spark, data_dir)
    return sales.lifecycle_from_lines(t.sell_out, t.products, p)


LIFECYCLE_STATUS_SQL = f"""
WITH f AS ({PURCHASE_MONTH_FLAGS_SQL})
SELECT tax_key, CASE WHEN max(in_3m) = 1 THEN 'Ativo' WHEN max(in_12m) = 1 THEN 'Churn' ELSE 'Inativo' END AS status
FROM f GROUP BY tax_key
"""


def entity_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every sales feature per buyer key, in one pass over the lines."""
    p = feature_params(spark, as_of)
    t = Tables(spark, data_dir)
    return sales.entity_features(t.sell_out, t.products, p)


ENTITY_FEATURES_SQL = f"""
WITH k AS (SELECT DISTINCT {KEY_SQL.format(c='tax_id')} AS tax_key FROM sell_out
           WHERE sale_date <= DATE '2025-06-30' AND {KEY_SQL.format(c='tax_id')} IS NOT NULL),
t90 AS ({TOP_SELLER_90D_SQL}), t365 AS ({TOP_SELLER_365D_SQL}), tall AS ({TOP_SELLER_SINCE_YEAR_SQL}),
tv AS ({TRAILING_VOLUME_SQL}), tr AS ({TRAILING_REVENUE_SQL}), lp AS ({LAST_COMMODITY_PURCHASE_SQL}),
b3 AS ({CATEGORY_BASKET_3M_SQL}), b12 AS ({CATEGORY_BASKET_12M_SQL}), st AS ({LIFECYCLE_STATUS_SQL})
SELECT k.tax_key, t90.top_seller AS top_seller_90d, t365.top_seller AS top_seller_365d,
       tall.top_seller AS top_seller_all_time, tv.volume_90d, tv.volume_365d, tr.revenue_90d, tr.revenue_365d,
       lp.last_purchase_date, b3.basket_3m, b12.basket_12m, st.status
FROM k LEFT JOIN t90 USING (tax_key) LEFT JOIN t365 USING (tax_key) LEFT JOIN tall USING (tax_key)
LEFT JOIN tv USING (tax_key) LEFT JOIN tr USING (tax_key) LEFT JOIN lp USING (tax_key)
LEFT JOIN b3 USING (tax_key) LEFT JOIN b12 USING (tax_key) LEFT JOIN st USING (tax_key)
"""


def entity_purchase_lines(spark: SparkSession, data_dir: str, tax_key: str | None = None, commodity: str = "FS") -> DataFrame:
    """One buyer's commodity purchases for a spot check, repeats kept.

    Without an explicit key, the buyer with the most lines is checked; that is
    found with one aggregation and a max, not a driver-side loop.
    """
    t = Tables(spark, data_dir)
    so = with_tax_key(t.sell_out)
    if tax_key is None:
        counts = so.filter(F.col("tax_key").isNotNull()).groupBy("tax_key").count()
        top = counts.agg(F.max(F.struct("count", "tax_key")).alias("m")).select(F.col("m.tax_key").alias("pick"))
        so = so.join(top, so.tax_key == top.pick, "inner")
    else:
        so = so.filter(F.col("tax_key") == F.lit(tax_key))
    prod = t.products.filter(F.col("commodity") == F.lit(commodity)).select("sku", "commodity")
    return so.join(prod, "sku", "inner").select("tax_id", "commodity", "sale_date")


ENTITY_PURCHASE_LINES_SQL = f"""
WITH so AS (SELECT *, {KEY_SQL.format(c='tax_id')} AS tax_key FROM sell_out),
pick AS (SELECT tax_key FROM so WHERE tax_key IS NOT NULL GROUP BY tax_key ORDER BY count(*) DESC, tax_key DESC LIMIT 1)
SELECT so.tax_id, p.commodity, so.sale_date FROM so JOIN pick USING (tax_key) JOIN products p ON so.sku = p.sku
WHERE p.commodity = 'FS'
"""
