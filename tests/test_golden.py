"""A hand-worked case for every sales feature, with odd rows on purpose."""

import datetime as dt
from decimal import Decimal

from enrichlab.operators import sales
from enrichlab.operators.params import FeatureParams

D = dt.date
PRODUCTS = [(1, "p1", "FS", "sauce"), (2, "p2", "FS", "broth"), (3, "p3", "FS", "misc")]
# (line_id, tax_id, seller, sale_date, sku, volume, revenue); ids are made up for the test.
LINES = [
    (1, "00000000000001", "S1", D(2025, 2, 21), 1, "5", "50"),
    (2, "1", "S2", D(2025, 2, 22), 2, "5", "60"),
    (3, "00.000.000/0000-01", "S2", D(2025, 2, 20), 1, "1", "10"),
    (4, "1", "S3", D(2022, 1, 1), 1, "20", "200"),
    (5, "1", "S4", D(2021, 12, 31), 1, "99", "990"),
    (6, "1", "S4", D(2025, 5, 23), 1, "99", "990"),
    (6, "1", "S4", D(2025, 5, 23), 1, "99", "990"),  # reloaded copy
    (7, "2", "S1", D(2025, 1, 31), 3, "2", "20"),
    (8, "3", "S1", D(2024, 4, 30), 1, "3", "30"),
    (9, "4", "S2", D(2025, 5, 10), 1, "4", "40"),
    (10, "5", "S1", D(2025, 4, 1), 9, "7", "70"),
    (11, "n/a", "S1", D(2025, 4, 1), 1, "7", "70"),  # no usable key
    (12, "5", None, D(2025, 4, 2), None, None, None),  # null seller, sku and volume
]
SCHEMA = "line_id bigint, tax_id string, seller string, sale_date date, sku bigint, volume string, revenue string"


def _frames(spark):
    so = spark.createDataFrame(LINES, SCHEMA).selectExpr(
        "line_id", "tax_id", "seller", "sale_date", "sku",
        "cast(volume as decimal(18,3)) as volume", "cast(revenue as decimal(18,2)) as revenue",
        "timestamp'2025-06-01 00:00:00' as loaded_at",
    )
    prod = spark.createDataFrame(PRODUCTS, "sku bigint, product_name string, commodity string, category string")
    return so, prod


def test_golden_features(spark):
    so, prod = _frames(spark)
    p = FeatureParams(as_of=D(2025, 5, 22), ref_month=202504, since_year=2022, categories=("sauce", "broth"))
    got = {r["tax_key"]: r.asDict() for r in sales.entity_features(so, prod, p).collect()}

    def k(n):
        return str(n).zfill(14)

    a = got[k(1)]
    assert (a["top_seller_90d"], a["top_seller_365d"], a["top_seller_all_time"]) == ("S1", "S2", "S3")
    assert a["volume_90d"] == Decimal("10.000") and a["volume_365d"] == Decimal("11.000")
    assert a["revenue_90d"] == Decimal("110.00") and a["revenue_365d"] == Decimal("120.00")
    assert (a["basket_3m"], a["basket_12m"]) == ("broth", "broth | sauce")
    assert a["last_purchase_date"] == D(2025, 2, 22) and a["status"] == "Ativo"
    b = got[k(2)]
    assert (b["top_seller_90d"], b["top_seller_365d"], b["top_seller_all_time"]) == (None, "S1", "S1")
    assert b["volume_90d"] is None and b["volume_365d"] == Decimal("2.000")
    assert (b["basket_3m"], b["basket_12m"], b["status"]) == (None, None, "Churn")
    c = got[k(3)]
    assert (c["top_seller_90d"], c["top_seller_365d"], c["top_seller_all_time"]) == (None, None, "S1")
    assert c["status"] == "Inativo" and c["last_purchase_date"] == D(2024, 4, 30)
    d = got[k(4)]
    assert (d["top_seller_90d"], d["basket_3m"], d["status"]) == ("S2", "sauce", "Inativo")
    e = got[k(5)]
    # The null seller has a line but a null volume: it ranks after S1.
    assert (e["top_seller_90d"], e["volume_90d"], e["last_purchase_date"], e["status"]) == ("S1", Decimal("7.000"), None, None)
    assert set(got) == {k(1), k(2), k(3), k(4), k(5)}


def test_fused_features_equal_separate_operators(spark):
    so, prod = _frames(spark)
    p = FeatureParams(as_of=D(2025, 5, 22), ref_month=202504, categories=("sauce", "broth"))
    fused = {r["tax_key"]: r for r in sales.entity_features(so, prod, p).collect()}
    t90 = {r["tax_key"]: r["top_seller"] for r in sales.top_seller_trailing(so, p.as_of, 90).collect()}
    tv = {r["tax_key"]: r["volume_365d"] for r in sales.trailing_volume(so, p.as_of).collect()}
    st = {r["tax_key"]: r["status"] for r in sales.lifecycle_from_lines(so, prod, p).collect()}
    b12 = {r["tax_key"]: r["basket_12m"] for r in sales.category_basket(so, prod, p.as_of, 12, p.categories).collect()}
    for key, row in fused.items():
        assert row["top_seller_90d"] == t90.get(key)
        assert row["volume_365d"] == tv.get(key)
        assert row["status"] == st.get(key)
        assert row["basket_12m"] == b12.get(key)


def test_rank_sellers_breaks_ties_by_seller_with_null_last(spark):
    rows = [("k", "B", Decimal("5")), ("k", "A", Decimal("5")), ("k", None, Decimal("5")), ("k", "C", None)]
    df = spark.createDataFrame(rows, "tax_key string, seller string, volume_sum decimal(28,3)")
    got = [(r["seller"], r["rank"]) for r in sales.rank_sellers(df).orderBy("rank").collect()]
    assert got == [("A", 1), ("B", 2), (None, 3), ("C", 4)]
