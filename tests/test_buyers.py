"""Features and credits of buyers, from a few made-up lines."""

import datetime as dt
from decimal import Decimal

from enrichlab.operators import buyers
from enrichlab.sources.tables import SCHEMAS

AS_OF = dt.date(2025, 6, 30)


def _lines(spark, *rows):
    rows = [(i, "1", seller, day, 1, Decimal(2), Decimal(3), None) for i, (seller, day) in enumerate(rows)]
    return spark.createDataFrame(rows, SCHEMAS["sell_out"])


def test_overlapping_assignments_of_one_consultant_credit_a_line_once(spark):
    day = dt.date
    lines = _lines(spark, ("s", day(2025, 1, 5)), ("s", day(2025, 1, 20)), ("s", day(2025, 2, 1)))
    held = [("1", "A", "c", day(2025, 1, 1), day(2025, 1, 10)), ("01", "A", "c", day(2025, 1, 4), None),
            ("1", "B", "c", day(2025, 1, 20), day(2025, 2, 1)), ("1", "B", "c", day(2025, 3, 1), day(2025, 2, 1))]
    got = buyers.consultant_sales_history(lines, spark.createDataFrame(held, SCHEMAS["portfolio"]), AS_OF)
    assert {(r.sale_month, r.consultant, r.n_lines, r.n_buyers) for r in got.collect()} == {
        (202501, "A", 2, 1), (202501, "B", 1, 1), (202502, "A", 1, 1)}
