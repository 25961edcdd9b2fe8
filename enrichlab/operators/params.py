"""Run parameters of the sales features."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from enrichlab.functions import dates

# The categories whose purchases form the 3- and 12-month baskets, as written
# in the product master (exact text; other case or a trailing space differ).
DEFAULT_CATEGORIES: tuple[str, ...] = (
    "FS - SAUCE BASES",
    "FS - STOCKS",
    "FS - POUCHES",
    "FS - SINGLE SERVE",
    "FS - DRIED TOMATO",
    "FS - MASH MIX",
    "FS - OTHER",
)
DEFAULT_COMMODITY = "FS"
DEFAULT_SINCE_YEAR = 2022


@dataclass(frozen=True)
class FeatureParams:
    """as_of closes every window; lines dated after it never count."""

    as_of: dt.date
    ref_month: int | None = None
    since_year: int = DEFAULT_SINCE_YEAR
    commodity: str = DEFAULT_COMMODITY
    categories: tuple[str, ...] = field(default=DEFAULT_CATEGORIES)

    def __post_init__(self):
        object.__setattr__(self, "as_of", dates.as_date(self.as_of))
        if self.ref_month is None:
            object.__setattr__(self, "ref_month", dates.previous_month(self.as_of))
        object.__setattr__(self, "categories", tuple(self.categories))

    # -- windows -----------------------------------------------------------
    @property
    def from_90d(self) -> dt.date:
        return dates.days_back(self.as_of, 90)

    @property
    def from_365d(self) -> dt.date:
        return dates.days_back(self.as_of, 365)

    @property
    def from_3m(self) -> dt.date:
        return dates.add_months(self.as_of, -3)

    @property
    def from_12m(self) -> dt.date:
        return dates.add_months(self.as_of, -12)

    @property
    def since_date(self) -> dt.date:
        return dt.date(self.since_year, 1, 1)

    @property
    def minus_2(self) -> int:
        return dates.shift_month(self.ref_month, -2)

    @property
    def minus_11(self) -> int:
        return dates.shift_month(self.ref_month, -11)

    @property
    def ref_end(self) -> dt.date:
        return dates.month_end(self.ref_month)

    @property
    def sorted_categories(self) -> list[str]:
        """Distinct categories in binary (code point) order."""
        return sorted(set(self.categories))
