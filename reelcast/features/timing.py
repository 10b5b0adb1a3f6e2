"""Calendar and seasonal features derived from the release date."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, dayofmonth, lit, quarter, year

from reelcast.films import HOLIDAY_MONTHS, SUMMER_MONTHS
from reelcast.functions.columns import NamedColumns, flag

_FRIDAY = 4


def calendar_features() -> NamedColumns:
    """Derive calendar features from a date-typed ``release_date``. Monday is 0; the weekend starts on Friday."""
    month = F.month("release_date")
    weekday = F.weekday("release_date")
    return {
        "release_year": year("release_date"),
        "release_month": month,
        "release_day": dayofmonth("release_date"),
        "release_dayofweek": weekday,
        "release_quarter": quarter("release_date"),
        "is_weekend_release": flag(weekday >= _FRIDAY),
        "is_summer_release": flag(month.isin(*SUMMER_MONTHS)),
        "is_holiday_release": flag(month.isin(*HOLIDAY_MONTHS)),
        "days_since_2000": datediff("release_date", lit("2000-01-01")),
    }
