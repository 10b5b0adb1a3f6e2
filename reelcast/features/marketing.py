"""Marketing campaign and international reach features."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.functions import col, log1p

from reelcast.functions.columns import NamedColumns, flag

# Maps each feature name to its source column and transformation.
_FEATURE_RULES = {
    "has_trailer": ("num_trailers", lambda trailers: flag(trailers > 0)),
    "has_multiple_trailers": ("num_trailers", lambda trailers: flag(trailers > 1)),
    "has_teaser": ("num_teasers", lambda teasers: flag(teasers > 0)),
    "early_marketing": ("days_trailer_before_release", lambda days: flag(days > 180)),
    "late_marketing": ("days_trailer_before_release", lambda days: flag(days < 30)),
    "has_strong_social": (
        "social_media_presence",
        lambda channels: flag(channels >= 2),
    ),
    "log_translations": ("num_translations", log1p),
    "high_international_reach": (
        "num_translations",
        lambda translations: flag(translations > 30),
    ),
    "wide_release": ("num_release_countries", lambda countries: flag(countries > 20)),
}


def marketing_features(available_columns: Collection[str]) -> NamedColumns:
    """Return the marketing features whose source column is in ``available_columns``."""
    return {
        name: rule(col(source))
        for name, (source, rule) in _FEATURE_RULES.items()
        if source in available_columns
    }
