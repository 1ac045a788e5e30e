"""City name normalization."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

# A full name is the short name plus the suffix for "city", except for these prefectures and districts.
CITY_SUFFIX = "市"
IRREGULAR_NAMES = {"恩施": "恩施土家族苗族自治州", "神农架": "神农架林区"}


def canonical_city_name(
    short_name: Column, overrides: Mapping[str, str] = IRREGULAR_NAMES
) -> Column:
    """Map the short name used in lookups to the full administrative name."""
    override_exprs = [
        when(short_name == short, full) for short, full in overrides.items()
    ]
    return coalesce(*override_exprs, concat(short_name, lit(CITY_SUFFIX)))
