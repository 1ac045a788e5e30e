"""Air quality index (AQI) expressions: sub-indices, the composite index, storage precision and map bands."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import element_at, expr, greatest, lit, when

# AQI breakpoints and the corresponding concentrations for each pollutant (national standard HJ 633-2012).
AQI_BREAKPOINTS = (0, 50, 100, 150, 200, 300, 400, 500)
CONCENTRATION_BREAKPOINTS = {
    "pm25": (0, 35, 75, 115, 150, 250, 350, 500),
    "pm10": (0, 50, 150, 250, 350, 420, 500, 600),
    "o3": (0, 160, 200, 300, 400, 800, 1000, 1200),
    "so2": (0, 50, 150, 475, 800, 1600, 2100, 2620),
    "no2": (0, 40, 80, 180, 280, 565, 750, 940),
    "co": (0, 2, 4, 14, 24, 36, 48, 60),
}

# Clean-air concentrations used to impute missing measurements.
DEFAULT_CONCENTRATIONS = {
    "pm25": 15.0,
    "pm10": 25.0,
    "o3": 40.0,
    "so2": 8.0,
    "no2": 15.0,
    "co": 0.5,
}

# Number of decimal places used to store daily means.
DECIMALS = {"pm25": 1, "pm10": 1, "o3": 1, "so2": 1, "no2": 1, "co": 2}

# Forecast map legend: label and colour of each band.
BAND_STYLES = {
    1: ("优", "#556B2F"),
    2: ("良-优", "#F3E5AB"),
    3: ("良", "#FFDD33"),
    4: ("轻度-中度污染", "#FF7E00"),
    5: ("重度污染", "#7E0023"),
}
BANDS = tuple(BAND_STYLES)

POLLUTED_AQI_THRESHOLD = 100


def sub_index(
    value: str,
    breakpoints: Sequence[float],
    aqi_levels: Sequence[float] = AQI_BREAKPOINTS,
) -> Column:
    """Linearly interpolate a concentration's sub-index. Values out of range on either side get the maximum level.

    The slope is computed first. The index is truncated later, so reordering the arithmetic can cause off-by-one errors.
    """
    segments = zip(pairwise(breakpoints), pairwise(aqi_levels), strict=True)
    out_of_range = (0, 0, aqi_levels[-1])
    coeffs = [
        out_of_range,
        *[
            ((i_hi - i_lo) / (c_hi - c_lo), c_lo, i_lo)
            for (c_lo, c_hi), (i_lo, i_hi) in segments
        ],
    ]
    when_clauses = " ".join(
        f"WHEN ({value}) <= {c_hi} THEN {i}"
        for i, c_hi in enumerate(breakpoints[1:], start=1)
    )
    segment_idx = (
        f"CASE WHEN ({value}) < {breakpoints[0]} THEN 0 {when_clauses} ELSE 0 END"
    )
    # Look up coefficients instead of inlining each formula, so the code for six pollutants is small enough for the JIT.
    slope, c_lo, i_lo = (
        f"get(array({', '.join(f'{x!r}D' for x in values)}), {segment_idx})"
        for values in zip(*coeffs, strict=True)
    )
    return expr(f"{slope} * (({value}) - {c_lo}) + {i_lo}")


def composite_aqi(defaults: Mapping[str, float] = DEFAULT_CONCENTRATIONS) -> Column:
    """Return the maximum of the six pollutant sub-indices, truncated to int. Nulls are filled from ``defaults``."""
    sub_indices = [
        sub_index(f"coalesce({name}, {defaults[name]!r}D)", breakpoints)
        for name, breakpoints in CONCENTRATION_BREAKPOINTS.items()
    ]
    return greatest(*sub_indices).cast("int")


def convert_units(value: Column, divisor: float = 1000.0) -> Column:
    """Convert µg/m³ to mg/m³, the unit of the carbon monoxide breakpoints."""
    return value / divisor


def round_half_even(value: str, decimals: int) -> Column:
    """Round half to even in binary floating point, matching NumPy. Spark's ``round`` rounds half up."""
    return expr(f"rint(({value}) * {10**decimals}) / {10**decimals}")


def aqi_band(aqi: Column) -> Column:
    """Bucket an AQI into a map band: 1 below 50, 2 for [50, 75), 3 for [75, 100), 4 for [100, 150], 5 above 150."""
    return (
        when(aqi < 50, 1)
        .when(aqi < 75, 2)
        .when(aqi < 100, 3)
        .when(aqi <= 150, 4)
        .when(aqi > 150, 5)
    )


def band_style(band: Column) -> dict[str, Column]:
    """Return the ``label`` and ``color`` columns for a band."""
    labels, colors = zip(*BAND_STYLES.values(), strict=True)
    return {
        "label": element_at(lit(list(labels)), band),
        "color": element_at(lit(list(colors)), band),
    }
