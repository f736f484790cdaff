"""Derived weather columns: calendar parts, seasons, rain and wind classes,
engineered features and the rainy-season calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pluvio.schema import (
    FORECAST_FALLBACK_LEVEL,
    FORECAST_LEVELS,
    RAINY_MONTHS,
    SEASON_MONTHS,
    WIND_BANDS,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_parts(date="date") -> dict[str, Column]:
    """Year, month and day of month of a date, as integer columns."""
    d = _col(date)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def season(month="month") -> Column:
    """spring for months 3-5, summer 6-8, autumn 9-11, winter 12-2; null stays null."""
    m = _col(month)
    expr = None
    for name, months in SEASON_MONTHS.items():
        cond = m.isin(*months)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def year_month(date="date") -> Column:
    """Month of the span as text, such as 2020-01."""
    return F.date_format(_col(date), "yyyy-MM")


def month_key(date="date") -> Column:
    """year * 12 + month: consecutive integers for consecutive months."""
    d = _col(date)
    return F.year(d) * 12 + F.month(d)


def rain_level(mm="rainfall_mm") -> Column:
    """Observed class: exactly 0 No Rain, below 10 Light, below 30 Moderate, else Heavy."""
    v = _col(mm)
    return (
        F.when(v == 0, "No Rain")
        .when(v < 10, "Light Rain")
        .when(v < 30, "Moderate Rain")
        .when(v.isNotNull(), "Heavy Rain")
    )


def wind_band(kmh="wind_speed_kmh") -> Column:
    """Right-closed wind bands; values outside [0, 100] fall in no band (null)."""
    v = _col(kmh)
    (first_label, low, high), *rest = WIND_BANDS
    expr = F.when((v >= low) & (v <= high), first_label)
    for label, low, high in rest:
        expr = expr.when((v > low) & (v <= high), label)
    return expr


def round_half_up(c, places: int) -> Column:
    """Round half up to ``places`` decimals (Spark's ``round`` is HALF_UP on the
    value's shortest decimal form)."""
    return F.round(_col(c), places)


# Decimal type for exact sums of measures: 18 integer digits, 10 fractional.
EXACT = "decimal(28,10)"


def exact_mean(c, places: int) -> Column:
    """Mean rounded half up to ``places``, summed in decimal.

    A decimal sum is exact and independent of summation order, so a mean that
    lies exactly on a rounding tie (24.135) rounds up however the rows were
    partitioned, where a double sum may land just below the tie.
    """
    return F.round(F.avg(_col(c).cast(EXACT)), places).cast("double")


def exact_sum(c, places: int) -> Column:
    """Sum rounded half up to ``places``, summed in decimal."""
    return F.round(F.sum(_col(c).cast(EXACT)), places).cast("double")


def exact_ratio(numerator, denominator, places: int, scale: int = 1) -> Column:
    """scale * numerator / denominator for integer counts, rounded half up exactly."""
    num = (_col(numerator) * scale).cast("decimal(38,0)")
    return F.round(num / _col(denominator).cast("decimal(38,0)"), places).cast("double")


def forecast_level(mm) -> Column:
    """Class of a forecast, on the value already rounded to 2 places."""
    v = _col(mm)
    (label, bound), *rest = FORECAST_LEVELS
    expr = F.when(v >= bound, label)
    for label, bound in rest:
        expr = expr.when(v >= bound, label)
    return expr.when(v.isNotNull(), FORECAST_FALLBACK_LEVEL)


def dew_point(temp="temperature_c", humidity="humidity_pct") -> Column:
    """Approximate dew point: temperature - (100 - humidity) / 5."""
    return _col(temp) - (F.lit(100.0) - _col(humidity)) / 5


def temp_humidity_interaction(temp="temperature_c", humidity="humidity_pct") -> Column:
    """temperature * humidity, humidity in percent."""
    return _col(temp) * _col(humidity)


def wind_humidity_effect(wind="wind_speed_kmh", humidity="humidity_pct") -> Column:
    """wind * humidity / 100."""
    return _col(wind) * (_col(humidity) / 100)


def is_rainy_season(location="location", month="month", calendar=None) -> Column:
    """1 when the month lies in the location's rainy season, else 0.

    Locations are matched without regard to case; locations missing from the
    calendar are never in season.
    """
    calendar = RAINY_MONTHS if calendar is None else calendar
    loc = F.lower(_col(location))
    m = _col(month)
    cond = F.lit(False)
    for name, (first, last) in calendar.items():
        cond = cond | ((loc == name.lower()) & m.between(first, last))
    return F.when(cond, 1).otherwise(0)


def rainy_months_condition(location="location", month="month", calendar=None) -> tuple[Column, Column]:
    """(known, in_season): whether the location has a calendar entry, and whether
    the month lies inside its rainy months."""
    calendar = RAINY_MONTHS if calendar is None else calendar
    loc = F.lower(_col(location))
    m = _col(month)
    known = loc.isin(*[name.lower() for name in calendar])
    inside = F.lit(False)
    for name, (first, last) in calendar.items():
        inside = inside | ((loc == name.lower()) & m.between(first, last))
    return known, inside
