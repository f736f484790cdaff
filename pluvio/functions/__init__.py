"""Column functions: parsing of raw text and the derived weather columns."""

from pluvio.functions.parsing import (
    normalize_text,
    parse_digits,
    parse_iso_date,
    parse_number,
    parse_plain_number,
    utc_date,
)
from pluvio.functions.weather import (
    date_parts,
    dew_point,
    forecast_level,
    is_rainy_season,
    month_key,
    rain_level,
    round_half_up,
    season,
    temp_humidity_interaction,
    wind_band,
    wind_humidity_effect,
    year_month,
)

__all__ = [
    "date_parts",
    "dew_point",
    "forecast_level",
    "is_rainy_season",
    "month_key",
    "normalize_text",
    "parse_digits",
    "parse_iso_date",
    "parse_number",
    "parse_plain_number",
    "rain_level",
    "round_half_up",
    "season",
    "temp_humidity_interaction",
    "utc_date",
    "wind_band",
    "wind_humidity_effect",
    "year_month",
]
