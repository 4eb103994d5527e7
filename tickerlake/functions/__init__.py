"""Column -> Column helpers built from Spark's own functions."""

from tickerlake.functions.prices import (
    day_status, price_change, price_change_percent, trading_range,
)
from tickerlake.functions.text import normalize_ticker, trim_spaces
from tickerlake.functions.time import (
    calendar_parts, day_start, local_date, parse_instant, utc_date, utc_day_text,
)

__all__ = [
    "calendar_parts", "day_start", "day_status", "local_date", "normalize_ticker",
    "parse_instant", "price_change", "price_change_percent", "trading_range",
    "trim_spaces", "utc_date", "utc_day_text",
]
