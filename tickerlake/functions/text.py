"""Text conformance: tickers and free text.

Only the space character is trimmed. Tabs, newlines and non-breaking spaces
stay, because they are part of the value as delivered and the audits want to
see them (Spark's ``trim`` removes spaces only).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(text: Column) -> Column:
    """Remove spaces at both ends; case and other whitespace stay."""
    return F.trim(text)


def normalize_ticker(text: Column) -> Column:
    """Trim spaces and upper-case; exchange and class suffixes stay."""
    return F.upper(F.trim(text))
