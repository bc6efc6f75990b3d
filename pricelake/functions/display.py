"""Display formatting for report tables (JVM-side ``format_string``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_decimals(col: Column, decimals: int = 2) -> Column:
    """Text with exactly ``decimals`` decimals; NULL stays NULL (never the word null)."""
    return F.when(col.isNotNull(), F.format_string(f"%.{decimals}f", col))


def percent_text(col: Column, decimals: int = 2) -> Column:
    """A fraction as a percent with ``decimals`` decimals, for example ``-1.25%``."""
    return F.when(col.isNotNull(), F.format_string(f"%.{decimals}f%%", col * F.lit(100.0)))
