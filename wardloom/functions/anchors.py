"""Derive ages and real calendar years from date-shifted records.

Each patient's dates are shifted by an undisclosed offset. ``anchor_year`` is a shifted reference year,
``anchor_age`` is the patient's age in that year, and ``anchor_year_group`` is the range of real years it falls in.
These functions expect all three columns in the input DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_extract


def age_in_year(shifted_year: Column) -> Column:
    """Return the patient's age in a shifted year, counted in calendar years."""
    return col("anchor_age") + shifted_year - col("anchor_year")


def real_year_band_start(shifted_year: Column) -> Column:
    """Return the earliest real year a shifted year can represent, or null if ``anchor_year_group`` has no start year."""
    anchor_start = regexp_extract("anchor_year_group", r"\A[0-9]{4}", 0).try_cast("int")
    return (anchor_start + shifted_year - col("anchor_year")).try_cast("int")
