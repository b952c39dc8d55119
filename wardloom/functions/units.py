"""Conversions to the standard units of the output tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from wardloom.functions.columns import ColumnOrName, as_column
from wardloom.functions.numbers import round_to_hundredths, round_to_tenths

POUNDS_PER_KILOGRAM = 2.205


def fahrenheit_to_celsius(degrees: ColumnOrName) -> Column:
    return round_to_tenths((as_column(degrees) - 32) * 5 / 9)


def pounds_to_kilograms(pounds: ColumnOrName) -> Column:
    return round_to_tenths(as_column(pounds) / POUNDS_PER_KILOGRAM)


def normalize_fio2(fio2: ColumnOrName) -> Column:
    """Normalize FiO2, charted as a fraction or a percentage, to a fraction; null if out of range for both."""
    fio2 = as_column(fio2)
    return when(fio2.between(20, 100), fio2 / 100).when(
        (fio2 > 0.2) & (fio2 <= 1), fio2
    )


def minutes_to_hours(duration: ColumnOrName, unit: ColumnOrName) -> Column:
    """Convert durations in ``min`` to hours, rounded to two decimal places; leave other units unchanged."""
    duration = as_column(duration)
    return when(as_column(unit) == "min", round_to_hundredths(duration / 60)).otherwise(
        duration
    )
