"""Timestamp arithmetic that is independent of the session time zone.

Sources record local wall-clock times (``timestamp_ntz``); output tables store instants (``timestamp``).
Spark's ``date_trunc``, ``timestampdiff`` and casts between the two all depend on the session time zone,
so these helpers work in microseconds instead. They take column names as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wardloom.functions.columns import sql_literal

# Durations, in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _micros_between_sql(start_ts: str, end_ts: str) -> str:
    return f"(({end_ts} - {start_ts}) DIV {_MICROSECOND})"


def _wall_micros_sql(local_ts: str) -> str:
    return _micros_between_sql("TIMESTAMP_NTZ '1970-01-01'", local_ts)


def micros_between(start_ts: str, end_ts: str) -> Column:
    """Return the microseconds between two local timestamps, ignoring DST transitions."""
    return expr(_micros_between_sql(start_ts, end_ts))


def wall_micros(local_ts: str) -> Column:
    """Convert a local timestamp to epoch microseconds; the ``timestamp_ntz`` equivalent of ``unix_micros``."""
    return expr(_wall_micros_sql(local_ts))


def local_hour(local_ts: str) -> Column:
    """Truncate a local timestamp to the hour."""
    return expr(
        f"{local_ts} - {_MICROSECOND} * pmod({_wall_micros_sql(local_ts)}, {HOUR})"
    )


def utc_hour(ts: str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return expr(f"timestamp_seconds(floor(unix_seconds({ts}) / 3600) * 3600)")


def utc_date(ts: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({ts}) / 86400)))")


@dataclass(frozen=True)
class LocalClock:
    """The hospital's time zone rules. Assumes DST transitions shift by one hour and occur on the hour, at night.

    De-identified records are shifted far into the future, where DST rules are meaningless.
    After ``daylight_saving_until``, standard time therefore applies all year.
    """

    zone: str = "America/New_York"
    standard_offset_hours: float = -5
    daylight_saving_until: int = 2037
    resolves_repeated_hour: bool = False

    def resolving_repeated_hour(self) -> LocalClock:
        """Return a copy that resolves ambiguous times (the DST overlap) to their first occurrence instead of null."""
        return replace(self, resolves_repeated_hour=True)

    def to_utc(self, local_ts: str) -> Column:
        """Convert a local timestamp to UTC.

        Times in the DST overlap become null by default; times in the DST gap map to the end of the gap.
        """
        standard_time_micros = f"{_wall_micros_sql(local_ts)} - {round(self.standard_offset_hours * HOUR)}L"
        # Indexed by the hour's actual length: 0 (gap) drops the offset into the hour, 1 keeps it, and
        # 2 (overlap) yields null unless ambiguous times are resolved.
        multipliers = "array(0, 1, 1)" if self.resolves_repeated_hour else "array(0, 1)"
        micros_into_hour = f"pmod({_wall_micros_sql(local_ts)}, {HOUR}) * get({multipliers}, {self._real_hours(local_ts)})"
        zone_time_micros = f"{self._hour_start(local_ts)} + {micros_into_hour}"
        return expr(
            f"timestamp_micros(if({self._is_flat(local_ts)}, {standard_time_micros}, {zone_time_micros}))"
        )

    def conversion_case(self, local_ts: str) -> Column:
        """Return which :meth:`to_utc` case applies: flat (fixed offset), skipped, plain or ambiguous."""
        dst_case = (
            f"get(array('skipped', 'plain', 'ambiguous'), {self._real_hours(local_ts)})"
        )
        return expr(f"if({self._is_flat(local_ts)}, 'flat', {dst_case})")

    def _is_flat(self, local_ts: str) -> str:
        return f"{local_ts} >= TIMESTAMP_NTZ '{self.daylight_saving_until + 1}-01-01'"

    def _hour_start(self, local_ts: str, hours_ahead: int = 0) -> str:
        """Build SQL for the epoch microseconds when local time first reaches or passes the start of the given hour."""
        epoch_hour = f"floor(to_unix_timestamp({local_ts}) / 3600)" + (
            f" + {hours_ahead}" if hours_ahead else ""
        )
        return f"unix_micros(to_utc_timestamp(timestamp_micros(({epoch_hour}) * {HOUR}), {sql_literal(self.zone)}))"

    def _real_hours(self, local_ts: str) -> str:
        """Build SQL for the local hour's actual length in hours. Daytime hours skip the slow time zone lookup."""
        elapsed_hours = f"({self._hour_start(local_ts, hours_ahead=1)} - {self._hour_start(local_ts)}) DIV {HOUR}"
        return f"if(pmod(to_unix_timestamp({local_ts}) - 5 * 3600, 86400) < 16 * 3600, 1, int({elapsed_hours}))"


US_EASTERN = LocalClock()
