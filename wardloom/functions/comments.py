"""Parse lab results from free-text lab comments.

Results outside an analyser's range have no numeric value, only a comment such as
``GREATER THAN 300``. The first unsigned number in the comment is used as the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lower, regexp_extract, when

from wardloom.functions.columns import ColumnOrName

_UNSIGNED_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


def _extract_first_number(comment: ColumnOrName) -> Column:
    return regexp_extract(comment, _UNSIGNED_NUMBER_PATTERN, 0).try_cast("double")


def _reports_no_result(comment: ColumnOrName) -> Column:
    """Check whether a comment says the test produced no result.

    A clotting time (PTT) marked 'unable' to report is an exception: it was measured but is out of range.
    """
    text = lower(comment)
    return when(text.contains("unable"), ~text.contains("ptt")).otherwise(
        text.contains("not done")
    )


def parse_comment_number(comment: ColumnOrName) -> Column:
    """Parse the numeric result from a comment; null if it has no number or says the test was not run."""
    return when(~_reports_no_result(comment), _extract_first_number(comment))


def comment_parse_status(comment: ColumnOrName) -> Column:
    """Return the outcome of :func:`parse_comment_number`: no_comment, suppressed, no_number or parsed."""
    return (
        when(isnull(comment), "no_comment")
        .when(_reports_no_result(comment), "suppressed")
        .when(isnull(_extract_first_number(comment)), "no_number")
        .otherwise("parsed")
    )
