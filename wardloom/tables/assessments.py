"""The assessments table: the bedside scores in one long table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from wardloom.functions.columns import sql_in_list
from wardloom.scores.braden import BRADEN_ITEMS, braden_rows
from wardloom.scores.breathing_trials import (
    COMPLETED_ITEM,
    REASON_ITEMS,
    breathing_trial_rows,
)
from wardloom.scores.cam_icu import CAM_ITEMS, cam_icu_rows
from wardloom.scores.gcs import COMPONENT_ITEMS, gcs_rows
from wardloom.scores.rass import RASS_ITEM, rass_rows
from wardloom.scratch import spool
from wardloom.sources.reader import Sources
from wardloom.tables.schemas import PATIENT_ASSESSMENTS_SCHEMA, to_output
from wardloom.tables.tally import NOOP_METRICS, MetricsCollector

Instrument = Callable[[Sources], DataFrame]

# Each instrument with the chart items that it reads. The pain scale is not among them: its parts are not on a
# common footing and it has no total.
INSTRUMENTS = {
    gcs_rows: COMPONENT_ITEMS.values(),
    rass_rows: [RASS_ITEM],
    braden_rows: BRADEN_ITEMS,
    cam_icu_rows: CAM_ITEMS,
    breathing_trial_rows: [COMPLETED_ITEM, *REASON_ITEMS],
}


def patient_assessments_table(
    sources: Sources,
    tally: MetricsCollector = NOOP_METRICS,
    instruments: Sequence[Instrument] = tuple(INSTRUMENTS),
) -> DataFrame:
    """The rows of the instruments, stacked, with the group of each category. The chart is scanned once for all."""
    if len(instruments) > 1:
        items = [item for instrument in instruments for item in INSTRUMENTS[instrument]]
        answers = (
            sources["chartevents"]
            .filter(f"itemid IN {sql_in_list(items)}")
            .drop("valueuom")
        )
        # Unlike a checkpoint, files tell the instruments how many tasks they need.
        sources = sources.with_frames(chartevents=spool(answers))
    stack = partial(DataFrame.unionByName, allowMissingColumns=True)
    rows = reduce(stack, [instrument(sources) for instrument in instruments])
    groups = sources.vocabulary.sheet("assessment_groups")
    grouped = groups.attach(rows, "assessment_category", assessment_group="category")
    counted = tally.count(grouped, assessments_without_group="assessment_group IS NULL")
    return to_output(
        counted, PATIENT_ASSESSMENTS_SCHEMA, sources.clock, recorded_dttm="charttime"
    )
