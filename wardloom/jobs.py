"""Registry of the jobs that depend only on the source tables, keyed by name.

Each job is a function that takes ``(spark, source)`` plus optional keyword arguments and returns a DataFrame.
``source`` is a directory path or a :class:`wardloom.sources.reader.Sources`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from wardloom.analysis import (
    cohort,
    delirium,
    dialysis,
    doses,
    fluids,
    infusions,
    locations,
    organ_failure,
    panel,
    pathways,
    proning,
    ventilation,
    vitals,
)
from wardloom.discovery import profiles, search, sketches, suggestions, value_counts
from wardloom.models import clusters, devices, mortality
from wardloom.plans import builds, cohorts
from wardloom.quality import (
    completeness,
    conflicts,
    demographics,
    mappings,
    outliers,
    reconciliation,
    source_files,
    times,
    validation,
)
from wardloom.scores import braden, breathing_trials, cam_icu, cpot, gcs, rass
from wardloom.sources import extracts
from wardloom.tables import labs, medications, respiratory

Job = Callable[..., DataFrame]

_MODULES_BY_TOPIC = {
    "Output tables": (builds,),
    "Steps of the builds": (extracts, labs, respiratory, medications),
    "Bedside scores": (gcs, rass, braden, cam_icu, breathing_trials, cpot),
    "Discovery": (search, profiles, value_counts, suggestions, sketches),
    "Data quality": (
        validation,
        conflicts,
        mappings,
        completeness,
        source_files,
        reconciliation,
        demographics,
        times,
        outliers,
    ),
    "Research tables": (
        vitals,
        ventilation,
        dialysis,
        infusions,
        doses,
        fluids,
        delirium,
        proning,
        pathways,
        cohort,
        organ_failure,
        locations,
        panel,
        cohorts,
    ),
    "Models": (mortality, devices, clusters),
}


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    def get_required_params(function: Job) -> list[str]:
        parameters = inspect.signature(function).parameters.values()
        return [p.name for p in parameters if p.default is p.empty]

    functions = {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
    }
    return {
        name: function
        for name, function in functions.items()
        if get_required_params(function) == ["spark", "source"]
    }


JOBS_BY_TOPIC = {
    topic: {
        name: job for module in modules for name, job in _discover_jobs(module).items()
    }
    for topic, modules in _MODULES_BY_TOPIC.items()
}
JOBS = {name: job for jobs in JOBS_BY_TOPIC.values() for name, job in jobs.items()}


def get_job_summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
