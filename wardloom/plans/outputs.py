"""The registry of output tables and the versioned directory they are written to."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardloom.plans.ledger import DeliveryLedger
from wardloom.sources.clustering import TARGET_FILE_BYTES
from wardloom.sources.reader import DICTIONARY_TABLES, Sources
from wardloom.sources.stored_table import StoredTable
from wardloom.sources.vocabulary import SINGLE_DOSE_SHEET, read_lookups
from wardloom.tables import schemas
from wardloom.tables.adt import adt_table
from wardloom.tables.assessments import patient_assessments_table
from wardloom.tables.crrt import crrt_events_table, crrt_therapy_table
from wardloom.tables.hospitalization import hospitalization_table
from wardloom.tables.labs import labs_table
from wardloom.tables.medications import (
    medication_admin_continuous_table,
    medication_admin_intermittent_table,
)
from wardloom.tables.patient import patient_table
from wardloom.tables.position import position_table
from wardloom.tables.respiratory import respiratory_support_table
from wardloom.tables.tally import MetricsCollector
from wardloom.tables.vitals import vitals_table

log = logging.getLogger(__name__)

# Hidden path inside a table's directory that stores the mapping entries it was built with.
_LOOKUPS_PATH = "_built_with/lookups"


class TableSpec(NamedTuple):
    """An output table's builder, schema, source tables and mapping sheets.

    The rows for each ``unit`` (a hospitalization or a patient) can be rebuilt independently of all others.
    """

    build: Callable[..., DataFrame]
    schema: StructType
    inputs: Sequence[str]
    sheets: Sequence[str]
    unit: str = "hadm_id"

    @property
    def key(self) -> str:
        """The output column that corresponds to ``unit``."""
        return {"hadm_id": "hospitalization_id", "subject_id": "patient_id"}[self.unit]

    @property
    def id_column(self) -> str:
        """The entity ID column: ``hospitalization_id`` if the schema has it, otherwise ``patient_id``."""
        return (
            "hospitalization_id"
            if "hospitalization_id" in self.schema.names
            else "patient_id"
        )

    def recipe(self, sources: Sources, options: Mapping[str, object]) -> dict:
        """Return all inputs and settings that determine the table's rows, normalized by a JSON round trip."""
        inputs = {
            table: sources.origin(table) for table in (*self.inputs, *DICTIONARY_TABLES)
        }
        lookups = sources.vocabulary.digest(self.sheets)
        settings = {
            "clock": asdict(sources.clock),
            "only": sources.vocabulary.focus,
            "options": options,
        }
        return json.loads(
            json.dumps(
                {"inputs": inputs, "lookups": lookups, **settings}, default=sorted
            )
        )


STANDARD_TABLES = {
    "patient": TableSpec(
        patient_table,
        schemas.PATIENT_SCHEMA,
        ["patients", "admissions"],
        ["race"],
        "subject_id",
    ),
    "hospitalization": TableSpec(
        hospitalization_table,
        schemas.HOSPITALIZATION_SCHEMA,
        ["patients", "admissions"],
        ["discharge"],
        "subject_id",
    ),
    "adt": TableSpec(adt_table, schemas.ADT_SCHEMA, ["transfers"], ["care_units"]),
    "vitals": TableSpec(
        vitals_table, schemas.VITALS_SCHEMA, ["chartevents"], ["vitals"]
    ),
    "labs": TableSpec(
        labs_table, schemas.LABS_SCHEMA, ["labevents", "chartevents"], ["labs"]
    ),
    "patient_assessments": TableSpec(
        patient_assessments_table,
        schemas.PATIENT_ASSESSMENTS_SCHEMA,
        ["chartevents", "icustays"],
        ["assessment_groups"],
    ),
    "respiratory_support": TableSpec(
        respiratory_support_table,
        schemas.RESPIRATORY_SUPPORT_SCHEMA,
        ["chartevents", "procedureevents"],
        ["respiratory", "devices", "modes"],
    ),
    "medication_admin_continuous": TableSpec(
        medication_admin_continuous_table,
        schemas.MEDICATION_ADMIN_CONTINUOUS_SCHEMA,
        ["inputevents"],
        ["medications", "med_groups"],
    ),
    "position": TableSpec(position_table, schemas.POSITION_SCHEMA, ["chartevents"], []),
}

TABLES = {
    **STANDARD_TABLES,
    "crrt_events": TableSpec(
        crrt_events_table, schemas.CRRT_EVENTS_SCHEMA, ["chartevents"], ["dialysis"]
    ),
    "crrt_therapy": TableSpec(
        crrt_therapy_table, schemas.CRRT_THERAPY_SCHEMA, ["chartevents"], ["dialysis"]
    ),
    "medication_admin_intermittent": TableSpec(
        medication_admin_intermittent_table,
        schemas.MEDICATION_ADMIN_INTERMITTENT_SCHEMA,
        ["inputevents"],
        [SINGLE_DOSE_SHEET, "med_groups"],
    ),
    "adt_with_location_type": TableSpec(
        partial(adt_table, with_location_type=True),
        schemas.ADT_WITH_LOCATION_TYPE_SCHEMA,
        ["transfers"],
        ["care_units"],
    ),
}


@dataclass(frozen=True)
class OutputFolder:
    """One output version: a directory with a ``<table>.parquet`` for each table."""

    spark: SparkSession
    path: str
    file_bytes: int = TARGET_FILE_BYTES

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        name: str = "",
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> OutputFolder:
        """Return the output version ``name`` under ``root``. The default name is derived from the format version."""
        return cls(
            spark,
            f"{root.rstrip('/')}/{name or 'format-' + schemas.FORMAT_VERSION}",
            file_bytes,
        )

    @property
    def ledger(self) -> DeliveryLedger:
        return DeliveryLedger(self.spark, f"{self.path}/_deliveries")

    def table(self, name: str) -> StoredTable:
        return StoredTable(
            self.spark,
            f"{self.path}/{name}.parquet",
            TABLES[name].schema,
            self.file_bytes,
        )

    def build(
        self, name: str, sources: Sources, clustered: bool = True, **options: object
    ) -> dict[str, int]:
        """Build a table, overwrite any existing version, and return its data-quality issue counts.

        The counts and the recipe are saved in the table's metadata. ``clustered`` adds a sort so that each file of a
        large table covers one range of patients or hospitalizations, which keeps even the first update's rewrite small.
        """
        if prior_deliveries := self.ledger.entries():
            log.warning(
                "%s will hold only what the sources do, and not the earlier deliveries %s",
                name,
                prior_deliveries,
            )
        metadata = {
            "recipe": TABLES[name].recipe(sources, options),
            "clustered": clustered,
        }
        self.store(
            name,
            sources,
            {**metadata, "deliveries": [], "deliveries_before_build": prior_deliveries},
        )
        return self.table(name).record()["flaws"]

    def store(self, name: str, sources: Sources, metadata: Mapping) -> StoredTable:
        """Write a table and its lookups using the settings in ``metadata``, and return the previous version."""
        spec = TABLES[name]
        table = self.table(name)
        metrics = MetricsCollector()

        def finalize_metadata(folder: str) -> dict:
            if spec.sheets:
                sources.vocabulary.save_lookups(
                    spec.sheets, f"{folder}/{_LOOKUPS_PATH}"
                )
            issue_counts = metrics.totals()
            log.info("Built %s, counting %s", table.path, issue_counts)
            return {**metadata, "flaws": issue_counts}

        df = spec.build(sources, metrics, **metadata["recipe"]["options"])
        return table.write(
            df, finalize_metadata, [spec.key] if metadata["clustered"] else []
        )

    def lookups_of(self, name: str) -> DataFrame:
        """Read the mapping entries that a table was built with. The table must use at least one mapping sheet."""
        return read_lookups(self.spark, f"{self.table(name).path}/{_LOOKUPS_PATH}")
