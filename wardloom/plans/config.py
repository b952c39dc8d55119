"""The configuration of a run. ``config.example.json`` shows it as a file."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from wardloom.functions.clock import US_EASTERN, LocalClock
from wardloom.plans.outputs import STANDARD_TABLES, TABLES
from wardloom.sources.clustering import TARGET_FILE_BYTES
from wardloom.sources.mapping_files import SheetLayout


@dataclass(frozen=True)
class RunConfig:
    """The sources, table selection and output settings for a run.

    Attributes:
        source_dir: Directory of Parquet sources, flat or in ``hosp`` and ``icu`` subdirectories. Staging writes here.
        output_root: Parent directory of the output versions.
        output_name: Directory name for this version. If empty, it is derived from the format version.
        tables: A flag per table. Tables flagged 1 are built; the others are left untouched.
        stage_from_csv: Whether to first stage the source tables used by the jobs from the delivery in ``csv_dir``.
        overwrite_staged: Whether to overwrite tables that are already fully staged.
        source_paths: Paths of source tables located outside ``source_dir``.
        mapping_dir: Directory of CSV mapping sheets, used instead of the ``mapping_rows`` table.
        mapping_layouts: File name and header overrides for sheets with a non-standard layout.
        table_options: Keyword arguments for each table's builder.
        cluster_output: Whether to cluster large tables by hospitalization, which makes incremental updates cheap.
        output_file_bytes: Target size of the clustered files, and therefore the minimum that an update rewrites.
        max_concurrent_builds: Maximum number of table builds submitted to Spark at once.
    """

    source_dir: str
    output_root: str
    output_name: str = ""
    tables: Mapping[str, int] = field(
        default_factory=lambda: dict.fromkeys(STANDARD_TABLES, 1)
    )
    stage_from_csv: bool = False
    csv_dir: str = ""
    overwrite_staged: bool = False
    source_paths: Mapping[str, str] = field(default_factory=dict)
    mapping_dir: str = ""
    mapping_layouts: Mapping[str, SheetLayout] = field(default_factory=dict)
    clock: LocalClock = US_EASTERN
    table_options: Mapping[str, Mapping[str, object]] = field(default_factory=dict)
    cluster_output: bool = True
    output_file_bytes: int = TARGET_FILE_BYTES
    max_concurrent_builds: int = 4

    def __post_init__(self) -> None:
        unknown = sorted({*self.tables, *self.table_options} - set(TABLES))
        if unknown:
            raise ValueError(
                f"Unknown output tables {unknown}; choose from {list(TABLES)}"
            )
        if self.stage_from_csv and not self.csv_dir:
            raise ValueError("stage_from_csv needs a csv_dir")

    @classmethod
    def from_file(cls, path: str | Path) -> RunConfig:
        """Load the configuration from a JSON file whose keys match the attribute names."""
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        layouts = {
            sheet: SheetLayout(**layout)
            for sheet, layout in settings.pop("mapping_layouts", {}).items()
        }
        clock = LocalClock(**settings.pop("clock", {}))
        return cls(**settings, mapping_layouts=layouts, clock=clock)

    @property
    def selected_tables(self) -> list[str]:
        return [name for name, flag in self.tables.items() if flag == 1]
