"""Typed access to a folder of hospital tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardline.session import apply_event_settings
from wardline.settings import CHART, MEDS, OUT, PROC, require_choice
from wardline.sources import files
from wardline.sources.schemas import SCHEMAS, to_event_schema, nan_to_null
from wardline.sources.workspace import Workspace

NOTE_TYPES = ("discharge", "radiology")
BEDSIDE_EVENT_TYPES = {MEDS: "input", OUT: "output", PROC: "procedure"}


class Records:
    """Reader for the source tables in ``folder``: either ``<table>.parquet`` or tables saved by the release loader.

    Every scan uses an explicit schema, so opening a table reads no data. NaN values are converted to null.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = apply_event_settings(spark)
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a table with its source column names."""
        if name not in self._opened:
            require_choice("table", name, SCHEMAS)
            path = self._find(name)
            if path is None:
                raise FileNotFoundError(f"{self.folder} has no table named {name!r}")
            self._opened[name] = nan_to_null(
                self.spark.read.schema(SCHEMAS[name]).parquet(path), SCHEMAS[name]
            )
        return self._opened[name]

    def fingerprint(self) -> dict[str, list]:
        """Return each table's URI, file count, size and modification time for change detection."""
        paths = {name: path for name in SCHEMAS if (path := self._find(name))}
        return {
            name: [
                files.get_qualified_uri(self.spark, table_path),
                *files.summary(self.spark, table_path),
            ]
            for name, table_path in paths.items()
        }

    def events(self, name: str) -> DataFrame:
        """Return an event table in the common event schema used by the operators."""
        return to_event_schema(self.table(name), name)

    def icu_events(self, modality: str) -> DataFrame:
        """Return ICU chart, infusion, output or procedure events, depending on ``modality``."""
        if modality == CHART:
            return self.events("chartevents")
        return (
            self.events("icu_events")
            .filter(f"kind = '{BEDSIDE_EVENT_TYPES[modality]}'")
            .drop("kind")
        )

    def notes(self, note_types: Sequence[str] = NOTE_TYPES) -> DataFrame:
        """Return notes of the given types.

        Text search is slow, so the notes are repartitioned when there are fewer input files than cores.
        """
        for note_type in note_types:
            require_choice("note type", note_type, NOTE_TYPES)
        notes = self.table("clinical_notes")
        if set(note_types) != set(NOTE_TYPES):
            notes = notes.filter(col("note_type").isin(*note_types))
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            notes.repartition(parallelism, "note_id")
            if len(notes.inputFiles()) < parallelism
            else notes
        )

    def icd_map(self) -> DataFrame:
        """Return the ICD-9 to ICD-10 diagnosis mapping. The lowest ``map_order`` takes precedence."""
        return self._lookup("icd_map", "line_no AS map_order", "code", "icd10cm")

    def ndc_products(self) -> DataFrame:
        """Return drug products with their generic names and classes. The lowest ``map_order`` takes precedence."""
        return self._lookup(
            "ndc_product", "line_no AS map_order", "code", "title", "pharm_classes"
        )

    def dictionary(self, kind: str) -> DataFrame:
        """Return the titles of ``diagnosis``, ``procedure`` or ``item`` codes."""
        require_choice("dictionary", kind, ("diagnosis", "procedure", "item"))
        key_columns = ("itemid AS code",) if kind == "item" else ("code", "icd_version")
        return self._lookup(kind, *key_columns, "title")

    def code_list(self, kind: str) -> DataFrame:
        """Return the researcher-supplied allowlist of ``diagnosis`` roots or ``item`` IDs."""
        require_choice("code list", kind, ("diagnosis", "item"))
        return self._lookup(
            f"keep_{kind}", "itemid AS code" if kind == "item" else "code"
        )

    def _find(self, name: str) -> str | None:
        path = f"{self.folder}/{name}.parquet"
        return (
            path
            if files.exists(self.spark, path)
            else Workspace(self.spark, self.folder).find(name)
        )

    def _lookup(self, kind: str, *columns: str) -> DataFrame:
        return self.table("code_lookup").filter(f"kind = '{kind}'").selectExpr(*columns)
