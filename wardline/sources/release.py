"""Readers that load a downloaded CSV release into the library's table schemas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wardline.settings import require_choice
from wardline.sources import files
from wardline.sources.delimited import read_mapping, read_source
from wardline.sources.records import NOTE_TYPES
from wardline.sources.schemas import SCHEMAS, parse_column_types

VERSIONS = (1, 2, 3)
RELEASE_TABLES = (
    "patients",
    "admissions",
    "icustays",
    "diagnoses_icd",
    "procedures_icd",
    "labevents",
    "prescriptions",
    "chartevents",
    "icu_events",
)

_ICU_FILES = {
    "icustays",
    "chartevents",
    "icu_events",
    "inputevents",
    "outputevents",
    "procedureevents",
    "d_items",
}
# Only free-text fields can contain line breaks, which prevent splitting an uncompressed file.
_FREE_TEXT_FILES = {
    "labevents",
    "prescriptions",
    "d_icd_diagnoses",
    "d_icd_procedures",
    "d_labitems",
    "d_items",
}
_STAY_EVENT_SCHEMA = "stay_id bigint, subject_id bigint, hadm_id bigint, itemid bigint, starttime timestamp_ntz"
_ICD_DICTIONARY_SPEC = (
    "code string, icd_version int, title string",
    {"code": "icd_code", "title": "long_title"},
)
_ITEM_DICTIONARY_SPEC = ("itemid bigint, title string", {"title": "label"})

# Files that are unioned into one table, as file name -> (row kind, schema, header overrides).
_BEDSIDE_FILES = {
    "inputevents": (
        "input",
        f"{_STAY_EVENT_SCHEMA}, endtime timestamp_ntz, rate double, amount double, orderid bigint",
        {},
    ),
    "outputevents": (
        "output",
        f"{_STAY_EVENT_SCHEMA}, amount double",
        {"starttime": "charttime", "amount": "value"},
    ),
    "procedureevents": ("procedure", _STAY_EVENT_SCHEMA, {}),
}
_DICTIONARY_FILES = {
    "d_icd_diagnoses": ("diagnosis", *_ICD_DICTIONARY_SPEC),
    "d_icd_procedures": ("procedure", *_ICD_DICTIONARY_SPEC),
    "d_labitems": ("item", *_ITEM_DICTIONARY_SPEC),
    "d_items": ("item", *_ITEM_DICTIONARY_SPEC),
}

# Each file unioned into code_lookup gets its own range of line numbers.
_MAX_LINES_PER_FILE = 1 << 50


class Release:
    """Reader for one release that exposes the same schemas for every release version.

    Version 1 stores patients and admissions in ``core`` and names the race column ``ethnicity``; later versions store
    them in ``hosp``. Each ``<table>.csv.gz`` or uncompressed ``<table>.csv`` may be one file or a folder of shards.
    """

    def __init__(self, spark: SparkSession, folder: str, version: int) -> None:
        require_choice("release version", version, VERSIONS)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.version = version

    def path(self, name: str) -> str:
        in_core = self.version == 1 and name in ("patients", "admissions")
        module = "icu" if name in _ICU_FILES else "core" if in_core else "hosp"
        return _resolve_csv_path(self.spark, f"{self.folder}/{module}/{name}")

    def table(self, name: str) -> DataFrame:
        """Read one of ``RELEASE_TABLES``. Infusions, outputs and procedures may be combined or in three files."""
        require_choice("table", name, RELEASE_TABLES)
        if name == "icu_events" and not files.exists(self.spark, self.path(name)):
            return _union_to_schema(
                name,
                [
                    self._read_kind(file_name, *spec)
                    for file_name, spec in _BEDSIDE_FILES.items()
                ],
            )
        header_overrides = {"race": "ethnicity"} if self.version == 1 else {}
        return self._read(name, SCHEMAS[name], header_overrides)

    def code_lookup(self, icd_map_path: str, ndc_path: str) -> DataFrame:
        """Union the two mapping files and the release's available dictionaries into one lookup table."""
        mapping_paths = {"icd_map": icd_map_path, "ndc_product": ndc_path}
        dfs = [
            read_mapping(self.spark, path, kind).selectExpr("*", f"'{kind}' AS kind")
            for kind, path in mapping_paths.items()
        ]
        dfs += [
            self._read_kind(file_name, *spec).selectExpr(
                "*", "monotonically_increasing_id() AS map_order"
            )
            for file_name, spec in _DICTIONARY_FILES.items()
            if files.exists(self.spark, self.path(file_name))
        ]
        numbered_dfs = [
            df.selectExpr(
                "*", f"{file_idx * _MAX_LINES_PER_FILE}L + map_order AS line_no"
            )
            for file_idx, df in enumerate(dfs)
        ]
        return _union_to_schema("code_lookup", numbered_dfs)

    def _read(
        self, file_name: str, schema: str, header_overrides: dict[str, str]
    ) -> DataFrame:
        path = self.path(file_name)
        multiline = file_name in _FREE_TEXT_FILES or path.endswith(".gz")
        return read_source(
            self.spark, path, schema, header_overrides, multiLine=str(multiline).lower()
        )

    def _read_kind(
        self, file_name: str, kind: str, schema: str, header_overrides: dict[str, str]
    ) -> DataFrame:
        return self._read(file_name, schema, header_overrides).selectExpr(
            "*", f"'{kind}' AS kind"
        )


def _resolve_csv_path(spark: SparkSession, stem: str) -> str:
    """Return the uncompressed CSV path if it exists, otherwise the gzip path."""
    return f"{stem}.csv" if files.exists(spark, f"{stem}.csv") else f"{stem}.csv.gz"


def read_notes(
    spark: SparkSession, folder: str, note_types: Sequence[str] = NOTE_TYPES
) -> DataFrame:
    """Read ``<note type>.csv.gz`` files, preserving the text exactly. Empty text stays an empty string."""
    schema = "note_id string, subject_id bigint, hadm_id bigint, charttime timestamp_ntz, text string"
    dfs = []
    for note_type in note_types:
        require_choice("note type", note_type, NOTE_TYPES)
        notes = read_source(
            spark, _resolve_csv_path(spark, f"{folder}/{note_type}"), schema
        )
        dfs.append(
            notes.fillna("", "text").selectExpr("*", f"'{note_type}' AS note_type")
        )
    return _union_to_schema("clinical_notes", dfs)


def _union_to_schema(table_name: str, dfs: list[DataFrame]) -> DataFrame:
    """Union the DataFrames using the table's schema, filling missing columns with nulls."""
    column_types = parse_column_types(SCHEMAS[table_name])

    def align_to_schema(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                (
                    name
                    if name in df.columns
                    else f"CAST(NULL AS {column_types[name]}) AS {name}"
                )
                for name in column_types
            )
        )

    return reduce(DataFrame.unionByName, map(align_to_schema, dfs))
