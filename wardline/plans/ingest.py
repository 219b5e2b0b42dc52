"""Ingest a downloaded release into typed Parquet tables for downstream jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import map_concurrently
from wardline.operators.events import union_with_key
from wardline.operators.summaries import profile_columns
from wardline.session import apply_job_settings
from wardline.sources.delimited import read_mapping
from wardline.sources.records import NOTE_TYPES
from wardline.sources.release import RELEASE_TABLES, Release, read_notes
from wardline.sources.workspace import Workspace


def load_tables(
    release: Release, workspace: Workspace, tables: Sequence[str] = RELEASE_TABLES
) -> DataFrame:
    """Write each table with its declared schema, overwriting any previous load, and return a column profile.

    All headers are validated before the first table is written.
    """
    saved_tables = workspace.write_all(
        map_concurrently(release.spark, tables, release.table)
    )
    return union_with_key(
        {name: profile_columns(df) for name, df in saved_tables.items()}, "table_name"
    )


def load_notes(
    folder: str, workspace: Workspace, note_types: Sequence[str] = NOTE_TYPES
) -> DataFrame:
    """Load the note files into the ``clinical_notes`` table."""
    return workspace.write(
        "clinical_notes", read_notes(workspace.spark, folder, note_types)
    )


def read_mappings(spark: SparkSession, icd_map_path: str, ndc_path: str) -> DataFrame:
    """Read and union the ICD and NDC mapping files, tagging each row with its ``kind`` and source line number."""
    paths = {"icd_map": icd_map_path, "ndc_product": ndc_path}
    return union_with_key(
        {kind: read_mapping(spark, path, kind) for kind, path in paths.items()}, "kind"
    )


def harmonize_admissions(release: Release) -> DataFrame:
    """Join admissions to patients, returning the same schema for every release ``version``."""
    return (
        release.table("admissions")
        .join(release.table("patients"), "subject_id")
        .selectExpr(
            f"{release.version} AS version",
            "hadm_id",
            "subject_id",
            "admittime",
            "dischtime",
            "race AS ethnicity",
            "insurance",
            "gender",
            "anchor_age",
            "dod",
        )
    )


def ingest_release(
    release: Release,
    tables_dir: str,
    icd_map_path: str,
    ndc_path: str,
    notes_dir: str | None = None,
) -> DataFrame:
    """Ingest a release, its mapping files and optional notes into a directory that jobs accept as ``data_dir``.

    Returns the column profile, which is also saved there as ``load_report``.
    """
    workspace = Workspace(apply_job_settings(release.spark), tables_dir)
    workspace.write("code_lookup", release.code_lookup(icd_map_path, ndc_path))
    if notes_dir:
        load_notes(notes_dir, workspace)
    return workspace.write("load_report", load_tables(release, workspace))
