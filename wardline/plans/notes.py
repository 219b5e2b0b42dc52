"""Jobs that extract sentences, sections and entity mentions from clinical notes.

Every job takes the ``note_types`` to read. Term-matching jobs also accept ``rules``, term and cue tables of any size.
Without ``rules``, the short built-in lists are matched with regular expressions, which avoids a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardline.execution import map_concurrently, stored
from wardline.operators import notes
from wardline.operators.events import (
    build_admission_calendar,
    assign_visit,
    add_time_offsets,
)
from wardline.operators.note_rules import (
    CUE_SCHEMA,
    TERM_SCHEMA,
    NoteRules,
    extract_mentions_by_rules,
)
from wardline.plans.cohorts import HOSPITAL_READMISSION, build_cohort
from wardline.settings import HOSPITAL, CohortSettings, require
from wardline.sources.delimited import read_source
from wardline.sources.records import NOTE_TYPES, Records
from wardline.sources.workspace import Workspace

_MENTION_COLUMNS = ("note_id", "mention_no", "label", "ent", "icd_code")


def _load_note_texts(
    spark: SparkSession, data_dir: str, note_types: Sequence[str]
) -> DataFrame:
    return (
        Records(spark, data_dir)
        .notes(note_types)
        .select("note_id", "note_type", "text")
    )


def _extract_findings(
    notes_df: DataFrame,
    rules: NoteRules | None,
    default_extractor: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return (
        default_extractor(notes_df)
        if rules is None
        else extract_mentions_by_rules(notes_df, rules)
    )


def save_note_rules(workspace: Workspace, rules: NoteRules) -> None:
    """Save ``note_rules/terms`` and ``note_rules/cues`` as CSV files that a researcher can edit or replace."""
    tables = rules._asdict()
    map_concurrently(
        workspace.spark,
        tables,
        lambda name: workspace.write_csv(f"note_rules/{name}", tables[name]),
    )


def read_note_rules(workspace: Workspace) -> NoteRules:
    """Read the note rules saved in a workspace, including any manual edits."""

    def read_rule_table(name: str, schema: str) -> DataFrame:
        return read_source(
            workspace.spark,
            workspace.location(f"note_rules/{name}"),
            schema,
            nullValue="\0",
        )

    return NoteRules(
        read_rule_table("terms", TERM_SCHEMA), read_rule_table("cues", CUE_SCHEMA)
    )


def save_note_findings(
    records: Records, workspace: Workspace, note_types: Sequence[str] = NOTE_TYPES
) -> DataFrame:
    """Save ``note_findings`` using the workspace's rules, first saving the built-in rules if it has none."""
    if not workspace.find("note_rules/terms"):
        save_note_rules(workspace, NoteRules.listed(workspace.spark))
    return workspace.write(
        "note_findings",
        extract_mentions_by_rules(
            records.notes(note_types), read_note_rules(workspace)
        ),
    )


def note_sentences(
    spark: SparkSession, data_dir: str, note_types: Sequence[str] = NOTE_TYPES
) -> DataFrame:
    """Split each note into sentences, preserving their order and original text."""
    return notes.split_sentences(_load_note_texts(spark, data_dir, note_types)).drop(
        "note_type"
    )


def note_sections(
    spark: SparkSession, data_dir: str, note_types: Sequence[str] = NOTE_TYPES
) -> DataFrame:
    """Return the sentences that begin with a one-word heading, such as ``Plan:``, split into heading and text."""
    return notes.extract_sections(
        notes.split_sentences(_load_note_texts(spark, data_dir, note_types))
    )


def note_mentions(
    spark: SparkSession,
    data_dir: str,
    note_types: Sequence[str] = NOTE_TYPES,
    rules: NoteRules | None = None,
) -> DataFrame:
    """Extract every mention of a drug, medication, symptom or diagnosis in the term lists."""
    return _extract_findings(
        _load_note_texts(spark, data_dir, note_types), rules, notes.note_mentions
    ).select(*_MENTION_COLUMNS)


def note_negation_detection(
    spark: SparkSession,
    data_dir: str,
    note_types: Sequence[str] = NOTE_TYPES,
    rules: NoteRules | None = None,
) -> DataFrame:
    """Return every mention with flags for whether it is negated, historical or about a family member."""
    mentions = _extract_findings(
        _load_note_texts(spark, data_dir, note_types), rules, notes.mention_family
    )
    return mentions.select(
        *_MENTION_COLUMNS, "is_negated", "is_historical", "is_family"
    )


def note_severity_detection(
    spark: SparkSession,
    data_dir: str,
    note_types: Sequence[str] = NOTE_TYPES,
    rules: NoteRules | None = None,
) -> DataFrame:
    """Return every mention with the severity stated in the note."""
    mentions = _extract_findings(
        _load_note_texts(spark, data_dir, note_types), rules, notes.mention_severity
    )
    return mentions.select(*_MENTION_COLUMNS, "is_negated", "is_historical", "severity")


def select_note_mentions(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = ("DIAGNOSIS", "DRUG-USE", notes.FAMILY_HISTORY),
    note_types: Sequence[str] = NOTE_TYPES,
    rules: NoteRules | None = None,
) -> DataFrame:
    """Filter mentions to the given categories, preserving their original ``mention_no``."""
    labels = notes.LABELS if rules is None else rules.labels_among(categories)
    mentions = _extract_findings(
        _load_note_texts(spark, data_dir, note_types), rules, notes.mention_family
    )
    return notes.select_mentions(mentions, categories, labels).select(
        *_MENTION_COLUMNS, "is_family"
    )


def cohort_note_alignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: CohortSettings = HOSPITAL_READMISSION,
    note_types: Sequence[str] = NOTE_TYPES,
    rules: NoteRules | None = None,
) -> DataFrame:
    """Save each labelled admission with its notes in time order, and each note with its findings in text order.

    A note without an admission id is assigned to the admission whose date range contains the note's date, even if that
    admission is outside the cohort.
    """
    require(
        cohort.grain == HOSPITAL,
        "notes belong to admissions, so the cohort must be of the hospital grain",
    )
    records = Records(spark, data_dir)
    visits = stored(
        build_cohort(records, cohort).select(
            "visit_id", "subject_id", "start_ts", "label"
        )
    )
    notes_df = records.notes(note_types).withColumnsRenamed(
        {"hadm_id": "visit_id", "charttime": "event_ts"}
    )
    cohort_notes = stored(
        add_time_offsets(
            assign_visit(
                notes_df, build_admission_calendar(records.table("admissions")).stored()
            ),
            visits,
        )
    )

    finding_expr = (
        "struct(label, ent, icd_code, is_negated, is_historical, is_family) AS finding"
    )
    findings = _extract_findings(
        cohort_notes.select("note_id", "text"), rules, notes.mention_family
    ).groupBy("note_id")
    findings = findings.agg(
        expr(
            f"sort_array(collect_set(struct(mention_no, {finding_expr}))).finding AS findings"
        )
    )
    note_expr = "struct(note_id, note_type, start_s AS offset_s, text, coalesce(findings, array()) AS findings) AS note"
    notes_by_visit = cohort_notes.join(findings, "note_id", "left").groupBy("visit_id")
    notes_by_visit = notes_by_visit.agg(
        expr(f"sort_array(collect_set(struct(event_ts, {note_expr}))).note AS notes")
    )
    aligned = visits.join(notes_by_visit, "visit_id", "left").selectExpr(
        "visit_id AS hadm_id",
        "subject_id",
        "label",
        "coalesce(notes, array()) AS notes",
    )
    return Workspace(spark, output_dir).write("aligned_notes", aligned)
