"""Tests for clinical note processing. All note texts in this file are synthetic."""

import re
from collections import defaultdict

import pytest

from tests.support import connect_duckdb, make_df, rows
from wardline.operators import notes
from wardline.operators.notes import TERMS, ContextCues, Term
from wardline.plans import notes as jobs
from wardline.plans.cohorts_sql import HOSPITAL_READMISSION_LABELS
from wardline.plans.notes_sql import NOTES_WITH_ADMISSION


def make_notes_df(spark, *texts):
    return make_df(spark, "note_id int, text string", *enumerate(texts))


def test_sentences_split_on_punctuation_followed_by_whitespace(spark):
    sentences = rows(
        notes.split_sentences(
            make_notes_df(spark, " Gave 2.5 mg\nby Dr. X...\r\nOK?  ", "", " \n")
        )
    )
    assert sentences == [(0, 0, "Gave 2.5 mg\nby Dr."), (0, 1, "X..."), (0, 2, "OK?")]


def test_sections_are_extracted_only_for_single_word_headings(spark):
    sentences_df = notes.split_sentences(
        make_notes_df(spark, "Plan: rest: at 9:30. Chief complaint: pain. :")
    )
    assert rows(notes.extract_sections(sentences_df)) == [
        (0, 0, "Plan", "rest: at 9:30."),
        (0, 2, "", ""),
    ]


def test_cue_scope_extends_to_clause_boundary(spark):
    text = "Edema, denies fever; SEVERE, later mild headache. Mother had cad. CKD runs in the family, sob"
    notes_df = make_notes_df(spark, text)
    mentions_df = notes.extract_mentions_with_context(
        notes_df, family=True, severity=True
    )
    assert rows(
        mentions_df,
        "mention_no",
        "ent",
        "icd_code",
        "is_negated",
        "is_family",
        "severity",
    ) == [
        (0, "Edema", None, False, False, None),
        (1, "fever", None, True, False, None),
        (2, "headache", None, False, False, "SEVERE"),
        (3, "cad", "I25", False, True, None),
        (4, "CKD", "N18", False, True, None),
        (5, "sob", None, False, False, None),
    ]


def test_overlapping_cues_both_apply(spark):
    mentions_df = notes.mention_family(
        make_notes_df(spark, "Family history of heart\n failure")
    )
    assert rows(mentions_df, "ent", "is_family", "is_historical") == [
        ("heart\n failure", True, True)
    ]


def test_custom_terms_and_cues_use_longest_match(spark):
    terms = [
        Term("Crohn's", "DIAGNOSIS"),
        Term("crohn's disease", "DIAGNOSIS", "K50"),
        Term("c. diff", "GERM"),
    ]
    notes_df = make_notes_df(spark, "Without CROHN'S disease")
    mentions_df = notes.extract_mentions_with_context(
        notes_df, terms, ContextCues(negation=("without",), history=())
    )
    assert rows(mentions_df, "ent", "icd_code", "is_negated", "is_historical") == [
        ("CROHN'S disease", "K50", True, False)
    ]


def test_long_clause_is_not_truncated(spark):
    mentions_df = notes.mention_family(
        make_notes_df(spark, "fever and " * 30_000 + "no edema")
    )
    assert rows(mentions_df.groupBy("is_negated").agg({"mention_no": "max"})) == [
        (False, 29_999),
        (True, 30_000),
    ]


def test_unknown_categories_and_note_types_are_rejected(spark, tiny_dir):
    with pytest.raises(ValueError, match="category"):
        jobs.select_note_mentions(spark, tiny_dir, ["MOOD"])
    with pytest.raises(ValueError, match="note type"):
        jobs.note_sections(spark, tiny_dir, ["nursing"])
    assert set(
        rows(jobs.note_sections(spark, tiny_dir, ["radiology"]), "note_type")
    ) == {("radiology",)}


def spans(text, phrases):
    """Return sorted (start, end, phrase) tuples for all whole-word matches, searching for each phrase separately."""

    def is_word_char(pos):
        return 0 <= pos < len(text) and (text[pos].isalpha() or text[pos].isdecimal())

    return sorted(
        (*match.span(), phrase)
        for phrase in phrases
        for match in re.finditer(
            "[ \t\r\n]+".join(phrase.split()), text, re.ASCII | re.IGNORECASE
        )
        if not is_word_char(match.start() - 1) and not is_word_char(match.end())
    )


def reference_mentions(note_id, text):
    terms = {term.phrase: term for term in TERMS}
    boundaries = [match.start() for match in re.finditer(";|[.!?][ \t\r\n]", text)]
    cue_spans = {
        category: spans(text, phrases)
        for category, phrases in vars(ContextCues()).items()
    }
    for mention_no, (start, end, phrase) in enumerate(spans(text, terms)):
        clause_start = max((pos for pos in boundaries if pos < start), default=-1)
        clause_end = min((pos for pos in boundaries if pos >= end), default=len(text))
        preceding_cues = {
            category: [
                text[a:b] for a, b, _ in matches if clause_start < a and b <= start
            ]
            for category, matches in cue_spans.items()
        }
        yield {
            "note_id": note_id,
            "mention_no": mention_no,
            "label": terms[phrase].label,
            "ent": text[start:end],
            "icd_code": terms[phrase].icd_code,
            "is_negated": bool(preceding_cues["negation"]),
            "is_historical": bool(preceding_cues["history"]),
            "is_family": bool(preceding_cues["family"])
            or any(end <= a < clause_end for a, _, _ in cue_spans["family_after"]),
            "severity": next(iter(preceding_cues["severity"]), None),
        }


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_mention_jobs_match_reference_implementation(spark, folders, tables):
    note_rows = (
        connect_duckdb(folders[tables])
        .sql("SELECT note_id, text FROM clinical_notes ORDER BY note_id")
        .fetchall()
    )
    mentions = [mention for note in note_rows for mention in reference_mentions(*note)]
    selected_mentions = [
        mention
        for mention in mentions
        if mention["is_family"] or mention["label"] in ("DIAGNOSIS", "DRUG-USE")
    ]
    assert len(mentions) > len(selected_mentions) > 0
    expected_by_job = dict.fromkeys(
        (
            jobs.note_mentions,
            jobs.note_negation_detection,
            jobs.note_severity_detection,
        ),
        mentions,
    )
    for job, expected in {
        **expected_by_job,
        jobs.select_note_mentions: selected_mentions,
    }.items():
        result_df = job(spark, folders[tables])
        columns = result_df.columns
        assert rows(result_df) == [
            tuple(mention[name] for name in columns) for mention in expected
        ]


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_notes_are_grouped_by_admission(request, side_by_side, spark, folders, tables):
    def check(tables):
        input_dir = folders[tables]
        findings_by_note = defaultdict(list)
        notes_by_admission = defaultdict(list)
        for note_id, _, *finding in rows(
            jobs.note_negation_detection(spark, input_dir)
        ):
            findings_by_note[note_id].append(tuple(finding))
        for hadm_id, *note in (
            connect_duckdb(input_dir).sql(NOTES_WITH_ADMISSION).fetchall()
        ):
            notes_by_admission[hadm_id].append((*note, findings_by_note[note[0]]))
        cohort = (
            connect_duckdb(input_dir)
            .sql(
                f"SELECT hadm_id, subject_id, label FROM {HOSPITAL_READMISSION_LABELS}"
            )
            .fetchall()
        )
        expected = [(*visit, notes_by_admission[visit[0]]) for visit in sorted(cohort)]
        assert rows(jobs.cohort_note_alignment(spark, input_dir)) == expected

    side_by_side(request.node, check)
