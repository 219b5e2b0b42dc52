"""Extract sentences, sections and clinical entity mentions from notes.

All extraction uses JVM regular expressions, runs in time linear in the note length, and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    element_at,
    expr,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from wardline.functions.literals import quoted
from wardline.functions.text import (
    CLAUSE_END,
    SENTENCE_END,
    normalize_phrase,
    phrase_pattern,
    strip,
)
from wardline.settings import require_choice


class Term(NamedTuple):
    phrase: str
    label: str
    icd_code: str | None = None


def _make_terms(label: str, *phrases: str) -> tuple[Term, ...]:
    return tuple(Term(phrase, label) for phrase in phrases)


# Default clinical terms to match.
TERMS = (
    *_make_terms("DRUG-USE", "cocaine", "heroine", "morphine", "fentanyl"),
    *_make_terms(
        "MEDICATION",
        "insulin",
        "heparin",
        "furosemide",
        "lasix",
        "norepinephrine",
        "warfarin",
        "metoprolol",
    ),
    *_make_terms(
        "SYMPTOM",
        "shortness of breath",
        "sob",
        "chest pain",
        "fever",
        "abdominal pain",
        "headache",
        "fatigue",
        "diarrhea",
        "edema",
        "palpitations",
    ),
    Term("heart failure", "DIAGNOSIS", "I50"),
    Term("systolic chf", "DIAGNOSIS", "I50.2"),
    Term("diastolic chf", "DIAGNOSIS", "I50.3"),
    Term("chronic kidney disease", "DIAGNOSIS", "N18"),
    Term("ckd", "DIAGNOSIS", "N18"),
    Term("chronic obstructive pulmonary disease", "DIAGNOSIS", "J44"),
    Term("copd", "DIAGNOSIS", "J44"),
    Term("coronary artery disease", "DIAGNOSIS", "I25"),
    Term("cad", "DIAGNOSIS", "I25"),
)

LABELS = tuple(dict.fromkeys(term.label for term in TERMS))

# Category that selects mentions about a family member, regardless of label.
FAMILY_HISTORY = "FAMILY-HISTORY"


@dataclass(frozen=True)
class ContextCues:
    """Cue phrases that modify subsequent terms in a clause; ``family_after`` cues modify preceding terms."""

    negation: tuple[str, ...] = ("no", "denies", "lack", "self-discontinuing")
    history: tuple[str, ...] = ("past", "history of")
    family: tuple[str, ...] = (
        "family history",
        "mother had",
        "father had",
        "sister had",
        "brother had",
        "maternal",
        "paternal",
        "hereditary",
        "genetic",
    )
    family_after: tuple[str, ...] = ("runs in the family",)
    severity: tuple[str, ...] = ("mild", "severe")


def _non_text_columns(notes: DataFrame) -> list[str]:
    return [name for name in notes.columns if name != "text"]


def split_sentences(notes: DataFrame) -> DataFrame:
    """Return one row per non-empty ``sentence``, including end punctuation, with a zero-based ``sentence_no``."""
    sentences = array_remove(
        transform(split("text", SENTENCE_END), lambda sentence: strip(sentence)), ""
    )
    return notes.select(
        *_non_text_columns(notes),
        posexplode(sentences).alias("sentence_no", "sentence"),
    )


def extract_sections(sentences: DataFrame) -> DataFrame:
    """Keep sentences whose first word contains a colon and split them at that colon into ``section`` and ``text``."""
    section_columns = {
        "section": strip(expr("substring_index(sentence, ':', 1)")),
        "text": strip(expr("substring(sentence, instr(sentence, ':') + 1)")),
    }
    return (
        sentences.filter("contains(substring_index(sentence, ' ', 1), ':')")
        .withColumns(section_columns)
        .drop("sentence")
    )


def _add_term_labels(matches: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Add the ``label`` and ``icd_code`` of the term that each ``ent`` matched."""
    terms_by_phrase = {" ".join(term.phrase.lower().split()): term for term in terms}
    map_entries = (
        f"{quoted(phrase)}, struct({quoted(term.label)} AS label, {quoted(term.icd_code)} AS icd_code)"
        for phrase, term in terms_by_phrase.items()
    )
    term = try_element_at(
        expr(f"map({', '.join(map_entries)})"), normalize_phrase(col("ent"))
    )
    return matches.withColumn("_term", term).select(*matches.columns, "_term.*")


def note_mentions(notes: DataFrame, terms: Sequence[Term] = TERMS) -> DataFrame:
    """Return one row per term match, with its original text (``ent``), ``label`` and ``icd_code``.

    ``mention_no`` is the zero-based index of the match in text order.
    """
    matches = regexp_extract_all(
        "text", lit(phrase_pattern(term.phrase for term in terms)), 0
    )
    return _add_term_labels(
        notes.select(
            *_non_text_columns(notes), posexplode(matches).alias("mention_no", "ent")
        ),
        terms,
    )


class _ClauseContext:
    """Locates context cues relative to the mentions in a clause.

    A cue's position is the number of mentions before it, so each clause is searched once per cue type and a
    mention's flags can be derived from its index.
    """

    def __init__(self, text: Column, term_pattern: Column) -> None:
        self.text, self.term_pattern = text, term_pattern

    def mentions_before_first(self, cues: Sequence[str]) -> Column:
        """Count the mentions before the first cue, or return null if no cue matches."""
        pattern = phrase_pattern(cues)
        return when(
            self.text.rlike(pattern),
            regexp_count(split(self.text, pattern, 2)[0], self.term_pattern),
        )

    def mentions_after_last(self, cues: Sequence[str]) -> Column:
        """Count the mentions after the last cue, or return null if no cue matches."""
        pattern = phrase_pattern(cues)
        trailing_text = element_at(split(self.text, pattern), -1)
        return when(
            self.text.rlike(pattern), regexp_count(trailing_text, self.term_pattern)
        )


def extract_mentions_with_context(
    notes: DataFrame,
    terms: Sequence[Term] = TERMS,
    cues: ContextCues = ContextCues(),
    family: bool = False,
    severity: bool = False,
) -> DataFrame:
    """Return ``note_mentions`` with ``is_negated``, ``is_historical`` and, optionally, ``is_family`` and ``severity``.

    A cue's scope extends to the end of its clause (a semicolon or the end of the sentence). ``severity`` is the
    original text of the clause's first severity cue and applies to the mentions after it.
    """
    term_pattern = lit(phrase_pattern(term.phrase for term in terms))

    def match_terms(text: Column) -> Column:
        return struct(
            text.alias("text"), regexp_extract_all(text, term_pattern, 0).alias("ents")
        )

    def locate_cues(clause: Column) -> Column:
        context = _ClauseContext(clause["text"], term_pattern)
        cue_fields = {
            "negation": context.mentions_before_first(cues.negation),
            "history": context.mentions_before_first(cues.history),
        }
        if family:
            cue_fields["family"] = context.mentions_before_first(cues.family)
            cue_fields["family_after"] = context.mentions_after_last(cues.family_after)
        if severity:
            cue_fields["severity"] = context.mentions_before_first(cues.severity)
            cue_fields["grade"] = regexp_extract(
                context.text, phrase_pattern(cues.severity), 0
            )
        return struct(
            clause["ents"].alias("ents"),
            *(column.alias(name) for name, column in cue_fields.items()),
        )

    fields = [
        "ent",
        "(i >= clause.negation) IS TRUE AS is_negated",
        "(i >= clause.history) IS TRUE AS is_historical",
    ]
    if family:
        fields.append(
            "(i >= clause.family OR i < size(clause.ents) - clause.family_after) IS TRUE AS is_family"
        )
    if severity:
        fields.append("IF(i >= clause.severity, clause.grade, NULL) AS severity")
    clause_mentions_sql = (
        f"transform(clause.ents, (ent, i) -> struct({', '.join(fields)}))"
    )
    mentions_sql = f"flatten(transform(_clauses, clause -> {clause_mentions_sql}))"

    clauses = transform(split("text", CLAUSE_END), match_terms)
    matched_clauses = F.filter(clauses, lambda clause: size(clause["ents"]) > 0)
    passthrough_columns = _non_text_columns(notes)
    mentions = (
        notes.withColumn("_clauses", transform(matched_clauses, locate_cues))
        .selectExpr(
            *passthrough_columns,
            f"posexplode({mentions_sql}) AS (mention_no, _mention)",
        )
        .select(*passthrough_columns, "mention_no", "_mention.*")
    )
    return _add_term_labels(mentions, terms)


def mention_family(
    notes: DataFrame, terms: Sequence[Term] = TERMS, cues: ContextCues = ContextCues()
) -> DataFrame:
    """Run ``extract_mentions_with_context`` with ``is_family``, which flags mentions about a family member."""
    return extract_mentions_with_context(notes, terms, cues, family=True)


def mention_severity(
    notes: DataFrame, terms: Sequence[Term] = TERMS, cues: ContextCues = ContextCues()
) -> DataFrame:
    """Run ``extract_mentions_with_context`` with the ``severity`` column included."""
    return extract_mentions_with_context(notes, terms, cues, severity=True)


def select_mentions(
    mentions: DataFrame, categories: Sequence[str], labels: Sequence[str] = LABELS
) -> DataFrame:
    """Keep mentions matching any of ``categories``, each of which must be in ``labels`` or be ``FAMILY_HISTORY``."""
    for category in categories:
        require_choice("category", category, sorted({FAMILY_HISTORY, *labels}))
    matches_label = col("label").isin(list(categories))
    return mentions.filter(
        matches_label | col("is_family")
        if FAMILY_HISTORY in categories
        else matches_label
    )
