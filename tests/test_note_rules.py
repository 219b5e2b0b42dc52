"""Tests for rule-based mention extraction. All note texts and dictionaries in this file are synthetic."""

import random
import re
from pathlib import Path

import pytest

from tests.support import make_df, physical_plan, rows
from wardline import Records, execution
from wardline.cli import main
from wardline.operators.note_rules import (
    CUE_SCHEMA,
    FLAG_COLUMNS,
    TERM_SCHEMA,
    NoteRules,
    extract_mentions_by_rules,
)
from wardline.operators.notes import ContextCues, Term
from wardline.plans import notes as jobs


def make_notes_df(spark, *texts):
    return make_df(spark, "note_id int, text string", *enumerate(texts))


def normalize_text(text):
    return re.sub(r"[ \t\r\n]+", " ", text or "").encode().lower().decode()


def find_phrase_spans(clause, phrases, prefixes):
    """Yield (start, end, phrase) for every phrase match that is not adjacent to a letter or digit."""
    is_word_char = [
        character.isalpha() or character.isdecimal() for character in f"{clause} "
    ]
    for start in (start for start in range(len(clause)) if not is_word_char[start - 1]):
        for end in range(start + 1, len(clause) + 1):
            if (phrase := normalize_text(clause[start:end])) not in prefixes:
                break
            if phrase in phrases and not is_word_char[end]:
                yield start, end, phrase


def reference_findings(texts, terms, cues):
    """What ``find_by_rules`` returns, for (phrase, label, code) in order and (phrase, category, direction)."""
    term_lookup = {
        normalize_text(phrase).strip(" "): label_and_code
        for phrase, *label_and_code in reversed(terms)
    }
    cues = {(normalize_text(phrase).strip(" "), *rest) for phrase, *rest in cues}
    phrases = {*term_lookup, *(phrase for phrase, *_ in cues)}
    prefixes = {phrase[: end + 1] for phrase in phrases for end in range(len(phrase))}

    def extract_clause_findings(clause):
        matches = sorted(
            find_phrase_spans(clause, phrases, prefixes),
            key=lambda match: (match[0], -match[1]),
        )
        last_end = 0

        def get_cue_matches(category, direction):
            return [
                match
                for match in matches
                if any(
                    (match[2], category, cue_direction) in cues
                    for cue_direction in (direction, "both")
                )
            ]

        cues_by_category = {
            category: (
                get_cue_matches(category, "forward"),
                get_cue_matches(category, "backward"),
            )
            for category in (*FLAG_COLUMNS, "severity")
        }
        for start, end, phrase in matches:
            if phrase in term_lookup and start >= last_end:
                *flag_cues, severity_cues = (
                    [cue for cue in forward if cue[1] <= start]
                    + sorted(cue for cue in backward if cue[0] >= end)[::-1]
                    for forward, backward in cues_by_category.values()
                )
                (label, code), last_end = term_lookup[phrase], end
                severity = (
                    clause[slice(*severity_cues[0][:2])] if severity_cues else None
                )
                yield label, clause[start:end], code, *map(bool, flag_cues), severity

    return [
        (note_id, mention_no, *finding)
        for note_id, text in sorted(texts.items())
        for mention_no, finding in enumerate(
            finding
            for clause in re.split(r";|(?<=[.!?])[ \t\r\n]", text or "")
            for finding in extract_clause_findings(clause)
        )
    ]


@pytest.mark.parametrize("small_rows", [1000, 1], ids=["broadcast", "shuffled"])
def test_overlapping_rules_match_reference_implementation(
    spark, monkeypatch, small_rows
):
    monkeypatch.setattr(execution, "SMALL_ROWS", small_rows)
    phrases = [
        "a b",
        "b c",
        "c",
        " A  B\t",
        "a b c a",
        "é",
        "(a)",
        "a-",
        "c.",
        "no c",
        "a; b",
        "k",
        "😀",
        "",
        None,
    ]
    terms = [
        (phrase, f"label {rule_no}", rule_no % 2 and str(rule_no) or None)
        for rule_no, phrase in enumerate(phrases)
    ]
    cues = [
        ("no", "negation", "forward"),
        ("NO", "negation", "forward"),
        ("b no", "history", "both"),
    ]
    cues += [
        ("c a", "family", "backward"),
        ("mild", "severity", "forward"),
        ("mild a", "severity", "forward"),
    ]
    cues += [("bad", "severity", "backward"), (" ", "family", "both")]
    tokens = [
        *"aAbbccéÉ\N{KELVIN SIGN}\N{MATHEMATICAL BOLD CAPITAL A}😀7",
        "no",
        "Mild",
        "bad",
        "(a)",
    ]
    separators = [*" " * 14, *"-;.\N{NO-BREAK SPACE}", "", " \r\n", ". "]
    rngs = map(random.Random, range(400))
    texts = [
        "".join(rng.choice(tokens) + rng.choice(separators) for _ in range(40))
        for rng in rngs
    ] + ["", " ", None]
    term_rows = [(rule_no, *term) for rule_no, term in enumerate(terms)]
    rules = NoteRules(
        make_df(spark, TERM_SCHEMA, *reversed(term_rows)),
        make_df(spark, CUE_SCHEMA, *cues),
    )
    expected = reference_findings(dict(enumerate(texts)), terms, cues)
    assert (
        len({row[2] for row in expected}) == 10
        and rows(extract_mentions_by_rules(make_notes_df(spark, *texts), rules))
        == expected
    )


def test_longest_term_wins_and_cue_inside_term_applies_only_to_other_terms(spark):
    terms = [
        Term("pain", "SYMPTOM"),
        Term("chest pain", "SYMPTOM"),
        Term("gout, not stated", "DIAGNOSIS", "M10"),
    ]
    rules = NoteRules.listed(spark, terms, ContextCues(negation=("not",)))
    mentions_df = extract_mentions_by_rules(
        make_notes_df(spark, "Mild CHEST\npain and gout, not stated with pain; pain"),
        rules,
    )
    assert rows(
        mentions_df, "mention_no", "ent", "icd_code", "is_negated", "severity"
    ) == [
        (0, "CHEST\npain", None, False, "Mild"),
        (1, "gout, not stated", "M10", False, "Mild"),
        (2, "pain", None, True, "Mild"),
        (3, "pain", None, False, None),
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.note_negation_detection,
        jobs.note_severity_detection,
        jobs.select_note_mentions,
    ],
)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_default_rule_tables_match_builtin_rules(
    request, side_by_side, spark, folders, job, tables
):
    def check(job, tables):
        assert rows(job(spark, folders[tables], rules=NoteRules.listed(spark))) == rows(
            job(spark, folders[tables])
        )

    side_by_side(request.node, check)


def test_matches_fifty_thousand_terms_in_long_clause_with_one_shuffle(spark):
    phrase_expr = "concat('disease ', id % 250, ' type ', id div 250)"
    terms_df = spark.range(50_000).selectExpr(
        "id", phrase_expr, "'DIAGNOSIS'", "string(id)"
    )
    rules = NoteRules.listed(spark)._replace(
        terms=terms_df.toDF("rule_no", "phrase", "label", "code")
    )
    text = " and ".join(f"Disease {n % 250} type {n // 250}" for n in range(50_001))
    mentions_df = extract_mentions_by_rules(
        make_notes_df(
            spark, text.replace("and Disease 249 type 199", "no Disease 249 type 199")
        ),
        rules,
    )
    plan = physical_plan(mentions_df)
    assert plan.count("Exchange hashpartitioning") == 1 and not re.search(
        "Python|Arrow|NestedLoop", plan
    )
    assert rows(mentions_df, "mention_no", "icd_code", "is_negated") == [
        (n, str(n), n == 49_999) for n in range(50_000)
    ]


def test_cue_with_invalid_direction_is_rejected(spark):
    rules = NoteRules.listed(spark)._replace(
        cues=make_df(spark, CUE_SCHEMA, ("no", "negation", None))
    )
    with pytest.raises(ValueError, match="direction"):
        extract_mentions_by_rules(make_notes_df(spark, "no fever"), rules)


def test_rerun_uses_edited_rule_tables(spark, tiny_dir, workspace):
    main(["notes", tiny_dir, "--out", workspace.folder])
    fever_count = workspace.read("note_findings").filter("lower(ent) = 'fever'").count()
    edited_csvs = {
        "terms": "rule_no,phrase,label,code\n,Fever,SIGN,R50\n",
        "cues": "phrase,category,direction\n",
    }
    for name, content in edited_csvs.items():
        (csv_path,) = Path(workspace.location(f"note_rules/{name}")).glob("*.csv")
        csv_path.write_text(content)
    findings_df = jobs.save_note_findings(Records(spark, tiny_dir), workspace)
    assert (
        fever_count
        and rows(findings_df, "label", "icd_code", "is_negated")
        == [("SIGN", "R50", False)] * fever_count
    )
