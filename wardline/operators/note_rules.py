"""Rule-based extraction of findings from notes, using term and cue tables of any size.

Clauses are tokenized, and each token is joined with the phrases that start with it to get candidate n-gram lengths.
A second join looks up those n-grams. The work per token therefore does not grow with the dictionary, and as long as
the rules are small enough to broadcast, only matches are shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    translate,
)

from wardline.execution import broadcast_if_small, literal_frame, stored
from wardline.functions.text import WHITESPACE, strip
from wardline.operators.notes import TERMS, ContextCues, Term
from wardline.settings import require

TERM_SCHEMA = "rule_no bigint, phrase string, label string, code string"
CUE_SCHEMA = "phrase string, category string, direction string"

# The flag column set by each cue category. Severity cues are reported verbatim instead.
FLAG_COLUMNS = {
    "negation": "is_negated",
    "history": "is_historical",
    "family": "is_family",
}
SEVERITY = "severity"
DIRECTIONS = ("forward", "backward", "both")

# A token is a word or any other single character, including its leading whitespace.
_WORD_CHAR_PATTERN = r"[\p{L}\p{Nd}]"
_TOKEN_PATTERN = rf"\G[{WHITESPACE}]*+(?:{_WORD_CHAR_PATTERN}++|[^{WHITESPACE}])"
_CLAUSE_BREAK_PATTERN = f"(?<=;)|(?<=[.!?])(?=[{WHITESPACE}])"

_CLAUSE_WINDOW = "PARTITION BY note_id, clause_no"


class NoteRules(NamedTuple):
    """Rule tables: ``terms`` follows ``TERM_SCHEMA`` and ``cues`` follows ``CUE_SCHEMA``.

    Phrases are literal text. Matching ignores ASCII case, collapses whitespace, and rejects matches adjacent to a
    letter or digit. If terms share a phrase, the lowest ``rule_no`` takes precedence. A ``forward`` cue modifies the
    terms after it in its clause, and a ``backward`` cue those before it. Blank and duplicate rules have no effect.
    """

    terms: DataFrame
    cues: DataFrame

    @classmethod
    def listed(
        cls,
        spark: SparkSession,
        terms: Sequence[Term] = TERMS,
        cues: ContextCues = ContextCues(),
    ) -> NoteRules:
        """Build rule tables from the given terms and cues, defaulting to the built-in ones."""
        forward_cues = [
            (phrase, category, "forward")
            for category in (*FLAG_COLUMNS, SEVERITY)
            for phrase in getattr(cues, category)
        ]
        backward_cues = [(phrase, "family", "backward") for phrase in cues.family_after]
        term_rows = [(rule_no, *term) for rule_no, term in enumerate(terms, 1)]
        return cls(
            literal_frame(spark, term_rows, TERM_SCHEMA),
            literal_frame(spark, forward_cues + backward_cues, CUE_SCHEMA),
        )

    def labels_among(self, requested_labels: Sequence[str]) -> list[str]:
        """Return the requested labels that appear in ``terms``."""
        labels = (
            self.terms.select("label")
            .filter(col("label").isin(list(requested_labels)))
            .distinct()
        )
        return [label for (label,) in labels.collect()]

    def phrases(self) -> DataFrame:
        """Return each distinct ``phrase`` with its ``term`` (or null) and ``forward`` and ``backward`` cue categories."""
        is_valid_cue = col("category").isin(*FLAG_COLUMNS, SEVERITY) & col(
            "direction"
        ).isin(*DIRECTIONS)
        invalid_cue = self.cues.filter(~is_valid_cue.eqNullSafe(True)).first()
        require(
            invalid_cue is None,
            f"{invalid_cue} needs a category of {[*FLAG_COLUMNS, SEVERITY]} and a direction of {DIRECTIONS}",
        )
        terms = self.terms.selectExpr(
            "phrase", "struct(rule_no IS NULL AS is_last, rule_no, label, code) AS term"
        )
        rules = terms.unionByName(self.cues, allowMissingColumns=True).withColumn(
            "phrase", _normalize_text("phrase")
        )
        return (
            rules.filter("phrase != ''")
            .groupBy("phrase")
            .agg(
                expr("min(term) AS term"),
                expr(
                    "collect_set(category) FILTER (WHERE direction != 'backward') AS forward"
                ),
                expr(
                    "collect_set(category) FILTER (WHERE direction != 'forward') AS backward"
                ),
            )
        )


def _normalize_text(column: str) -> Column:
    single_spaced = regexp_replace(strip(col(column)), f"[{WHITESPACE}]+", " ")
    return translate(single_spaced, string.ascii_uppercase, string.ascii_lowercase)


def _tokenize(column: str) -> Column:
    return regexp_extract_all(column, lit(_TOKEN_PATTERN), 0).alias("tokens")


def _first_token_key(token: Column) -> Column:
    return lower(strip(token)).alias("opening")


def match_phrases(notes: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find all phrase occurrences within each clause, including overlapping ones, with the phrase's other columns.

    Each match has its text ``ent``, its ``clause_no``, and its token span ``[first, stop)`` within that clause.
    """
    phrases = stored(phrases)
    by_first_token = phrases.select(_tokenize("phrase")).groupBy(
        _first_token_key(col("tokens")[0])
    )
    lengths_by_first_token = broadcast_if_small(
        by_first_token.agg(expr("collect_set(size(tokens)) AS lengths"))
    )
    (max_phrase_tokens,) = (
        phrases.select(_tokenize("phrase"))
        .selectExpr("coalesce(max(size(tokens)), 0)")
        .first()
    )

    clauses = notes.select(
        "note_id",
        posexplode(split("text", _CLAUSE_BREAK_PATTERN)).alias("clause_no", "clause"),
    )
    tokens = clauses.select("note_id", "clause_no", _tokenize("clause")).select(
        "*", posexplode("tokens")
    )
    token_contexts = tokens.select(
        "note_id",
        "clause_no",
        col("pos").alias("first"),
        _first_token_key(col("col")),
        expr("coalesce(get(tokens, pos - 1), '') AS behind"),
        expr(f"slice(tokens, pos + 1, {max_phrase_tokens + 1}) AS ahead"),
    )
    has_leading_space = col("ahead")[0].rlike(f"^[{WHITESPACE}]")
    is_adjacent_to_word = (
        ~has_leading_space & col("behind").rlike(_WORD_CHAR_PATTERN)
    ) | expr("coalesce(get(ahead, length), '')").rlike(f"^{_WORD_CHAR_PATTERN}")
    candidates = (
        token_contexts.join(lengths_by_first_token, "opening")
        .withColumn("length", explode("lengths"))
        .filter((col("length") <= size("ahead")) & ~is_adjacent_to_word)
        .withColumn("ent", strip(expr("array_join(slice(ahead, 1, length), '')")))
        .select("note_id", "clause_no", "first", expr("first + length AS stop"), "ent")
    )
    return (
        candidates.withColumn("phrase", _normalize_text("ent"))
        .join(broadcast_if_small(phrases), "phrase")
        .drop("phrase")
    )


def _apply_context_cues(matches: DataFrame) -> DataFrame:
    """Return term matches with a ``finding`` struct: the term plus the flags and severity from non-overlapping cues."""

    def min_forward_cue_sql(category: str, value: str) -> str:
        return f"(min(IF(array_contains(forward, '{category}'), {value}, NULL)) OVER ({_CLAUSE_WINDOW}))"

    def max_backward_cue_sql(category: str, value: str) -> str:
        return f"(max(IF(array_contains(backward, '{category}'), {value}, NULL)) OVER ({_CLAUSE_WINDOW}))"

    flags_sql = ", ".join(
        f"({min_forward_cue_sql(category, 'stop')} <= first OR {max_backward_cue_sql(category, 'first')} >= stop) IS TRUE AS {flag}"
        for category, flag in FLAG_COLUMNS.items()
    )
    annotated = matches.selectExpr(
        "*",
        f"struct({flags_sql}) AS flags",
        f"{min_forward_cue_sql(SEVERITY, 'struct(first, -stop AS shortness, stop, ent)')} AS first_grade",
        f"{min_forward_cue_sql(SEVERITY, 'struct(stop, first, ent)')} AS first_ended",
        f"{max_backward_cue_sql(SEVERITY, 'struct(first, stop, ent)')} AS last_grade",
    )
    severity_sql = """CASE WHEN first_grade.stop <= first THEN first_grade.ent
        WHEN first_ended.stop <= first THEN first_ended.ent WHEN last_grade.first >= stop THEN last_grade.ent END"""
    finding_sql = f"struct(term.label, ent, term.code AS icd_code, flags.*, {severity_sql} AS severity) AS finding"
    return annotated.filter("term IS NOT NULL").selectExpr(
        "note_id", "clause_no", "first", "stop", finding_sql
    )


def _resolve_overlaps(matches: DataFrame) -> DataFrame:
    """Greedily select non-overlapping matches, preferring the leftmost and then the longest.

    Only chains of overlapping matches need a sequential scan, and chains are short regardless of clause length.
    """
    window_prefix = f"{_CLAUSE_WINDOW} ORDER BY first, stop DESC ROWS BETWEEN UNBOUNDED PRECEDING AND"
    with_max_stop = matches.selectExpr(
        "*", f"max(stop) OVER ({window_prefix} 1 PRECEDING) AS reach"
    )
    with_chain_id = with_max_stop.selectExpr(
        "*",
        f"max(IF(reach > first, NULL, first)) OVER ({window_prefix} CURRENT ROW) AS chain",
    )
    sorted_matches = expr(
        "sort_array(collect_list(struct(first, -stop AS shortness, stop, finding))) AS links"
    )
    merge_sql = "(taken, link) -> IF(link.first < element_at(taken, -1).stop, taken, array_append(taken, link))"
    chains = with_chain_id.groupBy("note_id", "clause_no", "chain").agg(sorted_matches)
    return chains.selectExpr(
        "note_id",
        "clause_no",
        f"inline(aggregate(links, slice(links, 1, 1), {merge_sql}))",
    )


def extract_mentions_by_rules(notes: DataFrame, rules: NoteRules) -> DataFrame:
    """Return one row per term found in each note's ``text``, with a zero-based ``mention_no`` and verbatim ``ent``.

    Overlaps resolve to the leftmost, then longest match, so ``chest pain`` suppresses ``pain``. Each row has its term's
    ``label`` and ``icd_code``, the ``FLAG_COLUMNS``, and ``severity``: the first forward severity cue before the term,
    or else the last backward one after it. Cues are scoped to their clause and do not apply to terms they overlap.
    """
    matches = match_phrases(notes, rules.phrases()).repartition("note_id")
    mention_no_sql = "row_number() OVER (PARTITION BY note_id ORDER BY clause_no, first) - 1 AS mention_no"
    return _resolve_overlaps(_apply_context_cues(matches)).selectExpr(
        "note_id", mention_no_sql, "finding.*"
    )
