"""Finding licence notices through a positional index of their rarest words. Built-in functions only.

The words of the templates are weighted by their inverse document frequency (IDF) in the corpus, and each template's
heaviest words are posted in an index with their positions. Wherever a document has such a word, its postings vote
for the place at which their template would begin. Places with two votes are compared with the whole template and
searched for its key phrases.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wardline.llm.columns import bind_once, passthrough_columns, named, split_words
from wardline.llm.license_templates import TEMPLATES, Template

# Every ASCII character but the digits and a-z.
WORD_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

# The only letters outside A-Z whose lower case has an ASCII letter.
_ASCII_LOOKALIKES = "\N{KELVIN SIGN}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, position: int>>>"
_TEMPLATES_SCHEMA = """array<struct<
    label: string, words: array<string>, weights: array<double>, key_phrases: array<string>, confidence: double
>>"""


def _document_words() -> Column:
    text = col("text")
    for letter in _ASCII_LOOKALIKES:
        text = replace(text, lit(letter), lit("\N{REPLACEMENT CHARACTER}"))
    return split_words(lower(text), WORD_SEPARATORS)


def _template_words(text: str) -> list[str]:
    return re.findall(f"[^{WORD_SEPARATORS}]+", text.lower())


def compute_idf_weights(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> dict[str, float]:
    """The smoothed IDF of every template word over all documents."""
    vocabulary = sorted(
        {word for template in templates for word in _template_words(template.text)}
    )
    present = array_distinct(
        F.filter(_document_words(), lambda word: word.isin(vocabulary))
    )
    # No word is empty, so the empty string counts the documents in the same pass.
    counts = dict(
        docs.select(explode(array_append(present, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _select_anchor_positions(
    weights: Sequence[float], min_coverage: float
) -> list[int]:
    """Positions of a template's heaviest words: so many that no text reaches ``min_coverage`` without two of them.

    A word that reaches it alone is listed twice.
    """
    by_weight = sorted(range(len(weights)), key=lambda position: -weights[position])
    for count in range(2, len(weights)):
        if sum(weights[position] for position in by_weight[1:count]) > 1 - min_coverage:
            return by_weight[:count]
    return by_weight + [
        position for position in by_weight if weights[position] >= min_coverage
    ]


def _build_template_index(
    templates: Sequence[Template], idf: dict[str, float], min_coverage: float
) -> tuple[list[dict], dict]:
    """Each template's weighted wording, and the postings of the anchor words."""
    wordings, postings = [], defaultdict(list)
    for number, template in enumerate(templates):
        words = _template_words(template.text)
        total = sum(idf[word] for word in words)
        weights = [idf[word] / total for word in words]
        for position in _select_anchor_positions(weights, min_coverage):
            postings[words[position]].append({"template": number, "position": position})
        wordings.append(
            {
                "label": template.label,
                "words": words,
                "weights": weights,
                "key_phrases": [
                    f" {' '.join(_template_words(phrase))} "
                    for phrase in template.key_phrases
                ],
                "confidence": template.confidence,
            }
        )
    return wordings, postings


def _json_literal(value, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _candidates(words: Column, postings: dict) -> Column:
    """The (template, start) pairs on which the postings of two or more of the document's words agree."""
    index = _json_literal(postings, _POSTINGS_SCHEMA)

    def votes_of(word: Column, position: Column) -> Column:
        def vote(posting: Column) -> Column:
            return struct(
                posting["template"].alias("template"),
                (position - posting["position"]).alias("start"),
            )

        return when(word.isin(list(postings)), transform(index[word], vote))

    return bind_once(
        sort_array(flatten(array_compact(transform(words, votes_of)))),
        lambda votes: F.filter(
            votes,
            lambda vote, i: (vote == get(votes, i + 1))
            & ~vote.eqNullSafe(get(votes, i - 1)),
        ),
    )


def _verify_candidate(
    words: Column, candidate: Column, wording: Column, min_coverage: float
) -> Column:
    """The match at a candidate place, or null if too much of the wording or any key phrase is missing there."""

    def judge(found: Column) -> Column:
        lost = transform(
            found,
            lambda word, i: (word != wording["words"][i]).cast("int")
            * wording["weights"][i],
        )
        coverage = 1 - aggregate(lost, lit(0.0), lambda total, weight: total + weight)
        passage = concat_ws(" ", lit(""), found, lit(""))
        match = struct(
            candidate["template"].alias("template"),
            wording["label"].alias("label"),
            greatest(candidate["start"], lit(0)).cast("long").alias("start"),
            least(candidate["start"] + size(found), size(words))
            .cast("long")
            .alias("end"),
            (coverage * wording["confidence"]).alias("score"),
        )
        has_phrases = forall(
            wording["key_phrases"], lambda phrase: passage.contains(phrase)
        )
        return when((coverage >= min_coverage) & has_phrases, match)

    aligned = transform(
        wording["words"],
        lambda _, i: coalesce(get(words, candidate["start"] + i), lit("")),
    )
    return bind_once(aligned, judge)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.7,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, a list of (template, label, start, end, score) with positions in words.

    A template matches where words that carry ``min_coverage`` of its weight stand at their relative positions and
    all its key phrases occur; the index misses no such place. Words may thus be changed, but an insertion splits a
    notice in two. ``template`` is the position in ``templates``, and the score is coverage times confidence.

    A null or empty text has no words and an empty list. Rows are scanned one by one, whatever their id or length.
    Input columns with the added names are replaced, and an empty table stays empty. The corpus is read twice and never
    shuffled, and the index grows with the templates alone.
    """
    wordings, postings = _build_template_index(
        templates, compute_idf_weights(docs, templates), min_coverage
    )
    wording_of = _json_literal(wordings, _TEMPLATES_SCHEMA)

    def scan(words: Column) -> Column:
        matches = transform(
            _candidates(words, postings),
            lambda place: bind_once(
                wording_of[place["template"]],
                lambda wording: _verify_candidate(words, place, wording, min_coverage),
            ),
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            array_compact(matches).alias("licenses"),
        )

    passed = map(named, passthrough_columns(docs, keep, ("n_words", "licenses")))
    return docs.select(*passed, inline(transform(array(_document_words()), scan)))
