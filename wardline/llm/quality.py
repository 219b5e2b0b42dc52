"""Quality rules for single documents, and verdicts on whole hosts drawn from them. Built-in functions only.

Short and repetitive documents fail on their own. Weaker signs count only against the host: it is rejected when its
share of documents that break any rule is too high. That share is shrunk towards the average host's, so that a few
documents never condemn a small host.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    least,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_pop,
    when,
)

from wardline.execution import stored
from wardline.llm.columns import (
    WHITESPACE,
    bind_once,
    passthrough_columns,
    named,
    split_words,
)
from wardline.session import apply_job_settings

SYMBOL_PATTERN = "[#*$%&|<>]"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
VERDICT_COLUMNS = ("broken_rules", "base_failed", "host", "host_failure_rate", "kept")

# The weight of the prior, in documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3.0, 10.0)
    max_host_failure_rate: float = 0.5


def _count_words_in_repeats(windows: Column, size: int) -> Column:
    """The number of words covered by windows that occur more than once. Sorting puts equal windows side by side."""

    def repeated_starts(ordered: Column) -> Column:
        repeats = F.filter(
            ordered,
            lambda one, i: one["window"].isin(
                get(ordered, i - 1)["window"], get(ordered, i + 1)["window"]
            ),
        )
        return sort_array(repeats["start"])

    def covered(starts: Column) -> Column:
        added = transform(
            starts, lambda start, i: least(lit(size), start - get(starts, i - 1))
        )
        return aggregate(added, lit(0), lambda total, words: total + words)

    numbered = transform(
        windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
    )
    all_differ = F.size(array_distinct(windows)) == F.size(windows)
    return when(all_differ, 0).otherwise(
        bind_once(bind_once(sort_array(numbered), repeated_starts), covered)
    )


def compute_text_metrics(
    text: Column, repeat_window: int = QualityRules.repeat_window
) -> Column:
    """A struct of ``MEASURES``. Lines count if they have a word, and are duplicates if equal to an earlier line."""
    text = coalesce(text, lit(""))

    def measures(words: Column, lines: Column) -> Column:
        windows = transform(
            sequence(lit(0), F.size(words) - repeat_window),
            lambda start: concat_ws(
                " ", *(words[start + offset] for offset in range(repeat_window))
            ),
        )
        in_repeats = bind_once(
            windows, lambda bound: _count_words_in_repeats(bound, repeat_window)
        )
        values = (
            F.size(words),
            F.length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            F.size(lines),
            F.size(lines) - F.size(array_distinct(lines)),
            when(F.size(words) > repeat_window, in_repeats).otherwise(0),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    filled_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
    )
    return bind_once(
        split_words(text),
        lambda words: bind_once(filled_lines, lambda lines: measures(words, lines)),
    )


def check_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host: str = "source",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``MEASURES``, ``broken_rules``, ``base_failed`` and the ``host``, in lower case and without ``www.``."""
    address = named(host).cast("string")
    domain = regexp_replace(
        lower(coalesce(try_parse_url(address, lit("HOST")), address)), r"^www\.", ""
    )
    passed = [
        named(name)
        for name in passthrough_columns(docs, keep, (*METRIC_COLUMNS, *VERDICT_COLUMNS))
    ]
    measures = inline(array(compute_text_metrics(col("text"), rules.repeat_window)))
    words = col("n_words")
    broken = {
        "short": words < rules.min_words,
        "repetitive": 100 * col("n_repeat_words") > rules.max_repeat_percent * words,
        "symbols": col("n_symbols") > rules.max_symbols_per_word * words,
        "duplicate_lines": col("n_dup_lines")
        > rules.max_duplicate_line_share * col("n_lines"),
        "word_length": ~col("word_chars").between(
            *(length * words for length in rules.mean_word_length)
        ),
    }
    return docs.select(*passed, measures, domain.alias("host")).select(
        *passed,
        *METRIC_COLUMNS,
        array_compact(
            array(*(when(test, name) for name, test in broken.items()))
        ).alias("broken_rules"),
        (broken["short"] | broken["repetitive"]).alias("base_failed"),
        "host",
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution (alpha, beta) of the hosts' true failure rates, by the method of moments.

    Each host counts once, however large. The spread that sampling alone would cause is taken off the observed one.
    """
    rate = col("failures") / col("documents")
    mean, variance, noise = hosts.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    if mean is None:
        return WEAKEST_PRIOR / 2, WEAKEST_PRIOR / 2
    spread = mean * (1 - mean)
    excess = variance - spread * noise
    strength = (
        spread * (1 - noise) / excess - 1
        if excess > 0 and noise < 1
        else STRONGEST_PRIOR
    )
    strength = min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR)
    return mean * strength, (1 - mean) * strength


def estimate_host_failure_rates(checked: DataFrame) -> DataFrame:
    """Per host of checked documents: ``documents``, ``failures`` and the posterior mean ``host_failure_rate``."""
    hosts = stored(
        checked.dropna(subset="host")
        .groupBy("host")
        .agg(
            count("*").alias("documents"),
            count_if(F.size("broken_rules") > 0).alias("failures"),
        )
    )
    alpha, beta = fit_beta_prior(hosts)
    return hosts.withColumn(
        "host_failure_rate",
        (col("failures") + alpha) / (col("documents") + alpha + beta),
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host: str = "source",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``MEASURES`` and ``VERDICTS``: a document is ``kept`` unless it fails on its own or its host is rejected.

    The column ``host`` holds domains or URLs. A null or empty text has all measures zero and fails as too short. A
    document with a null host has no host rate and is judged on its own. Repeated rows each count and each come back.
    Texts of any length are measured whole. Input columns with the added names are replaced; an empty table stays empty.

    Hosts are counted with partial aggregation. Their table is broadcast only while its files are small; beyond that
    adaptive execution splits a large host's share of the join.
    """
    apply_job_settings(docs.sparkSession)
    checked = stored(check_documents(docs, rules, host, keep))
    rejected = coalesce(
        col("host_failure_rate") > rules.max_host_failure_rate, lit(False)
    )
    return checked.join(
        estimate_host_failure_rates(checked).select("host", "host_failure_rate"),
        "host",
        "left",
    ).select(
        *map(named, checked.columns),
        "host_failure_rate",
        (~col("base_failed") & ~rejected).alias("kept"),
    )
