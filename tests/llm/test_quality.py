import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_matches_sql,
    collect_by_key,
    documents,
    random_text,
    read_rows,
    words,
    write_corpus,
)
from tests.support import make_df, physical_plan, rows
from wardline.llm import jobs, jobs_sql
from wardline.llm.quality import (
    apply_quality_rules,
    fit_beta_prior,
    compute_text_metrics,
)


def test_job_matches_sql_and_metrics_need_no_udf_or_shuffle(spark, corpus_dir):
    assert_matches_sql(
        jobs.quality_verdicts(spark, corpus_dir), jobs_sql.QUALITY_VERDICTS, corpus_dir
    )
    docs = jobs.read_table(spark, corpus_dir, "documents")
    assert not re.search(
        "Python|Pandas|Arrow|Exchange",
        physical_plan(docs.select(compute_text_metrics(docs.text))),
    )


def test_text_metrics_match_hand_computed_values(spark):
    docs = documents(
        spark,
        ["a b c d e f g h #é\n \n \nx\na b c d e f g h #é\nx ", "a " * 9, "a " * 8],
    )
    metrics_df = docs.select(
        "doc_id", compute_text_metrics(docs.text).alias("all")
    ).select("doc_id", "all.*")
    assert rows(metrics_df) == [
        (0, 20, 22, 2, 4, 1, 20),
        (1, 9, 9, 0, 1, 0, 9),
        (2, 8, 8, 0, 1, 0, 0),
    ]


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(2, 60, 5000)
    failures = rng.binomial(doc_counts, rng.beta(2, 6, 5000))
    hosts_df = make_df(
        spark,
        "documents long, failures long",
        *zip(doc_counts.tolist(), failures.tolist()),
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 6), rel=0.15)


def test_rejects_all_documents_from_low_quality_host_unless_sample_is_small(spark):
    host_counts = {
        "https://www.Spam.example/a": (30, 2),
        "spam.example": (30, 2),
        "tiny.example": (2, 1),
        None: (9, 1),
    }
    host_counts |= {f"good{n}.example": (n % 3, 12) for n in range(40)}
    records = [
        (host, text)
        for host, (n_bad, n_good) in host_counts.items()
        for text in ["junk"] * n_bad + [random_text(0, 30)] * n_good
    ]
    result_df = apply_quality_rules(
        make_df(spark, "source string, text string", *records)
    )
    kept_by_host = dict(
        rows(result_df.filter("NOT base_failed").distinct(), "host", "kept")
    )
    assert [host for host, is_kept in kept_by_host.items() if not is_kept] == [
        "spam.example"
    ]
    assert (
        kept_by_host["tiny.example"]
        and kept_by_host[None]
        and result_df.filter("base_failed AND kept").isEmpty()
    )


def test_job_matches_reference_counts_and_shrinks_host_rates_toward_mean(
    spark, corpus_dir, tmp_path
):
    spam_docs = [
        {"doc_id": -n, "text": random_text(n, 30 if n < 5 else 3), "source": "spam"}
        for n in range(1, 60)
    ]
    docs = read_rows(corpus_dir, "documents") + spam_docs
    result = collect_by_key(
        jobs.quality_verdicts(spark, write_corpus(tmp_path, documents=docs))
    )
    failures_by_host = defaultdict(list)
    for doc in docs:
        text = doc["text"] or ""
        row = result[doc["doc_id"]]
        tokens, lines = words(text), list(filter(words, text.split("\n")))
        ngrams = list(zip(*(tokens[shift:] for shift in range(8))))
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            start + shift
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for shift in range(8)
        }
        n_chars, n_symbols, n_duplicate_lines = (
            len("".join(tokens)),
            sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)),
        )
        base_failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(
            tokens
        )
        expected = [
            len(tokens),
            n_chars,
            n_symbols,
            n_duplicate_lines,
            len(repeated_positions),
            base_failed,
            not base_failed and doc["source"] != "spam",
        ]
        assert list(row.values())[1:8] == expected
        extra_failed = (
            10 * n_symbols > len(tokens)
            or 10 * n_duplicate_lines > 3 * len(lines)
            or not 3 * len(tokens) <= n_chars <= 10 * len(tokens)
        )
        failures_by_host[doc["source"], row["host_failure_rate"]].append(
            base_failed or extra_failed
        )
    host_stats = [
        (np.mean(failures), len(failures), rate)
        for (host, rate), failures in failures_by_host.items()
        if host is not None
    ]
    observed_rates, doc_counts, smoothed_rates = np.array(host_stats).T
    prior_weights = (
        doc_counts
        * (observed_rates - smoothed_rates)
        / (smoothed_rates - observed_rates.mean())
    )
    assert prior_weights[0] > 0 and prior_weights == pytest.approx(prior_weights[0])
