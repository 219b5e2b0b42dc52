"""Edge-case tests for all operators and stages: empty tables, null IDs, duplicate rows, column conflicts, huge texts."""

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, write_corpus
from tests.support import make_df, rows
from wardline.execution import scratch_path
from wardline.llm import jobs
from wardline.llm.decontamination import find_leaks
from wardline.llm.filter_audit import flag_texts
from wardline.llm.importance import fit_importance, resample_documents
from wardline.llm.kneser_ney import train_kneser_ney
from wardline.llm.language import fit_language_identifier, identify_languages
from wardline.llm.licenses import scan_licenses
from wardline.llm.packing import pack_documents
from wardline.llm.perplexity import score_documents
from wardline.llm.quality import apply_quality_rules
from wardline.llm.secret_scan import scan_secrets
from wardline.llm.simhash import group_near_duplicates
from wardline.llm.substrings import remove_repeated_passages
from wardline.llm.tokenizing import get_tokenizer_path
from wardline.llm.toxicity import fit_toxicity_model, score_toxicity
from wardline.llm.warc import write_archives

CONFLICTING_COLUMNS = """Score n_words n_removed host kept leaks licenses lang_pred fingerprint doc_key text_key row start words
    toxic findings passed_0 column_0 count payload a.b id digest noise Rank weight secrets owner row_id is_copy
    """.split()

JOBS = [
    jobs.packed_pieces,
    jobs.substring_dedup,
    jobs.license_scan,
    jobs.language_model_scores,
    jobs.archived_pages,
    jobs.benchmark_leaks,
    jobs.toxicity_scores,
    jobs.language_predictions,
    jobs.quality_verdicts,
    jobs.simhash_groups,
    jobs.filter_interactions,
    jobs.importance_sample,
    jobs.secret_findings,
    corpus_pipeline.run,
]

OPERATORS = {
    "packing": lambda docs: pack_documents(docs, jobs.packing_encoding()).filter(
        "start = 0"
    ),
    "substrings": remove_repeated_passages,
    "licenses": scan_licenses,
    "kneser_ney": lambda docs: score_documents(
        docs, train_kneser_ney(docs, scratch_path(docs.sparkSession))
    ),
    "warc": lambda docs: write_archives(
        docs.withColumnsRenamed({"doc_id": "page_id", "source": "url", "text": "html"}),
        scratch_path(docs.sparkSession),
    ),
    "decontamination": lambda docs: find_leaks(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity_model(docs, docs.withColumn("toxic", docs.doc_id % 2))
    ),
    "language": lambda docs: identify_languages(
        docs, fit_language_identifier(docs, get_tokenizer_path(jobs.LANGUAGE_TOKENIZER))
    ),
    "quality": apply_quality_rules,
    "simhash": group_near_duplicates,
    "filters": flag_texts,
    "importance": lambda docs: resample_documents(
        docs, fit_importance(docs, docs), percent=50
    ),
    "secrets": scan_secrets,
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = [*EDGE_CASE_TEXTS[:-1], random_text(0, 50)]
    languages = (None, "en")
    sources = (None, "a b", "")
    records = [
        (n % 9 or None, text, languages[n % 2], sources[n % 3], None)
        for n, text in enumerate(texts)
    ]
    docs = make_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        *records,
        *records,
    )
    return docs.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


@pytest.fixture(scope="module")
def no_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no_corpus"))


@pytest.mark.parametrize("job", JOBS)
def test_jobs_return_no_rows_for_empty_tables(
    spark, no_corpus, side_by_side, request, job
):
    assert side_by_side(request.node, lambda job: job(spark, no_corpus).collect()) == []


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_row_count(odd_docs, side_by_side, request, name):
    result = side_by_side(
        request.node, lambda name: OPERATORS[name](odd_docs).toArrow()
    )
    assert result.num_rows == 2 * len(EDGE_CASE_TEXTS)
    assert len({column.lower() for column in result.column_names}) == result.num_columns


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_passthrough_columns(
    spark, odd_docs, corpus_dir, side_by_side, request, stage
):
    result = side_by_side(
        request.node, lambda stage: stage(spark, odd_docs, corpus_dir).toArrow()
    )
    assert result.column_names == odd_docs.columns
    assert {
        value for name in CONFLICTING_COLUMNS for value in result[name].to_pylist()
    } == {"extra"}


@pytest.mark.parametrize(
    "name", [name for name in OPERATORS if name not in ("packing", "warc")]
)
def test_conflicting_columns_do_not_affect_computed_values(
    odd_docs, side_by_side, request, name
):
    def check(name):
        baseline_df = OPERATORS[name](odd_docs.drop(*CONFLICTING_COLUMNS))
        output_cols = [
            F.round(column, 6) if dtype == "double" else column
            for column, dtype in baseline_df.dtypes
        ]
        assert rows(OPERATORS[name](odd_docs), *output_cols) == rows(
            baseline_df, *output_cols
        )

    side_by_side(request.node, check)


@pytest.mark.parametrize(
    "stage, kept, copies",
    [
        (corpus_pipeline.keep_identified_languages, [0, 3, 4], 2),
        (corpus_pipeline.keep_one_of_each_group, [1, 3, 4], 1),
        (corpus_pipeline.cut_repeated_passages, [1, 2, 3, 4], 2),
        (corpus_pipeline.drop_benchmark_leaks, [0, 1, 2, 3], 2),
        (corpus_pipeline.pack_sequences, [0, 1, 2, 3, 4], 2),
    ],
)
def test_stages_keep_expected_edge_case_rows(spark, tmp_path, stage, kept, copies):
    texts = [
        random_text("twice", 40),
        None,
        "",
        random_text("twice", 40),
        random_text("item", 40),
    ]
    records = [(n or None, text, "en") for n, text in enumerate(texts)]
    docs = make_df(spark, "doc_id long, text string, lang string", *records, *records)
    input_dir = write_corpus(tmp_path, benchmark=[{"item_id": 0, "text": texts[4]}])
    assert rows(stage(spark, docs, input_dir), "doc_id") == [
        (n or None,) for n in kept for _ in range(copies)
    ]


def test_chained_operators_preserve_all_score_columns(odd_docs):
    scored_df = OPERATORS["language"](
        OPERATORS["toxicity"](OPERATORS["kneser_ney"](odd_docs))
    )
    assert {"lm_score", "toxic_score", "lang_score"} < set(scored_df.columns)
    assert set(
        rows(
            scored_df.selectExpr(
                "Score", "lm_score < 0", "toxic_score >= 0", "lang_score >= 0"
            )
        )
    ) == {("extra", True, True, True)}


HUGE_DOC_WORD_COUNT = 1_000_000
HUGE_DOC_WORD = "internationalisations"


def apply_pretrained_model(name, docs):
    # "grubnik" is a made-up toxic term that also appears at the end of the huge document.
    texts = [
        f"{HUGE_DOC_WORD} {random_text(n, 20)} {'grubnik' if n % 4 == 0 else ''}"
        for n in range(200)
    ]
    train_df = documents(docs.sparkSession, texts).selectExpr(
        "*", "int(doc_id % 4 = 0) AS toxic", "'en' AS lang"
    )
    if name == "toxicity":
        return score_toxicity(docs, fit_toxicity_model(train_df, train_df))
    return identify_languages(
        docs,
        fit_language_identifier(train_df, get_tokenizer_path(jobs.LANGUAGE_TOKENIZER)),
    )


@pytest.mark.parametrize(
    "name, measure, expected",
    [
        ("packing", f"doc_tokens div {HUGE_DOC_WORD_COUNT}", 3),
        ("substrings", "n_words - n_removed", 4),
        ("licenses", "array_min(licenses.start)", HUGE_DOC_WORD_COUNT),
        ("quality", "n_repeat_words", HUGE_DOC_WORD_COUNT),
        ("toxicity", "substring(text, toxic_spans[0].start + 1)", "grubnik"),
        ("language", "lang_pred", "en"),
        (
            "simhash",
            "hex(fingerprint)",
            f"{xxhash.xxh64_intdigest(' '.join([HUGE_DOC_WORD] * 3).encode(), 42):X}",
        ),
    ],
)
def test_document_over_20mb_is_not_truncated(
    spark, side_by_side, request, name, measure, expected
):
    def check(name, measure, expected):
        docs = documents(
            spark, [f"{HUGE_DOC_WORD} " * HUGE_DOC_WORD_COUNT + "MIT license grubnik"]
        ).withColumn("source", lit("a"))
        result = (
            apply_pretrained_model(name, docs)
            if name in ("toxicity", "language")
            else OPERATORS[name](docs)
        )
        assert rows(result.selectExpr(measure)) == [(expected,)]

    side_by_side(request.node, check)
