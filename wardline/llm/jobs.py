"""Jobs that run each corpus operator on a directory of tables and return one row per document, page or piece.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``<table>.parquet``. Jobs that train a model hold out
one fold of documents, selected by the CRC-32 of the id, and flag it as ``held_out``. Rows with a null id belong to no
fold and are excluded from training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    bool_or,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from wardline.execution import scratch_path
from wardline.llm.columns import WHITESPACE, in_fold
from wardline.llm.decontamination import find_leaks
from wardline.llm.filter_audit import TEXT_FILTERS, audit_filters, flag_texts
from wardline.llm.importance import fit_importance, resample_documents
from wardline.llm.kneser_ney import train_kneser_ney
from wardline.llm.language import fit_language_identifier, identify_languages
from wardline.llm.license_templates import FAMILY_NAMES, NOTICES
from wardline.llm.licenses import scan_licenses
from wardline.llm.packing import pack_documents
from wardline.llm.perplexity import score_documents
from wardline.llm.quality import apply_quality_rules
from wardline.llm.secret_scan import (
    COMMON_DETECTORS,
    DETECTORS,
    EXAMPLE,
    LIVE,
    scan_secrets,
)
from wardline.llm.simhash import group_near_duplicates
from wardline.llm.substrings import remove_repeated_passages
from wardline.llm.tokenizing import TokenizerConfig, get_tokenizer_path
from wardline.llm.toxicity import fit_toxicity_model, score_toxicity
from wardline.llm.warc import read_archives, write_archives
from wardline.session import apply_job_settings

PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 2
LANGUAGE_TOKENIZER = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_job_settings(spark).read.parquet(f"{data_dir}/{name}.parquet")


def packing_encoding(tokenizer_dir: str | None = None) -> TokenizerConfig:
    return TokenizerConfig(
        get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_ID, by_word=True
    )


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)).cast("array<string>"), ",")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), packing_encoding(tokenizer_dir)
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's removed word count and a digest of the remaining words."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), keep=["doc_id"]
    )
    normalized = trim(
        regexp_replace(
            coalesce("text", lit("")), rf"[{WHITESPACE}]{{2,}}|[\x09-\x0D]", " "
        )
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family mentions (the base columns), all detected licenses and the top score."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"),
        (*FAMILY_NAMES, *NOTICES),
        keep=["doc_id"],
    )
    family_matches = F.filter(
        "licenses", lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return scanned.withColumn("names", family_matches).select(
        "doc_id",
        "n_words",
        size("names").cast("long").alias("n_base"),
        array_min("names.start").alias("first_word"),
        array_max("names.start").alias("last_word"),
        _join_sorted_distinct(col("names.label")).alias("base_labels"),
        _join_sorted_distinct(col("licenses.label")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each document's trigram and baseline unigram log10 probabilities, training on six of seven folds."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(7, 2).alias("held_out")
    )
    model = train_kneser_ney(
        docs.filter("NOT held_out"), output_dir or scratch_path(spark)
    )
    return score_documents(docs, model, keep=["doc_id", "held_out"]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        col("lm_score").alias("score"),
        "perplexity",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip all pages through WARC archives and return each record with its merged capture index position."""
    archive_dir = output_dir or scratch_path(spark)
    index = write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    index_cols = ["url_key", "timestamp", "index_part", "index_position"]
    return (
        read_archives(spark, archive_dir)
        .join(index.select("archive", "offset", *index_cols), ["archive", "offset"])
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            *index_cols,
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and highest similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark, keep=["doc_id"]).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        _join_sorted_distinct(col("leaks.item_id")).alias("items"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans, training on four of five label folds."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(5, 0)
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, labels.filter(~held_out)), keep=["doc_id"]
    )
    spans = transform(
        "toxic_spans", lambda span: concat_ws("-", span["start"], span["end"])
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxic_score").alias("score"),
        (col("toxic_score") >= 0.5).cast("int").alias("predicted"),
        array_join(spans, ",").alias("toxic_spans"),
    )


def language_predictions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, training on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    identifier = fit_language_identifier(
        docs.filter(~held_out), get_tokenizer_path(LANGUAGE_TOKENIZER, tokenizer_dir)
    )
    predicted = identify_languages(docs, identifier, keep=["doc_id"]).withColumnRenamed(
        "lang_score", "score"
    )
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "known_score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document-level and source-level rules."""
    evaluated = apply_quality_rules(
        read_table(spark, data_dir, "documents"), keep=["doc_id"]
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host_failure_rate"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component (Hamming radius 3)."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, good and toxic documents that text filters A to E remove, per source and filter order."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    label_aggs = {
        "good": bool_or(col("quality") == 1),
        "toxic": bool_or(col("toxic") == 1),
    }
    doc_labels = labels.groupBy("doc_id").agg(
        *(expr.alias(name) for name, expr in label_aggs.items())
    )
    flagged = flag_texts(docs, keep=["doc_id", "source"]).join(
        doc_labels, "doc_id", "left"
    )
    filters = dict(zip("ABCDE", map(col, TEXT_FILTERS)))
    report = audit_filters(flagged, filters, {name: col(name) for name in label_aggs})
    count_cols = (
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        "shapley",
    )
    return report.select(
        "part",
        array_join("filter_order", "").alias("filter_order"),
        "step",
        *count_cols,
    )


def importance_sample(
    spark: SparkSession, data_dir: str, seed: int = 2024
) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if it is in the 10% sample."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    resampled = resample_documents(
        docs, fit_importance(docs, benchmark), seed=seed, keep=["doc_id"]
    )
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's full common-detector matches (the base columns) and their union with live secret spans."""
    scanned = scan_secrets(read_table(spark, data_dir, "documents"), keep=["doc_id"])

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def build_span(start: Column, end: Column, order: Column, kind: Column) -> Column:
        return struct(
            start.alias("start"),
            order.alias("order"),
            concat_ws(":", kind, start, end).alias("text"),
        )

    def to_match_span(secret: Column) -> Column:
        return build_span(
            secret["match_start"],
            secret["match_end"],
            secret["detector"],
            secret["kind"],
        )

    def to_live_span(secret: Column) -> Column:
        return build_span(
            secret["start"], secret["end"], lit(len(DETECTORS)), lit(LIVE)
        )

    kinds = [detector.kind for detector in COMMON_DETECTORS]
    base_spans = sort_array(transform(filter_secrets("kind", *kinds), to_match_span))
    live_spans = transform(filter_secrets("verdict", LIVE), to_live_span)
    return scanned.select(
        "doc_id",
        *(
            size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(array_join(base_spans["text"], ","), 256).alias("base_sha256"),
        array_join(sort_array(array_union(base_spans, live_spans))["text"], ",").alias(
            "spans"
        ),
        *(
            size(filter_secrets("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in (LIVE, EXAMPLE)
        ),
    )
