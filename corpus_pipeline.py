"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the table directory. All stages except the last
preserve the document schema. Every stage processes the full text without truncation, regardless of length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, least, length, lit, size, struct, when

from wardline.execution import stored
from wardline.llm.decontamination import find_leaks
from wardline.llm.jobs import LANGUAGE_TOKENIZER, packing_encoding, read_table
from wardline.llm.language import (
    UNDETERMINED,
    fit_language_identifier,
    identify_languages,
)
from wardline.llm.packing import pack_documents
from wardline.llm.simhash import drop_near_duplicates
from wardline.llm.substrings import remove_repeated_passages
from wardline.llm.tokenizing import get_tokenizer_path

MIN_LANGUAGE_SCORE = 0.5


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a struct of the full row, so columns added by an operator cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("row"))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the documents' labels and keep documents that are likely in a known language.

    Drops texts with no letters, a low-confidence prediction, or a language not seen in training. If no document is
    labeled, the input is returned unfiltered. Duplicate rows are kept or dropped together, other columns pass through
    unchanged regardless of name, and empty input yields empty output.
    """
    identifier = fit_language_identifier(docs, get_tokenizer_path(LANGUAGE_TOKENIZER))
    if not identifier.languages:
        return docs
    is_identified = (col("lang_pred") != UNDETERMINED) & (
        least("lang_score", "known_score") >= MIN_LANGUAGE_SCORE
    )
    return (
        identify_languages(_wrap_rows_in_struct(docs), identifier, keep=["row"])
        .filter(is_identified)
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the first document in each cluster.

    Documents are linked when their SimHash fingerprints over 3-word shingles are within Hamming distance 3. Null and
    blank texts form one cluster, null ids sort last, and duplicate rows are reduced to one. Other columns pass through
    unchanged regardless of name, and empty input yields empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of 20-word windows, update ``n_chars``, and drop documents with all words removed.

    Null and empty texts are unchanged, null ids sort last, and duplicate rows get the same edits and are all retained.
    Other columns pass through unchanged regardless of name, and empty input yields empty output.
    """
    passthrough_struct = struct("*").withField("text", lit("")).alias("row")
    cleaned_df = remove_repeated_passages(
        docs.select("doc_id", "text", passthrough_struct), keep=["row"]
    )
    row = col("row").withField("text", col("text"))
    is_modified = col("n_removed") > 0
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, text_length).otherwise(col("row.n_chars"))
        )
    return (
        cleaned_df.filter(~is_modified | (col("n_removed") < col("n_words")))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts are retained, and duplicate rows are kept or dropped together. Other columns pass through
    unchanged regardless of name, and empty input yields empty output.
    """
    scanned_df = find_leaks(
        _wrap_rows_in_struct(docs), read_table(spark, sf_dir, "benchmark"), keep=["row"]
    )
    return scanned_df.filter(size("leaks") == 0).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the segments with their token ids and a CRC32 of the ids.

    A null or empty text is encoded as just the end-of-text token, and duplicate rows are all packed. Other columns are
    ignored regardless of name, and empty input yields no segments.
    """
    return pack_documents(docs, packing_encoding()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results in the shared directory."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
