"""Tokenize datasets for transformer models, with jobs for the ICU mortality study."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardline.execution import broadcast_if_small, run_concurrently, stored
from wardline.functions.literals import position_in_list_sql
from wardline.operators import tokens
from wardline.operators.splits import SPLITS, apply_split, ordered_split
from wardline.operators.summaries import count_by_attribute
from wardline.operators.vocabulary import NUMERIC_ITEM_ID, Vocabulary
from wardline.plans import datasets
from wardline.plans.cohorts import build_cohort, split_cohort
from wardline.plans.datasets import Dataset
from wardline.plans.model_inputs import build_raw_dataset
from wardline.settings import (
    CHART,
    COND,
    DEMOGRAPHIC_COLUMNS,
    ICU,
    MODALITIES,
    FeatureSettings,
    SplitSettings,
)
from wardline.sources.records import Records
from wardline.sources.workspace import Workspace


class TokenizedDataset:
    """Pipeline that converts a dataset to padded token sequences. Each step is computed lazily, at most once.

    With multiple modalities, codes are prefixed with their modality to avoid token collisions, and tokens within a
    bucket follow the dataset's modality order. The tokenization rules (``edges``, ``vocabulary`` and ``categories``)
    are fitted on the dataset's ``fitted_on`` samples, unless saved rules are loaded with ``use_rules``.
    """

    def __init__(
        self, dataset: Dataset, max_length: int | None = tokens.MAX_LENGTH
    ) -> None:
        self.dataset = dataset
        self.max_length = max_length
        code_expr = (
            "code"
            if len(dataset.modalities) == 1
            else "concat(modality, '_', code) AS code"
        )
        modality_rank = position_in_list_sql(dataset.modalities, "modality")
        sort_key_expr = f"struct({modality_rank} AS modality, {NUMERIC_ITEM_ID} AS number, code) AS place"
        self.cells = stored(
            tokens.select_token_cells(
                dataset.series.selectExpr(
                    "visit_id", sort_key_expr, code_expr, "bucket", "value"
                )
            )
        )

    def save_rules(self, workspace: Workspace) -> None:
        categories, vocabulary = run_concurrently(
            workspace.spark, lambda: self.categories, lambda: self.vocabulary
        )
        rules = {
            "edges": self.edges,
            "vocabulary": vocabulary,
            "categories": categories.table,
        }
        workspace.write_stage("token_rules", rules)

    def use_rules(self, workspace: Workspace) -> TokenizedDataset:
        """Load the tokenization rules written by ``save_rules``, which may have been fitted on another dataset."""
        self.edges = broadcast_if_small(workspace.read("token_rules/edges"))
        self.vocabulary = workspace.read("token_rules/vocabulary")
        self.categories = Vocabulary.from_table(
            workspace.read("token_rules/categories")
        )
        return self

    @cached_property
    def edges(self) -> DataFrame:
        return tokens.compute_quantile_edges(self.dataset.to_fit_on(self.cells))

    @property
    def value_tokens(self) -> DataFrame:
        return tokens.add_quantile_tokens(self.cells, self.edges)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return tokens.token_vocabulary(
            self.dataset.to_fit_on(self.dataset.diagnoses), self.edges
        )

    @cached_property
    def categories(self) -> Vocabulary:
        return tokens.build_category_vocabulary(
            self.dataset.to_fit_on(self.dataset.samples)
        )

    @cached_property
    def sequences(self) -> DataFrame:
        dataset = self.dataset
        samples = dataset.samples.select(
            "visit_id",
            "label",
            *DEMOGRAPHIC_COLUMNS,
            *{"split"} & {*dataset.samples.columns},
        )
        return tokens.token_sequences(
            self.value_tokens,
            dataset.diagnoses,
            samples,
            self.vocabulary,
            dataset.n_buckets,
            self.max_length,
        )

    def padded(self) -> DataFrame:
        """Return equal-length sequences with per-token demographics, masks, positions and an id-ordered split."""
        split_df = ordered_split(stored(self.sequences.drop("token_names")))
        return tokens.pad_sequences(
            tokens.add_token_demographics(split_df, self.categories)
        )


def save_token_sequences(
    dataset: Dataset, workspace: Workspace, max_length: int = tokens.MAX_LENGTH
) -> DataFrame:
    """Return each sample's label and untruncated ``tokens``, flagged as ``kept`` if shorter than ``max_length``.

    Saves the vocabulary, the kept sequences as ids with per-token demographics, and population counts by ``kept``.
    """
    tokenized = TokenizedDataset(dataset, max_length=None)
    sequences = stored(
        tokenized.sequences.selectExpr("*", f"size(tokens) < {max_length} AS kept")
    )
    within_limit_df = sequences.filter("kept").drop("token_names", "kept")
    run_concurrently(
        workspace.spark,
        lambda: workspace.write("token_vocabulary", tokenized.vocabulary),
        lambda: workspace.write(
            "token_sequences",
            tokens.add_token_demographics(within_limit_df, tokenized.categories),
        ),
        lambda: workspace.write_csv(
            "token_population", count_by_attribute(sequences, by=["kept"])
        ),
    )
    return sequences.selectExpr("visit_id", "label", "token_names AS tokens", "kept")


def tokenize_icu_mortality(records: Records) -> TokenizedDataset:
    """Build a ``TokenizedDataset`` from the ICU mortality samples' raw hourly charts and unconverted diagnoses."""
    return TokenizedDataset(
        build_raw_dataset(records, datasets.ICU_MORTALITY.series, (CHART, COND))
    )


def quantile_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each non-zero hourly chart mean as a token made of its item id and per-item quartile."""
    value_tokens = tokenize_icu_mortality(Records(spark, data_dir)).value_tokens
    return value_tokens.selectExpr(
        "visit_id AS stay_id", "code AS itemid", "bucket", "token"
    )


def token_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the vocabulary that maps every possible token to an id."""
    vocabulary = tokenize_icu_mortality(Records(spark, data_dir)).vocabulary
    return Workspace(spark, output_dir).write("token_vocabulary", vocabulary)


def token_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save one labelled token sequence per sample within the length limit, and population counts for those samples."""
    workspace = Workspace(spark, output_dir)
    tokenized = tokenize_icu_mortality(Records(spark, data_dir))
    enriched_df = tokens.add_token_demographics(
        tokenized.sequences, tokenized.categories
    )
    saved_df = workspace.write("token_sequences", enriched_df)
    run_concurrently(
        spark,
        lambda: workspace.write("token_vocabulary", tokenized.vocabulary),
        lambda: workspace.write_csv("token_population", count_by_attribute(saved_df)),
    )
    return saved_df.selectExpr("visit_id AS stay_id", "label", "token_names AS tokens")


def padded_token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return padded token id sequences with masks, positions, segments and split assignments."""
    padded_df = tokenize_icu_mortality(Records(spark, data_dir)).padded()
    array_columns = (
        "tokens",
        *tokens.PER_TOKEN_COLUMNS,
        "mask",
        "positions",
        "segments",
    )
    return padded_df.selectExpr("visit_id AS stay_id", "label", "split", *array_columns)


def icu_token_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_length: int = tokens.MAX_LENGTH,
) -> DataFrame:
    """Save ICU mortality samples as token sequences over all modalities, and flag those that are too long."""
    dataset = datasets.prepare_dataset(Records(spark, data_dir), datasets.ICU_MORTALITY)
    sequences = save_token_sequences(dataset, Workspace(spark, output_dir), max_length)
    return sequences.withColumnRenamed("visit_id", "stay_id")


def train_fitted_token_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: SplitSettings | DataFrame = SplitSettings("order"),
    modalities: Sequence[str] = MODALITIES[ICU],
    max_length: int = tokens.MAX_LENGTH,
) -> DataFrame:
    """Save ICU mortality token sequences with units, bounds, quartiles and vocabulary fitted on training stays only.

    This prevents data leakage from held-out stays; codes unseen in training map to ``UNK``. ``split`` may also be a
    DataFrame that maps each ``visit_id`` to its ``split``. Saves the rules, each split's sequences shorter than
    ``max_length`` as ids, and counts of kept and over-length sequences. Returns all sequences untruncated.
    """
    records = Records(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    study = replace(
        datasets.ICU_MORTALITY,
        features=FeatureSettings(tuple(modalities), outliers="clip"),
    )
    if isinstance(split, SplitSettings):
        study = replace(study, split=split)
        cohort = split_cohort(records, study)
    else:
        cohort = apply_split(build_cohort(records, study.cohort), split)
    tokenized = TokenizedDataset(
        datasets.prepare_split_dataset(records, workspace, study, cohort),
        max_length=None,
    )
    tokenized.save_rules(workspace)

    sequences = stored(
        tokenized.use_rules(workspace).sequences.selectExpr(
            "*", f"size(tokens) < {max_length} AS kept"
        )
    )
    within_limit_df = tokens.add_token_demographics(
        sequences.filter("kept").drop("token_names", "kept"), tokenized.categories
    )
    count_exprs = (
        expr("count_if(kept) AS n_kept"),
        expr("count_if(NOT kept) AS n_too_long"),
    )
    run_concurrently(
        spark,
        lambda: workspace.write_stage(
            "token_sequences",
            {name: within_limit_df.filter(f"split = {name!r}") for name in SPLITS},
        ),
        lambda: workspace.write_csv(
            "token_population", sequences.groupBy("split", "label").agg(*count_exprs)
        ),
    )
    return sequences.selectExpr(
        "visit_id AS stay_id", "split", "label", "token_names AS tokens", "kept"
    )
