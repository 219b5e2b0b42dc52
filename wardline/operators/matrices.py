"""Build dense and nested layouts of a dataset, with one row per sample even if it has no events.

Data stays sparse through shuffles and joins and is zero-filled last. The data collected per sample is bounded by the
vocabulary size times the number of buckets, not by the sample's event count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardline.functions.arrays import collect_entries, pad, pivot_array
from wardline.functions.literals import position_in_list_sql
from wardline.operators.dense import (
    FeatureMatrix,
    estimate_num_partitions,
    collect_sparse_entries,
    sparse_to_dense,
)
from wardline.operators.events import event_count_sql
from wardline.operators.vocabulary import GENDERS, PADDING, Vocabulary
from wardline.settings import (
    CHART,
    COND,
    DEMOGRAPHIC_COLUMNS,
    LAB,
    MEDS,
    OUT,
    PROC,
    NUMERIC_MODALITIES,
)

MODALITY_COLUMNS = {
    MEDS: "meds",
    PROC: "procedures",
    OUT: "outputs",
    CHART: "charts",
    LAB: "labs",
    COND: "diagnoses",
}

# Attributes whose ids follow gender in a tensor row's ``demographics`` array, in order.
ENCODED_ATTRIBUTES = ("ethnicity", "insurance", "age")


def _modality_case_sql(value_by_modality: dict[str, int]) -> str:
    return f"CASE modality {' '.join(f'WHEN {modality!r} THEN {value}' for modality, value in value_by_modality.items())} END"


def feature_index_sql(vocabulary: Vocabulary, modalities: Sequence[str]) -> str:
    """Return SQL for an encoded series row's feature index within the concatenated codes of ``modalities``."""
    return f"({_modality_case_sql(vocabulary.offsets(modalities))} + id - 1)"


def build_series_matrix(
    series: DataFrame,
    samples: DataFrame,
    vocabulary: Vocabulary,
    modalities: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Add ``lines`` to each sample: a zero-filled bucket-by-code matrix with codes in ``modalities`` order."""
    width = vocabulary.size(*modalities)
    entries = collect_entries(
        f"bucket * {width} + {feature_index_sql(vocabulary, modalities)}", "value"
    ).alias("lines")
    entries_by_visit = (
        vocabulary.encode_series(series, modalities).groupBy("visit_id").agg(entries)
    )
    return sparse_to_dense(
        samples.join(entries_by_visit, "visit_id", "left"),
        {"lines": (n_buckets, width)},
    )


def dynamic_matrix(
    series: DataFrame,
    samples: DataFrame,
    vocabulary: Vocabulary,
    modalities: Sequence[str],
    n_buckets: int,
) -> FeatureMatrix:
    """Explode the output of ``build_series_matrix`` into one row per sample and bucket."""
    series_matrix = build_series_matrix(
        series, samples.select("visit_id"), vocabulary, modalities, n_buckets
    )
    rows = series_matrix.selectExpr("visit_id", "posexplode(lines) AS (bucket, cells)")
    return FeatureMatrix(rows, vocabulary.feature_names(*modalities))


def _collect_diagnosis_entries(
    diagnoses: DataFrame, vocabulary: Vocabulary, output_column: str
) -> DataFrame:
    entries = expr(
        f"collect_set(named_struct('slot', id - 1, 'value', 1)) AS {output_column}"
    )
    return vocabulary.encode(diagnoses, COND).groupBy("visit_id").agg(entries)


def build_static_matrix(
    diagnoses: DataFrame, samples: DataFrame, vocabulary: Vocabulary
) -> FeatureMatrix:
    """Build a multi-hot matrix of diagnosis codes with one row per sample."""
    rows = samples.select("visit_id").join(
        _collect_diagnosis_entries(diagnoses, vocabulary, "cells"), "visit_id", "left"
    )
    return FeatureMatrix(
        sparse_to_dense(rows, {"cells": (vocabulary.size(COND),)}),
        vocabulary.feature_names(COND),
    )


def build_modality_tensors(
    series: DataFrame,
    diagnoses: DataFrame,
    samples: DataFrame,
    vocabulary: Vocabulary,
    modalities: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Add a bucket-by-code array per modality and diagnosis flags to each sample, named as in ``MODALITY_COLUMNS``.

    ``demographics`` holds the ids of gender and the ``ENCODED_ATTRIBUTES``, with 0 for a missing value.
    """
    widths = {modality: vocabulary.size(modality) for modality in modalities}
    series_shapes = {
        MODALITY_COLUMNS[modality]: (n_buckets, width)
        for modality, width in widths.items()
    }
    shapes = {**series_shapes, MODALITY_COLUMNS[COND]: (vocabulary.size(COND),)}
    num_partitions = estimate_num_partitions(samples, shapes)
    column_indices = {modality: index for index, modality in enumerate(widths)}
    cells = vocabulary.encode_series(series, modalities).selectExpr(
        "visit_id",
        f"{_modality_case_sql(column_indices)} AS part",
        f"bucket * {_modality_case_sql(widths)} + id - 1 AS slot",
        "value",
    )
    ids_sql = ", ".join(
        [
            position_in_list_sql(GENDERS, "gender"),
            *(f"{name}_id" for name in ENCODED_ATTRIBUTES),
        ]
    )
    sparse_samples = (
        reduce(vocabulary.encode_attribute, ENCODED_ATTRIBUTES, samples)
        .selectExpr(*samples.columns, f"array({ids_sql}) AS demographics")
        .repartition(num_partitions, "visit_id")
        .join(
            collect_sparse_entries(cells, list(series_shapes), num_partitions),
            "visit_id",
            "left",
        )
        .join(
            _collect_diagnosis_entries(diagnoses, vocabulary, MODALITY_COLUMNS[COND]),
            "visit_id",
            "left",
        )
    )
    return sparse_to_dense(sparse_samples, shapes)


def _collect_sorted_values(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Collect each visit's values into a sorted array. Duplicates are shuffled as counts and expanded at the end."""
    counts = df.groupBy("visit_id", column).agg(
        expr(f"CAST({event_count_sql(df)} AS int) AS times")
    )
    runs_sql = f"sort_array(collect_list(struct({column} AS item, times)))"
    sorted_values = expr(
        f"flatten(transform({runs_sql}, run -> array_repeat(run.item, run.times))) AS {output_column}"
    )
    return counts.groupBy("visit_id").agg(sorted_values)


def _collect_code_series(
    series: DataFrame,
    key: str,
    fields_by_modality: dict[str, dict[str, str]],
    n_buckets: int,
) -> DataFrame:
    """Collect a list of structs per visit and modality, sorted by ``key``. Each field is an array indexed by bucket."""
    field_exprs = {
        name: sql
        for fields in fields_by_modality.values()
        for name, sql in fields.items()
    }
    arrays = (
        pivot_array("bucket", sql, n_buckets).alias(name)
        for name, sql in field_exprs.items()
    )
    pivoted = (
        series.repartition("visit_id").groupBy("visit_id", "modality", key).agg(*arrays)
    )
    struct_exprs = {
        modality: f"IF(modality = {modality!r}, struct({', '.join([key, *fields])}), NULL)"
        for modality, fields in fields_by_modality.items()
    }
    return pivoted.groupBy("visit_id").agg(
        *(
            expr(f"sort_array(collect_list({sql})) AS {MODALITY_COLUMNS[modality]}")
            for modality, sql in struct_exprs.items()
        )
    )


def nest_samples(
    series: DataFrame,
    diagnoses: DataFrame,
    samples: DataFrame,
    modalities: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Build one nested record per sample: label, demographics, diagnosis list, and a list of series per modality.

    Each series has its ``code`` and ``signal`` and, where the modality has them, ``value`` and ``rate``. A sample
    without diagnoses gets a single ``PADDING`` entry.
    """
    modalities_by_field = {
        "signal": modalities,
        "value": NUMERIC_MODALITIES,
        "rate": [MEDS] if "rate" in series.columns else [],
    }
    fields = {
        modality: {
            name: name
            for name, supported in modalities_by_field.items()
            if modality in supported
        }
        for modality in modalities
    }
    return (
        samples.join(
            _collect_sorted_values(diagnoses, "code", "diagnoses"), "visit_id", "left"
        )
        .join(
            _collect_code_series(series, "code", fields, n_buckets), "visit_id", "left"
        )
        .selectExpr(
            "visit_id",
            "label",
            *DEMOGRAPHIC_COLUMNS,
            f"coalesce(diagnoses, array({PADDING!r})) AS diagnoses",
            *(
                f"coalesce({MODALITY_COLUMNS[modality]}, array()) AS {MODALITY_COLUMNS[modality]}"
                for modality in modalities
            ),
        )
    )


def build_padded_code_matrices(
    series: DataFrame,
    diagnoses: DataFrame,
    samples: DataFrame,
    vocabulary: Vocabulary,
    padded_lengths: dict[str, int],
    n_buckets: int,
) -> DataFrame:
    """Build each sample's ``diagnosis_ids`` and code-by-bucket matrices ``<modality>_ids`` and ``<modality>_values``.

    Each matrix has one row per code in the sample; the ids matrix holds the code's id in buckets with a signal.
    ``padded_lengths`` gives each modality's padded size, such as ``max_entries`` from ``compute_shape_statistics``.
    """
    series_modalities = [modality for modality in padded_lengths if modality != COND]
    fields = {
        modality: {"ids": "id * signal", "values": "value"}
        for modality in series_modalities
    }
    padding_rows = {
        "ids": f"array_repeat(0, {n_buckets})",
        "values": f"array_repeat(0D, {n_buckets})",
    }
    matrices = (
        pad(
            f"{MODALITY_COLUMNS[modality]}.{field}",
            padded_lengths[modality],
            padding_row,
        ).alias(f"{modality.lower()}_{field}")
        for modality in series_modalities
        for field, padding_row in padding_rows.items()
    )
    return (
        samples.join(
            _collect_sorted_values(vocabulary.encode(diagnoses, COND), "id", "listed"),
            "visit_id",
            "left",
        )
        .join(
            _collect_code_series(
                vocabulary.encode_series(series, series_modalities),
                "id",
                fields,
                n_buckets,
            ),
            "visit_id",
            "left",
        )
        .select(
            "visit_id",
            "label",
            pad("listed", padded_lengths[COND]).alias("diagnosis_ids"),
            *matrices,
        )
    )
