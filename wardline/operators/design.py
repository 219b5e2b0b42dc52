"""Build sparse design matrices for tabular models from feature blocks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardline.execution import literal_frame, map_concurrently, stored
from wardline.operators.dense import collect_sparse_entries
from wardline.operators.matrices import feature_index_sql
from wardline.operators.summaries import entry_count_sql
from wardline.operators.vocabulary import Vocabulary, build_vocabulary
from wardline.settings import CATEGORICAL_COLUMNS, COND, NUMERIC_MODALITIES


class SparseFeatures(NamedTuple):
    """A sparse feature matrix. ``cells`` has ``visit_id, slot, feature, value``; missing cells are 0.

    ``names`` has ``slot, feature`` for all ``width`` slots and is evaluated lazily. If the leading slots hold time
    series in bucket-major order, ``series`` is their shape, ``(n_buckets, n_codes)``.
    """

    cells: DataFrame
    names: DataFrame
    width: int

    series = None

    def packed(self, samples: DataFrame) -> DataFrame:
        """Add each sample's non-zero ``entries``, sorted by slot.

        Values are rounded to single precision so that the summation order of a mean does not change tree splits.
        """
        cells = self.cells.filter("value != 0")
        entries = collect_sparse_entries(
            cells.selectExpr(
                "visit_id", "0 AS part", "slot", "double(float(value)) AS value"
            ),
            ["entries"],
        )
        joined = samples.join(entries, "visit_id", "left")
        return joined.selectExpr(
            *samples.columns, "sort_array(coalesce(entries, array())) AS entries"
        )


class _SeriesFeatures(SparseFeatures):
    """Features with a per-instance ``series`` shape. It is not a tuple field, so unpacking is unaffected."""

    @classmethod
    def of(
        cls, features: SparseFeatures, series: tuple[int, int] | None
    ) -> SparseFeatures:
        instance = cls(*features)
        instance.series = series
        return instance


def collapse_series(
    series: DataFrame, n_buckets: int, counted: bool = False
) -> DataFrame:
    """Aggregate each series into one bucket: its mean (empty buckets count as 0), or 1 for an output or procedure.

    If ``counted``, also keep the ``entries`` count so that ``DatasetStats`` does not need to rescan the buckets.
    """
    if n_buckets == 1:
        return series
    value_agg = expr(
        f"IF(modality IN {NUMERIC_MODALITIES!r}, sum(value) / {n_buckets}, max(value)) AS value"
    )
    count_aggs = [expr(f"sum({entry_count_sql(series)}) AS entries")] if counted else []
    collapsed = series.groupBy("visit_id", "modality", "code").agg(
        value_agg, *count_aggs
    )
    return collapsed.selectExpr("*", "0 AS bucket", "1 AS signal")


def aggregate_features(
    series: DataFrame, vocabulary: Vocabulary, modalities: Sequence[str], n_buckets: int
) -> SparseFeatures:
    """Build one ``<modality>_<code>`` feature per code, aggregated with ``collapse_series``."""
    cells = vocabulary.encode_series(
        collapse_series(series, n_buckets), modalities
    ).selectExpr(
        "visit_id",
        f"{feature_index_sql(vocabulary, modalities)} AS slot",
        "concat(modality, '_', code) AS feature",
        "value",
    )
    return SparseFeatures(
        cells, vocabulary.feature_names(*modalities), vocabulary.size(*modalities)
    )


def concat_features(
    series: DataFrame, vocabulary: Vocabulary, modalities: Sequence[str], n_buckets: int
) -> SparseFeatures:
    """Build bucket-major ``<code>_<bucket>`` features, prefixed with the modality if there is more than one."""
    n_codes = vocabulary.size(*modalities)
    cell_prefix_sql, name_prefix_sql = (
        ("modality, '_', code", "feature") if len(modalities) > 1 else ("code", "token")
    )
    cells = vocabulary.encode_series(series, modalities).selectExpr(
        "visit_id",
        f"bucket * {n_codes} + {feature_index_sql(vocabulary, modalities)} AS slot",
        f"concat({cell_prefix_sql}, '_', bucket) AS feature",
        "value",
    )
    names = (
        vocabulary.feature_names(*modalities)
        .selectExpr("*", f"explode(sequence(0, {n_buckets - 1})) AS bucket")
        .selectExpr(
            f"bucket * {n_codes} + slot AS slot",
            f"concat({name_prefix_sql}, '_', bucket) AS feature",
        )
    )
    width = n_codes * n_buckets
    return _SeriesFeatures.of(
        SparseFeatures(cells, names, width), (n_buckets, n_codes) if width else None
    )


LAYOUTS = {"aggregate": aggregate_features, "concatenate": concat_features}


def build_diagnosis_features(
    diagnoses: DataFrame, vocabulary: Vocabulary
) -> SparseFeatures:
    """Build one binary feature per diagnosis code."""
    cells = vocabulary.encode(
        diagnoses.select("visit_id", "code").distinct(), COND
    ).selectExpr(
        "visit_id",
        "id - 1 AS slot",
        f"concat('{COND}_', code) AS feature",
        "1D AS value",
    )
    return SparseFeatures(cells, vocabulary.feature_names(COND), vocabulary.size(COND))


def build_design_matrix(*blocks: SparseFeatures) -> SparseFeatures:
    """Concatenate feature blocks horizontally."""
    *offsets, width = accumulate((block.width for block in blocks), initial=0)
    slot_exprs = [f"slot + {offset} AS slot" for offset in offsets]
    cells = (
        block.cells.selectExpr("visit_id", slot_expr, "feature", "value")
        for block, slot_expr in zip(blocks, slot_exprs)
    )
    names = (
        block.names.selectExpr(slot_expr, "feature")
        for block, slot_expr in zip(blocks, slot_exprs)
    )
    combined = SparseFeatures(
        reduce(DataFrame.union, cells), reduce(DataFrame.union, names), width
    )
    return _SeriesFeatures.of(combined, blocks[0].series)


@dataclass(frozen=True, eq=False)
class DemographicEncoder:
    """Encode age as a number, and gender, ethnicity and insurance as categories fitted on training samples.

    An attribute's k known values get ids 0 to k - 1 in code-point order. A null or unseen value gets id k and, when
    ``one_hot``, no indicator. Values are looked up by joining with ``categories``, so any cardinality is supported.
    """

    categories: Vocabulary
    one_hot: bool = True

    @classmethod
    def fit(cls, training: DataFrame, one_hot: bool = True) -> DemographicEncoder:
        return cls(
            build_vocabulary(samples=training, attributes=CATEGORICAL_COLUMNS), one_hot
        )

    @classmethod
    def fit_per_fold(
        cls, samples: DataFrame, n_folds: int, one_hot: bool = True
    ) -> list[DemographicEncoder]:
        """Fit an encoder for each fold on the samples outside that fold, in a single pass over the samples.

        A fold's encoder omits only the values exclusive to that fold. Folds with no such values share one encoder.
        """
        category_values = stored(
            samples.selectExpr("coalesce(fold, -1) AS fold", *CATEGORICAL_COLUMNS)
            .unpivot("fold", list(CATEGORICAL_COLUMNS), "attribute", "code")
            .filter("code IS NOT NULL")
            .groupBy("attribute", "code")
            .agg(expr("IF(min(fold) = max(fold), min(fold), -1) AS only_fold"))
        )
        folds_with_exclusive_values = {
            fold for (fold,) in category_values.select("only_fold").distinct().collect()
        }

        def fit_excluding_fold(fold: int | None) -> DemographicEncoder:
            train_values = (
                category_values
                if fold is None
                else category_values.filter(f"only_fold != {fold}")
            )
            return cls(
                build_vocabulary(
                    {
                        name: train_values.filter(f"attribute = {name!r}")
                        for name in CATEGORICAL_COLUMNS
                    }
                ),
                one_hot,
            )

        encoder_keys = [
            fold if fold in folds_with_exclusive_values else None
            for fold in range(n_folds)
        ]
        encoders = map_concurrently(
            samples.sparkSession, set(encoder_keys), fit_excluding_fold
        )
        return [encoders[key] for key in encoder_keys]

    @property
    def sizes(self) -> dict[str, int]:
        """The number of known values of each attribute."""
        return {name: self.categories.size(name) for name in CATEGORICAL_COLUMNS}

    @property
    def width(self) -> int:
        return 1 + (
            self.categories.size(*CATEGORICAL_COLUMNS)
            if self.one_hot
            else len(CATEGORICAL_COLUMNS)
        )

    def encode(self, samples: DataFrame) -> DataFrame:
        """Add an ``<attribute>_id`` column for each categorical attribute."""
        id_exprs = (
            f"pmod({name}_id - 1, {size + 1}) AS {name}_id"
            for name, size in self.sizes.items()
        )
        return reduce(
            self.categories.encode_attribute, CATEGORICAL_COLUMNS, samples
        ).selectExpr(*samples.columns, *id_exprs)

    def entries(self, first_slot: int = 0, named: bool = False) -> str:
        """Return SQL for an encoded sample's ``(slot, value)`` entries in slot order: age, then indicators or ids."""

        def entry_sql(offset: int | str, value: str, feature: str) -> str:
            feature_field = f", {feature} AS feature" if named else ""
            return f"struct({first_slot} + {offset} AS slot, double({value}) AS value{feature_field})"

        entries = [entry_sql(0, "age", "'age'")]
        offsets = self.categories.offsets(CATEGORICAL_COLUMNS)
        for position, (name, size) in enumerate(self.sizes.items(), 1):
            if self.one_hot:
                indicator = entry_sql(
                    f"{offsets[name] + 1} + {name}_id",
                    "1",
                    f"concat('{name}_', {name})",
                )
                entries.append(f"IF({name}_id < {size}, {indicator}, NULL)")
            else:
                entries.append(entry_sql(position, f"{name}_id", repr(name)))
        return f"array_compact(array({', '.join(entries)}))"

    def name_table(self, first_slot: int = 0) -> DataFrame:
        scalar_features = enumerate(
            ["age"] if self.one_hot else ["age", *CATEGORICAL_COLUMNS], first_slot
        )
        names = literal_frame(
            self.categories.table.sparkSession,
            scalar_features,
            "slot int, feature string",
        )
        indicators = self.categories.feature_names(*CATEGORICAL_COLUMNS).selectExpr(
            f"slot + {first_slot + 1}", "feature"
        )
        return names.union(indicators) if self.one_hot else names

    def features(self, samples: DataFrame) -> SparseFeatures:
        cells = self.encode(samples).selectExpr(
            "visit_id", f"inline({self.entries(named=True)})"
        )
        return SparseFeatures(cells, self.name_table(), self.width)


def encode_demographics(training: DataFrame, samples: DataFrame) -> DataFrame:
    """Add ``<attribute>_id`` columns fitted on ``training`` to ``samples``, plus their combined ``one_hot`` array."""
    encoder = DemographicEncoder.fit(training)
    one_hot_exprs = (
        f"array_repeat(0, {name}_id), array_repeat(1, int({name}_id < {size})), array_repeat(0, {size - 1} - {name}_id)"
        for name, size in encoder.sizes.items()
    )
    return encoder.encode(samples).selectExpr(
        "*", f"concat({', '.join(one_hot_exprs)}) AS one_hot"
    )
