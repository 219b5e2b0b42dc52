"""Create folds, splits, batches and oversampled datasets with exact sizes.

Random assignments rank IDs by a seeded hash, so results depend only on the seed and the IDs, not on row order,
partitioning or task retries. Each operation uses a different salt, so operations sharing a seed are independent.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardline.operators.ordering import NumberedRows, number_rows

SPLITS = ("train", "valid", "test")

# A single minority sample may need as many copies as there are majority samples, so copies are distributed across
# tasks in chunks to avoid skew.
_COPIES_PER_ROW = 4096


def _shuffle_keys(samples: DataFrame, key: str, seed: int, salt: str) -> NumberedRows:
    """Return the distinct keys, each with its position in a seeded random order as ``place``."""
    return number_rows(
        samples.select(key).distinct(),
        [expr(f"xxhash64({salt!r}, {seed}L, {key})"), key],
    )


def _fraction_to_count(n: int, fraction: float) -> int:
    """Return ``floor(fraction * n)``, treating ``fraction`` as an exact decimal to avoid floating-point error."""
    return int(Fraction(str(fraction)) * n)


def _split_by_position(
    samples: DataFrame, ranked_keys: DataFrame, key: str, n_train: int, n_valid: int
) -> DataFrame:
    split_sql = f"CASE WHEN place < {n_train} THEN 'train' WHEN place < {n_train + n_valid} THEN 'valid' ELSE 'test' END"
    return apply_split(
        samples, ranked_keys.selectExpr(key, f"{split_sql} AS split"), key
    )


def generate_folds(
    samples: DataFrame, k: int, seed: int = 0, key: str = "visit_id"
) -> DataFrame:
    """Randomly assign the distinct keys to ``k`` folds whose sizes differ by at most one.

    If ``k`` is 0, one fifth of the keys form fold 0. The rest are never held out and have a null ``fold``.
    """
    ranked_keys, n_keys = _shuffle_keys(samples, key, seed, "folds")
    fold_sql = f"place % {k}" if k else f"IF(place < {n_keys // 5}, 0, NULL)"
    return ranked_keys.selectExpr(key, f"CAST({fold_sql} AS int) AS fold")


def assign_folds(
    samples: DataFrame, k: int, seed: int = 0, key: str = "visit_id"
) -> DataFrame:
    """Add each key's ``fold``. Use ``key="subject_id"`` to prevent patient leakage across folds."""
    return samples.join(generate_folds(samples, k, seed, key), key)


def random_split(
    samples: DataFrame,
    test_fraction: float = 0.2,
    valid_fraction: float = 0.1,
    seed: int = 0,
    key: str = "visit_id",
    valid_of_rest: bool = False,
) -> DataFrame:
    """Add a random ``split``, sized by fractions of all distinct keys and rounded down.

    With ``valid_of_rest``, the validation fraction applies only to the non-test keys.
    """
    ranked_keys, n_keys = _shuffle_keys(samples, key, seed, "split")
    n_train_valid = n_keys - _fraction_to_count(n_keys, test_fraction)
    n_valid = _fraction_to_count(
        n_train_valid if valid_of_rest else n_keys, valid_fraction
    )
    return _split_by_position(
        samples, ranked_keys, key, n_train_valid - n_valid, n_valid
    )


def ordered_split(
    samples: DataFrame,
    train_fraction: float = 0.7,
    valid_fraction: float = 0.1,
    key: str = "visit_id",
) -> DataFrame:
    """Add a ``split`` in ascending key order: training first, then validation, and the remainder for testing."""
    ranked_keys, n_keys = number_rows(samples.select(key).distinct(), [key])
    return _split_by_position(
        samples,
        ranked_keys,
        key,
        _fraction_to_count(n_keys, train_fraction),
        _fraction_to_count(n_keys, valid_fraction),
    )


def year_split(
    samples: DataFrame, patients: DataFrame, test_start_year: int
) -> DataFrame:
    """Add a temporal ``split``: train if a patient's anchor year group starts before ``test_start_year``, else test."""
    split_sql = f"IF(try_cast(left(anchor_year_group, 4) AS int) < {test_start_year}, 'train', 'test') AS split"
    return apply_split(
        samples, patients.selectExpr("subject_id", split_sql), "subject_id"
    )


def apply_split(
    samples: DataFrame, assignments: DataFrame, key: str = "visit_id"
) -> DataFrame:
    """Join ``split`` from ``assignments``, which must have one row per key. Unmatched samples are dropped."""
    return samples.join(assignments.select(key, "split"), key)


def assign_batches(
    samples: DataFrame,
    size: int,
    seed: int = 0,
    key: str = "visit_id",
    among: str = "true",
) -> DataFrame:
    """Randomly assign samples matching the SQL predicate ``among`` to full batches, numbered from 0.

    ``batch`` is null for non-matching samples and for any remainder that does not fill a batch.
    """
    ranked_keys, n_keys = _shuffle_keys(samples.filter(among), key, seed, "batches")
    assignments = ranked_keys.filter(f"place < {n_keys - n_keys % size}").selectExpr(
        key, f"place div {size} AS batch"
    )
    return samples.join(assignments, key, "left")


@dataclass(frozen=True)
class LabelCounts:
    """The number of samples per label and fold. Samples that are never held out count as fold -1."""

    sizes: dict[tuple[int, int], int]

    @classmethod
    def of(cls, samples: DataFrame) -> LabelCounts:
        counts = samples.groupBy("label", expr("coalesce(fold, -1)")).count()
        return cls({(label, fold): size for label, fold, size in counts.collect()})

    @property
    def total(self) -> int:
        return sum(self.sizes.values())

    def outside(self, fold: int) -> list[int]:
        """Return the negative and positive training sample counts when ``fold`` is held out."""
        totals = [0, 0]
        for (label, sample_fold), size in self.sizes.items():
            totals[label] += 0 if sample_fold == fold else size
        return totals

    def before(self, label: int, fold: int) -> int:
        """Count the samples that precede the given group when sorted by label and then fold."""
        return sum(size for group, size in self.sizes.items() if group < (label, fold))


def add_oversampling_counts(
    samples: DataFrame,
    counts: LabelCounts,
    n_folds: int,
    seed: int = 0,
    key: str = "visit_id",
) -> DataFrame:
    """Add a ``copies`` array with the number of times the sample occurs in each fold's balanced training set.

    Minority-class training samples are drawn uniformly with replacement until the classes are balanced. When sorted
    by label and fold they are contiguous apart from the held-out fold, so one row numbering works for all folds.
    Estimators use the counts as sample weights, which avoids reading duplicate rows.
    """

    def get_sampling_params(fold: int) -> dict[str, int]:
        class_counts = counts.outside(fold)
        minority_label = class_counts.index(min(class_counts))
        return {
            "fold": fold,
            "n_draws": (
                max(class_counts) - min(class_counts) if all(class_counts) else 0
            ),
            "n_rare": min(class_counts),
            "first_place": counts.before(minority_label, -1),
            "held_out_place": counts.before(minority_label, fold),
            "n_held_out": counts.sizes.get((minority_label, fold), 0),
        }

    fold_params = [get_sampling_params(fold) for fold in range(n_folds)]
    params_sql = ", ".join(
        f"struct({', '.join(f'{n}L AS {name}' for name, n in params.items())})"
        for params in fold_params
    )
    fold_counts_sql = ", ".join(
        f"1 + count_if(fold = {fold})" for fold in range(n_folds)
    )
    copy_counts = (
        samples.sparkSession.range(max(params["n_draws"] for params in fold_params))
        .selectExpr("id", f"inline(array({params_sql}))")
        .filter("id < n_draws")
        .selectExpr(
            "*",
            f"first_place + pmod(xxhash64('oversample', {seed}L, fold, id), n_rare) AS pick",
        )
        .groupBy(expr("IF(pick < held_out_place, pick, pick + n_held_out) AS place"))
        .agg(expr(f"array({fold_counts_sql}) AS copies"))
    )
    numbered = number_rows(samples, ["label", "fold", key]).rows
    copies_sql = f"coalesce(copies, array_repeat(1L, {n_folds})) AS copies"
    return numbered.join(copy_counts, "place", "left").selectExpr(
        *samples.columns, copies_sql
    )


def oversample_minority(
    samples: DataFrame, seed: int = 0, key: str = "visit_id"
) -> DataFrame:
    """Oversample the minority class to match the majority, with a zero-based ``copy`` index for each sample's rows."""
    without_folds = samples.selectExpr(
        "struct(*) AS sample", key, "label", "CAST(NULL AS int) AS fold"
    )
    last_copy_sql = f"least(first_copy + {_COPIES_PER_ROW}, copies[0]) - 1"
    return (
        add_oversampling_counts(
            without_folds, LabelCounts.of(without_folds), 1, seed, key
        )
        .selectExpr(
            "*",
            f"explode(sequence(0L, copies[0] - 1, {_COPIES_PER_ROW})) AS first_copy",
        )
        .repartition(key, "first_copy")
        .selectExpr(
            "sample.*", f"explode(sequence(first_copy, {last_copy_sql})) AS copy"
        )
    )
