import numpy as np
import pytest

from tests.support import column, connect_duckdb, rows
from wardline.operators import splits
from wardline.plans import sampling
from wardline.plans.cohorts_sql import HOSPITAL_MORTALITY_LABELS


def samples(spark, n, label="0"):
    return spark.range(n).selectExpr("id AS visit_id", f"CAST({label} AS int) AS label")


def sizes(df, group_col):
    return dict(rows(df.groupBy(group_col).count()))


def test_split_sizes_are_floored(spark):
    assert sizes(splits.random_split(samples(spark, 19)), "split") == {
        "train": 15,
        "valid": 1,
        "test": 3,
    }
    ordered_df = splits.ordered_split(samples(spark, 19))
    assert (
        column(ordered_df, "split", by="visit_id")
        == ["train"] * 13 + ["valid"] + ["test"] * 5
    )


def test_split_sizes_avoid_floating_point_error(spark):
    assert int(0.7 * 90) == 62
    assert sizes(splits.ordered_split(samples(spark, 90)), "split")["train"] == 63


def test_fold_assignment_depends_on_seed_not_partitioning(spark):
    samples_df = samples(spark, 300)
    assignments = rows(splits.assign_folds(samples_df, 5, seed=1))
    assert assignments == rows(
        splits.assign_folds(samples_df.repartition(7), 5, seed=1)
    )
    assert assignments != rows(splits.assign_folds(samples_df, 5, seed=2))


def test_zero_folds_holds_out_one_fifth(spark):
    assert sizes(splits.assign_folds(samples(spark, 24), 0), "fold") == {0: 4, None: 20}


def test_folds_are_equal_sized_random_and_grouped_by_patient(spark, data_dir):
    folds = sampling.assign_folds(spark, data_dir).toPandas().sort_values("hadm_id")
    expected = (
        connect_duckdb(data_dir)
        .sql(f"SELECT hadm_id FROM {HOSPITAL_MORTALITY_LABELS} ORDER BY 1")
        .df()
    )
    assert folds.hadm_id.tolist() == expected.hadm_id.tolist()
    patients = folds[["subject_id", "patient_fold"]].drop_duplicates()
    assert patients.subject_id.is_unique
    for fold_ids in (folds.fold, patients.patient_fold):
        assert np.ptp(np.bincount(fold_ids, minlength=5)) <= 1
    assert np.bincount(np.diff(folds.fold) % 5).max() < 0.25 * len(folds)


def test_assigns_only_training_samples_to_full_batches(spark, data_dir):
    assignments = sampling.training_batches(spark, data_dir).toPandas()
    n_test = len(assignments) // 5
    n_valid = (len(assignments) - n_test) // 10
    n_train = len(assignments) - n_test - n_valid
    assert assignments.split.value_counts().to_dict() == {
        "train": n_train,
        "valid": n_valid,
        "test": n_test,
    }
    assert assignments.batch.value_counts().to_dict() == dict.fromkeys(
        range(n_train // 200), 200
    )
    assert assignments.batch[assignments.split != "train"].isna().all()


@pytest.mark.parametrize(
    "label, expected",
    [
        ("id < 3", {0: 8997, 1: 8997}),
        ("id > 0", {0: 8999, 1: 8999}),
        ("id % 2", {0: 4500, 1: 4500}),
        ("1", {1: 9000}),
    ],
    ids=["rare positives", "one negative", "balanced", "one label"],
)
def test_oversampling_balances_classes(spark, label, expected):
    balanced = splits.oversample_minority(samples(spark, 9000, label)).toPandas()
    assert balanced.label.value_counts().to_dict() == expected
    assert balanced.visit_id.nunique() == 9000 and not balanced.duplicated().any()


def test_oversampling_draws_uniformly_with_replacement(spark, large_dir):
    counts = sampling.oversample_minority(spark, large_dir).toPandas()
    extra_copies = counts.copies[counts.label == 1] - 1
    assert (counts.copies[counts.label == 0] == 1).all() and counts.groupby(
        "label"
    ).copies.sum().nunique() == 1
    assert extra_copies.var() == pytest.approx(extra_copies.mean(), rel=0.25)


def test_oversampling_balances_each_training_set_without_sampling_held_out_fold(spark):
    uneven_fold_expr = "IF(visit_id < 250, int(visit_id div 100), NULL) AS fold"
    folds_df = samples(spark, 300, "id < 100 OR id % 4 = 0").selectExpr(
        "*", uneven_fold_expr
    )
    weighted = splits.add_oversampling_counts(
        folds_df, splits.LabelCounts.of(folds_df), 3
    ).toPandas()
    for fold, copies in enumerate(np.stack(weighted.copies).T):
        train_mask = weighted.fold != fold
        totals = [
            copies[train_mask & (weighted.label == label)].sum() for label in (0, 1)
        ]
        assert totals == [weighted.label[train_mask].value_counts().max()] * 2
        assert (copies[~train_mask] == 1).all()
