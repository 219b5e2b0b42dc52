"""Tests for fitting a study on training visits only, saving it, and scoring new records with it."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import assert_same_rows, connect_duckdb, read_report, roc_area, rows
from wardline import (
    CohortSettings,
    FeatureSettings,
    ModelSettings,
    Records,
    SeriesSettings,
    SplitSettings,
    StudySettings,
    Workspace,
)
from wardline.cli import main
from wardline.execution import map_concurrently
from wardline.operators.splits import SPLITS
from wardline.plans.cohorts_sql import ICU_MORTALITY_LABELS
from wardline.plans.fitted import (
    FITTED_MODEL,
    TEMPORAL_SPLIT_STUDY,
    FittedStudy,
    score_later_patients,
)
from wardline.plans.study import Study
from wardline.plans.tokens import train_fitted_token_sequences
from wardline.sources.schemas import SCHEMAS

LATER_SUBJECTS_SQL = (
    "(SELECT subject_id FROM patients WHERE anchor_year_group >= '2017')"
)


@pytest.fixture(scope="module")
def tampered_dir(tmp_path_factory, data_dir):
    """Copy the sample tables, deliberately corrupting later patients' values, units, items and diagnoses."""
    output_dir = tmp_path_factory.mktemp("tampered")
    conn = connect_duckdb(data_dir)
    later_charts_sql = f"chartevents, range(3) WHERE stay_id IN (SELECT stay_id FROM icustays WHERE subject_id IN {LATER_SUBJECTS_SQL})"
    corrupted_columns = """itemid + range // 2 * 1000000 AS itemid, valuenum * 99 AS valuenum,
        if(range = 1, 'x', valueuom) AS valueuom"""
    override_queries = {
        "chartevents": f"FROM chartevents UNION ALL SELECT * EXCLUDE (range) REPLACE ({corrupted_columns}) FROM {later_charts_sql}",
        "diagnoses_icd": f"SELECT * REPLACE (if(subject_id IN {LATER_SUBJECTS_SQL}, '#', icd_code) AS icd_code) FROM diagnoses_icd",
        "admissions": f"SELECT * REPLACE (if(subject_id IN {LATER_SUBJECTS_SQL}, '#', insurance) AS insurance) FROM admissions",
    }
    for name in SCHEMAS:
        conn.sql(override_queries.get(name, f"FROM {name}")).write_parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def test_later_patients_are_scored_by_model_trained_on_earlier_patients(
    spark, large_dir, workspace
):
    scores_pdf = score_later_patients(spark, large_dir, workspace.folder).toPandas()
    query = f"SELECT stay_id, if(subject_id IN {LATER_SUBJECTS_SQL}, 'test', 'train'), label FROM {ICU_MORTALITY_LABELS} WHERE hours >= 74"
    expected = connect_duckdb(large_dir).sql(query).fetchall()
    assert sorted(
        zip(scores_pdf.stay_id, scores_pdf.split, scores_pdf.label)
    ) == sorted(expected)
    np.testing.assert_allclose(
        scores_pdf.prob, np.exp(-np.logaddexp(0, -scores_pdf.logit))
    )
    reported_auc = read_report(workspace, "reports/evaluation").roc_area.item()
    assert (
        reported_auc == pytest.approx(roc_area(scores_pdf[scores_pdf.split == "test"]))
        and reported_auc >= 0.68
    )
    assert len(read_report(workspace, "reports/fairness"))


def test_later_patients_do_not_leak_into_fitted_rules_or_training_scores(
    spark, data_dir, tampered_dir
):
    workspaces = {input_dir: Workspace(spark) for input_dir in (data_dir, tampered_dir)}
    scores = map_concurrently(
        spark,
        workspaces,
        lambda input_dir: score_later_patients(
            spark, input_dir, workspaces[input_dir].folder
        ),
    )
    for name in (
        "cleaning_rules",
        f"{FITTED_MODEL}/feature_weights",
        f"{FITTED_MODEL}/categories",
    ):
        assert_same_rows(
            *(workspace.read(name).toArrow() for workspace in workspaces.values())
        )
    baseline_pdf, tampered_pdf = (
        df.toPandas().set_index("stay_id").sort_index() for df in scores.values()
    )
    assert (
        np.isclose(baseline_pdf.logit, tampered_pdf.logit, rtol=1e-9)
        == (baseline_pdf.split == "train")
    ).all()

    rescored_df = FittedStudy(workspaces[data_dir]).score(Records(spark, tampered_dir))
    assert "label" not in rescored_df.columns
    np.testing.assert_allclose(
        rescored_df.toPandas().sort_values("visit_id").logit,
        tampered_pdf.logit,
        atol=1e-9,
    )


@pytest.mark.parametrize(
    "tables, test_from",
    [("awkward", 2017), ("awkward", 0), ("awkward", 9999), ("empty", 2017)],
)
def test_scores_are_null_only_without_training_samples(
    request, side_by_side, spark, folders, tables, test_from
):
    def check(tables, test_from):
        settings = replace(TEMPORAL_SPLIT_STUDY, split=SplitSettings("year", test_from))
        scores_pdf = score_later_patients(
            spark, folders[tables], settings=settings
        ).toPandas()
        assert len(scores_pdf) == len(
            connect_duckdb(folders[tables]).sql(
                f"FROM {ICU_MORTALITY_LABELS} WHERE hours >= 74"
            )
        )
        assert (np.isfinite(scores_pdf[["prob", "logit"]]) == (test_from > 0)).all(
            axis=None
        )

    side_by_side(request.node, check)


@pytest.mark.parametrize(
    "grain, outliers, learner, by",
    [
        ("icu", "keep", "categorical_boosting", "order"),
        ("hospital", "remove", "forest", "random"),
    ],
)
def test_saved_study_reproduces_predictions_from_raw_records(
    request, side_by_side, spark, data_dir, grain, outliers, learner, by
):
    def check(grain, outliers, learner, by):
        settings = StudySettings(
            CohortSettings(grain, "length_of_stay", 3),
            FeatureSettings(outliers=outliers),
            SeriesSettings(24, 12),
            ModelSettings(learner, "concatenate", oversample=True, trees=3, depth=4),
            SplitSettings(by),
        )
        workspace = Workspace(spark)
        output_workspace = Workspace(spark)
        study = Study(Records(spark, data_dir), workspace, settings)
        study.run(until="model")
        held_out_df = workspace.read("model/predictions")
        assert {split for (split,) in rows(held_out_df, "split")} == {"valid", "test"}
        (overall_counts,) = rows(
            study.outcome_counts().filter("attribute = 'all'"),
            "n_positive",
            "n_negative",
        )
        assert sum(overall_counts) == held_out_df.filter("split = 'test'").count()

        main(
            [
                "score",
                data_dir,
                "--study",
                workspace.folder,
                "--out",
                output_workspace.folder,
            ]
        )
        rescored_df = output_workspace.read("predictions").join(
            held_out_df, "visit_id", "left_semi"
        )
        assert rows(rescored_df, "visit_id", "prob") == rows(
            held_out_df, "visit_id", "prob"
        )
        assert len(set(rows(rescored_df, "prob"))) > 3

    side_by_side(request.node, check)


def test_held_out_rows_affect_training_features_only_when_fitting_on_all_data(
    spark, data_dir, tampered_dir
):
    def collect_training_features(run):
        input_dir, training_only = run
        feature_settings = FeatureSettings(("CHART",), outliers="clip")
        split_settings = SplitSettings("year", 2017, 0, training_only)
        settings = StudySettings(
            features=feature_settings,
            series=SeriesSettings(24, 24),
            split=split_settings,
        )
        workspace = Workspace(spark)
        Study(Records(spark, input_dir), workspace, settings).run(until="dataset")
        train_df = workspace.read("dataset/series").join(
            workspace.read("split").filter("split = 'train'"), "visit_id"
        )
        values = rows(train_df.selectExpr("visit_id", "code", "float(value)"))
        chart_codes = set(read_report(workspace, "code_lists/CHART").code)
        return values, rows(workspace.read("dataset/vocabularies")), chart_codes

    runs = [
        (input_dir, training_only)
        for input_dir in (data_dir, tampered_dir)
        for training_only in (True, False)
    ]
    results = map_concurrently(spark, runs, collect_training_features)
    assert results[data_dir, True] == results[tampered_dir, True]
    assert all(
        baseline != tampered
        for baseline, tampered in zip(
            results[data_dir, False], results[tampered_dir, False]
        )
    )


def test_fitted_study_requires_fixed_split(workspace):
    with pytest.raises(ValueError, match="fixed split"):
        FittedStudy(workspace)


def test_held_out_rows_do_not_leak_into_training_tokens(spark, data_dir, tampered_dir):
    workspaces = {input_dir: Workspace(spark) for input_dir in (data_dir, tampered_dir)}

    def tokenize(input_dir):
        return train_fitted_token_sequences(
            spark, input_dir, workspaces[input_dir].folder, SplitSettings("year")
        )

    result_df = map_concurrently(spark, workspaces, tokenize)[tampered_dir]
    workspace = workspaces[tampered_dir]
    for name in (
        "cleaning_rules",
        "token_rules/edges",
        "token_rules/vocabulary",
        "token_sequences/train",
    ):
        assert rows(workspaces[data_dir].read(name)) == rows(workspace.read(name)) != []
    assert set(rows(result_df.filter("array_contains(tokens, 'UNK')"), "split")) == {
        ("test",)
    }

    id_to_token = [
        token
        for _, token in rows(workspace.read("token_rules/vocabulary"), "id", "token")
    ]
    assert (id_to_token[:3], id_to_token[-1]) == (["PAD", "CLS", "SEP"], "UNK")
    saved_rows = [
        row
        for split in SPLITS
        for row in rows(
            workspace.read(f"token_sequences/{split}"), "visit_id", "tokens"
        )
    ]
    decoded_rows = sorted(
        (visit_id, [id_to_token[token_id] for token_id in token_ids])
        for visit_id, token_ids in saved_rows
    )
    assert decoded_rows == rows(result_df.filter("kept"), "stay_id", "tokens")
    report = read_report(workspace, "token_population")
    assert (report.n_kept.sum(), report.n_too_long.sum()) == (
        len(saved_rows),
        result_df.count() - len(saved_rows),
    )
