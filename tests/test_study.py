from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import connect_duckdb, read_report, rows, write_tables
from wardline import (
    CohortSettings,
    FeatureSettings,
    ModelSettings,
    Records,
    SeriesSettings,
    StudySettings,
    Workspace,
)
from wardline.cli import main
from wardline.execution import run_concurrently
from wardline.plans import study
from wardline.plans.cohorts_sql import ICU_MORTALITY_LABELS
from wardline.plans.study import ICU_MORTALITY_STUDY, Study, run_configured_study

SMALL_STUDY = replace(
    ICU_MORTALITY_STUDY,
    model=ModelSettings("boosting", folds=2, oversample=True, trees=3),
)


def test_resumed_study_matches_uninterrupted_run(
    spark, data_dir, workspace, monkeypatch
):
    def fail(*_):
        raise OSError("the cluster went away")

    def run_with_failure_and_resume():
        resumed_workspace = workspace / "resumed"
        interrupted = Study(Records(spark, data_dir), resumed_workspace, SMALL_STUDY)
        monkeypatch.setattr(interrupted, "_model_stage", fail)
        with pytest.raises(OSError):
            interrupted.run()
        resumed = Study(Records(spark, data_dir), resumed_workspace, SMALL_STUDY)
        assert resumed.run() == ["model", "reports"] and resumed.run() == []
        return rows(resumed.outcome_counts())

    def run_uninterrupted():
        return rows(
            run_configured_study(spark, data_dir, workspace.folder, SMALL_STUDY)
        )

    counts, resumed_counts = run_concurrently(
        spark, run_uninterrupted, run_with_failure_and_resume
    )
    assert counts == resumed_counts
    (overall,) = [row[2:] for row in counts if row[0] == "all"]
    label_counts = connect_duckdb(data_dir).sql(
        f"SELECT sum(label), sum(1 - label) FROM {ICU_MORTALITY_LABELS} WHERE hours >= 74"
    )
    assert [overall[:2]] == label_counts.fetchall()
    assert (
        tuple(map(sum, zip(*(row[2:] for row in counts if row[0] == "gender"))))
        == overall
    )
    assert all(
        len(read_report(workspace, f"reports/{name}"))
        for name in ("evaluation", "fairness", "calibration")
    )


def test_workspace_rejects_changed_settings_or_input(
    spark, tiny_dir, data_dir, workspace
):
    Study(Records(spark, tiny_dir), workspace, SMALL_STUDY)
    with pytest.raises(ValueError, match="other settings"):
        Study(Records(spark, tiny_dir), workspace, study.ICU_MORTALITY_STUDY)
    with pytest.raises(ValueError, match="other input"):
        Study(Records(spark, data_dir), workspace, SMALL_STUDY)


def test_workspace_detects_replaced_input_table(
    spark, tiny_dir, tmp_path_factory, workspace
):
    input_dir = write_tables(tmp_path_factory.mktemp("tables"), {})
    Study(Records(spark, input_dir), workspace, SMALL_STUDY)
    Path(input_dir, "patients.parquet").write_bytes(
        Path(tiny_dir, "patients.parquet").read_bytes()
    )
    with pytest.raises(ValueError, match="other input"):
        Study(Records(spark, input_dir), workspace, SMALL_STUDY)


def test_code_lists_can_be_edited_between_cli_runs(spark, data_dir, tmp_path):
    settings = StudySettings(
        CohortSettings("hospital", "length_of_stay", 3),
        FeatureSettings(("LAB", "PROC"), selected=("LAB",), outliers="remove"),
        SeriesSettings(24, 12),
        ModelSettings("forest", folds=0, trees=2, depth=2),
    )
    (tmp_path / "study.json").write_text(settings.to_json())
    workspace = Workspace(spark, str(tmp_path / "out"))
    command = [
        "study",
        data_dir,
        "--settings",
        str(tmp_path / "study.json"),
        "--out",
        workspace.folder,
    ]

    main([*command, "--until", "features"])
    assert workspace.find("dataset/series") is None
    top_codes = (
        read_report(workspace, "summaries/LAB")
        .nlargest(2, "total_count")
        .code.astype(str)
        .tolist()
    )
    (code_list_path,) = Path(workspace.location("code_lists/LAB")).glob("*.csv")
    code_list_path.write_text("\n".join(["code", *top_codes]))

    main(command)
    selected_codes = rows(
        workspace.read("dataset/series").filter("modality = 'LAB'"), "code"
    )
    assert {code for (code,) in selected_codes} == set(top_codes)
    assert (
        workspace.read("model/predictions").count()
        == workspace.read("dataset/labels").count() // 5
    )

    completed_study = Study(Records(spark, data_dir), workspace, settings)
    assert completed_study.run() == []
    code_list_path.write_text(f"code\n{top_codes[0]}")
    assert completed_study.run(until="dataset") == ["cleaning", "dataset"]
    assert set(
        rows(workspace.read("dataset/series").filter("modality = 'LAB'"), "code")
    ) == {(top_codes[0],)}
    assert completed_study.run(until="model") == ["model"]
