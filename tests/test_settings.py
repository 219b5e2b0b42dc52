from pathlib import Path

import pytest

from wardline import (
    CohortSettings,
    FeatureSettings,
    ModelSettings,
    SeriesSettings,
    StudySettings,
)

EXAMPLE_CONFIG_PATHS = sorted(Path(__file__).parents[1].glob("examples/*.json"))


@pytest.mark.parametrize(
    "build",
    [
        lambda: CohortSettings("ward"),
        lambda: CohortSettings(task="readmission"),
        lambda: CohortSettings(phenotype="I50"),
        lambda: FeatureSettings(generic_drugs="No"),
        lambda: FeatureSettings(lower_percentile=99),
        lambda: SeriesSettings(4, 6),
        lambda: SeriesSettings(anchor="last", gap_hours=2),
        lambda: ModelSettings(folds=1),
        lambda: ModelSettings(trees=0),
        lambda: StudySettings(features=FeatureSettings(("LAB",))),
        lambda: StudySettings(features=FeatureSettings(("CHART",), selected=("OUT",))),
        lambda: StudySettings.from_json('{"series": {"hourz": 1}}'),
        lambda: StudySettings.from_json('{"split": {"by": "ward"}}'),
        lambda: StudySettings.from_json('{"plots": {}}'),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()


@pytest.mark.parametrize("path", EXAMPLE_CONFIG_PATHS, ids=lambda path: path.stem)
def test_settings_json_round_trip(path):
    settings = StudySettings.from_json(path.read_text())
    assert StudySettings.from_json(settings.to_json()) == settings != StudySettings()


def test_cohort_names_encode_settings_and_are_path_safe():
    assert (
        CohortSettings("hospital", "readmission", 30, phenotype="I50").name
        == "hospital_readmission_30d_of_I50"
    )
    assert (
        CohortSettings(disease="I5.|N18", min_age=65).name
        == "icu_mortality_with_I5-2e-7cN18_from_age_65"
    )
