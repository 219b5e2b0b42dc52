from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    at,
    column,
    make_df,
    physical_plan,
    read_report,
    rows,
    table,
    write_tables,
)
from wardline import CohortSettings, Records
from wardline.execution import stored
from wardline.operators import cohorts
from wardline.plans.cohorts import build_cohort, save_cohorts

VISITS_SCHEMA = (
    "visit_id bigint, subject_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz"
)


def patient(subject_id=1, age=40, group="2017 - 2019"):
    return dict(
        subject_id=subject_id,
        gender="F",
        anchor_age=age,
        anchor_year=2150,
        anchor_year_group=group,
    )


def labels(cohort):
    return column(cohort, "label", by="visit_id")


def test_build_visits_keeps_only_adults(spark):
    patients = table(spark, "patients", patient(1, 17), patient(2, 18))
    admissions = table(
        spark, "admissions", *(dict(hadm_id=n, subject_id=n) for n in (1, 2, 3))
    )
    assert rows(cohorts.build_visits(patients, admissions), "visit_id", "age") == [
        (2, 18)
    ]


def test_mortality_label_treats_date_of_death_as_midnight(spark):
    death_dates = [at(0).date(), at(2).date(), at(3).date(), None]
    visits = make_df(
        spark,
        f"{VISITS_SCHEMA}, dod date",
        *((n, n, at(0, 10), at(2, 9), dod) for n, dod in enumerate(death_dates)),
    )
    assert labels(cohorts.label_mortality(visits)) == [0, 1, 0, 0]


def test_length_of_stay_uses_whole_days_for_admissions_and_reported_los_for_icu(spark):
    lengths = dict(enumerate([3.0, 3.5, 4.0]))
    patients = table(spark, "patients", patient())
    admission_rows = [
        dict(hadm_id=n, subject_id=1, admittime=at(), dischtime=at(days))
        for n, days in lengths.items()
    ]
    stay_rows = [
        dict(stay_id=n, hadm_id=n, subject_id=1, intime=at(), outtime=at(1), los=d)
        for n, d in lengths.items()
    ]
    admissions = table(spark, "admissions", *admission_rows)
    stays = table(spark, "icustays", *stay_rows)
    assert labels(
        cohorts.label_length_of_stay(cohorts.build_visits(patients, admissions), 3)
    ) == [0, 0, 1]
    assert labels(
        cohorts.label_length_of_stay(
            cohorts.build_visits(patients, admissions, stays), 3
        )
    ) == [0, 1, 1]


def test_readmission_must_start_after_discharge_and_within_gap(spark):
    next_starts = [at(1), at(31), at(31, seconds=1)]
    index_visits = [(n, n, at(0), at(1)) for n in range(3)]
    next_visits = [(10 + n, n, start, None) for n, start in enumerate(next_starts)]
    assert labels(
        cohorts.label_readmission(
            make_df(spark, VISITS_SCHEMA, *index_visits, *next_visits), 30
        )
    ) == [0, 1, 0, 0, 0, 0]


def test_readmission_is_detected_past_an_overlapping_visit(spark):
    visits = make_df(
        spark,
        VISITS_SCHEMA,
        (1, 1, at(0), at(10)),
        (2, 1, at(2), at(3)),
        (3, 1, at(12), at(13)),
    )
    assert labels(cohorts.label_readmission(visits, 5)) == [1, 0, 0]


def test_visit_with_reversed_timestamps_is_not_its_own_readmission(spark):
    visits = make_df(
        spark,
        VISITS_SCHEMA,
        (1, 1, at(2), at(1)),
        (2, 2, at(2), at(1)),
        (3, 2, at(2), at(1)),
    )
    assert labels(cohorts.label_readmission(visits, 5)) == [0, 1, 1]


TIMES = st.none() | st.integers(0, 30).map(lambda half_days: at(half_days / 2))


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 12), TIMES, TIMES), min_size=40, max_size=80),
    st.integers(1, 6),
)
def test_readmission_matches_brute_force_pairwise_comparison(spark, spans, gap_days):
    visits = [(visit_id, *span) for visit_id, span in enumerate(spans)]

    def expected_label(visit_id, subject_id, _, end):
        starts = [
            start
            for other_id, other_subject_id, start, _ in visits
            if other_id != visit_id and other_subject_id == subject_id and start
        ]
        return int(
            end is not None
            and any(end < start <= end + timedelta(days=gap_days) for start in starts)
        )

    assert labels(
        cohorts.label_readmission(make_df(spark, VISITS_SCHEMA, *visits), gap_days)
    ) == [expected_label(*visit) for visit in visits]


def test_phenotype_label_requires_diagnosis_on_both_visits(spark):
    visit_rows = [
        (1, 1, at(0), at(1)),
        (2, 1, at(5), at(6)),
        (3, 2, at(0), at(1)),
        (4, 2, at(5), at(6)),
    ]
    visits = make_df(spark, VISITS_SCHEMA, *visit_rows).selectExpr(
        "*", "visit_id AS hadm_id"
    )
    diagnoses = make_df(
        spark,
        "hadm_id bigint, root string",
        (1, "I50"),
        (2, "J44"),
        (3, "I50"),
        (4, "I50"),
    )
    assert rows(
        cohorts.label_phenotype(visits, diagnoses, "I50"), "visit_id", "label"
    ) == [(1, 0), (3, 1), (4, 0)]
    assert labels(
        cohorts.filter_by_disease(
            cohorts.label_readmission(visits, 30), diagnoses, "I50"
        )
    ) == [1, 1, 0]


def test_negative_is_censored_when_follow_up_ends_after_data_coverage(spark):
    patients = table(spark, "patients", patient(1), patient(2, group="2014 - 2016"))
    visits = [
        (1, 1, at(0), at(100), 0),
        (2, 1, at(0), at(360), 0),
        (3, 1, at(0), None, 0),
        (4, 2, at(0), at(360), 0),
    ]
    flagged = cohorts.flag_censored(
        make_df(spark, f"{VISITS_SCHEMA}, label int", *visits), patients, 30
    )
    assert column(flagged, "censored", by="visit_id") == [False, True, False, False]


def test_drop_censored_excludes_censored_visits(spark, tmp_path):
    stays = {1: (at(0), at(100)), 2: (at(350), at(352)), 3: (at(355), at(360))}
    admissions = [
        dict(
            hadm_id=hadm_id,
            subject_id=1,
            admittime=start,
            dischtime=end,
            hospital_expire_flag=0,
        )
        for hadm_id, (start, end) in stays.items()
    ]
    records = Records(
        spark,
        write_tables(tmp_path, {"patients": [patient()], "admissions": admissions}),
    )
    cohort = build_cohort(
        records, CohortSettings("hospital", "readmission", 30, drop_censored=True)
    )
    assert rows(cohort, "visit_id", "label") == [(1, 0), (2, 1)]


def test_save_cohorts_writes_visits_summary_and_excluded_visits_under_cohort_name(
    spark, awkward_dir, workspace
):
    cohort_settings = CohortSettings("icu", "length_of_stay", 3, disease="I50")
    cohort = save_cohorts(Records(spark, awkward_dir), workspace, [cohort_settings])[
        cohort_settings
    ].toPandas()
    folder = workspace / "cohorts/icu_length_of_stay_3d_with_I50"
    assert folder.read("visits").count() == len(cohort) > 0
    n_positive = cohort.label.sum()
    expected_summary = [
        len(cohort),
        cohort.subject_id.nunique(),
        n_positive,
        len(cohort) - n_positive,
    ]
    assert read_report(folder, "summary").values.tolist() == [expected_summary]
    assert {reason for (reason,) in rows(folder.read("set_aside"), "reason")} >= {
        "missing_los",
        "missing_end",
    }


def test_find_invalid_visits_rejects_unsupported_task(spark):
    with pytest.raises(ValueError, match="task"):
        cohorts.find_invalid_visits(make_df(spark, VISITS_SCHEMA), "readmission")


def test_readmission_candidates_are_not_broadcast(spark):
    labelled = cohorts.label_readmission(
        stored(
            make_df(spark, VISITS_SCHEMA, (1, 1, at(0), at(1)), (2, 1, at(5), at(6)))
        ),
        30,
    )
    assert sorted((row.visit_id, row.label) for row in labelled.collect()) == [
        (1, 1),
        (2, 0),
    ]
    assert "Broadcast" not in physical_plan(labelled)
