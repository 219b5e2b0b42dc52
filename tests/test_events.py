from datetime import datetime

import numpy as np
import pytest

from tests.support import at, column, connect_duckdb, make_df, read_report, rows, table
from wardline import FeatureSettings, Workspace
from wardline.functions.times import hours_between, seconds_between
from wardline.operators import cleaning, events, summaries
from wardline.plans import features
from wardline.settings import MODALITIES

VALUES_SCHEMA = "code int, value double"


def test_elapsed_time_is_floored_and_ignores_daylight_saving(spark):
    end_times = [at(seconds=-1800), at(seconds=-0.5), at(), at(seconds=3599.9), at(180)]
    intervals_df = make_df(
        spark,
        "since timestamp_ntz, until timestamp_ntz",
        *((at(), end) for end in end_times),
    )
    elapsed = rows(
        intervals_df, seconds_between("since", "until"), hours_between("since", "until")
    )
    assert elapsed == [
        (-1800, -1),
        (-1, -1),
        (0, 0),
        (3599, 0),
        (180 * 86400, 180 * 24),
    ]


def test_assign_visit_picks_latest_admission_on_event_date(spark):
    intervals = {1: (at(0, 10), at(2, 9)), 3: (at(2, 19), at(4)), 2: (at(2, 20), at(4))}
    intervals |= {4: (at(9), at(7)), 5: (at(8), None)}
    admissions = [
        dict(hadm_id=n, subject_id=1, admittime=start, dischtime=end)
        for n, (start, end) in intervals.items()
    ]
    lab_rows = [
        (1, None, at(0, 2)),
        (1, None, at(2, 8)),
        (1, 9, at(3)),
        (1, None, at(8)),
    ]
    labs_df = make_df(
        spark, "subject_id bigint, visit_id bigint, event_ts timestamp_ntz", *lab_rows
    )
    assigned_df = events.assign_visit(
        labs_df,
        events.build_admission_calendar(table(spark, "admissions", *admissions)),
    )
    assert column(assigned_df, "visit_id", by="event_ts") == [1, 2, 9, None]
    assert column(assigned_df, "status", by="event_ts") == [
        "repaired",
        "repaired",
        "given",
        "unmatched",
    ]


def test_year_9999_discharge_matches_without_exploding_calendar(spark):
    intervals = {
        1: (at(), datetime(9999, 12, 31)),
        2: (at(5000), at(5001)),
        3: (at(6000), at(9000)),
        4: (at(-9), at(3000)),
    }
    admissions = [
        dict(hadm_id=n, subject_id=1, admittime=start, dischtime=end)
        for n, (start, end) in intervals.items()
    ]
    times = [*map(at, range(-20, 10_000)), at(2_000_000), datetime(9999, 12, 31, 23)]
    labs_df = make_df(
        spark,
        "subject_id bigint, visit_id bigint, event_ts timestamp_ntz",
        *((1, None, t) for t in times),
    )
    calendar = events.build_admission_calendar(table(spark, "admissions", *admissions))
    latest_first = sorted(intervals, key=intervals.get, reverse=True)
    expected = [
        next(
            (
                n
                for n in latest_first
                if intervals[n][0] <= t.replace(hour=0) <= intervals[n][1]
            ),
            None,
        )
        for t in times
    ]
    assert (
        column(events.assign_visit(labs_df, calendar), "visit_id", by="event_ts")
        == expected
    )
    assert calendar.days.count() + calendar.periods.count() < 10_000


def test_minority_units_are_dropped_only_when_dominant_unit_exceeds_cutoff(spark):
    readings = (
        [(1, "kg")] * 95
        + [(1, "lb")] * 5
        + [(2, "kg")] * 96
        + [(2, None)] * 4
        + [(3, None)] * 99
        + [(3, "g")]
    )
    filtered_df = cleaning.keep_dominant_unit(
        make_df(spark, "code int, unit string", *readings)
    )
    assert rows(filtered_df.groupBy("code").count()) == [(1, 100), (2, 96), (3, 99)]


def test_outlier_bounds_use_interpolated_percentiles(spark):
    readings_df = make_df(
        spark,
        VALUES_SCHEMA,
        *((1, value) for value in (1.0, 2.0, 3.0, 4.0, 100.0, None)),
        (2, 5.0),
        (2, 5.0),
    )
    assert column(
        cleaning.clip_outliers(readings_df), "value", "code"
    ) == pytest.approx([1, 2, 3, 4, 92.32, 5, 5])
    assert column(cleaning.remove_outliers(readings_df), "value", "code") == [
        1,
        2,
        3,
        4,
        5,
        5,
    ]
    assert column(cleaning.remove_outliers(readings_df, 25, 75), "value", "code") == [
        2,
        3,
        4,
        5,
        5,
    ]


def test_outlier_bounds_can_be_fitted_on_separate_training_data(spark):
    train_df = make_df(spark, VALUES_SCHEMA, (1, 10.0), (1, 20.0))
    readings_df = make_df(
        spark, VALUES_SCHEMA, (1, 5.0), (1, 15.0), (1, 25.0), (2, 99.0)
    )
    assert column(
        cleaning.clip_outliers(readings_df, 0, 100, train_df), "value", "code"
    ) == [10, 15, 20, 99]
    assert column(
        cleaning.remove_outliers(readings_df, 0, 100, train_df), "value", "code"
    ) == [15, 99]


def test_feature_summary_averages_over_visits_with_the_code(spark):
    labs_df = make_df(
        spark,
        f"visit_id int, {VALUES_SCHEMA}",
        (1, 7, 0.0),
        (1, 7, 5.0),
        (1, 7, None),
        (2, 7, 2.0),
        (3, 8, 1.0),
    )
    assert rows(summaries.summarize_features({"LAB": labs_df}))[0] == (
        "LAB",
        7,
        4,
        2.0,
        1,
        25.0,
    )


def test_top_codes_count_distinct_patients_and_break_ties_by_smaller_code(spark):
    codes_df = make_df(
        spark,
        "subject_id int, code int",
        *[(1, 9)] * 5,
        (1, 3),
        (2, 3),
        (1, 4),
        (1, None),
        (2, None),
    )
    assert rows(summaries.get_top_codes(codes_df, 2)) == [(3, 2), (4, 1)]


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approx_percentiles_are_within_rank_error(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    query = "SELECT itemid, list(valuenum) FROM chartevents WHERE NOT isnan(valuenum) GROUP BY itemid"
    values = {
        item: np.array(readings)
        for item, readings in connect_duckdb(input_dir).sql(query).fetchall()
    }
    estimates = rows(features.approx_outlier_bounds(spark, input_dir))
    expected_keys = [
        (item, percent) for item in sorted(values) for percent in (2, 25, 50, 75, 98)
    ]
    assert [row[:2] for row in estimates] == expected_keys
    for item, percent, n, estimate in estimates:
        assert n == len(values[item]) and estimate in values[item]
        assert (values[item] < estimate).sum() <= (percent / 100 + 0.001) * n + 1
        assert (values[item] <= estimate).sum() >= (percent / 100 - 0.001) * n - 1


def test_approx_visit_counts_are_within_five_percent(spark, large_dir):
    key_columns = {
        "chartevents": ("itemid", "stay_id"),
        "icu_events": ("itemid", "stay_id"),
        "labevents": ("itemid", "hadm_id"),
        "diagnoses_icd": ("icd_code", "hadm_id"),
        "procedures_icd": ("icd_code", "hadm_id"),
    }
    exact = []
    for name, (code, visit) in key_columns.items():
        query = f"SELECT '{name}', {code}::VARCHAR, count(*), count(DISTINCT {visit}) FROM {name} GROUP BY ALL"
        exact += connect_duckdb(large_dir).sql(query).fetchall()
    estimated = rows(features.approx_source_profile(spark, large_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in sorted(exact)]
    assert all(
        abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])
        for actual, expected in zip(estimated, sorted(exact))
    )


def test_code_with_only_null_visit_ids_has_zero_visits(spark):
    assert rows(
        summaries.estimate_code_frequency(
            make_df(spark, "visit_id bigint, code int", (None, 1))
        )
    ) == [(1, 1, 0)]


def test_rerun_with_different_settings_overwrites_feature_tables(
    spark, tiny_dir, workspace
):
    row_counts = []
    for versions in ((9, 10), (10,)):
        settings = FeatureSettings(("PROC",), procedure_versions=versions)
        row_counts.append(
            features.hospital_feature_tables(
                spark, tiny_dir, workspace.folder, settings
            ).count()
        )
    assert row_counts[0] > row_counts[1] == workspace.read("features/PROC").count()
    profile = read_report(workspace, "feature_profile").set_index("modality").n_rows
    assert profile.to_dict() == {"PROC ungrouped": row_counts[0], "PROC": row_counts[1]}


@pytest.mark.parametrize(
    "job, grain",
    [
        (features.hospital_feature_tables, "hospital"),
        (features.icu_feature_extraction, "icu"),
    ],
)
def test_rerun_with_one_modality_removes_stale_feature_tables(
    request, side_by_side, spark, tiny_dir, job, grain
):
    def check(job, grain):
        workspace = Workspace(spark)
        for selected in (MODALITIES[grain], ("PROC",)):
            job(spark, tiny_dir, workspace.folder, FeatureSettings(selected))
            assert (
                tuple(
                    modality
                    for modality in MODALITIES[grain]
                    if workspace.find(f"features/{modality}")
                )
                == selected
            )

    side_by_side(request.node, check)


def test_selection_report_counts_remaining_rows(spark, tiny_dir, workspace):
    counts_df = (
        features.hospital_feature_selection(spark, tiny_dir, workspace.folder)
        .groupBy("modality")
        .count()
    )
    report = (
        read_report(workspace, "selection_report")
        .set_index("modality")
        .n_rows.to_dict()
    )
    assert report == dict(rows(counts_df)) and set(report) == set(
        MODALITIES["hospital"]
    )


def test_lab_with_mismatched_admission_is_kept_only_if_its_patient_is_in_cohort(spark):
    cohort_df = make_df(
        spark,
        "visit_id bigint, subject_id bigint, start_ts timestamp_ntz",
        (10, 1, at()),
        (20, 2, at()),
    )
    lab_keys = [(1, 10), (2, 10), (3, 10), (1, 30), (3, None)]
    schema = "subject_id bigint, visit_id bigint, event_ts timestamp_ntz, value double"
    labs_df = make_df(spark, schema, *((*keys, at(hours=1), 5.0) for keys in lab_keys))
    extracted_df = events.extract_labs(labs_df, table(spark, "admissions"), cohort_df)
    assert rows(extracted_df, "subject_id", "visit_id", "start_s") == [
        (1, 10, 3600),
        (2, 10, 3600),
    ]
