import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import at, column, make_df, rows
from wardline import SeriesSettings
from wardline.operators import series
from wardline.plans import datasets

CELLS_SCHEMA = "visit_id bigint, code int, bucket int, value double"


def visits(spark, *durations_hours):
    visit_rows = (
        (visit_id, at(), at(hours=duration))
        for visit_id, duration in enumerate(durations_hours)
    )
    return make_df(
        spark,
        "visit_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz",
        *visit_rows,
    )


def make_events_df(spark, *hours):
    event_rows = ((0, 1, at(hours=hour), float(hour)) for hour in hours)
    return make_df(
        spark,
        "visit_id bigint, code int, event_ts timestamp_ntz, value double",
        *event_rows,
    )


def orders(spark, *intervals):
    schema = "visit_id bigint, code int, order_id int, event_ts timestamp_ntz, stop_ts timestamp_ntz, value double"
    order_rows = (
        (0, 1, i, at(hours=start), at(hours=stop), dose)
        for i, (start, stop, dose) in enumerate(intervals)
    )
    return make_df(spark, schema, *order_rows)


def drug_exposure_by_bucket(spark, intervals, window, visit_hours=100):
    samples = series.select_samples(visits(spark, visit_hours), window)
    return column(
        series.build_drug_series(intervals, samples, window), "value", by="bucket"
    )


def test_excludes_visits_shorter_than_window_plus_gap(spark):
    assert rows(
        series.select_first_window(visits(spark, -30, 25.99, 26), 24, 2), "visit_id"
    ) == [(2,)]


def test_window_includes_start_and_excludes_end(spark):
    aligned_df = series.align_events(
        make_events_df(spark, -0.5, 0, 4.99, 5),
        series.select_first_window(visits(spark, 5), 5),
    )
    assert rows(aligned_df, "hour") == [(0,), (4,)]


def test_last_window_ends_at_last_full_hour(spark):
    samples = series.select_last_window(visits(spark, 30.5), 24)
    assert rows(
        series.align_events(make_events_df(spark, 5, 6, 29, 30.2), samples), "hour"
    ) == [(0,), (23,)]
    ongoing_df = series.align_intervals(
        orders(spark, (2, 10, 1.0), (1, 5, 1.0)), samples, keep_running=True
    )
    assert rows(ongoing_df, "hour", "stop_hour") == [(0, 4)]


def test_drops_trailing_partial_bucket(spark):
    window = SeriesSettings(10, 4, fill=True)
    samples = series.select_samples(visits(spark, 20), window)
    series_df = series.build_series(
        {"LAB": make_events_df(spark, 1, 3, 9)}, samples, window
    )
    assert rows(series_df, "bucket", "signal", "value") == [(0, 1, 2.0), (1, 0, 2.0)]


def test_gaps_are_zero_filled_or_forward_then_backward_filled(spark):
    cells = make_df(spark, CELLS_SCHEMA, (0, 1, 1, 4.0), (0, 1, 3, 8.0))
    assert column(series.densify(cells, 5), "signal", "bucket") == [0, 1, 0, 1, 0]
    assert column(series.densify(cells, 5), "value", "bucket") == [0, 4, 0, 8, 0]
    assert column(series.impute_series(cells, 5), "value", "bucket") == [4, 4, 4, 8, 8]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 6), st.floats(-9, 9), min_size=1), min_size=10
    ),
    st.integers(1, 5),
)
def test_imputation_matches_pandas_for_any_partitioning(
    spark, values_by_code, n_partitions
):
    cells = make_df(
        spark,
        CELLS_SCHEMA,
        *(
            (0, code, *cell)
            for code, values in enumerate(values_by_code)
            for cell in values.items()
        ),
    )
    imputed = rows(
        series.impute_series(cells.repartition(n_partitions), 7),
        "code",
        "bucket",
        "value",
    )
    expected = [
        pd.Series(values).reindex(range(7)).ffill().bfill() for values in values_by_code
    ]
    assert imputed == [
        (code, *cell) for code, values in enumerate(expected) for cell in values.items()
    ]


@pytest.mark.parametrize(
    "spans, window, expected",
    [
        ([(0, 5, 10.0)], SeriesSettings(8, 2), [10, 10, 10, 0]),
        ([(0, 6, 10.0), (2, 3, 4.0)], SeriesSettings(6, 1), [10, 10, 4, 0, 0, 0]),
        (
            [(1, 2, None), (2, 3, 5.0), (4, 9, None)],
            SeriesSettings(6, 1),
            [0, -1, 5, 0, 5, 5],
        ),
        ([(-1, 6, 1.0), (1.1, 1.9, 1.0), (3, 2, 1.0)], SeriesSettings(6, 1), []),
    ],
    ids=[
        "partly covered bucket",
        "later order ends earlier",
        "unknown doses",
        "early, brief or reversed",
    ],
)
def test_drug_exposure(spark, spans, window, expected):
    assert drug_exposure_by_bucket(spark, orders(spark, *spans), window) == expected


def test_infusions_use_mean_stop_time_and_prescriptions_use_latest(spark):
    overlapping_orders = orders(spark, (0, 2, 10.0), (0, 6, 20.0))
    assert drug_exposure_by_bucket(spark, overlapping_orders, SeriesSettings(6, 1)) == [
        15,
        15,
        15,
        15,
        0,
        0,
    ]
    assert (
        drug_exposure_by_bucket(
            spark, overlapping_orders.drop("order_id"), SeriesSettings(6, 1)
        )
        == [15] * 6
    )


def test_export_includes_all_samples_and_codes(spark, awkward_dir, workspace):
    cells = datasets.icu_mortality_dataset(
        spark, awkward_dir, workspace.folder, SeriesSettings(24, 6)
    ).toPandas()
    dataset_workspace = workspace / "dataset"
    samples = rows(dataset_workspace.read("labels"), "visit_id")
    assert samples == rows(dataset_workspace.read("demographics"), "visit_id")
    assert set(cells.stay_id) < {visit_id for (visit_id,) in samples}

    charts = cells[cells.modality == "CHART"]
    tokens = column(
        dataset_workspace.read("vocabularies").filter("kind = 'CHART'"),
        "token",
        by="id",
    )
    assert tokens == ["<PAD>", *map(str, sorted(set(charts.itemid)))]
    expected_shape = (
        "CHART",
        charts.itemid.nunique(),
        charts.groupby("stay_id").size().max(),
        4,
    )
    assert rows(dataset_workspace.read("shapes"))[0] == expected_shape


def test_exported_shapes_count_drug_orders_not_active_buckets(spark, workspace):
    window = SeriesSettings(24, 4)
    base_schema = "visit_id long, subject_id long, label int, age int, gender string, ethnicity string, insurance string"
    visit = (1, 1, 0, 50, "F", "", "", at(), at(2))
    cohort = make_df(
        spark, f"{base_schema}, start_ts timestamp_ntz, end_ts timestamp_ntz", visit
    )
    orders_schema = "visit_id long, code long, order_id long, event_ts timestamp_ntz, stop_ts timestamp_ntz, value double"
    orders_df = make_df(
        spark,
        orders_schema,
        *((1, 7, order_id, at(hours=1), at(hours=23), 1.0) for order_id in (1, 1, 2)),
    )
    dataset = datasets.build_dataset(
        {"MEDS": orders_df}, series.select_samples(cohort, window), window
    )
    datasets.export_samples(dataset, workspace)
    assert rows(workspace.read("shapes").filter("modality = 'MEDS'")) == [
        ("MEDS", 1, 2, 6)
    ]
