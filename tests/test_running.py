"""Tests for point-in-time scoring of ongoing ICU stays."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import at, connect_duckdb, make_df, read_report, roc_area, rows
from wardline import FeatureSettings, Records, SeriesSettings, Workspace
from wardline.cli import main
from wardline.operators.running import (
    filter_events_as_of,
    truncate_intervals_as_of,
    select_ongoing_samples,
)
from wardline.plans.cohorts_sql import ICU_MORTALITY_LABELS
from wardline.plans.datasets import HOSPITAL_MORTALITY
from wardline.plans.fitted import FittedStudy
from wardline.plans.running import (
    FIRST_DAY_STUDY,
    read_ongoing_stays,
    score_running_stays,
)
from wardline.sources.schemas import SCHEMAS

ONGOING_STAYS_SQL = """(
    SELECT stay_id, subject_id, intime + INTERVAL 24 HOURS AS as_of
    FROM icustays JOIN patients USING (subject_id) SEMI JOIN admissions USING (hadm_id)
    WHERE anchor_age >= 18 AND intime IS NOT NULL AND (outtime IS NULL OR outtime >= intime + INTERVAL 24 HOURS))"""
UNSEEN_STAYS_SQL = f"""
    SELECT stay_id, as_of, label FROM {ONGOING_STAYS_SQL} LEFT JOIN (SELECT stay_id, label FROM {ICU_MORTALITY_LABELS}) USING (stay_id)
    WHERE subject_id NOT IN (
        SELECT subject_id FROM icustays JOIN patients USING (subject_id)
        WHERE anchor_year_group < '2017' AND stay_id IN (SELECT stay_id FROM {ICU_MORTALITY_LABELS}))"""


def test_selects_visits_ongoing_at_as_of_time(spark):
    intervals = [
        (at(), None),
        (at(), at(1)),
        (at(), at(1, seconds=-1)),
        (None, at(9)),
        (None, None),
        (at(3), at(9)),
    ]
    schema = "visit_id long, start_ts timestamp_ntz, end_ts timestamp_ntz"
    visits = make_df(
        spark, schema, *((i, *interval) for i, interval in enumerate(intervals))
    )
    window = SeriesSettings(24, 1, 2)
    assert rows(select_ongoing_samples(visits, window), "visit_id", "as_of") == [
        (0, at(1)),
        (1, at(1)),
        (5, at(4)),
    ]
    delayed_df = select_ongoing_samples(visits, window, wait_hours=1, now=at(4))
    assert rows(delayed_df, "visit_id", "window_end", "as_of") == [(0, at(1), at(1, 1))]


def test_excludes_late_arriving_events_and_prorates_ongoing_infusions(spark):
    samples = make_df(spark, "visit_id long, as_of timestamp_ntz", (1, at(1)))
    intervals = [
        (at(), at(1)),
        (at(), None),
        (at(), at(4)),
        (at(1), at(1)),
        (at(2), at()),
    ]
    schema = (
        "visit_id long, event_ts timestamp_ntz, stop_ts timestamp_ntz, value double"
    )
    events = make_df(
        spark,
        schema,
        *((visit_id, *interval, 8.0) for visit_id in (1, 2) for interval in intervals),
    )
    available_df = filter_events_as_of(
        events.withColumnRenamed("stop_ts", "arrival_ts"), samples
    )
    assert rows(available_df) == [(1, at(), 8.0), (1, at(), 8.0), (1, at(1), 8.0)]
    truncated_rows = rows(
        truncate_intervals_as_of(events, samples), "event_ts", "stop_ts", "value"
    )
    assert truncated_rows == [
        (at(), None, 8.0),
        (at(), at(1), 2.0),
        (at(), at(1), 8.0),
        (at(1), at(1), 8.0),
    ]


@pytest.mark.parametrize(
    "settings, reason",
    [
        (
            replace(FIRST_DAY_STUDY, features=FeatureSettings()),
            "billed after discharge",
        ),
        (
            replace(FIRST_DAY_STUDY, series=SeriesSettings(anchor="last")),
            "no last hours",
        ),
        (HOSPITAL_MORTALITY, "ICU stays"),
    ],
)
def test_rejects_settings_that_require_future_data(spark, empty_dir, settings, reason):
    with pytest.raises(ValueError, match=reason):
        read_ongoing_stays(Records(spark, empty_dir), settings)


def write_first_day_snapshot(data_dir, folder):
    """Write the tables as of 24 hours into each stay, with a synthetic outtime so that the stay counts as completed."""
    conn = connect_duckdb(data_dir)
    as_of_join = (
        f"JOIN (SELECT stay_id, as_of FROM {ONGOING_STAYS_SQL}) USING (stay_id)"
    )
    is_ongoing_input = "kind = 'input' AND endtime > as_of"
    prorated_columns = f"""if({is_ongoing_input}, as_of, endtime) AS endtime,
        if({is_ongoing_input}, amount * (epoch(as_of - starttime) / epoch(endtime - starttime)), amount) AS amount"""
    snapshot_queries = {
        "icustays": f"SELECT * REPLACE (as_of + INTERVAL 9 DAYS AS outtime) FROM icustays {as_of_join}",
        "chartevents": f"FROM chartevents {as_of_join} WHERE storetime IS NULL OR storetime <= as_of",
        "icu_events": f"SELECT * REPLACE ({prorated_columns}) FROM icu_events {as_of_join} WHERE starttime <= as_of",
    }
    for name in SCHEMAS:
        conn.sql(snapshot_queries.get(name, f"FROM {name}")).write_parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


def test_point_in_time_scores_match_snapshot_scores(
    spark, data_dir, workspace, tmp_path
):
    result = score_running_stays(spark, data_dir, workspace.folder)
    assert rows(result, "stay_id", "as_of", "label") == sorted(
        connect_duckdb(data_dir).sql(UNSEEN_STAYS_SQL).fetchall()
    )
    scores = result.toPandas().set_index("stay_id")
    assert not np.allclose(scores.prob, scores.hindsight_prob)
    assert read_report(
        workspace, "running/evaluation"
    ).roc_area.item() == pytest.approx(roc_area(scores.dropna()))

    snapshot_scores = (
        FittedStudy(workspace)
        .score(Records(spark, write_first_day_snapshot(data_dir, tmp_path)))
        .toPandas()
        .set_index("visit_id")
    )
    np.testing.assert_allclose(
        scores.logit, snapshot_scores.logit[scores.index], atol=1e-5
    )

    output = Workspace(spark)
    main(
        [
            "score",
            data_dir,
            "--study",
            workspace.folder,
            "--out",
            output.folder,
            "--running",
            "--now",
            str(at()),
        ]
    )
    cli_scores = (
        output.read("predictions").toPandas().set_index("visit_id").sort_index()
    )
    assert list(cli_scores.index) == sorted(
        connect_duckdb(data_dir)
        .sql(f"FROM {ONGOING_STAYS_SQL} WHERE as_of <= '{at()}'")
        .df()
        .stay_id
    )
    np.testing.assert_allclose(
        cli_scores.logit, snapshot_scores.logit[cli_scores.index], atol=1e-5
    )
    assert 0 < len(cli_scores) < len(snapshot_scores)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_scores_ongoing_stays_of_unseen_patients_on_edge_case_tables(
    request, side_by_side, spark, folders, tables
):
    def check(tables):
        result = score_running_stays(spark, folders[tables])
        assert rows(result, "stay_id", "as_of", "label") == sorted(
            connect_duckdb(folders[tables]).sql(UNSEEN_STAYS_SQL).fetchall()
        )

    side_by_side(request.node, check)
