"""Align date-shifted patient records to common timelines and pivot them into wide feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

from wardline.execution import stored
from wardline.functions.arrays import pivot_array
from wardline.functions.times import FIRST_YEAR, LAST_YEAR
from wardline.operators.dense import FeatureMatrix
from wardline.operators.events import union_with_key
from wardline.operators.summaries import get_top_codes
from wardline.operators.vocabulary import build_vocabulary

# Year offsets are relative to ``FIRST_YEAR``. An anchor year maps to a three-year range of real years, so larger
# offsets could fall outside the period the data covers.
OBSERVATION_YEARS = "BETWEEN 0 AND 6"
PREDICTION_YEARS = "BETWEEN 7 AND 9"
_KNOWN_YEARS = f"BETWEEN 0 AND {LAST_YEAR - 2 - FIRST_YEAR}"
_ANCHOR_OFFSET = f"try_cast(left(anchor_year_group, 4) AS int) - {FIRST_YEAR}"


def add_patient_years(patients: DataFrame) -> DataFrame:
    """Add ``birth_year`` and ``min_valid_year``, the last shifted year the data is guaranteed to cover."""
    return patients.selectExpr(
        "*",
        "anchor_year - anchor_age AS birth_year",
        f"anchor_year + {LAST_YEAR} - try_cast(right(anchor_year_group, 4) AS int) AS min_valid_year",
    )


def anchor_offset(
    events: DataFrame, patients: DataFrame, time_col: str = "event_ts"
) -> DataFrame:
    """Add offsets that reverse each patient's date shift. Events with no matching patient are dropped.

    ``day_offset`` is relative to 1 January of the anchor year. ``year_offset`` is the timestamp's earliest possible
    real year, relative to ``FIRST_YEAR``. It is null unless the data covers all three possible years.
    """
    anchors = patients.selectExpr(
        "subject_id", "anchor_year", f"{_ANCHOR_OFFSET} AS anchor_offset"
    )
    year_offset_sql = f"year({time_col}) - anchor_year + anchor_offset"
    return events.join(anchors, "subject_id").selectExpr(
        *events.columns,
        f"datediff(CAST({time_col} AS date), make_date(anchor_year, 1, 1)) AS day_offset",
        f"IF({year_offset_sql} {_KNOWN_YEARS}, {year_offset_sql}, NULL) AS year_offset",
    )


def label_period_readmission(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Label each patient 1 if admitted in both the observation and prediction periods, otherwise 0.

    Only patients with an admission that has a non-null ``year_offset`` are included.
    """
    return (
        anchor_offset(admissions, patients, "admittime")
        .filter("year_offset IS NOT NULL")
        .groupBy("subject_id")
        .agg(
            expr(f"count_if(year_offset {OBSERVATION_YEARS}) AS n_observation"),
            expr(f"count_if(year_offset {PREDICTION_YEARS}) AS n_prediction"),
        )
        .selectExpr("*", "CAST(n_observation > 0 AND n_prediction > 0 AS int) AS label")
    )


def filter_observation_period(events: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the events in the observation period, with the ``subject_id`` and ``label`` of their visit.

    ``visits`` must include ``start_ts`` and the patient's ``anchor_year`` and ``anchor_year_group``. Timestamps are
    derived from ``start_s`` and ``stop_s``. Events without these offsets, such as diagnoses, use the visit start time.
    """
    optional_types = {"value": "double", "start_s": "bigint", "stop_s": "bigint"}
    columns = (
        name if name in events.columns else f"{dtype}(NULL) AS {name}"
        for name, dtype in optional_types.items()
    )
    timestamped = (
        events.selectExpr("visit_id", "string(code) AS code", *columns)
        .join(visits, "visit_id")
        .selectExpr(
            "subject_id",
            "visit_id",
            "code",
            "value",
            "label",
            "start_ts + coalesce(start_s, 0) * INTERVAL 1 SECOND AS event_ts",
            "start_ts + stop_s * INTERVAL 1 SECOND AS stop_ts",
            f"year(event_ts) - anchor_year + {_ANCHOR_OFFSET} AS year_offset",
        )
    )
    return timestamped.filter(f"year_offset {OBSERVATION_YEARS}")


def rebase_timeline(events: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Add ``day``: calendar days since the patient's earliest event in any modality. Drops null-timestamp events."""
    timestamped = {
        modality: df.filter("event_ts IS NOT NULL") for modality, df in events.items()
    }
    times = union_with_key(
        {
            modality: df.select("subject_id", "event_ts")
            for modality, df in timestamped.items()
        }
    )
    origins = stored(
        times.groupBy("subject_id").agg(expr("CAST(min(event_ts) AS date) AS origin"))
    )
    day_sql = "datediff(CAST(event_ts AS date), origin) AS day"
    return {
        modality: df.join(origins, "subject_id").selectExpr(*df.columns, day_sql)
        for modality, df in timestamped.items()
    }


def pivot_features(
    events: DataFrame, keys: Sequence[str], prefix: str, k: int, presence: bool = False
) -> FeatureMatrix:
    """Group by ``keys`` and pivot the top ``k`` codes by patient count into mean values, or 1 if ``presence`` is set.

    ``keys`` must include ``subject_id``. Missing cells are null, and groups with none of the top codes are omitted.
    """
    cells = stored(
        events.groupBy(*keys, "code").agg(
            expr(f"{'max(1D)' if presence else 'avg(value)'} AS value")
        )
    )
    vocabulary = build_vocabulary(
        {prefix: get_top_codes(cells, k, "count(DISTINCT subject_id)")}
    )
    values = pivot_array(
        "_code_id - 1", "value", vocabulary.size(prefix), fill="NULL"
    ).alias("cells")
    pivoted = vocabulary.encode(cells, prefix, "_code_id").groupBy(*keys).agg(values)
    return FeatureMatrix(pivoted, vocabulary.feature_names(prefix))


def pivot_multilabel(
    events: DataFrame, keys: Sequence[str], prefix: str, labels_col: str, k: int
) -> FeatureMatrix:
    """Group by ``keys`` and multi-hot encode the top ``k`` labels by row count.

    ``labels_col`` holds arrays or stringified lists such as ``['a', 'b']``. Rows where it is null are dropped.
    Groups with none of the top labels get a row of zeros.
    """
    is_string = isinstance(events.schema[labels_col].dataType, StringType)
    labels_sql = (
        f"from_json({labels_col}, 'array<string>', map('mode', 'FAILFAST'))"
        if is_string
        else labels_col
    )
    counts = stored(
        events.filter(f"{labels_col} IS NOT NULL")
        .selectExpr(*keys, f"explode_outer(array_distinct({labels_sql})) AS code")
        .groupBy(*keys, "code")
        .agg(expr("count(*) AS n_rows"))
    )
    vocabulary = build_vocabulary({prefix: get_top_codes(counts, k, "sum(n_rows)")})
    flags = pivot_array("_code_id - 1", "1", vocabulary.size(prefix)).alias("cells")
    pivoted = (
        vocabulary.encode(counts, prefix, "_code_id", how="left")
        .groupBy(*keys)
        .agg(flags)
    )
    return FeatureMatrix(pivoted, vocabulary.feature_names(prefix))
