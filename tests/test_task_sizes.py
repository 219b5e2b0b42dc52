"""Tests that partition sizes stay bounded even when few cores are available."""

import pytest

from wardline import Records, Workspace
from wardline.execution import stored
from wardline.operators.series import impute_series

# Random doubles do not compress, so this many rows take 40 MB.
N_ROWS = 5_000_000


@pytest.fixture
def one_core(spark):
    """Return a new session with no job-specific config, set to use the largest partitions allowed."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    return session


def largest_partition_share(df):
    counts = [
        n
        for _, n in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(counts) / sum(counts)


def test_large_source_table_is_read_in_bounded_partitions(one_core, tmp_path):
    readings_df = one_core.range(0, N_ROWS, numPartitions=10).selectExpr(
        "rand(1) AS valuenum"
    )
    readings_df.write.parquet(str(tmp_path / "chartevents.parquet"))
    assert (
        largest_partition_share(Records(one_core, str(tmp_path)).events("chartevents"))
        < 0.5
    )


def test_imputing_many_series_uses_multiple_partitions(one_core, tmp_path):
    session = Records(one_core, str(tmp_path)).spark
    cells = session.range(N_ROWS // 4).selectExpr(
        "id AS visit_id", "xxhash64(id) AS code", "0 bucket", "rand(1) value"
    )
    assert impute_series(cells, 1).rdd.getNumPartitions() > 1


@pytest.mark.parametrize("named", [False, True])
def test_single_partition_output_is_read_in_bounded_partitions(
    one_core, tmp_path, named
):
    session = Records(one_core, str(tmp_path)).spark
    values_df = session.range(0, N_ROWS, numPartitions=1).selectExpr("rand(1) AS value")
    saved_df = (
        Workspace(session, str(tmp_path)).write("values", values_df)
        if named
        else stored(values_df)
    )
    assert largest_partition_share(saved_df) < 0.5


def test_preserves_user_configured_max_partition_bytes(one_core, tmp_path):
    one_core.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    assert (
        Records(one_core, str(tmp_path)).spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        )
        == "1g"
    )
