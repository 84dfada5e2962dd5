"""Runs resume their own output, models follow the tables, and streams read tables of any layout."""

from __future__ import annotations


import pytest

from quaycast import session
from quaycast.models.boosting import BoostParams
from quaycast.models.bundle import DelayModel
from quaycast.plans import stream_jobs
from quaycast.session import new_run_path, table_digest
from quaycast.sources.files import write_table


def test_same_run_in_a_new_process_replaces_its_output(spark):
    path = new_run_path(spark, "resume")
    write_table(spark.range(3), path)
    session._MADE.clear()  # what a new process of the same run knows
    write_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 5
    session._MADE.clear()
    name = spark.conf.get(session.RUN_SETTING)
    spark.conf.set(session.RUN_SETTING, "another-run")
    try:
        with pytest.raises(Exception, match="(?i)already exists"):
            write_table(spark.range(7), path)
    finally:
        spark.conf.set(session.RUN_SETTING, name)
    assert spark.read.parquet(path).count() == 5


def test_digest_follows_the_files(spark):
    path = new_run_path(spark, "digest")
    spark.range(3).write.parquet(path)
    first = table_digest(spark, [path])
    assert first == table_digest(spark, [path])
    spark.range(3).write.mode("append").parquet(path)
    assert first != table_digest(spark, [path])


def test_streams_read_files_and_folders(spark, small):
    folder = new_run_path(spark, "tables")
    spark.read.parquet(f"{small}/readings.parquet").repartition(3).write.parquet(f"{folder}/readings.parquet")
    rows = [{tuple(r) for r in stream_jobs.stream_hourly_delay_job(spark, root).drop("mean_delay").collect()} for root in (small, folder)]
    assert rows[0] and rows[0] == rows[1]


def test_all_rounds_without_validation_rows(spark):
    rows = [(float(i % 7), float(i % 7) * 2 + i % 3, "train") for i in range(200)]
    table = spark.createDataFrame(rows, "x double, delay_minutes double, split string")
    model = DelayModel(["x"], BoostParams(rounds=6, patience=1, levels=(0.5,), min_rows_per_leaf=1)).fit(table)
    assert model.rounds["mean"].best == 6 and model.rounds["q50"].best == 6
