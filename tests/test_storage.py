"""Writes replace only what the same run made, and each run works in its own folder."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from quaycast.plans import model_jobs
from quaycast.session import RUN_SETTING, work_path
from quaycast.sources.files import write_table


def test_rewrite_of_own_output_replaces_it(spark, tmp_path):
    path = str(tmp_path / "own")
    write_table(spark.range(5), path)
    write_table(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3


def test_existing_folder_of_someone_else_is_left_alone(spark, tmp_path):
    path = tmp_path / "theirs"
    path.mkdir()
    pd.DataFrame({"id": [1, 2]}).to_parquet(path / "part-0.parquet")
    with pytest.raises(AnalysisException):
        write_table(spark.range(5), str(path))
    assert os.listdir(path) == ["part-0.parquet"]
    assert spark.read.parquet(str(path)).count() == 2


def test_named_runs_work_in_separate_folders(spark):
    before = spark.conf.get(RUN_SETTING)
    try:
        spark.conf.set(RUN_SETTING, "first")
        a = work_path(spark, "job", "/data/tables")
        spark.conf.set(RUN_SETTING, "second")
        b = work_path(spark, "job", "/data/tables")
    finally:
        spark.conf.set(RUN_SETTING, before)
    assert a != b and a.endswith(b.rsplit("/", 1)[1])


def test_feature_rows_are_written_as_they_come(spark, small, tmp_path, monkeypatch):
    """A task must not gather its wide rows by split before it writes the first of them."""
    path = str(tmp_path / "features")

    def rows(batches):
        for _ in batches:
            for i in range(20):
                started = any(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names)
                yield pa.RecordBatch.from_pydict({"batch": [i] * 10_000, "filler": ["x" * 200] * 10_000, "started": [started] * 10_000,
                                                  "split": ["train", "validation", "test", "train"] * 2_500})

    wide = spark.range(1, numPartitions=1).mapInArrow(rows, "batch long, filler string, started boolean, split string")
    monkeypatch.setattr(model_jobs, "training_features", lambda clean: wide)
    written = model_jobs.build_feature_table(spark, small, path)
    assert written.count() == 200_000
    assert written.where("batch = 19 AND started").count() == 10_000
    assert sorted(name for name in os.listdir(path) if name.startswith("split=")) == ["split=test", "split=train", "split=validation"]
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names) == 3
