"""The delay forecaster end to end: training laws, held-out accuracy against the persistence
forecast, persistence of the bundle, reports and stream scoring."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaycast.models import bundle
from quaycast.models.boosting import BoostParams, fit_trees
from quaycast.models.bundle import DelayModel, NotFittedError
from quaycast.models.trees import Forest, boost
from quaycast.plans import forecast_jobs as fc
from quaycast.plans import model_jobs as mj
from quaycast.session import publish, published
from quaycast.sources.files import write_table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_training_job_laws(spark, root):
    out = mj.training_job(spark, root)
    assert out.columns == ["unit_id", "ts", "split", "prediction", "lower", "upper"]
    table = mj.trained(spark, root).table
    stats = out.agg(F.count("*").alias("n"), F.count_distinct("unit_id", "ts").alias("keys"),
                    F.count_if(F.col("lower") < 0).alias("neg"),
                    F.count_if(F.col("upper") < F.col("lower")).alias("inverted")).first()
    assert stats["n"] == stats["keys"] == table.count()
    assert stats["neg"] == 0 and stats["inverted"] == 0
    assert set(r["split"] for r in out.select("split").distinct().collect()) == {"train", "validation", "test"}


def test_held_out_error_close_to_persistence(spark, root):
    test = mj.trained(spark, root).scored().where(F.col("split") == "test")
    naive = fc.forecast_rows(spark, root).select("unit_id", "ts", "y", "p").where(F.col("y").isNotNull())
    both = test.join(naive, ["unit_id", "ts"])
    m = both.agg(F.avg(F.abs(F.col("y") - F.col("prediction"))).alias("model"),
                 F.avg(F.abs(F.col("y") - F.col("p"))).alias("naive"), F.count("*").alias("n")).first()
    assert m["n"] > 100
    assert m["model"] <= 1.2 * m["naive"], (m["model"], m["naive"])


def test_early_stopping_and_residual_spread(spark, root):
    es = mj.early_stopping(spark, root).first()
    assert 1 <= es["best_round"] <= es["rounds_trained"] <= 200
    assert es["rounds_trained"] == 200 or es["rounds_trained"] - es["best_round"] >= 50
    rs = mj.residual_std(spark, root).first()
    assert rs["n_train"] > 0 and rs["residual_std"] >= 0


def test_model_roundtrip_scores_identically(spark, root):
    t = mj.trained(spark, root)
    again = mj.model_roundtrip(spark, root)
    before = t.scored().where(F.col("split") == "test").select("unit_id", "ts", "prediction", "lower", "upper")
    diff = before.exceptAll(again).count() + again.exceptAll(before).count()
    assert diff == 0


def test_unfitted_model_cannot_be_saved(spark, tmp_path):
    with pytest.raises(NotFittedError):
        DelayModel(["workload"]).save(spark, str(tmp_path / "model"))


def test_missing_report_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        mj.read_report(spark, str(tmp_path / "absent"), "x int")


def test_importance_ranks_and_share(spark, root):
    imp = mj.feature_importance(spark, root)
    rows = imp.orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(a["gain"] >= b["gain"] for a, b in zip(rows, rows[1:]))
    share = mj.importance_share(spark, root).first()["share_percent"]
    assert 0 < share <= 100


def test_stream_scores_equal_batch_scores(spark, root):
    batch = mj.score_requests_job(spark, root).select("request_id", "prediction", "lower", "upper")
    stream = mj.stream_score_requests_job(spark, root).select("request_id", "prediction", "lower", "upper")
    assert batch.count() == stream.count()
    assert batch.exceptAll(stream).count() == 0


def test_quantiles_hold_their_share_of_later_delays(spark, root):
    test = mj.trained(spark, root).table.where("split = 'test' AND delay_observed").select("unit_id", "ts", F.col("delay_minutes").alias("y"))
    rows = mj.fit_quantiles(spark, root).join(test, ["unit_id", "ts"])
    shares = rows.agg(*[F.avg((F.col("y") <= F.col(c)).cast("double")) for c in ("q10", "q50", "q90")]).first()
    assert all(abs(share - level) <= 0.1 for share, level in zip(shares, (0.1, 0.5, 0.9))), shares


def test_unfinished_training_is_not_read(spark, tmp_path):
    notes, folder = str(tmp_path / "notes"), tmp_path / "bundle"
    assert published(spark, notes) is None
    folder.mkdir()
    publish(spark, notes, str(folder))
    assert published(spark, notes) == str(folder)


def test_leaf_masks_reach_the_leaf_that_a_walk_reaches():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 5)).astype(np.float32)
    for leaves in (8, 150):  # more leaves than one mask has bits
        grown = boost(x, x[:, 0] * 3 + np.sin(4 * x[:, 1]), np.zeros(len(x)), None,
                      BoostParams(rounds=3, max_leaves=leaves, min_rows_per_leaf=5))
        nodes = [dict(zip(grown, row)) for row in zip(*grown.values())]
        at = {(n["tree"], n["node"]): n for n in nodes}
        got = Forest(nodes).values(x[:200])
        for row, values in zip(x[:200], got):
            for tree, value in enumerate(values):
                node = at[tree, 0]
                while node["feature"] >= 0:
                    node = at[tree, node["left"] + int(row[node["feature"]] > np.float32(node["threshold"]))]
                assert value == node["value"]


def test_training_keeps_vectors_of_drawn_and_validation_rows_alone(spark, monkeypatch):
    written = {}

    def write(df, path, *args, **kwargs):
        write_table(df, path, *args, **kwargs)
        written[path.rsplit("/", 1)[1].rsplit("-", 1)[0]] = spark.read.parquet(path)

    monkeypatch.setattr(bundle, "write_table", write)
    split = "CASE WHEN id < 4000 THEN 'train' WHEN id < 4300 THEN 'validation' ELSE 'test' END AS split"
    table = spark.range(5000).selectExpr("id AS unit_id", "id AS ts", "double(id % 7) AS workload", "double(id % 7) AS delay_minutes", split)
    model = DelayModel(["workload"], BoostParams(rounds=3, max_rows=500)).fit(table)
    counts = {r["split"]: r["count"] for r in written["model-inputs"].groupBy("split").count().collect()}
    assert set(counts) == {"train", "validation"} and counts["validation"] == 300 and 400 < counts["train"] < 600
    assert model.n_train == 4000


def test_models_are_grown_in_tasks_of_their_own(spark):
    rows = spark.range(400).selectExpr("concat('m', id % 4) AS model", "double(null) AS level", "id AS mark", "array(float(id)) AS x", "double(id) AS y",
                                       "0D AS start")
    places = fit_trees(rows, BoostParams(rounds=1)).select("model", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(places) == len({r["task"] for r in places}) == 4
