"""Boosted delay models: fitting on bounded samples, choice of rounds on all validation rows.

One model is one group of rows: Spark draws each model's sample, and one task per model grows its trees, so the
mean model, the quantile levels or the models of many cut-off dates are fitted side by side. The validation loss
of every round is then taken over all validation rows in one distributed pass, and the patience rule picks the
number of rounds from it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaycast.models.trees import TREE_SCHEMA, Forest, boost

QUANTILE_LEVELS = (0.1, 0.5, 0.9)
#: Partitions that models are dealt to by name, many more than models, so that few share a task.
MODEL_PARTITIONS = 128


@dataclass
class BoostParams:
    """Settings of the delay models (shared by the mean and the quantile models)."""
    rounds: int = 200
    learning_rate: float = 0.05
    max_leaves: int = 31
    feature_fraction: float = 0.8
    row_fraction: float = 0.8
    resample_every: int = 5       # rounds between draws of rows
    min_rows_per_leaf: int = 20
    patience: int = 50
    seed: int = 42
    levels: tuple = QUANTILE_LEVELS
    max_bins: int = 32
    max_rows: int = 10_000        # training rows that one model's trees are grown on, drawn by hash

    def check(self) -> None:
        levels = set(self.levels)
        if levels and not ({0.1, 0.9} <= levels or 0.5 in levels):
            raise ValueError("quantile levels need both 0.1 and 0.9, or 0.5, to form an interval")


def feature_value(c: str, present=None) -> Column:
    """A model input column; missing, NULL or NaN values are 0.0."""
    if present is not None and c not in present:
        return F.lit(0.0)
    return F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))


def feature_vector(features, present=None) -> Column:
    return F.array(*[feature_value(c, present).cast("float") for c in features])


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of an array column of equal lengths as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def patience_stop(curve, patience: int):
    """``(best, stopped_at)``: 1-based round of the lowest value (ties to the earlier round) and the
    round after which training stops (``patience`` rounds without improvement, or the last)."""
    best, best_val = 0, math.inf
    for i, v in enumerate(curve, start=1):
        if v < best_val:
            best, best_val = i, v
        elif i - best >= patience:
            return best, i
    return best, len(curve)


def is_drawn(rows: Column, max_rows: int) -> Column:
    """Whether a row, by the hash of its ``mark``, is among about ``max_rows`` drawn of ``rows``, or of all if there are
    fewer. The same rows are drawn whatever the partitioning."""
    return F.pmod(F.xxhash64("mark"), F.lit(1_000_000)) * rows < F.lit(max_rows * 1_000_000)


def fit_trees(rows: DataFrame, params: BoostParams) -> DataFrame:
    """Trees of every model in ``rows``: columns model, level (NULL: squared loss), mark, x (features), y and
    start, already drawn by :func:`is_drawn`. Returns a table of trees; a model without rows has none."""
    def fit(group: pa.Table) -> pa.Table:
        group = group.sort_by("order")
        y, start = group["y"].to_numpy(), group["start"].to_numpy()
        trees = boost(matrix(group["x"]), y, start, group["level"][0].as_py(), params)
        names = pa.array([group["model"][0].as_py()] * len(trees["tree"]))
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.float32(), pa.int32(), pa.float64(), pa.float64(), pa.int64()]
        return pa.table({"model": names, **{k: pa.array(v, t) for (k, v), t in zip(trees.items(), kinds)}})

    drawn = rows.select("model", F.col("level").cast("double").alias("level"), F.xxhash64("mark").alias("order"), "x", "y", "start")
    # Samples are small, so Spark would merge them into one or two tasks, which grow one model after the other.
    return drawn.repartition(MODEL_PARTITIONS, "model").groupBy("model").applyInArrow(fit, TREE_SCHEMA)


def forests(trees: DataFrame) -> dict[str, Forest]:
    """Trees by model name. Their number is bounded by models times rounds times leaves."""
    nodes: dict[str, list] = {}
    for r in trees.drop("gain", "n").collect():
        nodes.setdefault(r["model"], []).append(r)
    return {name: Forest(rows) for name, rows in nodes.items()}


def loss_curves(rows: DataFrame, models: dict[str, Forest]) -> dict[str, list[float]]:
    """Mean loss of every model after 1, 2, ... rounds over all of its ``rows`` (columns as in
    :func:`fit_trees`): squared error, or pinball loss where a level is given."""
    def losses(batches):
        for batch in batches:
            names = batch.column("model").to_numpy(zero_copy_only=False)
            x, y, start = matrix(batch.column("x")), batch.column("y").to_numpy(), batch.column("start").to_numpy()
            level = batch.column("level").to_numpy(zero_copy_only=False).astype(float)
            for name in np.unique(names):
                at = np.flatnonzero(names == name)
                off = (y - start)[at, None] - models[name].values(x[at]).cumsum(1)
                q = level[at[0]]
                total = (off ** 2 if np.isnan(q) else np.maximum(q * off, (q - 1) * off)).sum(0)
                yield pa.RecordBatch.from_pydict({"model": [name], "n": pa.array([len(at)], pa.int64()),
                                                  "losses": pa.array([total])})

    known = rows.where(F.col("model").isin(list(models))).select("model", F.col("level").cast("double").alias("level"), "x", "y", "start")
    parts = known.mapInArrow(losses, "model string, n bigint, losses array<double>")
    sums = parts.select("model", "n", F.posexplode("losses").alias("round", "loss")).groupBy("model", "round").agg(
        (F.sum("loss") / F.sum("n")).alias("loss"))
    curves: dict[str, dict] = {}
    for r in sums.collect():
        curves.setdefault(r["model"], {})[r["round"]] = r["loss"]
    return {name: [c[k] for k in range(1, len(c))] for name, c in curves.items()}


def score_by_model(models: dict[str, Forest], rounds: dict[str, int], model: Column, x: Column) -> Column:
    """Forecast of each row by the model that ``model`` names; NULL where there is none."""
    def score(names: pa.Array, xs: pa.Array) -> pa.Array:
        names = names.to_numpy(zero_copy_only=False)
        out = np.full(len(names), np.nan)
        for name in {n for n in names if n in models}:
            at = np.flatnonzero(names == name)
            out[at] = models[name].values(matrix(xs)[at], rounds[name]).sum(1)
        return pa.array(out, from_pandas=True)

    return F.arrow_udf(score, "double")(model, x)
