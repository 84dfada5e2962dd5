"""The delay model bundle: feature list, boosted trees per model, residual spread, interval margins.

Scoring adds ``prediction`` and the repaired interval to any DataFrame holding the feature columns; every row is
scored on its own, so batch and streaming scores are identical and do not depend on partitioning. The bundle is
kept as tables on shared storage: the trees, the margins, and one row of settings, which is written last.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaycast.models.boosting import (BoostParams, feature_vector, fit_trees, forests, is_drawn, loss_curves, matrix,
                                      patience_stop)
from quaycast.models.trees import Forest
from quaycast.session import new_run_path, save_mode
from quaycast.sources.files import write_table

Z_80 = 1.96
MEAN = "mean"


class NotFittedError(RuntimeError):
    """Raised when an unfitted bundle is used or saved."""


@dataclass
class Rounds:
    """How many rounds of a model count, and the validation loss that decided it."""
    best: int
    trained: int
    curve: list = field(default_factory=list)


def level_name(level: float) -> str:
    return f"q{round(level * 100):02d}"


class DelayModel:
    def __init__(self, features=None, params: BoostParams | None = None, target: str = "delay_minutes"):
        self.features = list(features or [])
        self.params = params or BoostParams()
        self.target = target
        self.forests: dict[str, Forest] = {}
        self.rounds: dict[str, Rounds] = {}
        self.trees: DataFrame | None = None
        self.margins: DataFrame | None = None
        self.residual_std: float | None = None
        self.n_train: int | None = None

    @property
    def fitted(self) -> bool:
        return MEAN in self.forests

    def _require(self):
        if not self.fitted:
            raise NotFittedError("the delay model has not been fitted")

    def fit(self, table: DataFrame, keys=("unit_id", "ts")) -> "DelayModel":
        """Fit on a feature table with a ``split`` column (train / validation / test). ``keys`` name its rows.

        The mean model comes first; each quantile level then grows trees of its own on top of the mean forecast, so
        that the interval follows the level the mean model tracks."""
        self.params.check()
        spark, train = table.sparkSession, F.col("split") == "train"
        mark = F.struct(*[k for k in keys if k in table.columns] or self.features)
        known = table.where(F.col(self.target).isNotNull()).select(
            F.xxhash64(mark).alias("mark"), feature_vector(self.features).alias("x"), F.col(self.target).cast("double").alias("y"), "split")
        # Trees grow on the drawn rows and rounds are chosen on the validation rows, so only those are kept as vectors.
        drawn = train & is_drawn(F.lit(known.where(train).count()), self.params.max_rows)
        path = new_run_path(spark, "model-inputs")
        write_table(known.where(drawn | (F.col("split") == "validation")), path)
        inputs = spark.read.parquet(path)
        parts = [inputs.where(F.col("split") == s) for s in ("train", "validation")]
        self._fit(*[rows.select(F.lit(MEAN).alias("model"), F.lit(None).cast("double").alias("level"), "mark", "x", "y",
                                F.lit(0.0).alias("start")) for rows in parts])
        if self.params.levels:
            levels = F.explode(F.array(*[F.struct(F.lit(level_name(q)).alias("model"), F.lit(float(q)).alias("level"))
                                         for q in self.params.levels])).alias("l")
            self._fit(*[rows.select("mark", "x", "y", self._scores("x", [MEAN])[0].alias("start")).select("*", levels).select(
                "l.*", "mark", "x", "y", "start") for rows in parts])
        left = F.col("y") - self._scores("x", [MEAN])[0]
        spread = known.where(train).agg(F.stddev_pop(left).alias("sd"), F.count("*").alias("n")).first()
        self.residual_std, self.n_train = float(spread["sd"] or 0.0), int(spread["n"])
        return self

    def _fit(self, drawn: DataFrame, validation: DataFrame) -> None:
        """Grow the trees of each model on its ``drawn`` rows, and choose its rounds on its ``validation`` rows."""
        spark = drawn.sparkSession
        path = new_run_path(spark, "trees")
        write_table(fit_trees(drawn, self.params), path)
        trees = spark.read.parquet(path)
        self.trees = trees if self.trees is None else self.trees.unionByName(trees)
        grown = forests(trees)
        curves = loss_curves(validation, grown)
        for name, forest in grown.items():
            curve = curves.get(name, [])
            best, trained = patience_stop(curve, self.params.patience) if curve else (self.params.rounds,) * 2
            self.forests[name] = forest
            self.rounds[name] = Rounds(best, trained, curve[:trained])

    # scoring -------------------------------------------------------------------------------
    def _scores(self, x: str, names=None) -> Column:
        """Array of the mean forecast and the quantiles in the order of their levels, or of those ``names`` (the mean first)."""
        names = names or [MEAN, *[level_name(q) for q in sorted(self.params.levels) if level_name(q) in self.forests]]
        parts = [(self.forests[n], self.rounds[n].best) for n in names]

        def score(xs: pa.Array) -> pa.Array:
            if not len(xs):
                return pa.array([], pa.list_(pa.float64()))
            values = np.stack([forest.values(matrix(xs), best).sum(1) for forest, best in parts], 1)
            values[:, 1:] += values[:, :1]
            return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), pa.array(values.ravel()))

        return F.arrow_udf(score, "array<double>")(F.col(x))

    def interval(self, prediction: Column, quantiles: dict[float, Column]):
        """Bounds: q10..q90 when both exist, else q50 +- 1.96 sd, else prediction +- 1.96 sd;
        then ``lower = max(0, lower)`` and ``upper = max(lower, upper)``."""
        sd = F.lit(float(self.residual_std or 0.0) * Z_80)
        if 0.1 in quantiles and 0.9 in quantiles:
            lo, hi = quantiles[0.1], quantiles[0.9]
        elif 0.5 in quantiles:
            lo, hi = quantiles[0.5] - sd, quantiles[0.5] + sd
        else:
            lo, hi = prediction - sd, prediction + sd
        lower = F.greatest(F.lit(0.0), lo)
        return lower, F.greatest(lower, hi)

    def score_quantiles(self, df: DataFrame) -> DataFrame:
        """``df`` with ``prediction``, ``lower``, ``upper`` and a column per quantile level (q10, ...); features are
        read from its columns and absent ones count as 0.0."""
        self._require()
        out = df.withColumn("_x", feature_vector(self.features, set(df.columns))).withColumn("_s", self._scores("_x"))
        levels = [q for q in sorted(self.params.levels) if level_name(q) in self.forests]
        quantiles = {q: F.col("_s")[i + 1] for i, q in enumerate(levels)}
        lower, upper = self.interval(F.col("_s")[0], quantiles)
        return out.withColumns({"prediction": F.col("_s")[0], "lower": lower, "upper": upper,
                                **{level_name(q): c for q, c in quantiles.items()}}).drop("_x", "_s")

    def score(self, df: DataFrame) -> DataFrame:
        """``df`` with ``prediction``, ``lower`` and ``upper``."""
        return self.score_quantiles(df).drop(*[level_name(q) for q in self.params.levels])

    # persistence ---------------------------------------------------------------------------
    def metadata(self) -> dict:
        return {"features": self.features, "target": self.target, "params": asdict(self.params),
                "rounds": {name: asdict(r) for name, r in self.rounds.items()},
                "residual_std": self.residual_std, "n_train": self.n_train, "margins": self.margins is not None}

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the bundle under ``path``; an unfitted bundle fails. A bundle this run saved
        there before is replaced; any other existing folder is left alone and the save fails."""
        self._require()
        mode = save_mode(path)
        self.trees.coalesce(1).write.mode(mode).parquet(f"{path}/trees")
        if self.margins is not None:
            self.margins.coalesce(1).write.mode(mode).parquet(f"{path}/margins")
        meta = json.dumps(self.metadata())
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode(mode).parquet(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DelayModel":
        meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
        params = meta["params"]
        params["levels"] = tuple(params["levels"])
        m = cls(meta["features"], BoostParams(**params), meta["target"])
        m.trees = spark.read.parquet(f"{path}/trees")
        m.forests = forests(m.trees)
        m.rounds = {name: Rounds(**r) for name, r in meta["rounds"].items()}
        m.residual_std, m.n_train = meta["residual_std"], meta["n_train"]
        if meta["margins"]:
            m.margins = spark.read.parquet(f"{path}/margins")
        return m


def best_val_rmse(model: DelayModel) -> float:
    mean = model.rounds[MEAN]
    return math.sqrt(mean.curve[mean.best - 1]) if mean.curve else math.nan
