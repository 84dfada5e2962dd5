"""Training, scoring and reporting jobs of the delay forecaster.

Training data: clean readings, forward-then-backward filled per unit, engineered features, the
first eight rows of each unit dropped, and a chronological 70/15/15 split per unit. The feature
table is written once (partitioned by split) and every model job reads it. A trained bundle is
saved beside it and reused by later jobs over the same tables and the same code.
"""

from __future__ import annotations

import hashlib
import inspect
import json
from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaycast.models import boosting, bundle as bundle_mod, trees as trees_mod
from quaycast.models.boosting import BoostParams
from quaycast.models.bundle import DelayModel, best_val_rmse
from quaycast.models.importance import feature_importance as importance_table
from quaycast.models.backtest import walk_forward_forecasts
from quaycast.models.calibration import calibrated, terminal_margins
from quaycast.operators import allocate as alloc, curate, features as feat, fill, refresh, series
from quaycast.operators.asof import request_features
from quaycast.operators.curate import clean_readings
from quaycast.operators.features import engineer_features, feature_columns, utilization_features
from quaycast.operators.fill import carry_forward, fill_forward
from quaycast.operators.joins import join_null_safe
from quaycast.operators.metrics import regression_metrics
from quaycast.operators.requests import STATE_FIELDS, valid_requests, validate_requests
from quaycast.operators.rules import hourly_costs, rule_in_force
from quaycast.operators.series import SPLITS, temporal_split
from quaycast.reports import evaluation as ev, interpret as ip
from quaycast.session import named_run, publish, published, run_name, save_mode, shared_dir, table_digest, work_path
from quaycast.sources.files import WIDE, open_writers, write_table
from quaycast.sources.tables import MEASURES, read_table

_TRAINED: dict = {}


def training_features(clean: DataFrame) -> DataFrame:
    """Feature table of every unit with ``row_index``, ``split`` and ``delay_observed``, which tells delays that were
    received from filled ones."""
    filled = fill_forward(clean.withColumn("delay_observed", F.col("delay_minutes").isNotNull()), MEASURES)
    # Rows are split while they are narrow.
    feats = engineer_features(temporal_split(filled.drop("source", "ingested_at", "note"), warmup=max(feat.DEFAULT_LAGS)))
    return feats.select(*[c for c in feats.columns if c not in ("row_index", "split")], "row_index", "split")


def build_feature_table(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the feature table under ``path`` partitioned by split and return it as written.

    A file per split is open at a time, as sorting rows this wide would take most of a task's memory."""
    with open_writers(spark, len(SPLITS)):
        write_table(training_features(clean_readings(read_table(spark, root, "readings"))), path,
                    partition_by=["split"], options=WIDE)
    return spark.read.parquet(path)


def feature_table_build(spark: SparkSession, root: str) -> DataFrame:
    return build_feature_table(spark, root, work_path(spark, "feature_table_build", root))


def code_signature(params: BoostParams) -> str:
    """Digest of the training settings and code, so a saved bundle is reused only when both match."""
    h = hashlib.sha1(json.dumps(asdict(params), sort_keys=True).encode())
    for mod in (boosting, bundle_mod, trees_mod, curate, feat, fill, series):
        h.update(inspect.getsource(mod).encode())
    h.update(inspect.getsource(training_features).encode())
    return h.hexdigest()[:12]


#: Columns of the written predictions table, the input of every evaluation and report.
PREDICTION_COLUMNS = ["unit_id", "terminal_id", "ts", "split", "delay_minutes", "delay_observed", "prediction", "lower",
                      "upper"]


class Trained:
    """A trained bundle with its feature table and the predictions of every kept reading.

    Readings are scored once, when the model is trained; evaluations and reports read the written predictions."""

    def __init__(self, model: DelayModel, table: DataFrame, predictions: DataFrame, model_path: str):
        self.model, self.table, self.predictions, self.model_path = model, table, predictions, model_path

    def scored(self) -> DataFrame:
        return self.predictions


def _train_into(spark: SparkSession, root: str, params: BoostParams, base: str):
    model_path, table_path = f"{base}/model", f"{base}/features"
    table = build_feature_table(spark, root, table_path)
    model = DelayModel(feature_columns(table), params).fit(table)
    write_table(model.score(table).select(*PREDICTION_COLUMNS), f"{base}/predictions")
    scored = spark.read.parquet(f"{base}/predictions")
    model.margins = terminal_margins(scored.where("split = 'validation' AND delay_observed"))
    model.save(spark, model_path)
    return Trained(model, table, scored, model_path)


def trained(spark: SparkSession, root: str, params: BoostParams | None = None) -> Trained:
    """Train (or reuse) the delay model on the tables under ``root``.

    A model is trained in a folder of the run. Without a named run it is published when it is complete: a note
    names its folder per code signature and state of the readings, and later runs over unchanged readings load it. A
    run that stopped half-way leaves no note, so it is never read. A named run (``spark.quaycast.run``) always
    trains afresh."""
    params = params or BoostParams()
    sig = code_signature(params)
    state = table_digest(spark, [f"{root}/readings.parquet"])
    key = (root, state, sig, run_name(spark))
    if key in _TRAINED:
        return _TRAINED[key]
    own = work_path(spark, f"delay_model/{sig}-{state}", root)
    notes = f"{shared_dir(spark)}/quaycast/models/{sig}/{state}"
    found = None if named_run(spark) else published(spark, notes)
    if found:
        out = Trained(DelayModel.load(spark, f"{found}/model"), spark.read.parquet(f"{found}/features"),
                      spark.read.parquet(f"{found}/predictions"), f"{found}/model")
    else:
        out = _train_into(spark, root, params, own)
        if not named_run(spark):
            publish(spark, notes, own)
    _TRAINED[key] = out
    return out


def training_job(spark: SparkSession, root: str) -> DataFrame:
    """Train end to end, save the bundle and both reports, return the scored kept readings."""
    t = trained(spark, root)
    scored = t.scored()
    imp = importance_table(spark, t.model_path, t.model.features, t.model.rounds["mean"].best)
    base = work_path(spark, "training_job", root)
    write_report(ev.evaluation_report(scored, imp), f"{base}/evaluation_report")
    write_report(ev.interpretation_report(scored, imp), f"{base}/interpretation_report")
    return scored.select("unit_id", "ts", "split", "prediction", "lower", "upper")


def fit_regressor(spark: SparkSession, root: str) -> DataFrame:
    return trained(spark, root).scored().select("unit_id", "ts", "split", "prediction")


def early_stopping(spark: SparkSession, root: str) -> DataFrame:
    m = trained(spark, root).model
    return spark.createDataFrame([(m.rounds["mean"].best, best_val_rmse(m), m.rounds["mean"].trained)],
                                 "best_round int, best_val_rmse double, rounds_trained int")


def residual_std(spark: SparkSession, root: str) -> DataFrame:
    t = trained(spark, root)
    train = t.scored().where((F.col("split") == "train") & F.col("delay_minutes").isNotNull())
    return train.agg(F.count("*").alias("n_train"),
                     F.stddev_pop(F.col("delay_minutes") - F.col("prediction")).alias("residual_std"))


def fit_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = trained(spark, root)
    return t.model.score_quantiles(t.table).select("unit_id", "ts", "q10", "q50", "q90")


def score_batch(spark: SparkSession, root: str) -> DataFrame:
    return trained(spark, root).scored().select("unit_id", "ts", "split", "prediction", "lower", "upper")


def evaluate_splits(spark: SparkSession, root: str) -> DataFrame:
    return ev.metrics_long(ev.split_metrics(trained(spark, root).scored()))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    t = trained(spark, root)
    return importance_table(spark, t.model_path, t.model.features, t.model.rounds["mean"].best)


def top_features(spark: SparkSession, root: str) -> DataFrame:
    return ip.top_features(feature_importance(spark, root))


def importance_share(spark: SparkSession, root: str) -> DataFrame:
    return ip.importance_share(feature_importance(spark, root))


def feature_families(spark: SparkSession, root: str) -> DataFrame:
    return ip.feature_families(feature_importance(spark, root))


def _test_metrics(scored: DataFrame) -> DataFrame:
    return regression_metrics(scored.where(F.col("split") == "test"), [], "delay_minutes", "prediction",
                              "lower", "upper")


def model_advice(spark: SparkSession, root: str) -> DataFrame:
    return ip.model_advice(_test_metrics(trained(spark, root).scored()), feature_importance(spark, root))


def evaluation_report(spark: SparkSession, root: str) -> DataFrame:
    return ev.evaluation_report(trained(spark, root).scored(), feature_importance(spark, root))


def interpretation_report(spark: SparkSession, root: str) -> DataFrame:
    return ev.interpretation_report(trained(spark, root).scored(), feature_importance(spark, root))


def combined_results(evaluation: DataFrame | None, interpretation: DataFrame | None) -> DataFrame:
    """Both reports side by side (either may be missing) with availability flags."""
    parts = []
    if evaluation is not None:
        parts.append(evaluation.select(F.lit(1).alias("_k"), F.struct("*").alias("evaluation")))
    if interpretation is not None:
        parts.append(interpretation.select(F.lit(1).alias("_k"), F.struct("*").alias("interpretation")))
    if not parts:
        raise ValueError("no report is available")
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "_k", "full")
    for name in ("evaluation", "interpretation"):
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None))
    return out.select(F.col("evaluation").isNotNull().alias("evaluation_available"),
                      F.col("interpretation").isNotNull().alias("interpretation_available"),
                      "evaluation", "interpretation")


def combined_results_job(spark: SparkSession, root: str) -> DataFrame:
    return combined_results(evaluation_report(spark, root), interpretation_report(spark, root))


def write_report(report: DataFrame, path: str) -> None:
    """Write a one-row report as JSON; replaces only a report this process wrote."""
    report.coalesce(1).write.mode(save_mode(path)).json(path)


def read_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a report written by :func:`write_report`; a missing report raises ``FileNotFoundError``."""
    try:
        return spark.read.schema(schema).json(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            raise FileNotFoundError(f"report not found: {path}") from e
        raise


def report_io(spark: SparkSession, root: str) -> DataFrame:
    """Write both reports as JSON, read them back with their schemas and return them combined."""
    ev_df, ip_df = evaluation_report(spark, root), interpretation_report(spark, root)
    base = work_path(spark, "report_io", root)
    write_report(ev_df, f"{base}/evaluation")
    write_report(ip_df, f"{base}/interpretation")
    return combined_results(read_report(spark, f"{base}/evaluation", ev_df.schema),
                            read_report(spark, f"{base}/interpretation", ip_df.schema))


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save the bundle to a new place, load it, and score the test split with the loaded copy."""
    t = trained(spark, root)
    path = work_path(spark, "model_roundtrip", root)
    t.model.save(spark, path)
    loaded = DelayModel.load(spark, path)
    test = t.table.where(F.col("split") == "test")
    return loaded.score(test).select("unit_id", "ts", "prediction", "lower", "upper")


# requests ----------------------------------------------------------------------------------

def score_requests(model: DelayModel, requests: DataFrame) -> DataFrame:
    """Validate requests, align them to the model's features (absent or NULL as 0.0) and score
    the valid ones: prediction, repaired interval, width and risk tier."""
    from quaycast.functions.tiers import risk_level
    scored = model.score(valid_requests(requests))
    width = F.col("upper") - F.col("lower")
    return scored.select("request_id", "prediction", "lower", "upper", width.alias("width"),
                         risk_level(width).alias("risk_level"))


def score_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Score requests with the saved bundle (loaded from storage) and write the rejects."""
    t = trained(spark, root)
    model = DelayModel.load(spark, t.model_path)
    requests = read_table(spark, root, "decision_requests")
    rejects = validate_requests(requests).where(~F.col("valid")).select("request_id", "reasons")
    write_table(rejects, work_path(spark, "score_requests", root) + "/rejects")
    return score_requests(model, requests)


def stream_score_requests_job(spark: SparkSession, root: str) -> DataFrame:
    from quaycast.streaming.score import score_stream
    t = trained(spark, root)
    base = work_path(spark, "stream_score_requests", root)
    return score_stream(spark, t.model_path, f"{root}/decision_requests.parquet", f"{base}/scores", f"{base}/rejects",
                        f"{base}/checkpoint")


def recommend_horizon_job(spark: SparkSession, root: str) -> DataFrame:
    """Multi-hour plan per valid request from model forecasts of its horizon states, at zero cost
    within the rule in force. The first state is the request's own, with every field it sent."""
    from quaycast.plans.decision_jobs import horizon_states
    model = trained(spark, root).model
    valid = valid_requests(read_table(spark, root, "decision_requests"))
    readings = read_table(spark, root, "readings").join(valid.select("unit_id").distinct(), "unit_id", "left_semi")
    clean = utilization_features(clean_readings(readings))
    states = horizon_states(valid, clean, [*STATE_FIELDS, "utilization_ratio", "resource_gap"])
    scored = model.score(states).groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("step", "prediction"))).alias("_s"))
    bounded = rule_in_force(valid, read_table(spark, root, "units"), read_table(spark, root, "allocation_rules"))
    plans = bounded.join(scored, "request_id").withColumn(
        "_zero", F.array_repeat(F.lit(0.0), F.col("horizon_hours")))
    plan = alloc.plan_horizon("_zero", "min_allocation", "max_allocation", "a0", "switching_penalty")
    return plans.select(
        "request_id", "horizon_hours", F.col("_s.prediction").alias("expected_delays"),
        plan["allocations"].alias("allocations"),
        F.element_at(plan["allocations"], 1).alias("recommended_first_allocation"),
        F.lit("optimal").alias("optimization_status"))


def walk_forward_backtest(spark: SparkSession, root: str, cutoffs: int = 3, horizon_days: int = 7,
                          params: BoostParams | None = None) -> DataFrame:
    """Retrain the mean model at ``cutoffs`` weekly cut-off dates before the end of the data and evaluate each on the
    following week, with the main model's settings. One row per cut-off; the last week ends with the last reading."""
    params = params or BoostParams()
    table = feature_rows(spark, root)
    last = table.agg(F.max("ts")).first()[0] + timedelta(microseconds=1)
    cuts = [last - timedelta(days=horizon_days * i) for i in range(cutoffs, 0, -1)]
    scored, rounds = walk_forward_forecasts(table, cuts, feature_columns(table), params)
    dates = spark.createDataFrame([(i, c, c + timedelta(days=horizon_days), rounds.get(str(i))) for i, c in enumerate(cuts, 1)],
                                  "cutoff int, start timestamp_ntz, evaluated_until timestamp_ntz, best_round int")
    metrics = regression_metrics(scored, ["cutoff"], "delay_minutes", "prediction", with_interval=False)
    return metrics.join(F.broadcast(dates), "cutoff").select(F.col("start").alias("cutoff"), "evaluated_until", "n", "mae", "rmse",
                                                             "mape", "best_round")


def walk_forward_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    return walk_forward_backtest(spark, root)


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Features of every kept reading from its own and earlier readings alone, written once for this run. A measure that
    no earlier reading holds stays NULL."""
    clean = clean_readings(read_table(spark, root, "readings"))
    known = carry_forward(clean.withColumn("delay_observed", F.col("delay_minutes").isNotNull()), MEASURES)
    path = work_path(spark, "causal_features", root)
    write_table(engineer_features(known.drop("source", "ingested_at", "note")), path, options=WIDE)
    return spark.read.parquet(path)


def forecast_drift(spark: SparkSession, root: str, params: BoostParams | None = None) -> DataFrame:
    """Forecast error per terminal and week of a walk-forward backtest, and whether it grows.

    Each week is forecast by a model trained on the readings before it. Errors count readings that came with a delay
    of their own. ``mae_slope`` is the least-squares slope of a terminal's error over its weeks."""
    table = feature_rows(spark, root)
    week = F.date_trunc("week", "ts").cast("timestamp_ntz")
    weeks = sorted(r[0] for r in table.select(week).distinct().collect())
    if len(weeks) < 2:
        return spark.createDataFrame([], DRIFT_SCHEMA)
    scored, _ = walk_forward_forecasts(table, weeks[1:], feature_columns(table), params or BoostParams())
    error = F.col("delay_minutes") - F.col("prediction")
    weekly = scored.where("delay_observed").groupBy("terminal_id", F.to_date(week).alias("week_start")).agg(
        F.count("*").alias("n_readings"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"))
    weekly = weekly.withColumn("_week", F.datediff("week_start", F.lit(weeks[0]).cast("date")) / 7)
    slopes = weekly.groupBy("terminal_id").agg(F.when(F.count("*") > 1, F.regr_slope("mae", "_week")).alias("mae_slope"))
    return join_null_safe(weekly, slopes, ["terminal_id"]).select(
        "terminal_id", "week_start", "n_readings", "mae", "rmse", "mae_slope", (F.col("mae_slope") > 0).alias("growing"))


DRIFT_SCHEMA = ("terminal_id bigint, week_start date, n_readings bigint, mae double, rmse double, mae_slope double, "
                "growing boolean")


def calibrate_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of the validation and test readings with the interval that held nine in ten validation delays of the
    terminal. The margins are those saved with the model."""
    t = trained(spark, root)
    margins = spark.read.parquet(f"{t.model_path}/margins")
    scored = t.scored().where("split != 'train'")
    return calibrated(scored, margins).select("unit_id", "ts", "terminal_id", "split", "prediction", "margin", "lower", "upper")


def request_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Answer each valid request from its unit's history: forecast with band, allocation, and delay and cost over the
    horizon.

    The saved model scores the request as the next reading of its unit, with all training features; with fewer than
    eight readings before it there is no forecast. Rejected requests are written with their reasons."""
    t = trained(spark, root)
    model = DelayModel.load(spark, t.model_path)
    requests = read_table(spark, root, "decision_requests")
    rejects = validate_requests(requests).where(~F.col("valid")).select("request_id", "reasons")
    write_table(rejects, work_path(spark, "request_decisions", root) + "/rejects")
    valid = valid_requests(requests)
    readings = read_table(spark, root, "readings").join(valid.select("unit_id").distinct(), "unit_id", "left_semi")
    scored = model.score(request_features(valid, clean_readings(readings)))
    enough = F.col("history_rows") >= 8
    forecast = scored.select("request_id", "history_rows", *[F.when(enough, F.col(c)).alias(c) for c in ("prediction", "lower", "upper")])
    bounded = rule_in_force(valid, read_table(spark, root, "units"), read_table(spark, root, "allocation_rules"))
    priced = alloc.attach_costs(bounded, hourly_costs(read_table(spark, root, "cost_forecasts"))).join(forecast, "request_id")
    allocation = F.least(F.greatest("a0", "min_allocation"), F.col("max_allocation"))
    delay = F.when(enough, F.greatest(F.lit(0.0), F.col("prediction") - alloc.SENSITIVITY * F.col("recommended_allocation")))
    return priced.withColumn("recommended_allocation", allocation).select(
        "request_id", "horizon_hours", "history_rows", "prediction", "lower", "upper", "recommended_allocation",
        (F.col("horizon_hours") * delay).alias("total_expected_delay"),
        (F.col("recommended_allocation") * F.aggregate("costs", F.lit(0.0), lambda a, c: a + c)).alias("total_action_cost"))


def refresh_feature_table(spark: SparkSession, root: str, days: int = 7, batches: int = 2) -> DataFrame:
    """Build the feature table from the readings received until ``days`` before the last one, then bring it up to date
    with the later ones in ``batches`` steps."""
    readings = read_table(spark, root, "readings")
    folder = work_path(spark, "refresh_feature_table", root)
    last = readings.agg(F.max("ingested_at")).first()[0]
    done = None
    for step in range(batches, -1, -1) if last else ():
        upto = last - timedelta(days=days) * step / batches
        refresh.apply_batch(spark, readings, folder, done, upto)
        done = upto
    return refresh.feature_table(spark, folder).select("unit_id", "ts", "reading_id", "position", "delay_minutes_lag_1",
                                                       "workload_lag_8", "workload_rolling_mean_6h")
