"""Declared schemas of the port-operations tables and readers that enforce them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _D, _S, _I, _TS = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "terminals": _schema(("terminal_id", _L), ("terminal_code", _S), ("name", _S), ("region", _S),
                         ("local_tz", _S), ("berth_count", _I), ("opened_at", _TS)),
    "allocation_rules": _schema(("rule_id", _L), ("terminal_id", _L), ("min_allocation", _D),
                                ("max_allocation", _D), ("resource_limit_per_hour", _D),
                                ("switching_penalty", _D), ("unit_cost", _D), ("valid_from", _TS)),
    "units": _schema(("unit_id", _L), ("terminal_id", _L), ("unit_code", _S), ("kind", _S),
                     ("step_minutes", _I), ("capacity", _D), ("commissioned_at", _TS),
                     ("retired_at", _TS), ("description", _S)),
    "readings": _schema(("reading_id", _L), ("unit_id", _L), ("terminal_id", _L), ("ts", _TS),
                        ("workload", _D), ("resource_allocation", _D), ("congestion", _D),
                        ("planned_schedule", _D), ("delay_minutes", _D), ("source", _S),
                        ("ingested_at", _TS), ("note", _S)),
    "decision_requests": _schema(("request_id", _L), ("unit_id", _L), ("requested_at", _TS),
                                 ("workload", _S), ("resource_allocation", _S), ("congestion", _S),
                                 ("planned_schedule", _S), ("utilization_ratio", _D),
                                 ("resource_gap", _D), ("current_allocation", _D),
                                 ("horizon_hours", _I), ("client_version", _S)),
    "cost_forecasts": _schema(("forecast_id", _L), ("unit_id", _L), ("hour_start", _TS),
                              ("issued_at", _TS), ("action_cost", _D), ("currency", _S)),
}

#: Operating measures of a reading, in their canonical order.
MEASURES = ["workload", "resource_allocation", "congestion", "planned_schedule", "delay_minutes"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def require_columns(df: DataFrame, columns) -> DataFrame:
    """Fail, naming them, if any of ``columns`` is absent. Inspects the schema only; runs no job."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df
