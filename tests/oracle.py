"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["terminals", "allocation_rules", "units", "readings", "decision_requests", "cost_forecasts"]


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist")
                                         and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x))
                                           for x in r))


def close(a, b, tol=1e-7) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, root: str, sql: str, key=None, tol: float = 1e-7) -> list[str]:
    """List of differences between the Spark result and the reference SQL (empty when equal)."""
    got = spark_df.toPandas()
    want = duck(root, sql)
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns {list(got.columns)} != {list(want.columns)}")
        return problems
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    cols = list(got.columns)
    if key:
        gi = {tuple(r[cols.index(k)] for k in key): r for r in rows_of(got, cols)}
        wi = {tuple(r[cols.index(k)] for k in key): r for r in rows_of(want, cols)}
        for k in list(wi)[:]:
            if k not in gi:
                problems.append(f"missing key {k}")
            elif not close(gi[k], wi[k], tol):
                problems.append(f"key {k}: {gi[k]} != {wi[k]}")
            if len(problems) > 10:
                break
        extra = [k for k in gi if k not in wi]
        if extra:
            problems.append(f"{len(extra)} extra keys, e.g. {extra[:3]}")
    else:
        for a, b in zip(rows_of(got, cols), rows_of(want, cols)):
            if not close(a, b, tol):
                problems.append(f"{a} != {b}")
                if len(problems) > 10:
                    break
    return problems
