"""File sinks with exact round trips: Parquet (partitioned), CSV with header, JSON records."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quaycast.session import save_mode

#: Timestamp text with microseconds, used both ways for CSV and JSON.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
FORMATS = ("parquet", "csv", "json")
#: Parquet settings for tables of hundreds of columns. A writer holds a dictionary per column and a whole row group; at
#: the usual sizes that takes over a gigabyte a task.
WIDE = {"parquet.dictionary.page.size": 1 << 16, "parquet.page.size": 1 << 18, "parquet.block.size": 1 << 25}


@contextmanager
def open_writers(spark: SparkSession, number: int):
    """Let each task keep the files of ``number`` partitions open, so that writes do not sort rows by partition."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(number + 1))  # at the limit itself Spark sorts what is left
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=(), options=None) -> None:
    """Write ``df`` to ``path``; unknown formats raise. A folder this run wrote before is
    replaced; any other existing folder is left alone and the write fails."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    w = df.write.mode(save_mode(path)).options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "parquet":
        w.parquet(path)
    elif fmt == "csv":
        w.option("header", True).option("timestampNTZFormat", TIMESTAMP_FORMAT).csv(path)
    else:
        w.option("timestampNTZFormat", TIMESTAMP_FORMAT).json(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_table` with a declared schema, columns in its order.
    A CSV or JSON row that does not fit the schema raises."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    r = spark.read.schema(schema).option("mode", "FAILFAST")
    if fmt == "parquet":
        df = r.parquet(path)
    elif fmt == "csv":
        df = r.option("header", True).option("timestampNTZFormat", TIMESTAMP_FORMAT).csv(path)
    else:
        df = r.option("timestampNTZFormat", TIMESTAMP_FORMAT).json(path)
    return df.select(*schema.fieldNames())
