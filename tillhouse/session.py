"""Where jobs keep the data they write, under the cluster's shared checkpoint folder, and small local tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (or set on the SparkContext)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for checkpoints and tables"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_rows(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A few given rows as a table that is part of the plan, so reading it starts no Python worker."""
    fields = T.DataType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(fields.names)
    return spark.createDataFrame(pa.Table.from_arrays([pa.array(c) for c in columns], names=fields.names), fields)


def kept(df: DataFrame, name: str) -> DataFrame:
    """The rows of df, computed once and stored below the checkpoint root.

    For rows that several steps read: each step reads only its columns, and rows never have to be
    computed again because an executor ran short of memory.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
