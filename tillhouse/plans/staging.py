"""The five staging tables of a batch, written in place of the previous batch's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.reshape import STAGING
from tillhouse.session import local_rows


def write_staging(docs: DataFrame, root: str) -> DataFrame:
    """Write stg_* tables under root, replacing earlier content; rows read back per table.

    Staging keeps the arrival columns (src_file, rec_pos, item_pos), so later steps order by
    them instead of by physical row order.
    """
    spark = docs.sparkSession
    counts = []
    for name, stage in STAGING.items():
        path = f"{root.rstrip('/')}/{name}"
        stage(docs).write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return local_rows(spark, counts, "table_name string, rows bigint")
