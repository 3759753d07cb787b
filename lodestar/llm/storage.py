"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import new_work_dir


def stored(df: DataFrame, job: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The table is computed once, its lineage ends there, and losing an executor
    costs no rows because the files are not on its own disk.
    """
    path = f"{new_work_dir(df.sparkSession, job)}/table"
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, job: str) -> DataFrame:
    """``docs`` as ``(row, doc)``: each row in a struct ``doc``, beside a number of its own.

    The number is the ``doc_id`` where all rows have one of their own. Otherwise
    rows are numbered as they come, and stored, so that they keep their numbers
    however often they are read.
    """
    ids = F.col("doc_id").cast("long").alias("row")
    held = docs.groupBy(ids).agg(F.count("*").alias("n")).agg(F.max("n"), F.count_if(F.col("row").isNull())).first()
    if held[0] == 1 and not held[1]:
        return docs.select(ids, F.struct("*").alias("doc"))
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), job)
