"""Global ordering helpers that avoid a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import new_work_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def number_rows(df: DataFrame, order_col: str, name: str = "position") -> DataFrame:
    """Number rows 1..n in ascending ``order_col`` order without moving all rows to one task.

    Rows are range-partitioned and sorted inside each partition; the position
    is the partition's offset (a prefix sum over per-partition counts, one
    row per partition) plus the row's index within its partition. The ranged
    rows are stored first: planned twice, the ranges could be drawn differently.
    """
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n_parts, F.col(order_col))
        .sortWithinPartitions(order_col)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _ROW_BITS))
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS))
    )
    path = new_work_dir(spark, "number_rows")
    ordered.write.parquet(path)
    ordered = spark.read.schema(ordered.schema).parquet(path)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # One row per partition: a bounded table, safe to broadcast.
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + F.lit(1)).cast("int"))
        .drop("_mid", "_part", "_local", "_offset")
    )
