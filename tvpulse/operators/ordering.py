"""Ranks and positions without a one-partition window.

``Window.orderBy`` with no partition moves every row into one task.  Here the
rows are range-partitioned on the ordering, ranked inside each partition, and
shifted by the row counts of the earlier partitions.  Range partitioning
keeps equal keys together, so ties never straddle two partitions.

The partitioned rows are written once.  Ranks and counts then read the same
partitions; two shuffles would each sample range boundaries of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.session import materialize


def positions(df: DataFrame, order_by: list[Column], group_by: list[str] | None = None,
              kind: str = "row_number", name: str = "position",
              size_name: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column: row number or rank within ``group_by``.

    ``kind`` is ``row_number`` (gapless; ties broken arbitrarily, so pass a
    total order) or ``rank`` (ties share the lowest position).  With
    ``size_name`` the group's row count is added as well.
    """
    groups = list(group_by or [])
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *[F.col(g) for g in groups], *order_by)
                         .withColumn("_part", F.spark_partition_id()), "ranged")
    local_w = Window.partitionBy("_part", *groups).orderBy(*order_by)
    local_fn = F.row_number() if kind == "row_number" else F.rank()
    ranked_local = ranged.withColumn("_local", local_fn.over(local_w))
    counts = ranged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*groups).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    if size_name:
        offsets = offsets.withColumn(
            size_name, F.sum("_rows").over(Window.partitionBy(*groups)))
    keys = ["_part", *groups]
    offsets = offsets.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_offset",
                             *([size_name] if size_name else []))
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    out = ranked_local.join(offsets, same, "inner") \
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
    return out.drop("_local", "_offset", "_part", *[f"_key{i}" for i in range(len(keys))])
