"""Exact percentiles per group without gathering a group in one task.

The percentile ``p`` of ``n`` sorted values is the value at position
``p * (n - 1)`` counted from 0, interpolated linearly between its two
neighbours.

Steps, all distributed:

1. Range-partition the values by ``(group, value)`` and sort within each
   partition; a large group spans many partitions.
2. Number the rows of each partition (``monotonically_increasing_id`` grows
   by one per row within a partition) and count rows per group and
   partition: a table of about (groups + partitions) rows.
3. Prefix-sum those counts per group to know which partition holds each
   target rank, and at which row.
4. Fetch just those rows (at most two per group and percentile) with a
   join against the small target table, broadcast when its counted size
   allows, and interpolate.

The numbered rows are materialised once (`materialize`), so both passes
read the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.operators.joins import BROADCAST_ROWS
from ridepulse.operators.lineage import materialize


# Values per range partition the search aims for when it picks the partition count.
ROWS_PER_PARTITION = 2_000_000


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                      partitions: int | None = None) -> DataFrame:
    """One row per group of ``keys`` with a column per entry of ``probs``.

    NULL values are ignored; groups with no values are absent.  Without an
    explicit ``partitions`` the sort uses one partition per
    `ROWS_PER_PARTITION` values, at most the session's shuffle partitions.
    ``df`` should be materialised (it is read more than once).
    """
    spark = df.sparkSession
    base = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if partitions is None:
        ceiling = int(spark.conf.get("spark.sql.shuffle.partitions"))
        partitions = max(1, min(ceiling, -(-base.count() // ROWS_PER_PARTITION)))
    parts = partitions
    # Materialised once, so the counting pass and the fetching pass see the
    # same partitions and row numbers.
    ordered = materialize(
        base.repartitionByRange(parts, *keys, "_v")
        .sortWithinPartitions(*keys, "_v")
        .select(*keys, "_v", F.spark_partition_id().alias("_pid"),
                F.monotonically_increasing_id().alias("_row"))
    )
    stats = ordered.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_row").alias("_first"))
    by_group = Window.partitionBy(*keys)
    stats = stats.select(
        *keys, "_pid", "_cnt", "_first",
        (F.sum("_cnt").over(by_group.orderBy("_pid")) - F.col("_cnt")).alias("_before"),
        F.sum("_cnt").over(by_group).alias("_n"),
    )
    wanted = F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(float(p)).alias("p"), F.lit(side).alias("side"))
        for name, p in probs.items() for side in (0, 1)
    ])
    targets = stats.select("*", F.explode(wanted).alias("_t")).select(
        *keys, "_pid", "_cnt", "_first", "_before", "_n",
        F.col("_t.name").alias("_name"), F.col("_t.side").alias("_side"),
        (F.col("_t.p") * (F.col("_n") - 1)).alias("_pos"),
    )
    rank = F.when(F.col("_side") == 0, F.floor("_pos")).otherwise(F.ceil("_pos")).cast("bigint")
    targets = targets.withColumn("_rank", rank).where(
        (F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_cnt"))
    ).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_pid").alias("_t_pid"),
        (F.col("_first") + F.col("_rank") - F.col("_before")).alias("_t_row"),
        "_name", "_side", (F.col("_pos") - F.floor("_pos")).alias("_frac"),
    )
    small = targets.count() <= BROADCAST_ROWS
    picks = ordered.join(
        F.broadcast(targets) if small else targets,
        [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
        + [F.col("_pid") == F.col("_t_pid"), F.col("_row") == F.col("_t_row")],
    )
    per_name = picks.groupBy(*keys, "_name").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_hi"),
        F.max("_frac").alias("_frac"),
    ).select(*keys, "_name", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).alias("_q"))
    return per_name.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_name") == name, F.col("_q"))).alias(name) for name in probs]
    )
