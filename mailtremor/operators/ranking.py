"""Per-group ranking that avoids shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from mailtremor.operators.joins import broadcast_if_small
from mailtremor.sources.scratch import materialize

_GROUP_LIMIT_CONFIG_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def get_top_n(
    df: DataFrame, n: int, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` rows per group, or overall if `by` is empty, with a 1-based `rank`.

    Each task limits its rows to `n` per group before the shuffle. Spark only applies this optimization
    up to a configured threshold, so a larger `n` falls back to `rank_rows`.
    """
    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_CONFIG_KEY)):
        ranked = rank_rows(df, order_by, by)
    else:
        candidates = df if by else df.orderBy(*order_by).limit(n)
        ranked = candidates.withColumn(
            "rank", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    return ranked.filter(col("rank") <= n)


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    *,
    pieces: int | None = None
) -> DataFrame:
    """Add a 1-based `rank` within each group, scaling to groups of any size.

    Rows are range-partitioned into `pieces` partitions (Spark chooses the number by default), so a large
    group spans many of them. A row's rank is its position among the group's rows in its partition plus
    the group's row count in preceding partitions.
    """
    df, sort_keys = df.drop("rank"), [*by, *order_by]
    # Range partitioning reads its input twice: once to sample the boundaries and once to shuffle the rows.
    partitioned = materialize(df).repartitionByRange(
        *([pieces] if pieces else []), *sort_keys
    )
    indexed = materialize(
        partitioned.sortWithinPartitions(*sort_keys).withColumns(
            {"piece": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    preceding_partitions = (
        Window.partitionBy(*by)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = coalesce(F.sum("size").over(preceding_partitions), lit(0))
    offsets = (
        indexed.groupBy(*by, "piece")
        .agg(count("*").alias("size"), F.min("place").alias("start"))
        .select(
            struct(*by, "piece").alias("part"),
            (preceding_count - col("start") + 1).alias("offset"),
        )
    )
    # A struct join key is null-safe, so groups with a null key are retained.
    return (
        indexed.withColumn("part", struct(*by, "piece"))
        .join(broadcast_if_small(offsets), "part")
        .select(*df.columns, (col("place") + col("offset")).cast("int").alias("rank"))
    )
