"""Distributed prefix sums that avoid moving the whole table to a single partition."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id

from mailtremor.llm.batches import lengths_to_offsets
from mailtremor.sources.scratch import materialize


def with_offsets(df: DataFrame, value_col: str, *order_by: Column | str) -> DataFrame:
    """Add an `offset` column holding the exclusive prefix sum of `value_col` in `order_by` order.

    Range partitioning evaluates `df` twice, so it should be cheap to compute. Each partition computes
    its own prefix sums, and only one total per partition is collected to the driver.
    """

    def add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            offsets = running_total + lengths_to_offsets(batch[value_col].to_numpy())
            running_total = offsets[-1]
            yield batch.append_column("offset", pa.array(offsets[:-1]))

    ranged = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("piece", spark_partition_id())
    )
    ranged = materialize(
        ranged.mapInArrow(
            add_offsets, ranged.withColumn("offset", lit(None).cast("long")).schema
        )
    )
    totals = (
        ranged.groupBy("piece")
        .agg(F.sum(value_col).alias("total"))
        .toArrow()
        .sort_by("piece")
    )
    base_offsets = pa.table(
        {
            "piece": totals["piece"],
            "earlier": lengths_to_offsets(totals["total"].to_numpy())[:-1],
        }
    )
    return ranged.join(
        broadcast(df.sparkSession.createDataFrame(base_offsets)), "piece"
    ).select(*df.columns, (col("offset") + col("earlier")).alias("offset"))
