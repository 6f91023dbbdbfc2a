"""Join helpers for large or skewed inputs: size-checked broadcasts, key salting and Bloom filters."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField

from mailtremor.sources.scratch import materialize, materialize_and_measure

MAX_BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 << 20
ROWS_PER_TASK = 100_000

_MAX_BLOOM_WORDS = BROADCAST_BYTES // 16


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, *, cheap: bool = False
) -> DataFrame:
    """Materialize a join input and add a broadcast hint only if it is within the row and byte limits.

    The executors measure its size during materialization. Larger inputs fall back to a shuffle join. An
    input that is `cheap` to recompute is not materialized; it is collected to the driver if small enough.
    """
    row_size_expr = " + ".join(_field_size_expr(field) for field in df.schema)
    within_limits = expr(
        f"count(*) <= {max_rows} AND coalesce(sum({row_size_expr}), 0) <= {BROADCAST_BYTES}"
    )
    if not cheap:
        materialized, metrics = materialize_and_measure(df, fits=within_limits)
        return broadcast(materialized) if metrics["fits"] else materialized
    collected = (
        df.limit(max_rows + 1)
        .agg(when(within_limits, collect_list(struct("*"))))
        .toArrow()[0][0]
    )
    if not collected.is_valid:
        return df
    return broadcast(
        df.sparkSession.createDataFrame(
            pa.Table.from_struct_array(collected.values), df.schema
        )
    )


def _field_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return "8L"
    return f"8L + coalesce(octet_length(CAST(`{field.name.replace('`', '``')}` AS STRING)), 0)"


@dataclass(frozen=True)
class HotKeys:
    """Skewed join keys with too many rows for one task, and the number of salt buckets (`slices`) for each."""

    slices: DataFrame | None

    @classmethod
    def among(
        cls,
        key_counts: DataFrame,
        largest: int | None,
        rows_per_task: int = ROWS_PER_TASK,
    ) -> "HotKeys":
        """Detect hot keys from a two-column DataFrame of keys and their row counts.

        `largest` is an upper bound on the counts. If it fits in one task, `key_counts` is never evaluated.
        """
        if largest is None or largest <= rows_per_task:
            return cls(None)
        # Capping the number of hot keys is safe: each key beyond the cap holds a negligible share of the rows.
        skewed_keys = key_counts.toDF("key", "size").filter(col("size") > rows_per_task)
        hot_keys = skewed_keys.orderBy(desc("size")).limit(MAX_BROADCAST_ROWS)
        num_buckets = ceil(col("size") / rows_per_task).alias("slices")
        return cls(broadcast_if_small(hot_keys.select("key", num_buckets)))

    @property
    def any(self) -> bool:
        return self.slices is not None

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        key: str,
        *,
        spread_by: str | None,
        how: str = "inner",
    ) -> DataFrame:
        """Perform a salted inner or left join on `key` that spreads each hot key across tasks.

        A hot key's rows in `skewed_df` are salted by the `spread_by` column, and its rows in `lookup_df` are
        replicated to every salt bucket. The salt is a hash, so partitioning is deterministic across task retries.
        """
        if self.slices is None:
            return skewed_df.join(lookup_df, key, how)
        hot_keys = self.slices.withColumnRenamed("key", key)
        num_buckets = coalesce("slices", lit(1))
        salted = skewed_df.join(hot_keys, key, "left").withColumn(
            "slice", pmod(xxhash64(spread_by), num_buckets)
        )
        replicated = lookup_df.join(hot_keys, key, "left").withColumn(
            "slice", explode(sequence(lit(0), num_buckets - 1))
        )
        return (
            salted.drop("slices")
            .join(replicated.drop("slices"), [key, "slice"], how)
            .drop("slice")
        )


def skew_join_summary(
    df: DataFrame,
    summary: DataFrame,
    key: str,
    *,
    spread_by: str | None,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to its `summary`, an aggregate with one row per `key` that includes the key's row `count`.

    The summary is materialized once, and its counts determine which keys are salted. If `spread_by`
    is None, rows with hot keys are read separately and joined by broadcast instead.
    """
    summary, metrics = materialize_and_measure(summary, largest=F.max("count"))
    hot_keys = HotKeys.among(
        summary.select(key, "count"), metrics["largest"], ROWS_PER_TASK
    )
    if spread_by is not None or not hot_keys.any:
        return hot_keys.join(df, summary, key, spread_by=spread_by, how=how)
    hot_summary = broadcast_if_small(
        summary.join(hot_keys.slices.withColumnRenamed("key", key), key, "left_semi")
    )
    return df.join(hot_summary, key).union(
        df.join(hot_summary, key, "left_anti").join(summary, key, how)
    )


def build_bloom_filter(keys: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a shuffle-free transform that keeps rows whose `key` is in `keys`, plus some false positives.

    The filter is a broadcast table of at most `_MAX_BLOOM_WORDS` 64-bit words; each key sets three bits in
    one word. The false positive rate is about 1% at ten million keys and rises with the number of keys.
    """
    hash_expr = f"xxhash64(`{key}`)"
    word_index = expr(f"pmod(shiftright({hash_expr}, 18), {_MAX_BLOOM_WORDS})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_table = broadcast(
        materialize(
            keys.groupBy(word_index.alias("bloom_word")).agg(
                bit_or(bitmask).alias("bloom_bits")
            )
        )
    )
    might_contain = (word_index == col("bloom_word")) & (
        bitmask.bitwiseAND(col("bloom_bits")) == bitmask
    )
    return lambda df: df.join(bloom_table, might_contain, "left_semi")
