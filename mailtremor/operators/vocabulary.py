"""Vocabulary comparisons between months, computed from monthly counts (`month`, `token`, `freq`)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    ln,
    log2,
    size,
    when,
)

from mailtremor.operators.joins import broadcast_if_small
from mailtremor.operators.ranking import get_top_n
from mailtremor.operators.trends import month_totals
from mailtremor.sources.scratch import materialize, materialize_and_measure


def compute_vocabulary_drift(counts: DataFrame) -> DataFrame:
    """Compute each month's `tokens` and `new_tokens` counts and its `divergence` from `prev_month`.

    Uses Jensen-Shannon divergence, in bits. It is exactly 1 for months with disjoint vocabularies
    and each shared token reduces it, so absent tokens do not need zero-filled rows.
    """
    counts = materialize(counts)
    month_window = Window.orderBy("month")
    totals = month_totals(counts).withColumns(
        {
            "prev_month": lag("month").over(month_window),
            "prev_tokens": lag("month_tokens").over(month_window),
        }
    )
    token_window = Window.partitionBy("token").orderBy("month")
    share = col("freq") / col("month_tokens")
    prev_share = col("last_freq") / col("prev_tokens")
    overlap = (
        share * log2((share + prev_share) / share)
        + prev_share * log2((share + prev_share) / prev_share)
    ) / 2
    total_overlap = F.sum(
        when(col("last_month") == col("prev_month"), overlap).otherwise(0.0)
    )
    return (
        counts.withColumns(
            {
                "last_month": lag("month").over(token_window),
                "last_freq": lag("freq").over(token_window),
            }
        )
        .join(broadcast_if_small(totals), "month")
        .groupBy("month", "prev_month")
        .agg(
            F.sum("freq").alias("tokens"),
            count_if(isnull("last_month")).alias("new_tokens"),
            when(isnotnull("prev_month"), greatest(1 - total_overlap, lit(0.0))).alias(
                "divergence"
            ),
        )
    )


def find_distinctive_tokens(counts: DataFrame, n: int = 20) -> DataFrame:
    """Return each month's top `n` tokens by TF-IDF `score`, treating each month as a document."""
    counts, metrics = materialize_and_measure(counts, months=size(collect_set("month")))
    scored = counts.withColumn(
        "months", count("*").over(Window.partitionBy("token")).cast("int")
    )
    scored = scored.withColumn(
        "score", F.round(col("freq") * ln(metrics["months"] / col("months")), 6)
    )
    ranked = get_top_n(scored, n, [desc("score"), "token"], by=["month"])
    return ranked.select("month", "rank", "token", "freq", "months", "score")
