"""Approximate aggregations using fixed-size sketches.

Each task reduces its rows to one sketch per group and only the sketches are shuffled, so the cost
after the scan is independent of both mail volume and vocabulary size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    substring,
    transform,
    zeroifnull,
)

from mailtremor.functions.dates import month_index
from mailtremor.operators.cleaning import word_rows
from mailtremor.operators.emails import drop_incomplete
from mailtremor.operators.joins import broadcast_if_small

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_PRECISION = 14

# At this capacity, the error in any count is at most 0.03% of the month's token occurrences, and any
# token missing from the sketch accounts for less than 0.05% of them.
FREQUENT_ITEMS_CAPACITY = 10_000

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def estimate_vocabulary_sizes(tokens: DataFrame) -> DataFrame:
    """Return total and approximate distinct token counts per month and per year, from `month`, `token` rows.

    Yearly sketches are unions of the monthly sketches, so the input is scanned once.
    """
    return (
        tokens.groupBy("month")
        .agg(
            count("*").alias("tokens"),
            hll_sketch_agg("token", HLL_PRECISION).alias("sketch"),
        )
        .withColumn("period", explode(array("month", substring("month", 1, 4))))
        .groupBy("period")
        .agg(
            F.sum("tokens").alias("tokens"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("vocabulary"),
        )
    )


def estimate_keyword_reach(mail: DataFrame, keywords: DataFrame) -> DataFrame:
    """Estimate distinct `senders` and cumulative `senders_so_far` for each keyword and month in which it occurs."""
    cumulative_window = Window.partitionBy("keyword").orderBy("month")
    return (
        word_rows(drop_incomplete(mail, ["sender"]), ["month", "sender"])
        .join(
            broadcast_if_small(keywords.select("token"), cheap=True),
            "token",
            "left_semi",
        )
        .groupBy(col("token").alias("keyword"), "month")
        .agg(hll_sketch_agg("sender", HLL_PRECISION).alias("sketch"))
        .select(
            "keyword",
            "month",
            hll_sketch_estimate("sketch").alias("senders"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "senders_so_far"
            ),
        )
    )


def find_heavy_hitters(tokens: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return tokens whose estimated `freq` is at least `min_share` of the monthly total, `month_tokens`."""
    return (
        _estimate_frequent_tokens(tokens)
        .select("month", inline("frequent").alias("token", "freq"), "month_tokens")
        .filter(col("freq") >= col("month_tokens") * min_share)
    )


def find_heavy_risers(
    tokens: DataFrame, first_month: str, min_share: float = 0.004
) -> DataFrame:
    """Return tokens with a large estimated `gain` over the previous calendar month.

    The gain must be at least `min_share` of `pair_tokens`, the total occurrences across both months.
    `first_month` is excluded because there is no earlier data to compare it with.
    """
    # The window is unpartitioned, but its input is only one sketch per month.
    prev_month_window = Window.orderBy(month_index("month")).rangeBetween(-1, -1)
    negated_prev_counts = transform(
        coalesce("frequent_before", array()),
        lambda entry: entry.withField("count", -entry["count"]),
    )
    return (
        _estimate_frequent_tokens(tokens)
        .withColumns(
            {
                "frequent_before": first("frequent").over(prev_month_window),
                "pair_tokens": col("month_tokens")
                + zeroifnull(first("month_tokens").over(prev_month_window)),
            }
        )
        .filter(col("month") > first_month)
        .select(
            "month",
            "pair_tokens",
            inline(concat("frequent", negated_prev_counts)).alias("token", "change"),
        )
        .groupBy("month", "token", "pair_tokens")
        .agg(F.sum("change").alias("gain"))
        .filter(col("gain") >= col("pair_tokens") * min_share)
        .select("month", "token", "gain", "pair_tokens")
    )


def estimate_sentiment_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Return each month's `sentences` count and approximate `sentiment` percentiles (`p05`, `p25`, etc.)."""
    quantiles = percentile_approx(
        "sentiment", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    columns = (
        quantiles[index].alias(f"p{percentile:02}")
        for index, percentile in enumerate(percentiles)
    )
    return scored.groupBy("month").agg(count("*").alias("sentences"), *columns)


def _estimate_frequent_tokens(tokens: DataFrame) -> DataFrame:
    top_k = expr(
        f"approx_top_k(token, {FREQUENT_ITEMS_CAPACITY}, {FREQUENT_ITEMS_CAPACITY})"
    )
    return tokens.groupBy("month").agg(
        count("*").alias("month_tokens"), top_k.alias("frequent")
    )
