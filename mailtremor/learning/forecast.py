"""Forecast each token's share of next month's text."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from mailtremor.functions.dates import month_index
from mailtremor.functions.text import tokenize_body
from mailtremor.operators.cleaning import drop_listed_tokens
from mailtremor.operators.joins import broadcast_if_small
from mailtremor.sources.scratch import materialize

DECAY_CANDIDATES = (0.1, 0.3, 0.5, 0.7, 0.85, 0.95)
BACKTEST_MONTHS = 6


def forecast_shares(mail: DataFrame, stop_list: DataFrame, target: str) -> DataFrame:
    """Return `last_share`, `actual_share` and `forecast_share` for each `token` seen before the `target` month.

    The forecast applies exponential smoothing to the token's monthly document frequency (the number of
    messages containing it). Unlike term frequency, this is robust to a single log that repeats a word.
    The decay is selected from `DECAY_CANDIDATES` by backtesting on the last few months before the target.
    """
    months_before_target = month_index(lit(target)) - month_index("month")
    usage = materialize(
        _aggregate_token_usage(
            mail.withColumn("age", months_before_target).filter("age >= 0"), stop_list
        )
    )
    monthly_totals = broadcast_if_small(
        usage.groupBy("age").agg(
            F.sum("freq").alias("all_freq"), F.sum("messages").alias("all_messages")
        )
    )
    usage = usage.join(monthly_totals, "age").withColumn(
        "share", col("freq") / col("all_freq")
    )
    totals_by_age = {
        row.age: row.all_messages for row in monthly_totals.filter("age > 0").collect()
    }
    decay = _select_best_decay(usage.filter("age > 0"), totals_by_age, DECAY_CANDIDATES)
    return (
        usage.groupBy("token")
        .agg(
            F.expr(_share_expr(1)).alias("last_share"),
            F.expr(_share_expr(0)).alias("actual_share"),
            F.expr(_forecast_expr(0, decay, totals_by_age)).alias("forecast_share"),
            F.max("age").alias("oldest"),
        )
        .filter("oldest > 0")
        .drop("oldest")
    )


def _aggregate_token_usage(mail: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Compute term frequency (`freq`) and document frequency (`messages`) per `age` and `token` in a single pass."""
    counts = (
        mail.select("age", tokenize_body("body").alias("words"))
        .selectExpr(
            "age",
            "stack(2, false, words, true, array_distinct(words)) AS (once, words)",
        )
        .select("age", "once", explode("words").alias("token"))
        .groupBy("age", "token")
        .agg(F.expr("count_if(NOT once) AS freq"), F.expr("count_if(once) AS messages"))
    )
    return drop_listed_tokens(counts, stop_list)


def _share_expr(age: int) -> str:
    return f"sum(IF(age = {age}, share, 0D))"


def _forecast_expr(age: int, decay: float, totals_by_age: dict[int, int]) -> str:
    """Build the SQL aggregate that forecasts a token's share in the month at `age` from the earlier months."""
    normalizer = sum(
        total * decay ** (past_age - age)
        for past_age, total in sorted(totals_by_age.items())
        if past_age > age
    )
    return f"sum(IF(age > {age}, messages * pow({decay}D, age - {age}), 0D)) / {normalizer or 1.0}D"


def _select_best_decay(
    usage: DataFrame, totals_by_age: dict[int, int], decays: Sequence[float]
) -> float:
    backtest_ages = sorted(totals_by_age)[:-1][:BACKTEST_MONTHS]
    if not backtest_ages:
        return decays[0]
    error_exprs = {
        f"error_{i}": " + ".join(
            f"abs({_forecast_expr(age, decay, totals_by_age)} - {_share_expr(age)})"
            for age in backtest_ages
        )
        for i, decay in enumerate(decays)
    }
    token_errors = usage.groupBy("token").agg(
        *(F.expr(expr).alias(name) for name, expr in error_exprs.items())
    )
    total_errors = token_errors.agg(*(F.sum(name) for name in error_exprs)).first()
    return decays[int(np.argmin(np.round(total_errors, 9)))]
