"""Naive Bayes classification of messages by event phase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    dayofmonth,
    lit,
    ln,
    struct,
)

from mailtremor.operators.cleaning import explode_tokens
from mailtremor.operators.joins import ROWS_PER_TASK, HotKeys, broadcast_if_small
from mailtremor.operators.phases import build_phase_calendar
from mailtremor.settings import STUDY_YEARS
from mailtremor.sources.scratch import materialize_and_measure

HOLDOUT_MODULUS = 5

# Log ratios are summed as fixed-point integers, so predictions do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000


def classify_phases(
    mail: DataFrame,
    stop_list: DataFrame,
    phases: DataFrame,
    *,
    years: range = STUDY_YEARS,
    smoothing: float = 2.0,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each message that has tokens and a `phase`, with the phase `predicted` from its tokens alone.

    The model is naive Bayes over a message's distinct tokens, with uniform priors so that short phases
    get the same recall as long ones. A token's weight for a phase is the log ratio of its observed
    count to its expected count if it were independent of phase; `smoothing` is added to both, which
    downweights rare tokens. Mail from every fifth day of the month is `held_out` from training.
    """
    calendar = broadcast_if_small(build_phase_calendar(phases, years), cheap=True)
    phase_names = sorted({row.phase for row in calendar.collect()})
    labelled = mail.join(calendar, "date")
    labelled = labelled.withColumn(
        "held_out", dayofmonth("date") % HOLDOUT_MODULUS == 0
    )
    message_cols = ["file", "phase", "held_out"]
    tokens = explode_tokens(labelled, stop_list, message_cols, distinct=True)

    phase_cols = {name: f"in_{i}" for i, name in enumerate(phase_names)}
    train_count_exprs = (
        count_if(~col("held_out") & (col("phase") == name)).alias(column)
        for name, column in phase_cols.items()
    )
    counts, metrics = materialize_and_measure(
        tokens.groupBy("token").agg(count("*").alias("messages"), *train_count_exprs),
        commonest=F.max("messages"),
        **{column: F.sum(column) for column in phase_cols.values()},
    )
    trained_cols = {
        name: column for name, column in phase_cols.items() if metrics[column]
    }
    if not trained_cols:
        return (
            tokens.select(message_cols)
            .distinct()
            .withColumn("predicted", lit(None).cast("string"))
        )

    marginal_prob = sum(col(column) for column in trained_cols.values()) / sum(
        metrics[column] for column in trained_cols.values()
    )
    ratios = {
        column: (col(column) + smoothing)
        / (marginal_prob * metrics[column] + smoothing)
        for column in trained_cols.values()
    }
    log_ratios = counts.select(
        "token",
        *(
            (ln(ratio) * _FIXED_POINT_SCALE).cast("long").alias(column)
            for column, ratio in ratios.items()
        ),
    )
    hot_keys = HotKeys.among(
        counts.select("token", "messages"), metrics["commonest"], rows_per_task
    )
    scores = array(
        *(
            struct(F.sum(column).alias("score"), lit(name).alias("phase"))
            for name, column in trained_cols.items()
        )
    )
    return (
        hot_keys.join(tokens, log_ratios, "token", spread_by="file")
        .groupBy(message_cols)
        .agg(array_max(scores)["phase"].alias("predicted"))
    )
