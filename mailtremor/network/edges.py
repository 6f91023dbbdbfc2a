"""Build edge lists from emails. Names are matched exactly; self-addressed emails and those missing a name are dropped."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    when,
)

from mailtremor.functions.dates import utc_date
from mailtremor.operators.emails import drop_incomplete
from mailtremor.operators.phases import PHASE_ORDER, join_phases


def with_undirected_pair(emails: DataFrame) -> DataFrame:
    """Filter to emails between two distinct named people and add their names in sorted order as `low` and `high`."""
    return (
        drop_incomplete(emails, ["sender", "recipient"])
        .filter(col("sender") != col("recipient"))
        .withColumns(
            {
                "low": least("sender", "recipient"),
                "high": greatest("sender", "recipient"),
            }
        )
    )


def build_contacts(emails: DataFrame) -> DataFrame:
    """Return one (`person`, `contact`) row in each direction for every pair of people linked by an email.

    `sent` and `received` count the person's messages to and from the contact. `first_sent` and
    `last_sent` are the timestamps of the earliest and latest message sent. A single aggregation covers
    both directions, so this also works on streaming DataFrames.
    """
    agg_exprs = []
    for side in ("low", "high"):
        is_sender = col("sender") == col(side)
        sent_at = when(is_sender, col("date_time"))
        agg_exprs += [
            count_if(is_sender).alias(f"{side}_sent"),
            F.min(sent_at).alias(f"{side}_first"),
            F.max(sent_at).alias(f"{side}_last"),
        ]
    return _explode_directions(
        with_undirected_pair(emails).groupBy("low", "high").agg(*agg_exprs)
    ).select(
        _select_by_direction("low", "high").alias("person"),
        _select_by_direction("high", "low").alias("contact"),
        _select_by_direction("low_sent", "high_sent").alias("sent"),
        _select_by_direction("high_sent", "low_sent").alias("received"),
        _select_by_direction("low_first", "high_first").alias("first_sent"),
        _select_by_direction("low_last", "high_last").alias("last_sent"),
    )


def build_directed_edges(emails: DataFrame) -> DataFrame:
    """Return one `schemas.EDGES` row per sender and recipient, with `mutual` set if the reverse edge exists."""
    return (
        build_contacts(emails)
        .filter(col("sent") > 0)
        .selectExpr(
            "person AS sender",
            "contact AS recipient",
            "sent AS messages",
            "first_sent",
            "last_sent",
            "received > 0 AS mutual",
        )
    )


def count_contact_changes(emails: DataFrame, phases: DataFrame) -> DataFrame:
    """Count each person's `contacts` per phase, and those `gained` and `lost` since the previous phase."""
    phases_with_next = phases.withColumn(
        "next_phase", lead("phase").over(Window.orderBy(*PHASE_ORDER))
    )
    # Each message marks its edge as `now` in its own phase and as `before` in the next phase.
    phase_edges = (
        join_phases(
            with_undirected_pair(emails), phases_with_next, utc_date("date_time")
        )
        .selectExpr(
            "low", "high", "stack(2, phase, true, next_phase, false) AS (phase, own)"
        )
        .dropna(subset="phase")
        .groupBy("phase", "low", "high")
        .agg(bool_or("own").alias("now"), bool_or(~col("own")).alias("before"))
    )
    return (
        phase_edges.withColumn("person", explode(array("low", "high")))
        .groupBy("phase", "person")
        .agg(
            count_if("now").alias("contacts"),
            count_if(~col("before")).alias("gained"),
            count_if(~col("now")).alias("lost"),
        )
    )


def _explode_directions(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("from_low", explode(lit([True, False])))


def _select_by_direction(from_low_col: str, from_high_col: str) -> Column:
    return expr(f"IF(from_low, {from_low_col}, {from_high_col})")
