"""Compare emails across the phases before, during and after an event.

`phases` has one row per `phase` with an inclusive `start_date` and `end_date`. Phases may
overlap or leave gaps. Unpartitioned windows only ever run over one row per phase.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    make_date,
    min_by,
    sequence,
    size,
    struct,
    try_divide,
    var_samp,
    when,
    year,
)

from mailtremor.functions.dates import month_key, month_index, month_start
from mailtremor.operators.joins import broadcast_if_small
from mailtremor.operators.ranking import get_top_n
from mailtremor.settings import EVENT_PHASE, TRENDS_PER_YEAR
from mailtremor.sources.scratch import materialize_and_measure

PHASE_ORDER = ("start_date", "phase")


def join_phases(
    df: DataFrame, phases: DataFrame, date_col: Column | None = None
) -> DataFrame:
    """Join each row to every phase that contains its `date_col` (default `date`), adding the phase's columns.

    Phases are bucketed by calendar year, which turns the range join into an equi-join.
    """
    date_col = col("date") if date_col is None else date_col
    years = explode(sequence(year("start_date"), year("end_date")))
    phase_years = broadcast_if_small(phases.withColumn("phase_year", years), cheap=True)
    join_condition = (year(date_col) == col("phase_year")) & date_col.between(
        col("start_date"), col("end_date")
    )
    return df.join(phase_years, join_condition).drop("phase_year")


def build_phase_calendar(phases: DataFrame, years: range) -> DataFrame:
    """Return one row per `date` in the given years that falls in a `phase`, using the earliest phase on overlap."""
    first_date = greatest("start_date", make_date(lit(years[0]), lit(1), lit(1)))
    last_date = least("end_date", make_date(lit(years[-1]), lit(12), lit(31)))
    return (
        phases.filter(first_date <= last_date)
        .withColumn("date", explode(sequence(first_date, last_date)))
        .groupBy("date")
        .agg(F.min(struct(*PHASE_ORDER))["phase"].alias("phase"))
    )


def get_top_accelerations_by_phase(
    accelerations: DataFrame, phases: DataFrame, n: int = TRENDS_PER_YEAR
) -> DataFrame:
    """Return each phase's top `n` tokens by peak positive acceleration, with the month of the peak."""
    peaks = (
        join_phases(
            accelerations.filter(col("acceleration") > 0), phases, month_start("month")
        )
        .groupBy("phase", "token")
        .agg(
            F.min(struct(-col("acceleration"), "month", "freq", "acceleration")).alias(
                "peak"
            )
        )
        .select("phase", "token", "peak.month", "peak.freq", "peak.acceleration")
    )
    ranked = get_top_n(peaks, n, [desc("acceleration"), "token"], by=["phase"])
    return ranked.select("phase", "rank", "token", "month", "freq", "acceleration")


def compute_chi_square_by_token(
    phase_counts: DataFrame, alpha: float = 0.05
) -> DataFrame:
    """Run Pearson's chi-square test of whether each token's relative frequency differs between phases.

    `phase_counts` has one row per observed `phase` and `token` with its `freq`. A phase that lacks
    a token contributes exactly its expected count to the statistic, so zero-count rows are not needed.
    """
    counts, metrics = materialize_and_measure(
        phase_counts, tokens=F.sum("freq"), phases=size(collect_set("phase"))
    )
    total_tokens = metrics["tokens"] or 1
    degrees_of_freedom = metrics["phases"] - 1
    phase_totals = counts.groupBy("phase").agg(F.sum("freq").alias("phase_tokens"))
    observed = col("freq")
    phase_tokens = col("phase_tokens")
    overall_share = col("total") / total_tokens
    expected = phase_tokens * overall_share
    deviation = (
        F.sum((observed - expected) ** 2 / expected)
        + (total_tokens - F.sum(phase_tokens)) * overall_share
    )
    return (
        counts.withColumn("total", F.sum(observed).over(Window.partitionBy("token")))
        .join(broadcast_if_small(phase_totals), "phase")
        .groupBy("token", "total")
        .agg(
            coalesce(try_divide(deviation, 1 - overall_share), lit(0.0)).alias(
                "chi_square"
            ),
            F.min(struct(-observed / phase_tokens, "phase"))["phase"].alias(
                "top_phase"
            ),
        )
        .select(
            "token",
            col("total").alias("freq"),
            "chi_square",
            lit(degrees_of_freedom).alias("degrees"),
            (
                col("chi_square") > chi_square_critical_value(degrees_of_freedom, alpha)
            ).alias("significant"),
            "top_phase",
        )
    )


def chi_square_critical_value(degrees_of_freedom: int, alpha: float) -> float:
    """Return the chi-square statistic whose p-value is `alpha`, or infinity if `degrees_of_freedom` is below 1."""
    if degrees_of_freedom < 1:
        return math.inf

    def p_value(statistic: float) -> float:
        half = statistic / 2
        shapes = (k / 2 for k in range(degrees_of_freedom % 2, degrees_of_freedom, 2))
        series = sum(
            math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
            for shape in shapes
        )
        return series + (math.erfc(math.sqrt(half)) if degrees_of_freedom % 2 else 0.0)

    low, high = 0.0, float(degrees_of_freedom)
    while p_value(high) > alpha:
        high *= 2
    while not math.isclose(low, high, rel_tol=1e-13):
        mid = (low + high) / 2
        low, high = (mid, high) if p_value(mid) > alpha else (low, mid)
    return high


def compare_phase_sentiment(
    scored_sentences: DataFrame, phases: DataFrame
) -> DataFrame:
    """Compute Welch's `t` statistic on the `sentiment` of dated sentences for each (earlier, later) phase pair."""
    # Floating-point error can give a constant sample a nonzero variance, so check for that case explicitly.
    variance = when(F.min("sentiment") == F.max("sentiment"), 0.0).otherwise(
        var_samp("sentiment")
    )
    sample_stats = struct(
        "phase",
        count("*").alias("n"),
        avg("sentiment").alias("mean"),
        variance.alias("var"),
    )
    later_phases_window = Window.orderBy(*PHASE_ORDER).rowsBetween(
        1, Window.unboundedFollowing
    )
    return (
        join_phases(scored_sentences, phases)
        .groupBy(*PHASE_ORDER)
        .agg(sample_stats.alias("a"))
        .withColumn("later", collect_list("a").over(later_phases_window))
        .withColumn("b", explode("later"))
        .selectExpr(
            "a.phase AS phase_a",
            "b.phase AS phase_b",
            "a.n AS n_a",
            "b.n AS n_b",
            "a.mean AS mean_a",
            "b.mean AS mean_b",
            "IF(a.n > 1 AND b.n > 1, try_divide(b.mean - a.mean, sqrt(a.var / a.n + b.var / b.n)), NULL) AS t",
        )
    )


def compute_keyword_lead_times(
    keywords: DataFrame,
    keyword_sentiment: DataFrame,
    phases: DataFrame,
    event: str = EVENT_PHASE,
) -> DataFrame:
    """Return each keyword's first trending month, its mean sentiment then, and its lead time to the event in months.

    `keyword_sentiment` is the output of `keywords.aggregate_sentiment_by_keyword`.
    """
    event_month = (
        phases.filter(col("phase") == event)
        .select(month_key(F.min("start_date")))
        .scalar()
    )
    return (
        keywords.groupBy(col("token").alias("keyword"))
        .agg(
            F.min("month").alias("month"),
            min_by("acceleration", "month").alias("acceleration"),
            count("*").cast("int").alias("trend_months"),
        )
        .join(keyword_sentiment, ["keyword", "month"], "left")
        .withColumn("event_month", event_month)
        .select(
            "keyword",
            col("month").alias("first_month"),
            "acceleration",
            "trend_months",
            (month_index("event_month") - month_index("month")).alias("lead_months"),
            "mean_sentiment",
        )
    )
