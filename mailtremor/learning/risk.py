"""Monthly risk score for an upcoming major event, using only the data available in that month.

A single event is not enough to validate such a score. Until an event has been observed, it only measures
how anomalous a month is in the directions that are assumed to indicate risk.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, when

from mailtremor.functions.dates import month_key, month_index
from mailtremor.network.edges import with_undirected_pair
from mailtremor.operators.cleaning import count_tokens
from mailtremor.operators.sentiment import score_mail
from mailtremor.operators.trends import with_acceleration
from mailtremor.settings import (
    AFTERMATH_PHASE,
    EVENT_PHASE,
    MAX_SENTIMENT,
    WARNING_HORIZON_MONTHS,
)

# Maps each signal to the direction in which it is assumed to move before an event.
SIGNALS = {
    "keyword_jump": 1,
    "mean_sentiment": -1,
    "negative_share": 1,
    "new_tie_share": 1,
}

# Prior odds for an average month. Under the prior, one standard deviation in all signals adds 1 to the log-odds.
_PRIOR_ODDS = 1 / 9
_MAX_Z_SCORE = 4.0
_WEIGHT_TOLERANCE = 1e-9


def compute_monthly_signals(
    mail: DataFrame, stop_list: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Compute the `SIGNALS` for each `month` with mail. No signal depends on future mail or on raw volume.

    `keyword_jump` is the month's largest token acceleration divided by its total token count.
    `mean_sentiment` and `negative_share` aggregate its sentence scores, and `new_tie_share` is the share
    of its correspondent pairs that were not active in the previous month. A signal is null when it cannot
    be computed; the two month-over-month signals are also null if the previous month has no mail.
    """
    keyword_jumps = (
        with_acceleration(
            count_tokens(mail, stop_list), reset_each_year=False, zero_fill=True
        )
        .groupBy("month")
        .agg((F.max("acceleration") / F.sum("freq")).alias("keyword_jump"))
    )
    sentiment = (
        score_mail(mail, lexicon)
        .groupBy("month")
        .agg(
            avg("sentiment").alias("mean_sentiment"),
            avg((col("sentiment") <= MAX_SENTIMENT).cast("int")).alias(
                "negative_share"
            ),
        )
    )
    new_ties = (
        with_undirected_pair(mail)
        .select("low", "high", "month")
        .distinct()
        .withColumn("continued", _is_consecutive_month("low", "high"))
        .groupBy("month")
        .agg((1 - avg(col("continued").cast("int"))).alias("new_tie_share"))
    )
    month_over_month_cols = {
        name: when(_is_consecutive_month(), col(name))
        for name in ("keyword_jump", "new_tie_share")
    }
    return (
        keyword_jumps.join(sentiment, "month", "full")
        .join(new_ties, "month", "full")
        .withColumns(month_over_month_cols)
    )


def predict_monthly_risk(
    signals: DataFrame,
    phases: DataFrame,
    *,
    horizon: int = WARNING_HORIZON_MONTHS,
    min_history: int = 6
) -> DataFrame:
    """Add the label `near_event`, its predicted probability `risk`, and the running count `events_seen`.

    A month is labelled positive if an event starts within the next `horizon` months. Event and aftermath
    months are unlabelled: they are excluded from training and have a null risk. All other months are scored
    walk-forward, by a logistic regression trained on the earlier months whose label was already known. Risk is
    null until `min_history` of those are negative. The prior weights follow the assumed directions in `SIGNALS`.
    """
    # Safe to collect to the driver: there is one row per month, and the phases are reduced to month ranges.
    months = (
        signals.withColumn("number", month_index("month")).toArrow().sort_by("month")
    )
    month_indices = months["number"].to_numpy()
    signal_values = np.array([months[name].to_numpy() for name in SIGNALS]).T
    start_month, end_month = (
        month_index(month_key(date_col)) for date_col in ("start_date", "end_date")
    )
    phase_ranges = (
        phases.filter(col("phase").isin(EVENT_PHASE, AFTERMATH_PHASE))
        .select("phase", start_month, end_month)
        .distinct()
    )
    is_eligible = np.ones(len(month_indices), bool)
    lead_time = np.full(len(month_indices), np.inf)
    events_seen = np.zeros(len(month_indices), np.int32)
    for phase, start, end in phase_ranges.collect():
        is_eligible &= (month_indices < start) | (month_indices > end)
        if phase == EVENT_PHASE:
            lead_time = np.where(
                month_indices < start,
                np.minimum(lead_time, start - month_indices),
                lead_time,
            )
            events_seen += month_indices >= start

    near_event = lead_time <= horizon
    risk = np.full(len(month_indices), np.nan)
    for i in np.flatnonzero(is_eligible):
        train_mask = is_eligible & (
            month_indices + np.minimum(lead_time, horizon) <= month_indices[i]
        )
        if np.count_nonzero(train_mask & ~near_event) >= min_history:
            features = _standardize_features(
                signal_values, signal_values[train_mask & ~near_event]
            )
            risk[i] = _sigmoid(
                features[i]
                @ _fit_logistic_regression(features[train_mask], near_event[train_mask])
            )
    columns = {name: months[name] for name in signals.columns} | {
        "near_event": pa.array(near_event, mask=~is_eligible),
        "risk": pa.array(risk, mask=np.isnan(risk)),
        "events_seen": events_seen,
    }
    return signals.sparkSession.createDataFrame(pa.table(columns))


def _is_consecutive_month(*partition_cols: str) -> Column:
    previous_month = lag("month").over(
        Window.partitionBy(*partition_cols).orderBy("month")
    )
    return (month_index(previous_month) + 1).eqNullSafe(month_index("month"))


def _standardize_features(values: np.ndarray, baseline: np.ndarray) -> np.ndarray:
    """Return an intercept column and each signal's clipped z-score against `baseline`, or 0 where undefined."""
    baseline = np.ma.masked_invalid(baseline)
    z_scores = (
        (np.ma.masked_invalid(values) - baseline.mean(axis=0)) / baseline.std(axis=0)
    ).filled(0)
    return np.column_stack(
        [np.ones(len(values)), z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)]
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the MAP weights under a unit-variance Gaussian prior, or the prior mean if no label is positive."""
    weights = prior = np.array(
        [
            np.log(_PRIOR_ODDS),
            *(direction / len(SIGNALS) for direction in SIGNALS.values()),
        ]
    )
    # This is an upper bound on the Hessian of the loss, so every step is guaranteed to improve the fit.
    hessian_bound = features.T @ features / 4 + np.eye(len(prior))
    while labels.any():
        step = np.linalg.solve(
            hessian_bound,
            features.T @ (labels - _sigmoid(features @ weights)) - (weights - prior),
        )
        weights = weights + step
        if np.abs(step).max() < _WEIGHT_TOLERANCE:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
