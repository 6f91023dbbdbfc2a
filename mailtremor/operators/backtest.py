"""Point-in-time backtesting: check whether the analysis would have warned of an event at each month end."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    desc,
    greatest,
    when,
)

from mailtremor.functions.dates import month_key, month_index, utc_date, year_of
from mailtremor.operators.cleaning import count_tokens
from mailtremor.operators.emails import (
    select_month_bodies,
    filter_by_months,
    filter_by_years,
)
from mailtremor.operators.keywords import (
    collect_keywords_by_month,
    score_keyword_sentences,
)
from mailtremor.operators.ranking import get_top_n
from mailtremor.operators.reports import filter_flagged_sentences
from mailtremor.operators.trends import (
    compute_point_in_time_accelerations,
    filter_trending_keywords,
)
from mailtremor.settings import DEFAULTS, EVENT_PHASE, WARNING_HORIZON_MONTHS, Settings
from mailtremor.sources.scratch import materialize, materialize_and_measure


def backtest_months(
    emails: DataFrame,
    stop_list: DataFrame,
    lexicon: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return `messages`, `keywords` and `findings` as of month end for each `month` of the study years.

    An email becomes available at the later of `date_time` and `stored_at`. Tokens are counted once
    and the counts are reused for all months.
    """
    available_month = month_key(utc_date(greatest("date_time", "stored_at")))
    study_emails = (
        filter_by_years(emails, settings.years)
        .withColumn("known", available_month)
        .filter(year_of("known") == col("year"))
    )
    accelerations = compute_point_in_time_accelerations(
        materialize(count_tokens(study_emails, stop_list, ["known", "month"])),
        settings.keyword_threshold,
    )
    candidates = accelerations.filter(
        (year_of("known") == col("year"))
        & (col("acceleration") > settings.keyword_threshold)
    )
    trends = get_top_n(
        candidates,
        settings.trends_per_year,
        [desc("acceleration"), "month", "token"],
        by=["known"],
    )
    keywords, metrics = materialize_and_measure(
        filter_trending_keywords(
            trends.filter("month = known"),
            settings.keyword_threshold,
            settings.non_keywords,
        ),
        months=collect_set("month"),
    )
    bodies = select_month_bodies(
        filter_by_months(emails, metrics["months"]).filter(
            available_month == col("month")
        )
    )
    findings = filter_flagged_sentences(
        score_keyword_sentences(bodies, keywords, lexicon), settings
    )

    calendar = pa.table(
        {
            "month": [
                f"{year:04}-{month:02}"
                for year in settings.years
                for month in range(1, 13)
            ]
        }
    )
    return (
        emails.sparkSession.createDataFrame(calendar)
        .join(
            study_emails.filter("month = known")
            .groupBy("month")
            .agg(count("*").alias("messages")),
            "month",
            "left",
        )
        .join(
            collect_keywords_by_month(keywords).withColumn(
                "keywords", array_join("keywords", ",")
            ),
            "month",
            "left",
        )
        .join(
            findings.groupBy("month").agg(count("*").alias("findings")), "month", "left"
        )
        .fillna({"messages": 0, "keywords": "", "findings": 0})
    )


def evaluate_warnings(
    months: DataFrame, phases: DataFrame, horizon: int = WARNING_HORIZON_MONTHS
) -> DataFrame:
    """Add `lead_months` to the event and classify each pre-event month's `outcome` by whether it has `findings`."""
    event_month_index = (
        phases.filter(col("phase") == EVENT_PHASE)
        .select(month_index(month_key(F.min("start_date"))))
        .scalar()
    )
    lead_months = col("lead_months")
    has_findings = col("findings") > 0
    outcome = when(
        lead_months > horizon, when(has_findings, "false_alarm").otherwise("quiet")
    ).when(lead_months > 0, when(has_findings, "hit").otherwise("miss"))
    return months.withColumn(
        "lead_months", event_month_index - month_index("month")
    ).withColumn("outcome", outcome)
