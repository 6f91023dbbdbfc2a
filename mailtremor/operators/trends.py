"""Trend detection from month-over-month changes in token frequency.

The input is monthly counts: one row per observed `month` and `token` with its `freq`. A token's
time series has at most one row per month, so window sizes are independent of mail volume.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    octet_length,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
)

from mailtremor.functions.arrays import adjacent_pairs
from mailtremor.functions.dates import month_index, month_of_year, year_of
from mailtremor.operators.cleaning import drop_listed_tokens, with_tokens, word_rows
from mailtremor.operators.emails import drop_incomplete
from mailtremor.operators.joins import broadcast_if_small
from mailtremor.operators.ranking import get_top_n
from mailtremor.session import temporary_options
from mailtremor.settings import (
    DEFAULTS,
    KEYWORD_THRESHOLD,
    EXCLUDED_KEYWORDS,
    TRENDS_PER_YEAR,
    Settings,
)
from mailtremor.sources.scratch import materialize, materialize_and_measure

# Approximate limit on how much of one sender's text is concatenated into a single row.
BUNDLE_BYTES = 1 << 19

# Each month's candidate phrases are ranked in hash buckets. A bucket keeps its top `trends_per_year`,
# or this minimum if larger. The number of candidates affects performance only, never results.
SHORTLIST_LOTS = 10
MIN_PLACES_PER_LOT = 100

# Materialized tokens are denser than raw mail, so a task reading several files would process more text than a scan task.
_ONE_FILE_PER_TASK_CONFIG = {"spark.sql.files.openCostInBytes": "1g"}


def with_acceleration(
    counts: DataFrame,
    *,
    reset_each_year: bool = True,
    zero_fill: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `year`, `prev_month`, `prev_freq` and `acceleration`, which is `freq` minus `prev_freq`.

    Args:
        counts: Monthly counts.
        reset_each_year: Partition the window by year, so January has no previous count.
        zero_fill: Compare with the previous calendar month, using 0 if the token was absent.
            By default the comparison is with `prev_month`, the latest earlier month containing the
            token, and is null if there is none.
        by: Additional columns to partition the window by.
    """
    window = _token_window(reset_each_year, by)
    lagged = counts.withColumn("year", year_of("month")).withColumns(
        {"prev_month": lag("month").over(window), "prev_freq": lag("freq").over(window)}
    )
    if zero_fill:
        is_consecutive = month_index("month") == month_index("prev_month") + 1
        is_year_start = lit(reset_each_year) & (month_of_year("month") == 1)
        lagged = lagged.withColumn(
            "prev_freq", when(is_consecutive, col("prev_freq")).when(~is_year_start, 0)
        )
    return lagged.withColumn("acceleration", col("freq") - col("prev_freq"))


def get_top_trends(
    df: DataFrame,
    n: int = TRENDS_PER_YEAR,
    *,
    measure: str = "acceleration",
    per_year: bool = True,
) -> DataFrame:
    """Return the top `n` rows by `measure`, per year by default, with their `rank`. Nulls sort last."""
    return get_top_n(
        df,
        n,
        [desc_nulls_last(measure), "month", "token"],
        by=["year"] if per_year else [],
    )


def find_trends(counts: DataFrame, n: int = TRENDS_PER_YEAR) -> DataFrame:
    """Return each year's top `n` rows by acceleration."""
    return get_top_trends(with_acceleration(counts), n)


def filter_trending_keywords(
    trends: DataFrame,
    threshold: int = KEYWORD_THRESHOLD,
    excluded: Sequence[str] = EXCLUDED_KEYWORDS,
) -> DataFrame:
    """Keep trend rows whose acceleration is strictly above `threshold` and whose token is not in `excluded`."""
    return trends.filter(
        (col("acceleration") > threshold) & ~col("token").isin(*excluded)
    )


def find_keywords(counts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the equivalent of applying `filter_trending_keywords` to `find_trends`.

    The threshold is applied before ranking, since rows that fail it cannot outrank rows that pass.
    """
    above_threshold = with_acceleration(counts).filter(
        col("acceleration") > settings.keyword_threshold
    )
    ranked = get_top_trends(above_threshold, settings.trends_per_year)
    return filter_trending_keywords(
        ranked, settings.keyword_threshold, settings.non_keywords
    )


def compute_point_in_time_accelerations(
    increments: DataFrame, threshold: int
) -> DataFrame:
    """Compute `with_acceleration` as of each `known` time, for tokens whose acceleration can exceed `threshold`.

    `increments` holds monthly counts, further grouped by the month in which they became `known`, and is scanned
    twice. Counts never decrease, so a token is replayed only if one of its final counts exceeds the threshold.
    """
    increments = increments.withColumn("year", year_of("month"))
    final_counts = increments.groupBy("year", "month", "token").agg(
        F.sum("freq").alias("freq")
    )
    frequent_tokens = final_counts.filter(col("freq") > threshold)
    candidates, metrics = materialize_and_measure(
        increments.join(frequent_tokens, ["year", "token"], "left_semi"),
        times=collect_set("known"),
    )
    as_of_times = F.filter(
        lit(metrics["times"]).cast("array<string>"), lambda time: time >= col("known")
    )
    grouped = candidates.withColumn("known", explode(as_of_times)).groupBy(
        "known", "month", "token"
    )
    return with_acceleration(grouped.agg(F.sum("freq").alias("freq")), by=["known"])


def filter_counts_by_years(counts: DataFrame, years: Sequence[int]) -> DataFrame:
    """Filter to the given years with a predicate that can be pushed down to the scan of stored counts."""
    return counts.filter(
        reduce(
            or_, (col("month").startswith(f"{year:04}-") for year in years), lit(False)
        )
    )


def month_totals(counts: DataFrame) -> DataFrame:
    """Return the total token occurrences (`month_tokens`) for each month."""
    return counts.groupBy("month").agg(F.sum("freq").alias("month_tokens"))


def with_share_gain(counts: DataFrame) -> DataFrame:
    """Add `year`, each token's `share` of the monthly total, its `prev_share` that year and their difference, `gain`."""
    counts = materialize(counts)
    return (
        counts.join(broadcast_if_small(month_totals(counts)), "month")
        .withColumns(
            {"year": year_of("month"), "share": col("freq") / col("month_tokens")}
        )
        .withColumn(
            "prev_share", lag("share").over(_token_window(reset_each_year=True))
        )
        .withColumn("gain", col("share") - col("prev_share"))
    )


def count_senders(mail: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Return monthly counts in which `freq` is the number of distinct senders who used the token.

    Bodies are concatenated per sender and month and their words deduplicated, so tasks hold a counter per word
    rather than a set of senders. Only senders split across several rows still need a distinct count.
    """
    sender_bodies = _concat_bodies_by_sender(drop_incomplete(mail, ["sender"]))
    sender_tokens = word_rows(sender_bodies, ["month", "split_sender"], distinct=True)
    sender_count = count_if(isnull("split_sender")) + count_distinct("split_sender")
    return drop_listed_tokens(
        sender_tokens.groupBy("month", "token").agg(sender_count.alias("freq")),
        stop_list,
    )


def count_phrases(
    mail: DataFrame, stop_list: DataFrame, *, for_trends: Settings | None = None
) -> DataFrame:
    """Return monthly bigram counts, in which `token` is two consecutive tokens of a message joined by a space.

    If `for_trends` is given, phrases that cannot be trends under those settings may be pruned.
    """
    texts = with_tokens(mail, stop_list).select("month", "tokens")
    return (
        _count_candidate_phrases(texts, for_trends)
        if for_trends
        else _count_bigrams(_extract_bigrams(texts))
    )


def detect_daily_bursts(
    daily_counts: DataFrame, *, days: int = 28, min_freq: int = 20, factor: int = 5
) -> DataFrame:
    """Return rows where a token's count exceeds `factor` times its daily mean over the preceding `days` days.

    Adds `prior_freq`, the total over that window. Rows with fewer than `min_freq` occurrences are excluded.
    """
    trailing_window = (
        Window.partitionBy("token").orderBy(unix_date("date")).rangeBetween(-days, -1)
    )
    freq = col("freq")
    return daily_counts.withColumn(
        "prior_freq", coalesce(F.sum(freq).over(trailing_window), lit(0))
    ).filter((freq >= min_freq) & (freq * days > col("prior_freq") * factor))


def _concat_bodies_by_sender(mail: DataFrame) -> DataFrame:
    """Concatenate each sender's mail per `month` into one `body`, or into several with `split_sender` set if large.

    `mail` is scanned twice, first only to compute sizes, so high-volume senders cannot cause oversized rows or task skew.
    """
    # A struct join key is null-safe, so the size limit also applies to mail with a null month.
    keyed = mail.select(struct("month", "sender").alias("key"), "body")
    split_counts = keyed.groupBy("key").agg(
        ceil(F.sum(octet_length("body")) / BUNDLE_BYTES).alias("parts")
    )
    return (
        keyed.join(
            broadcast_if_small(split_counts.filter(col("parts") > 1)), "key", "left"
        )
        .groupBy(
            "key.month", "key.sender", pmod(xxhash64("body"), "parts").alias("part")
        )
        .agg(concat_ws(" ", collect_set("body")).alias("body"))
        .select(
            "month",
            when(isnotnull("part"), col("sender")).alias("split_sender"),
            "body",
        )
    )


def _extract_bigrams(texts: DataFrame) -> DataFrame:
    bigrams = texts.withColumn("year", year_of("month")).select(
        "year", "month", inline(adjacent_pairs("tokens"))
    )
    return bigrams.withColumn("hash", F.hash("left", "right"))


def _count_bigrams(bigrams: DataFrame) -> DataFrame:
    return bigrams.groupBy("month", concat_ws(" ", "left", "right").alias("token")).agg(
        count("*").alias("freq")
    )


def _count_candidate_phrases(texts: DataFrame, settings: Settings) -> DataFrame:
    """Return a subset of the phrase counts that yields the same trends as the full counts.

    A phrase's acceleration is always less than its count. If a year's lowest-ranked trend among the candidates
    has an acceleration at or above the upper bound on non-candidate counts, no other phrase can outrank it.
    Otherwise that year falls back to a full count.
    """
    n = settings.trends_per_year
    bigrams = _extract_bigrams(materialize(texts))
    with temporary_options(texts.sparkSession, _ONE_FILE_PER_TASK_CONFIG):
        candidate_hashes = broadcast_if_small(
            _select_candidate_hashes(bigrams, max(n, MIN_PLACES_PER_LOT))
        )
    candidate_counts = materialize(
        _count_bigrams(bigrams.join(candidate_hashes, ["year", "hash"], "left_semi"))
    )
    upper_bounds = candidate_hashes.groupBy("year").agg(
        F.max("ceiling").alias("ceiling")
    )
    cutoff_trends = (
        find_trends(candidate_counts, n)
        .filter(col("rank") == n)
        .join(upper_bounds, "year")
    )
    pruned_years = [
        row.year for row in cutoff_trends.filter("acceleration >= ceiling").collect()
    ]
    fallback_years = [year for year in settings.years if year not in pruned_years]
    # Compute full counts from the source mail rather than the materialized tokens, to limit each task to one input split.
    return filter_counts_by_years(candidate_counts, pruned_years).union(
        filter_counts_by_years(_count_bigrams(_extract_bigrams(texts)), fallback_years)
    )


def _select_candidate_hashes(bigrams: DataFrame, bucket_size: int) -> DataFrame:
    """Return the `year` and `hash` of each month's most frequent phrases, bounded in size regardless of mail volume.

    A year's maximum `ceiling` is an upper bound on the monthly count of any other phrase. Hashes are much
    cheaper to shuffle than phrases, and a collision can only overestimate a count.
    """
    repeated_hashes = bigrams.groupBy("month", "hash").count().filter(col("count") > 1)
    bucketed = repeated_hashes.withColumn("lot", pmod("hash", lit(SHORTLIST_LOTS)))
    top_hashes = get_top_n(
        bucketed, bucket_size, [desc("count"), "hash"], by=["month", "lot"]
    )
    upper_bound = when(col("rank") == bucket_size, col("count")).otherwise(1)
    return top_hashes.select(
        year_of("month").alias("year"), "hash", upper_bound.alias("ceiling")
    )


def _token_window(reset_each_year: bool, by: Sequence[str] = ()) -> WindowSpec:
    return Window.partitionBy(
        [*by, "token", "year"] if reset_each_year else [*by, "token"]
    ).orderBy("month")
