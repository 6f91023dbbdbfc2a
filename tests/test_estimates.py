"""Tests that compare approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import count

from mailtremor.operators import sketches
from mailtremor.plans import estimates
from mailtremor.plans.mail_sql import STUDY_MAIL, TOKENS
from mailtremor.plans.sentiment_sql import SENTENCE_SCORES
from mailtremor.plans.trends_sql import KEYWORDS, MONTHLY_COUNTS
from tests.comparison import to_sorted_rows, run_sql


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def group_counts_by_month(rows: list[tuple]) -> dict[str, Counter]:
    counts_by_month = defaultdict(Counter)
    for month, token, freq in rows:
        counts_by_month[month][token] = freq
    return dict(counts_by_month)


def assert_heavy_hitters_match(
    actual: list[tuple], counts_by_month: dict[str, Counter]
) -> None:
    required_keys = {
        (m, t)
        for m, counts in counts_by_month.items()
        for t, n in counts.most_common(200)
        if n >= counts.total() / 200
    }
    assert required_keys and required_keys <= {row[:2] for row in actual}
    for month, token, freq, total in actual:
        assert total == counts_by_month[month].total()
        assert counts_by_month[month][token] >= 0.004 * total
        assert abs(freq - counts_by_month[month][token]) <= 0.001 * total


def assert_rising_tokens_match(
    actual: list[tuple], counts_by_month: dict[str, Counter]
) -> None:
    assert actual and all(row[0] > "1999-01" for row in actual)
    for month in counts_by_month.keys() - {"1999-01"}:
        previous_counts = counts_by_month.get(
            f"{date.fromisoformat(f'{month}-01') - timedelta(days=1):%Y-%m}", Counter()
        )
        gains, total = (
            counts_by_month[month] - previous_counts,
            counts_by_month[month].total() + previous_counts.total(),
        )
        estimates_by_token = {row[1]: row[2:] for row in actual if row[0] == month}
        assert {
            token for token, gain in gains.items() if gain >= 0.005 * total
        } <= estimates_by_token.keys()
        for token, (gain, two_month_total) in estimates_by_token.items():
            assert two_month_total == total
            assert gains[token] >= 0.003 * total
            assert abs(gain - gains[token]) <= 0.001 * total


def test_vocabulary_sizes(spark, tables):
    counts_by_period = defaultdict(Counter)
    for month, counts in group_counts_by_month(
        to_sorted_rows(run_sql(MONTHLY_COUNTS, tables))
    ).items():
        counts_by_period[month] += counts
        counts_by_period[month[:4]] += counts
    assert to_sorted_rows(estimates.approx_monthly_vocabulary(spark, tables)) == [
        (period, counts.total(), pytest.approx(len(counts), rel=0.05, abs=2))
        for period, counts in sorted(counts_by_period.items())
    ]


def test_keyword_reach(spark, tables):
    keyword_senders_sql = f"""
        SELECT token, month, list(DISTINCT sender) FROM ({TOKENS}) SEMI JOIN ({KEYWORDS}) USING (token)
        WHERE sender <> '' GROUP BY ALL
    """
    cumulative_senders = defaultdict(set)
    expected = []
    for keyword, month, senders in to_sorted_rows(run_sql(keyword_senders_sql, tables)):
        cumulative_senders[keyword].update(senders)
        sender_counts = (
            pytest.approx(len(group), rel=0.08, abs=2)
            for group in (senders, cumulative_senders[keyword])
        )
        expected.append((keyword, month, *sender_counts))
    assert to_sorted_rows(estimates.approx_keyword_reach(spark, tables)) == expected


def test_heavy_hitters_and_rising_tokens(spark, tables):
    counts_by_month = group_counts_by_month(
        to_sorted_rows(run_sql(MONTHLY_COUNTS, tables))
    )
    assert_heavy_hitters_match(
        to_sorted_rows(estimates.approx_heavy_tokens(spark, tables)), counts_by_month
    )
    assert_rising_tokens_match(
        to_sorted_rows(estimates.approx_heavy_risers(spark, tables)), counts_by_month
    )


def test_error_bounds_hold_when_vocabulary_exceeds_sketch_capacity(spark):
    tokens_df = spark.range(0, 400_000, 1, 4).selectExpr(
        "IF(id % 2 = 0, '2000-12', '2001-01') AS month",
        "string(IF(id % 5 < 2, id % 2 * 3 + floor(exp(pmod(hash(id), 1000) / 200)), id + 1000)) AS token",
    )
    counts_by_month = group_counts_by_month(
        to_sorted_rows(tokens_df.groupBy("month", "token").agg(count("*")))
    )
    assert len(counts_by_month["2001-01"]) > 10 * sketches.FREQUENT_ITEMS_CAPACITY
    assert_heavy_hitters_match(
        to_sorted_rows(sketches.find_heavy_hitters(tokens_df)), counts_by_month
    )
    assert_rising_tokens_match(
        to_sorted_rows(sketches.find_heavy_risers(tokens_df, "1999-01")),
        counts_by_month,
    )


def test_sentiment_quantiles(spark, tables):
    exact_scores_sql = f"""
        SELECT month, list(sentiment ORDER BY sentiment)
        FROM ({SENTENCE_SCORES}) JOIN ({STUDY_MAIL}) USING (file) GROUP BY month
    """
    scores_by_month = dict(to_sorted_rows(run_sql(exact_scores_sql, tables)))
    actual = to_sorted_rows(estimates.approx_sentiment_quantiles(spark, tables))
    assert [row[:2] for row in actual] == [
        (month, len(scores)) for month, scores in scores_by_month.items()
    ]
    for month, sentence_count, *quantiles in actual:
        for probability, value in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), quantiles, strict=True
        ):
            assert value in scores_by_month[month]
            assert (
                bisect_left(scores_by_month[month], value) / sentence_count
                <= probability + 0.01
            )
            assert (
                bisect_right(scores_by_month[month], value) / sentence_count
                >= probability - 0.01
            )
