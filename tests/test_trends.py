"""Example-based tests for acceleration, keyword selection and count-based statistics."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat, lit, md5, translate

from mailtremor import schemas
from mailtremor.operators import phases, trends, vocabulary
from mailtremor.operators.emails import filter_by_years, with_calendar_columns
from mailtremor.settings import Settings
from tests.builders import make_email, emails, table, words
from tests.comparison import assert_tables_equal, to_sorted_rows


def counts(spark, *rows):
    return table(spark, schemas.MONTHLY_COUNTS, list(rows))


@pytest.mark.parametrize(
    ("options", "jumps"),
    [
        ({}, [None, None, 15, -20]),
        ({"reset_each_year": False}, [None, 6, 15, -20]),
        ({"zero_fill": True}, [4, None, 25, -20]),
        ({"reset_each_year": False, "zero_fill": True}, [4, 6, 25, -20]),
    ],
)
def test_acceleration_across_missing_months_and_year_boundary(spark, options, jumps):
    counts_df = counts(
        spark,
        ("2000-12", "a", 4),
        ("2001-01", "a", 10),
        ("2001-03", "a", 25),
        ("2001-04", "a", 5),
    )
    result_rows = (
        trends.with_acceleration(counts_df, **options).orderBy("month").collect()
    )
    assert [row.acceleration for row in result_rows] == jumps


def test_negative_and_null_accelerations_fill_remaining_ranks(spark):
    counts_df = counts(
        spark,
        ("2001-01", "a", 1),
        ("2001-02", "a", 6),
        ("2001-01", "b", 2),
        ("2001-02", "b", 1),
    )
    ranked_df = trends.find_trends(counts_df, n=3).select(
        "rank", "token", "acceleration"
    )
    assert to_sorted_rows(ranked_df) == [(1, "a", 5), (2, "b", -1), (3, "a", None)]


def test_keywords_are_filtered_after_top_n_limit(spark):
    accelerations = {"one": 50, "audit": 40, "merger": 30, "deal": 10}
    counts_df = counts(
        spark,
        *(("2001-01", token, 1) for token in accelerations),
        *(("2001-02", t, n + 1) for t, n in accelerations.items()),
    )

    def collect_keywords(**settings):
        return {
            row.token
            for row in trends.find_keywords(counts_df, Settings(**settings)).collect()
        }

    assert collect_keywords(keyword_threshold=10) == {"audit", "merger"}
    assert collect_keywords(keyword_threshold=10, trends_per_year=2) == {"audit"}
    assert collect_keywords(keyword_threshold=9, non_keywords=()) == set(accelerations)


@pytest.mark.parametrize("bundle_bytes", [1, 20, 1_000])
def test_count_senders_deduplicates_senders_for_any_bundle_size(
    spark, monkeypatch, bundle_bytes
):
    monkeypatch.setattr(trends, "BUNDLE_BYTES", bundle_bytes)
    # These emails are synthetic.
    rows = [
        *[make_email("1", "2001-01-05", "Audit the audit")] * 2,
        make_email("2", "2001-01-06", "deal au"),
        make_email("2", "2001-01-07", "dit, audit!"),
        make_email("3", "2001-01-08", None),
        make_email("4", "2001-01-08", "audit", sender="lee, ann"),
        make_email("5", "2001-01-08", "audit deal", sender="Diaz, Bo"),
        make_email("6", "2001-01-09", "audit merger", sender=None),
        make_email("7", "2001-01-09", "audit merger", sender=""),
        make_email("8", "2001-02-01", "audit"),
        make_email("9", "2001-03-01", None),
        make_email("10", "2001-04-01", ""),
        make_email("11", None, "undated audit"),
        make_email("12", None, "audit undated"),
    ]
    emails_df = with_calendar_columns(emails(spark, rows))
    stop_list = words(spark, "the")
    assert to_sorted_rows(trends.count_senders(emails_df, stop_list)) == [
        (None, "audit", 1),
        (None, "undated", 1),
        ("2001-01", "audit", 3),
        ("2001-01", "deal", 2),
        ("2001-01", "dit", 1),
        ("2001-02", "audit", 1),
    ]
    assert trends.count_senders(emails_df.limit(0), stop_list).isEmpty()


@pytest.fixture
def three_places(monkeypatch):
    monkeypatch.setattr(trends, "SHORTLIST_LOTS", 1)
    monkeypatch.setattr(trends, "MIN_PLACES_PER_LOT", 3)


def make_emails_from_monthly_counts(
    counts_by_phrase: dict[str, list[int]], year: int = 2001
) -> list[tuple]:
    """Build synthetic single-phrase emails matching the monthly counts in `counts_by_phrase`, starting in January."""
    return [
        make_email("1", f"{year}-{month:02}-15", phrase)
        for phrase, freqs in counts_by_phrase.items()
        for month, freq in enumerate(freqs, 1)
        for _ in range(freq)
    ]


def get_verified_phrase_trends(spark, rows: list[tuple], n: int) -> list[tuple]:
    emails_df = filter_by_years(emails(spark, rows))
    stop_list = words(spark, "the")
    trends_df = trends.find_trends(
        trends.count_phrases(
            emails_df, stop_list, for_trends=Settings(trends_per_year=n)
        ),
        n,
    )
    assert_tables_equal(
        trends_df, trends.find_trends(trends.count_phrases(emails_df, stop_list), n)
    )
    return [
        row[2:]
        for row in to_sorted_rows(
            trends_df.select("year", "rank", "token", "acceleration")
        )
    ]


STABLE_PHRASE_COUNTS = {"kind regards": [30, 30, 30], "dear all": [6, 6, 6]}


@pytest.mark.parametrize(
    ("series", "expected"),
    [
        pytest.param(
            {"audit due": [1, 0, 20], "big deal": [5, 5, 5]},
            ("audit due", 19),
            id="from a single use",
        ),
        pytest.param(
            {"audit due": [1, 5], "big deal": [20, 23]},
            ("audit due", 4),
            id="behind steady phrases",
        ),
        pytest.param(
            {"audit due": [1, 5], "big deal": [20, 24]},
            ("audit due", 4),
            id="tied with a frequent one",
        ),
        pytest.param(
            {"audit due": [1, 1], "big deal": [20, 10]},
            ("audit due", 0),
            id="when nothing rises",
        ),
    ],
)
def test_rare_phrase_with_highest_acceleration_ranks_first(
    spark, three_places, series, expected
):
    rows = make_emails_from_monthly_counts(
        {"big deal": [1, 9], "odd one": [1, 1]}, 2000
    ) + make_emails_from_monthly_counts(STABLE_PHRASE_COUNTS | series)
    assert get_verified_phrase_trends(spark, rows, 1) == [("big deal", 8), expected]


def test_phrases_with_hash_collision_are_counted_separately(spark, three_places):
    phrase_col = concat(
        lit("audit "),
        translate(md5(col("id").cast("string")), "0123456789", "ghijklmnop"),
    )
    phrases_by_hash_df = (
        spark.range(300_000)
        .groupBy(F.hash(phrase_col))
        .agg(collect_list(phrase_col).alias("phrases"))
    )
    rising_phrase, falling_phrase = (
        phrases_by_hash_df.filter("size(phrases) = 2").first().phrases
    )
    assert get_verified_phrase_trends(
        spark,
        make_emails_from_monthly_counts(
            {rising_phrase: [1, 9], falling_phrase: [9, 1]}
        ),
        1,
    ) == [(rising_phrase, 8)]


@pytest.mark.parametrize("n", [2, 5, 60])
def test_shortlisted_phrase_trends_match_full_computation(spark, monkeypatch, n):
    monkeypatch.setattr(trends, "MIN_PLACES_PER_LOT", 3)
    rng, letters = random.Random(n), "abcdefghij"
    phrases = [f"{left * 3} {right * 3}" for left in letters for right in letters]
    rows = []
    for year in (1999, 2000, 2001):
        counts_by_phrase = {
            p: [rng.randrange(2 + 90 // rank) for _ in range(4)]
            for rank, p in enumerate(phrases, 1)
        }
        rows += make_emails_from_monthly_counts(counts_by_phrase, year)
    assert len(get_verified_phrase_trends(spark, rows, n)) == 3 * n


def test_phrase_trends_handle_sparse_null_and_empty_input(spark):
    # These emails are synthetic.
    rows = [
        *[make_email("1", "2001-01-05", "Audit the books", sender=None)] * 2,
        make_email("2", "2001-03-05", "audit books now"),
        make_email("3", "2000-01-05", None),
        make_email("4", "2000-02-05", ""),
        make_email("5", "2000-03-05", "audit"),
        make_email("6", None, "audit books"),
    ]
    assert get_verified_phrase_trends(spark, rows, 9) == [
        ("audit books", -1),
        ("audit books", None),
        ("books now", None),
    ]
    assert get_verified_phrase_trends(spark, [], 9) == []


def test_drift_is_zero_for_identical_distributions_and_one_for_disjoint(spark):
    counts_df = counts(
        spark,
        ("2001-01", "a", 1),
        ("2001-01", "b", 2),
        ("2001-02", "a", 3),
        ("2001-02", "b", 6),
        ("2001-05", "c", 1),
    )
    drift_rows = (
        vocabulary.compute_vocabulary_drift(counts_df).orderBy("month").collect()
    )
    assert [row.divergence for row in drift_rows] == [None, pytest.approx(0), 1]


@pytest.mark.parametrize(
    ("degrees", "value"),
    [(1, 3.841459), (2, 5.991465), (5, 11.070498), (100, 124.342113)],
)
def test_chi_square_critical_values_match_published_table(degrees, value):
    assert phases.chi_square_critical_value(degrees, 0.05) == pytest.approx(
        value, abs=1e-6
    )


@pytest.mark.parametrize(
    "rows", [[("x", "a", 3), ("x", "b", 5)], [("x", "a", 3), ("y", "a", 5)]]
)
def test_chi_square_is_not_significant_for_single_phase_or_token(spark, rows):
    result_rows = phases.compute_chi_square_by_token(
        table(spark, "phase string, token string, freq bigint", rows)
    ).collect()
    assert {
        (row.chi_square, row.significant, row.top_phase) for row in result_rows
    } == {(0, False, "x")}


def test_settings_reject_empty_year_range():
    with pytest.raises(ValueError, match="first_year"):
        Settings(first_year=2002)
