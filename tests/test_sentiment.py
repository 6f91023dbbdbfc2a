"""Test the sentiment scoring rules against hand-computed examples."""

import math
from decimal import Decimal

import pytest

from mailtremor import schemas
from mailtremor.operators import word_lists
from mailtremor.operators.reports import build_negative_report
from mailtremor.operators.sentiment import score_sentences
from mailtremor.plans import mail, sentiment
from tests.builders import table
from tests.comparison import assert_tables_equal

VALENCES = {
    "terrible": "-2.5",
    "failure": "-2",
    "bad": "-2.5",
    "great": "3",
    "aa": "0.1",
    "bb": "0.2",
    "cc": "-0.3",
}

# Hand-computed valence sum for each sentence, including punctuation emphasis.
EXPECTED_VALENCE_SUMS = {
    "It is a terrible failure!": -2.5 - 2 - 0.292,
    "Losses are VERY bad.": -(2.5 + 0.293 + 0.733),
    "VERY BAD": -(2.5 + 0.293),
    "BAD 42": -(2.5 + 0.733),
    "slightly too very great": 3 + 0.293 - 0.293 * 0.9,
    "very far from being great": 3,
    "not never great": 3 * 0.74 * 0.74,
    "The bonus is not bad, but the outlook is great.": 2.5 * 0.74 * 0.5 + 3 * 1.5,
    "great but great but great": 3 * (0.5 + 1.5 + 1.5),
    "great!!!!!!": 3 + 4 * 0.292,
    "great?": 3,
    "bad???": -2.5 - 3 * 0.18,
    "bad????": -2.5 - 0.96,
    "aa bb cc!": 0,
    "Nothing loaded here!": 0,
    "": 0,
    "great bad " * 50_000: 0.5 * 50_000,
}


def test_scores_match_hand_computed_values(spark):
    lexicon = word_lists.build_lexicon(
        table(
            spark,
            schemas.INPUT_TABLES["sentiment_lexicon"],
            [(w, Decimal(v)) for w, v in VALENCES.items()],
        ),
        table(
            spark,
            "word string, kind string",
            [
                ("very", "up"),
                ("slightly", "down"),
                ("not", "negate"),
                ("never", "negate"),
            ],
        ),
    )
    sentences_df = table(
        spark, "sentence string", [(sentence,) for sentence in EXPECTED_VALENCE_SUMS]
    )
    scores = dict(
        score_sentences(sentences_df, lexicon).filter("sentiment <= 1").collect()
    )
    assert scores == {
        sentence: round(s / math.sqrt(s * s + 15), 4)
        for sentence, s in EXPECTED_VALENCE_SUMS.items()
    }


@pytest.mark.parametrize(
    "query",
    [
        sentiment.word_valences,
        sentiment.sentence_sentiment,
        mail.clean_emails,
        mail.clean_emails_legacy,
    ],
    ids=lambda query: query.__name__,
)
def test_joined_word_lists_match_inlined_word_lists(
    spark, awkward_tables, monkeypatch, query
):
    inlined_df = query(spark, awkward_tables)
    monkeypatch.setattr(word_lists, "INLINE_WORDS", 2)
    assert_tables_equal(query(spark, awkward_tables), inlined_df)


def test_report_uses_inclusive_thresholds_and_removes_duplicates(spark):
    rows = [
        ("2001-01", "a,b", 2, "on both bounds", "", "", -0.7),
        ("2001-01", "a,b", 2, "on both bounds", "", "", -0.7),
        ("2001-01", "a", 1, "too few keywords", "", "", -0.9),
        ("2001-01", "a,b", 2, "too mild", "", "", -0.6999),
        ("2000-12", "a,b", 2, "another year", "", "", -0.9),
    ]
    assert (
        build_negative_report(table(spark, schemas.REPORT, rows)).collect() == rows[:1]
    )
