"""Test the ML models using holdout accuracy, closed-form solutions and synthetic emails with known structure."""

import random
import string
from collections import Counter
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from mailtremor import schemas
from mailtremor.learning import risk, shapes
from mailtremor.learning.forecast import forecast_shares
from mailtremor.learning.phase_model import classify_phases
from mailtremor.learning.ratings import predict_ratings
from mailtremor.learning.ridge import fit_word_weights
from mailtremor.learning.synonyms import find_similar_tokens
from mailtremor.learning.topics import compute_monthly_topic_shares
from mailtremor.operators.emails import filter_by_years
from mailtremor.operators.word_lists import build_lexicon
from mailtremor.plans import learning
from mailtremor.plans.corpus import Corpus
from mailtremor.plans.trends_sql import MONTHLY_COUNTS
from tests.builders import make_email, emails, table, words
from tests.comparison import assert_tables_equal, to_sorted_rows, run_sql

PHASES = [
    ("before", date(1999, 1, 1), date(2001, 5, 31)),
    ("during", date(2001, 5, 31), date(2001, 9, 30)),
]


def create_phases_df(spark, rows=PHASES):
    return table(spark, schemas.INPUT_TABLES["event_phases"], rows)


def solve_exact_ridge(
    examples: list[tuple[set[str], float]], min_examples: int, penalty: float
) -> dict[str, float]:
    counts = Counter(word for word_set, _ in examples for word in word_set)
    vocabulary = [word for word, count in counts.items() if count >= min_examples]
    design = np.array(
        [[word in word_set for word in vocabulary] for word_set, _ in examples],
        dtype=float,
    )
    design -= design.mean(axis=0)
    gram = design.T @ design + penalty * np.eye(len(vocabulary))
    return dict(
        zip(
            vocabulary,
            np.linalg.solve(gram, design.T @ [label for _, label in examples]),
        )
    )


def test_phase_classifier_recall_on_held_out_days(spark, medium_tables):
    held_out_df = learning.phase_classifier(spark, medium_tables).where("held_out")
    recalls = (
        held_out_df.groupBy("phase")
        .agg(avg((col("predicted") == col("phase")).cast("int")))
        .collect()
    )
    assert len(recalls) == 3
    assert np.mean([recall for _, recall in recalls]) >= 0.7


def test_phase_classifier_does_not_train_on_held_out_emails(spark):
    training = [
        make_email("1", "2001-05-31", "calm deal"),
        make_email("2", "2001-07-01", "panic deal"),
    ]
    held_out = [make_email(f"h{n}", "2001-07-05", "calm deal") for n in range(9)]
    unusable = [
        make_email("no tokens", "2001-07-01", "a the"),
        make_email("no phase", "2001-12-01", "panic"),
    ]

    def predict(rows):
        emails_df = filter_by_years(emails(spark, rows))
        return to_sorted_rows(
            classify_phases(
                emails_df, words(spark, "the"), create_phases_df(spark), rows_per_task=3
            )
        )

    assert predict(training + held_out + unusable) == [
        ("1", "before", False, "before"),
        ("2", "during", False, "during"),
        *((f"h{n}", "during", True, "before") for n in range(9)),
    ]
    assert predict(held_out[:1]) == [("h0", "during", True, None)]


def test_learned_sentiment_beats_mean_baseline(spark, medium_tables):
    scores = learning.learned_sentiment(spark, medium_tables).toPandas()
    assert scores.predicted.between(-1, 1).all()
    test_set = scores[scores.held_out].dropna()
    mean = scores[~scores.held_out].rating.mean()
    assert np.linalg.norm(test_set.rating - test_set.predicted) <= 0.8 * np.linalg.norm(
        test_set.rating - mean
    )


@pytest.mark.parametrize(
    ("training", "predicted"), [([], 0.0), ([(1, "fine", 0.4), (2, "", 0.4)], 0.4)]
)
def test_predict_ratings_with_empty_or_constant_training_data(
    spark, training, predicted
):
    rows = [*training, (5, "held out", -1.0), (6, "unrated", None), (7, None, 1.0)]
    result = predict_ratings(
        table(spark, schemas.INPUT_TABLES["rated_sentences"], rows)
    ).collect()
    assert [row.predicted for row in result] == [pytest.approx(predicted)] * (
        len(rows) - 1
    )


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_learned_lexicon_matches_exact_ridge_solution(spark, request, tables):
    tables = request.getfixturevalue(tables)
    rated = to_sorted_rows(
        run_sql(
            "SELECT sentence, rating FROM rated_sentences WHERE COLUMNS(*) IS NOT NULL",
            tables,
        )
    )
    examples = [
        (
            {
                word.lower()
                for token in sentence.split()
                if len(word := token.strip(string.punctuation)) > 1
            },
            rating,
        )
        for sentence, rating in rated
    ]
    counts = Counter(word for word_set, _ in examples for word in word_set)
    lexicon_words = set(
        run_sql("SELECT word FROM sentiment_lexicon", tables)["word"].to_pylist()
    )
    assert to_sorted_rows(learning.learned_lexicon(spark, tables)) == [
        (word, counts[word], word in lexicon_words, pytest.approx(weight, abs=0.002))
        for word, weight in sorted(solve_exact_ridge(examples, 5, 10).items())
    ]


def test_join_based_ridge_matches_exact_solution_above_dense_limit(spark):
    rng = random.Random(2)
    word_sets = [set(rng.sample("abcdefgh", rng.randrange(4))) for _ in range(200)] + [
        {"rare", "a"}
    ]
    examples = [
        (tokens, 0.3 + 0.5 * ("a" in tokens) - ("b" in tokens) + rng.gauss(0, 0.1))
        for tokens in word_sets
    ]
    rows = [(i, sorted(tokens), label) for i, (tokens, label) in enumerate(examples)]
    examples_df = table(
        spark, "example bigint, words array<string>, label double", rows
    )
    weights = fit_word_weights(
        examples_df, min_examples=5, penalty=10, dense_limit=3
    ).select("word", "weight")
    assert dict(weights.collect()) == pytest.approx(
        solve_exact_ridge(examples, 5, 10), abs=0.005
    )


def test_clusters_are_a_k_means_solution(spark, medium_tables):
    counts = (
        run_sql(MONTHLY_COUNTS, medium_tables)
        .to_pandas()
        .pivot(index="token", columns="month", values="freq")
    )
    shares = (counts / counts.sum()).dropna(thresh=6).fillna(0)
    points = shares.div(np.linalg.norm(shares, axis=1), axis=0)
    result = (
        learning.trend_shape_clusters(spark, medium_tables)
        .toPandas()
        .set_index("token")
        .sort_index()
    )
    assert list(result.index) == list(points.index)
    assert sorted(result.cluster.unique()) == list(range(8))

    centroids = points.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(result)), result.cluster], abs=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == result.cluster) >= 0.99


def test_clusters_converge_when_initial_fit_stops_early(spark):
    points = np.random.default_rng(3).random((400, 2)) ** 3
    df = table(
        spark,
        "token string, shape array<double>",
        [(f"{n:03}", list(p)) for n, p in enumerate(points)],
    )
    labels = (
        shapes.cluster_shapes(df, k=5, iterations=0)
        .toPandas()
        .sort_values("token")
        .cluster.to_numpy()
    )
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
        )
        >= shapes.MIN_STABLE_FRACTION
    )


def test_ridge_recovers_from_inaccurate_dense_solver_weights(spark, monkeypatch):
    examples = [({"a", "b"}, 1.0), ({"a"}, 0.5), ({"b"}, -1.0), (set(), 0.2)] * 10
    rows = [(i, sorted(tokens), label) for i, (tokens, label) in enumerate(examples)]
    bad_weights_df = table(
        spark, "word string, weight double", [("a", 9.0), ("b", -3.0)]
    )
    monkeypatch.setattr(
        "mailtremor.learning.ridge._fit_dense", lambda *_: bad_weights_df
    )
    examples_df = table(spark, "example long, words array<string>, label double", rows)
    weights = fit_word_weights(examples_df, min_examples=1, penalty=2)
    assert dict(weights.select("word", "weight").collect()) == pytest.approx(
        solve_exact_ridge(examples, 1, 2), abs=0.005
    )


@pytest.mark.parametrize("different", [1, 3])
def test_cluster_count_is_capped_by_distinct_shapes(spark, different):
    rows = [
        (f"2001-0{month}", f"{shape}x{factor}", factor * (1 + shape * month))
        for shape in range(different)
        for factor in (1, 3, 7)
        for month in range(1, 7)
    ]
    result = shapes.cluster_shapes(
        shapes.compute_token_shapes(table(spark, schemas.MONTHLY_COUNTS, rows))
    ).collect()
    assert {row.cluster for row in result} == set(range(different))
    assert len({(row.token[0], row.cluster) for row in result}) == different
    assert max(row.distance for row in result) < 1e-9


def test_forecast_beats_naive_baseline_without_target_leakage(spark, medium_tables):
    forecast_df = learning.token_share_forecast(spark, medium_tables)
    rows = forecast_df.toPandas()
    assert rows.forecast_share.min() >= 0
    assert (rows.forecast_share.sum(), rows.last_share.sum()) == pytest.approx((1, 1))
    error, naive_error = (
        (rows[name] - rows.actual_share).abs().sum()
        for name in ("forecast_share", "last_share")
    )
    assert error <= 0.6 * naive_error

    corpus = Corpus(spark, medium_tables)
    history_only_df = forecast_shares(
        corpus.mail.where("month < '2001-12'"), corpus.stop_list, "2001-12"
    )
    assert_tables_equal(
        history_only_df.drop("actual_share"), forecast_df.drop("actual_share")
    )


def test_topic_shares_track_synthetic_topic_shift(spark):
    rng = random.Random(4)
    themes = {
        "2001-01": ["gas", "pipe", "meter", "valve"],
        "2001-02": ["court", "claim", "judge", "trial"],
    }
    rows = [
        make_email(f"{month} {i}", f"{month}-10", " ".join(rng.sample(theme, 3)))
        for month, theme in themes.items()
        for i in range(60)
    ]
    result = compute_monthly_topic_shares(
        filter_by_years(emails(spark, rows)), words(spark), topics=2, label_words=4
    ).collect()
    for month, theme in themes.items():
        minor, major = sorted(
            (row for row in result if row.month == month), key=lambda row: row.share
        )
        assert set(major.top_words.split(",")) == set(theme)
        assert major.share > 0.75
        assert (major.messages, major.share + minor.share) == (60, pytest.approx(1))


def test_detects_topic_of_rare_tokens_in_large_vocabulary(spark):
    tokens = ["".join(letters) for letters in product("bcdfghjklmnpqr", repeat=4)]
    common, rare = tokens[:21_000], tokens[21_000:]
    rows = [make_email(f"common {n}", "2001-01-01", " ".join(common)) for n in range(6)]
    rows += [make_email(f"rare {n}", "2001-02-01", " ".join(rare)) for n in range(5)]
    result = compute_monthly_topic_shares(
        filter_by_years(emails(spark, rows)), words(spark), topics=2
    ).collect()
    emerging_topic = max(result, key=lambda row: row.change or 0)
    assert emerging_topic.change > 0.9 and set(
        emerging_topic.top_words.split(",")
    ) < set(rare)


def test_tokens_with_same_contexts_are_synonyms(spark):
    contexts_by_pair = {
        ("audit", "review"): [
            ("annual", "begins"),
            ("external", "report"),
            ("tax", "findings"),
        ],
        ("lunch", "dinner"): [
            ("tasty", "menu"),
            ("late", "break"),
            ("annual", "party"),
        ],
    }
    bodies = [
        f"{left} {word} {right}"
        for pair, contexts in contexts_by_pair.items()
        for word in pair
        for left, right in contexts
    ]
    emails_df = filter_by_years(
        emails(
            spark,
            [make_email(body, "2001-01-01", body) for body in [*bodies, "audit", ""]],
        )
    )
    keywords_df = table(spark, "token string", [("audit",), ("audit",), ("lunch",)])
    result_df = find_similar_tokens(
        emails_df, keywords_df, words(spark), n=1, rows_per_task=3
    )
    assert to_sorted_rows(result_df) == [
        ("audit", 1, "review", 1.0),
        ("lunch", 1, "dinner", 1.0),
    ]


def test_monthly_signals_match_hand_computed_values(spark):
    rows = [
        make_email("1", "2001-01-05", "audit deal.", "a", "b"),
        make_email("2", "2001-02-05", "audit audit audit. fraud.", "b", "a"),
        make_email("3", "2001-02-06", "deal.", "a", "c"),
        make_email("4", "2001-04-01", "fraud.", "a", "c"),
    ]
    lexicon = build_lexicon(
        table(spark, "word string, valence double", [("fraud", -7.0)]),
        table(spark, "word string, kind string", []),
    )
    # "fraud" alone scores -7 / sqrt(49 + 15).
    assert to_sorted_rows(
        risk.compute_monthly_signals(
            filter_by_years(emails(spark, rows)), words(spark), lexicon
        )
    ) == [
        ("2001-01", None, 0.0, 0.0, None),
        ("2001-02", 2 / 5, pytest.approx(-0.875 / 3), 1 / 3, 1 / 2),
        ("2001-04", None, -0.875, 1.0, None),
    ]


def test_risk_rises_before_second_event_without_lookahead(spark):
    rng = random.Random(6)
    months = [
        f"{year}-{month:02}" for year in range(2000, 2004) for month in range(1, 13)
    ]
    before_first = ["2001-03", "2001-04", "2001-05"]
    before_second = ["2003-06", "2003-07", "2003-08"]
    # New contacts drop before both events. This is the opposite of the model's prior, so it must be learned.
    rows = [
        (
            m,
            rng.random(),
            0.0,
            None,
            rng.gauss(m not in before_first + before_second, 0.1),
        )
        for m in months
    ]
    signals_df = table(
        spark,
        ", ".join(["month string", *(f"{name} double" for name in risk.SIGNALS)]),
        rows,
    )
    phases = [
        ("during", date(2001, 6, 15), date(2001, 7, 31)),
        ("after", date(2001, 8, 1), date(2001, 9, 30)),
        ("during", date(2003, 9, 1), date(2003, 12, 31)),
    ]
    by_month = {
        row.month: row
        for row in risk.predict_monthly_risk(
            signals_df, create_phases_df(spark, phases)
        ).collect()
    }
    assert [
        month for month in months if by_month[month].near_event
    ] == before_first + before_second
    assert {
        (by_month[m].near_event, by_month[m].risk)
        for m in months
        if "2001-06" <= m <= "2001-09"
    } == {(None, None)}
    baseline_risks = [
        by_month[month].risk
        for month in months
        if "2001-10" <= month < before_second[0]
    ]
    assert (
        min(by_month[month].risk for month in before_second)
        > max(0.5, *baseline_risks)
        > max(by_month[month].risk for month in before_first)
    )

    history_only = risk.predict_monthly_risk(
        signals_df.where("month <= '2003-07'"), create_phases_df(spark, phases[:2])
    ).collect()
    assert [row.risk for row in history_only] == [
        by_month[row.month].risk for row in history_only
    ]


@pytest.mark.parametrize(
    "query",
    [
        learning.phase_classifier,
        learning.learned_sentiment,
        learning.trend_shape_clusters,
        learning.token_share_forecast,
        learning.topic_trends,
        learning.keyword_synonyms,
        learning.event_risk_scores,
    ],
    ids=lambda query: query.__name__,
)
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward_tables, empty_tables, query
):
    edge_case_result = query(spark, awkward_tables).toArrow()
    empty_result = query(spark, empty_tables).toArrow()
    assert (empty_result.num_rows, empty_result.schema.types) == (
        0,
        edge_case_result.schema.types,
    )
    assert all(
        np.isfinite(value)
        for row in to_sorted_rows(edge_case_result)
        for value in row
        if isinstance(value, float)
    )
