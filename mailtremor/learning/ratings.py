"""Sentiment models trained on sentences with human ratings from -1 to 1."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat,
    count_if,
    exists,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    stddev,
    transform,
    when,
)

from mailtremor.functions.arrays import evaluate_once
from mailtremor.functions.text import tokenize_sentence
from mailtremor.learning.ridge import build_ridge_regression, fit_word_weights
from mailtremor.sources.scratch import materialize, materialize_and_measure

HOLDOUT_MODULUS = 5

# English words that negate the next few tokens. Words ending in "n't" are matched separately.
NEGATORS = ("cannot", "hardly", "neither", "never", "no", "nor", "not", "without")
_NEGATION_WINDOW = 3


def predict_ratings(
    rated_sentences: DataFrame, *, num_features: int = 1 << 16, penalty: float = 3.0
) -> DataFrame:
    """Return each row with a non-null sentence, with the rating `predicted` from that sentence alone.

    The model is ridge regression with feature hashing, so its size is independent of the vocabulary.
    A word shortly after a negator becomes a separate feature. Every fifth id is `held_out` from training.
    """
    is_training = isnotnull("rating") & ~col("held_out")
    examples, rating_stats = materialize_and_measure(
        rated_sentences.dropna(subset="sentence").select(
            "sentence_id",
            "rating",
            (col("sentence_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
            evaluate_once(_tokenize_lowercase("sentence"), _mark_negated).alias(
                "terms"
            ),
        ),
        count=count_if(is_training),
        mean=avg(when(is_training, col("rating"))),
        deviation=stddev(when(is_training, col("rating"))),
    )
    if rating_stats["deviation"]:
        vectors = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=num_features
        ).transform(examples)
        regression = build_ridge_regression(
            penalty, rating_stats["count"], rating_stats["deviation"]
        )
        # A loose tolerance is enough: predictions converge long before the individual weights do.
        regression.setParams(labelCol="rating", tol=0.01)
        predictions = regression.fit(vectors.filter(is_training)).transform(vectors)
    else:
        predictions = examples.withColumn(
            "prediction", lit(rating_stats["mean"] or 0.0)
        )
    clipped = greatest(lit(-1.0), least(lit(1.0), "prediction"))
    return predictions.select(
        "sentence_id", "rating", "held_out", clipped.alias("predicted")
    )


def learn_valences(
    rated_sentences: DataFrame,
    valences: DataFrame,
    *,
    min_sentences: int = 5,
    penalty: float = 10.0
) -> DataFrame:
    """Fit a regression `weight` for each `word` that occurs in at least `min_sentences` rated sentences.

    `listed` indicates whether the word is in the `valences` lexicon; an unlisted word with a large
    weight suggests domain jargon that carries sentiment.
    """
    examples = rated_sentences.dropna(subset=["sentence", "rating"]).select(
        col("sentence_id").alias("example"),
        array_distinct(_tokenize_lowercase("sentence")).alias("words"),
        col("rating").alias("label"),
    )
    weights = fit_word_weights(
        materialize(examples), min_examples=min_sentences, penalty=penalty
    )
    lexicon_words = valences.select("word", lit(True).alias("listed")).distinct()
    return weights.join(lexicon_words, "word", "left").select(
        "word",
        col("examples").alias("sentences"),
        isnotnull("listed").alias("listed"),
        "weight",
    )


def _tokenize_lowercase(sentence_col: str) -> Column:
    return transform(tokenize_sentence(sentence_col), lambda word: lower(word))


def _is_negator(word: Column) -> Column:
    return word.isin(*NEGATORS) | word.endswith("n't")


def _mark_negated(words: Column) -> Column:
    def prefix_if_negated(word: Column, index: Column) -> Column:
        lookback = least(index, lit(_NEGATION_WINDOW))
        is_negated = exists(F.slice(words, index - lookback + 1, lookback), _is_negator)
        return when(is_negated, concat(lit("not "), word)).otherwise(word)

    return transform(words, prefix_if_negated)
