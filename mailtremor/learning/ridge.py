"""Ridge regression with one weight per word."""

import math

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from mailtremor.operators.joins import HotKeys
from mailtremor.sources.scratch import Workspace, materialize, materialize_and_measure

# MLlib broadcasts the full weight vector to every task, which scales to roughly this vocabulary size.
MAX_DENSE_VOCAB_SIZE = 1 << 20

_WEIGHT_TOLERANCE = 0.005


def build_ridge_regression(
    penalty: float,
    num_rows: int,
    label_stddev: float,
    tolerance: float = _WEIGHT_TOLERANCE,
) -> LinearRegression:
    """Configure MLlib to minimise the sum of squared errors plus `penalty` times the sum of squared weights.

    The parameters are rescaled because MLlib averages the loss over `num_rows` and scales the labels by
    `label_stddev`. The fit stops once its improvement is small relative to the loss from one weight
    being off by `tolerance`.
    """
    return LinearRegression(
        regParam=penalty * label_stddev / num_rows,
        standardization=False,
        solver="l-bfgs",
        tol=penalty * tolerance**2 / (num_rows * label_stddev**2),
        maxIter=10_000,
    )


def fit_word_weights(
    examples: DataFrame,
    *,
    min_examples: int,
    penalty: float,
    dense_limit: int = MAX_DENSE_VOCAB_SIZE,
) -> DataFrame:
    """Return the example count (`examples`) and fitted `weight` of each `word` in at least `min_examples` examples.

    A prediction is an unpenalised intercept plus the weights of an example's words. The weights minimise
    the sum of squared errors plus `penalty` times their squared L2 norm. They are kept in a DataFrame and
    refined until the residual guarantees that every weight is within `_WEIGHT_TOLERANCE` of the optimum.
    For up to `dense_limit` words, MLlib provides a warm start that usually meets this criterion already.

    Args:
        examples: Rows with a unique `example` id, an array of distinct `words`, and a `label`.
        min_examples: Minimum document frequency; rarer words are excluded.
        penalty: L2 regularisation strength; must be positive.
        dense_limit: Maximum vocabulary size to fit as a single dense vector.
    """
    occurrences = examples.select("example", explode("words").alias("word"))
    counts = occurrences.groupBy("word").agg(count("*").alias("examples"))
    vocabulary, metrics = materialize_and_measure(
        counts.filter(col("examples") >= min_examples),
        size=count("*"),
        commonest=F.max("examples"),
    )
    label_stats = examples.selectExpr(
        "count(*) AS rows", "avg(label) AS mean", "stddev(label) AS deviation"
    ).first()
    if not metrics["size"] or not label_stats.deviation:
        return vocabulary.withColumn("weight", lit(0.0))
    if metrics["size"] <= dense_limit:
        encoder = CountVectorizer(
            inputCol="words",
            outputCol="features",
            minDF=min_examples,
            vocabSize=metrics["size"],
        )
        regression = build_ridge_regression(
            penalty, label_stats.rows, label_stats.deviation, _WEIGHT_TOLERANCE / 100
        )
        initial_weights = vocabulary.join(
            _fit_dense(examples, encoder, regression), "word"
        )
    else:
        initial_weights = vocabulary.withColumn("weight", lit(0.0))
    hot_keys = HotKeys.among(vocabulary, metrics["commonest"])
    return _solve_conjugate_gradient(
        examples,
        occurrences,
        initial_weights,
        hot_keys,
        penalty,
        label_stats.rows,
        label_stats.mean,
    )


def _fit_dense(
    examples: DataFrame, encoder: CountVectorizer, regression: LinearRegression
) -> DataFrame:
    encoder_model = encoder.fit(examples)
    model = regression.fit(encoder_model.transform(examples))
    weights = pa.table(
        {"word": encoder_model.vocabulary, "weight": model.coefficients.toArray()}
    )
    return examples.sparkSession.createDataFrame(weights)


def _solve_conjugate_gradient(
    examples: DataFrame,
    occurrences: DataFrame,
    initial_weights: DataFrame,
    hot_keys: HotKeys,
    penalty: float,
    num_rows: int,
    mean_label: float,
) -> DataFrame:
    """Solve the centred normal equations by Jacobi-preconditioned conjugate gradient, from `initial_weights`."""
    workspace = Workspace(examples.sparkSession)

    def with_matvec(
        words: DataFrame, vector_col: str, offsets: DataFrame | None = None
    ) -> DataFrame:
        """Add `image`, the product of the system matrix and `vector_col`, with `offsets` added to the predictions."""
        words, metrics = materialize_and_measure(
            words, predicted=F.sum(col(vector_col) * col("examples"))
        )
        terms = hot_keys.join(
            occurrences, words.select("word", vector_col), "word", spread_by="example"
        ).drop("word")
        terms = terms if offsets is None else terms.union(offsets)
        predictions = terms.groupBy("example").agg(F.sum(vector_col).alias("value"))
        word_sums = (
            occurrences.join(predictions, "example")
            .groupBy("word")
            .agg(F.sum("value").alias("summed"))
        )
        matvec = (
            col("summed")
            - col("examples") * (metrics["predicted"] / num_rows)
            + col(vector_col) * penalty
        )
        return words.join(word_sums, "word").withColumn("image", matvec).drop("summed")

    state = with_matvec(
        initial_weights, "weight", examples.select("example", mean_label - col("label"))
    )
    state = materialize(
        state.selectExpr(
            "word", "examples", "weight", "-image AS residual", "0D AS direction"
        )
    )
    preconditioned_residual = col("residual") / (col("examples") + penalty)
    prev_rho = math.inf
    while True:
        workspace.keep_only(state)
        rho, residual_norm_sq = state.agg(
            F.sum(preconditioned_residual * col("residual")),
            F.sum(col("residual") ** 2),
        ).first()
        # Every eigenvalue of the system is at least the penalty, so this bounds the error of every weight.
        if math.sqrt(residual_norm_sq) / penalty <= _WEIGHT_TOLERANCE:
            return state.select("word", "examples", "weight")
        state = state.withColumn(
            "direction", preconditioned_residual + col("direction") * (rho / prev_rho)
        )
        state, metrics = materialize_and_measure(
            with_matvec(state, "direction"), curvature=expr("sum(direction * image)")
        )
        step_size = rho / metrics["curvature"]
        prev_rho = rho
        state = state.withColumns(
            {
                "weight": col("weight") + col("direction") * step_size,
                "residual": col("residual") - col("image") * step_size,
            }
        ).drop("image")
