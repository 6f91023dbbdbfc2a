"""Topic modelling by expectation-maximisation (Hofmann, "Probabilistic latent semantic analysis", 1999)."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lag,
    lit,
    ln,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)
from pyspark.sql.types import StructType

from mailtremor.operators.cleaning import with_tokens
from mailtremor.operators.ranking import get_top_n
from mailtremor.sources.scratch import materialize_and_measure
from mailtremor.sources.tables import create_empty_df

_RESULT_SCHEMA = "month string, topic int, top_words string, messages bigint, share double, change double"


def compute_monthly_topic_shares(
    mail: DataFrame,
    stop_list: DataFrame,
    *,
    topics: int = 10,
    num_features: int = 1 << 18,
    iterations: int = 12,
    label_words: int = 8,
) -> DataFrame:
    """Return each `topic`'s mean `share` of the `messages` in each `month`, and its `change` from the month before.

    Tokens are deduplicated within a message so that machine-generated logs do not form their own topics.
    They are hashed into `num_features` buckets, which bounds the model size without dropping any tokens,
    and each of the EM `iterations` trains on all messages. `top_words` labels a topic with its most
    distinctive tokens.
    """
    spark = mail.sparkSession
    distinct_tokens = F.filter(
        array(array_distinct("tokens")), lambda tokens: size(tokens) > 0
    )
    messages, metrics = materialize_and_measure(
        with_tokens(mail, stop_list)
        .select("month", explode(distinct_tokens).alias("tokens"))
        .withColumn(
            "features",
            transform("tokens", lambda token: pmod(F.hash(token), lit(num_features))),
        ),
        count=count("*"),
    )
    if not metrics["count"]:
        return create_empty_df(spark, StructType.fromDDL(_RESULT_SCHEMA))

    topic_cols = [f"topic_{i}" for i in range(topics)]
    topic_schema = ", ".join(f"{name} double" for name in topic_cols)

    def aggregate_expected_counts(
        input_col: str, key_col: str, key_type: str
    ) -> DataFrame:
        partial_sums = messages.select(sorted({"features", input_col})).mapInArrow(
            _make_e_step(spark, model, input_col),
            f"{key_col} {key_type}, {topic_schema}",
        )
        return partial_sums.groupBy(key_col).agg(
            array(*map(F.sum, topic_cols)).alias("uses")
        )

    model = np.random.default_rng(0).exponential(size=(topics, num_features))
    for _ in range(iterations):
        feature_counts = aggregate_expected_counts(
            "features", "feature", "int"
        ).toArrow()
        model, flat_counts = (
            np.zeros_like(model),
            feature_counts["uses"].combine_chunks().flatten().to_numpy(),
        )
        model[:, feature_counts["feature"].to_numpy()] = flat_counts.reshape(
            -1, topics
        ).T

    labels = _label_topics(
        aggregate_expected_counts("tokens", "token", "string"),
        model.sum(axis=1),
        label_words,
    )
    return (
        aggregate_expected_counts("month", "month", "string")
        .select(
            "month",
            posexplode("uses").alias("topic", "own"),
            _array_sum("uses").alias("all"),
        )
        .withColumns(
            {"messages": F.round("all").cast("long"), "share": col("own") / col("all")}
        )
        .withColumn(
            "change",
            col("share")
            - lag("share").over(Window.partitionBy("topic").orderBy("month")),
        )
        .join(broadcast(labels), "topic")
        .select(StructType.fromDDL(_RESULT_SCHEMA).names)
    )


def _make_e_step(
    spark: SparkSession,
    topic_feature_counts: np.ndarray,
    input_col: str,
    *,
    steps: int = 8,
    smoothing: float = 0.01,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that runs the E-step on a partition, given the current `topic_feature_counts`.

    It sums topic responsibilities by the values of `input_col`: token-level for an array column, else message-level.
    The function references nothing from this library, so the library need not be installed on the executors.
    """
    topic_totals = topic_feature_counts.sum(
        axis=1, keepdims=True
    ) + smoothing * np.count_nonzero(topic_feature_counts.any(axis=0))
    broadcast_probs = spark.sparkContext.broadcast(
        ((topic_feature_counts + smoothing) / topic_totals).astype(np.float32)
    )

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch.slice(start, 2_048)
            for input_batch in batches
            for start in range(0, len(input_batch), 2_048)
        ):
            doc_lengths = batch["features"].value_lengths().to_numpy()
            weights = token_probs = broadcast_probs.value.take(
                batch["features"].flatten(), axis=1
            )
            for _ in range(steps):
                doc_topics = (
                    np.add.reduceat(
                        weights / weights.sum(axis=0),
                        np.cumsum(doc_lengths) - doc_lengths,
                        axis=1,
                    )
                    + smoothing
                )
                weights = token_probs * np.repeat(doc_topics, doc_lengths, axis=1)
            keys = batch[input_col]
            keys, weights = (
                (keys.flatten(), weights)
                if pa.types.is_nested(keys.type)
                else (keys, doc_topics)
            )
            keys = keys.dictionary_encode()
            key_indices = keys.indices.to_numpy().astype(np.intp)
            sums = [
                np.bincount(key_indices, responsibilities)
                for responsibilities in weights / weights.sum(axis=0)
            ]
            yield pa.record_batch(
                [keys.dictionary, *sums], list(map(str, range(len(sums) + 1)))
            )

    return run_e_step


def _label_topics(
    token_counts: DataFrame, topic_sizes: np.ndarray, num_words: int
) -> DataFrame:
    """Return each `topic` with the `top_words` that contribute most to its KL divergence from the whole corpus."""
    prob_in_topic = try_divide("own", lit(topic_sizes)[col("topic")])
    scored = token_counts.select(
        "token",
        _array_sum("uses").alias("all"),
        posexplode("uses").alias("topic", "own"),
    )
    scored = scored.withColumn(
        "divergence", prob_in_topic * ln(prob_in_topic / col("all") * topic_sizes.sum())
    )
    top_tokens = get_top_n(
        scored, num_words, [desc("divergence"), "token"], by=["topic"]
    )
    tokens_by_rank = sort_array(collect_list(struct("rank", "token")))["token"]
    return top_tokens.groupBy("topic").agg(
        array_join(tokens_by_rank, ",").alias("top_words")
    )


def _array_sum(array_col: str) -> Column:
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + x)
