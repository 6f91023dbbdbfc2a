"""Sentence splitting and sentiment scoring.

`lexicon` is always the result of `word_lists.build_lexicon`. When it is small enough to inline,
splitting and scoring run row by row in the scan stage, without shuffling any sentences.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lag,
    lower,
    posexplode,
    transform,
)

from mailtremor.functions import text
from mailtremor.functions.valence import (
    DEFAULT_RULES,
    SentimentRules,
    sentence_score,
    word_valences,
)
from mailtremor.operators.emails import drop_blank_bodies, drop_incomplete
from mailtremor.operators.word_lists import map_words
from mailtremor.settings import MAX_SENTIMENT

SENTENCE_KEYS = ("file", "sentence_no")


def explode_sentences(mail: DataFrame) -> DataFrame:
    """Explode each non-blank `body` into one row per `sentence`, with a 0-based `sentence_no`."""
    sentence_columns = posexplode(text.split_sentences("body")).alias(
        "sentence_no", "sentence"
    )
    return drop_blank_bodies(mail).select("*", sentence_columns).drop("body")


def score_sentences(
    sentences: DataFrame, lexicon: DataFrame, *, rules: SentimentRules = DEFAULT_RULES
) -> DataFrame:
    """Add a `sentiment` score from -1 to 1 for each `sentence`."""
    score = sentence_score(
        word_valences(col("words"), col("entries"), rules), col("sentence"), rules
    )
    scored = _with_column_evaluated_once(
        _with_lexicon_entries(sentences, lexicon), "sentiment", score
    )
    return scored.select(*sentences.columns, "sentiment")


def score_mail(mail: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one scored row per non-empty sentence of each body."""
    return score_sentences(
        explode_sentences(mail).filter(col("sentence") != ""), lexicon
    )


def explain_scores(
    sentences: DataFrame,
    lexicon: DataFrame,
    *,
    keys: Sequence[str] = SENTENCE_KEYS,
    rules: SentimentRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per lexicon `word` in each sentence, with its `word_no` and context-adjusted `valence`."""
    matches = transform(
        word_valences(col("words"), col("entries"), rules),
        lambda match: match.withField("word", lower(get("words", match["word_no"]))),
    )
    exploded = _with_lexicon_entries(sentences, lexicon).select(*keys, inline(matches))
    return exploded.select(*keys, "word_no", "word", "valence")


def aggregate_monthly_sentiment_by_sender(
    mail: DataFrame, lexicon: DataFrame, max_sentiment: float = MAX_SENTIMENT
) -> DataFrame:
    """Aggregate sentence counts and mean sentiment by known sender and month, adding the sender's previous mean."""
    return (
        score_mail(drop_incomplete(mail, ["sender"]), lexicon)
        .groupBy("sender", "month")
        .agg(
            count("*").alias("sentences"),
            count_if(col("sentiment") <= max_sentiment).alias("negative_sentences"),
            avg("sentiment").alias("mean_sentiment"),
        )
        .withColumn(
            "prev_mean",
            lag("mean_sentiment").over(Window.partitionBy("sender").orderBy("month")),
        )
    )


def _with_lexicon_entries(sentences: DataFrame, lexicon: DataFrame) -> DataFrame:
    tokenized = sentences.withColumn("words", text.tokenize_sentence("sentence"))
    lowercase_words = transform("words", lambda word: lower(word))
    return map_words(
        tokenized, lowercase_words, lexicon, lambda _, entry: entry, into="entries"
    )


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    # Predicate pushdown inlines a projected expression into every filter that references it. A generator
    # blocks the pushdown, so a downstream `where` reads the result instead of recomputing it.
    return df.withColumn(name, explode(array(value)))
