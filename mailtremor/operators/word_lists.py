"""Builders and lookups for the stop list, sentiment lexicon and dictionary."""

import json
import zlib
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    expr,
    from_json,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from mailtremor.functions.dates import MONTH_NAMES
from mailtremor.operators.joins import skew_join_summary
from mailtremor.sources.scratch import materialize

# Default stop words, used in addition to each study's own lists and the month names.
BUILT_IN_STOP_WORDS = ("\n", "the", "[IMAGE]")

INLINE_WORDS = 50_000
INLINE_WORD_BYTES = 256


def build_stop_list(
    stop_words: DataFrame,
    first_names: DataFrame,
    extra_words: Sequence[str] = BUILT_IN_STOP_WORDS + MONTH_NAMES,
) -> DataFrame:
    """Return one row per `word` to ignore: unmodified stop words, lowercased first names and `extra_words`."""
    extra_words_df = _create_word_df(stop_words.sparkSession, extra_words)
    return (
        stop_words.select("word")
        .union(first_names.select(lower("word")))
        .union(extra_words_df)
        .distinct()
    )


def build_lexicon(
    valences: DataFrame, modifiers: DataFrame, contrast_words: Sequence[str] = ("but",)
) -> DataFrame:
    """Return one row per `word` that affects sentiment, with the `entry` struct used by `valence.word_valences`.

    If a word has multiple valences, the lowest is kept.
    """
    contrasts = _create_word_df(valences.sparkSession, contrast_words).withColumn(
        "kind", lit("contrast")
    )
    all_modifiers = modifiers.select("word", "kind").union(contrasts)
    combined = valences.select("word", "valence").unionByName(
        all_modifiers, allowMissingColumns=True
    )
    entry = struct(
        expr("double(min(valence)) AS valence"),
        expr("max(CASE kind WHEN 'up' THEN 1D WHEN 'down' THEN -1D END) AS degree"),
        expr("bool_or(kind = 'negate') AS negates"),
        expr("bool_or(kind = 'contrast') AS contrasts"),
    )
    return combined.groupBy("word").agg(entry.alias("entry"))


def build_accepted_spellings(dictionary: DataFrame) -> DataFrame:
    """Return the distinct original, capitalized and uppercase forms of each dictionary `word`."""
    capitalized = concat(upper(substring("word", 1, 1)), substr("word", lit(2)))
    spellings = array("word", capitalized, upper("word"))
    return dictionary.select(explode(spellings).alias("word")).distinct()


def map_words(
    df: DataFrame,
    words: Column | str,
    word_list: DataFrame,
    mapper: Callable[[Column, Column], Column],
    *,
    into: str,
) -> DataFrame:
    """Add the array column `into`, containing `mapper(word, entry)` for each element of `words`.

    A list of up to `INLINE_WORDS` words, each at most `INLINE_WORD_BYTES` bytes, is inlined in the query plan
    to avoid shuffling the text. Otherwise the words are exploded, joined to the list and collected back in
    their original order. Both strategies produce the same result.

    Args:
        df: The input DataFrame.
        words: An array column of words. A null array produces null.
        word_list: A lookup table with one row per `word` and its `entry`. Unmatched words get a null entry.
        mapper: Builds an output element from a word and its entry.
        into: The name of the output column.
    """
    word_list = word_list.dropna(subset="word").select("word", "entry")
    inlinable_word = when(octet_length("word") <= INLINE_WORD_BYTES, col("word"))
    lookup_rows = (
        word_list.withColumn("word", inlinable_word).limit(INLINE_WORDS + 1).collect()
    )
    if len(lookup_rows) <= INLINE_WORDS and all(
        row.word is not None for row in lookup_rows
    ):
        lookup_entry = _build_inline_lookup(
            lookup_rows, word_list.schema["entry"].dataType
        )
        return df.withColumn(
            into, transform(words, lambda word: mapper(word, lookup_entry(word)))
        )

    # Materialize so that row IDs stay stable across task retries.
    indexed = df.select(struct("*"), words, monotonically_increasing_id())
    indexed = materialize(indexed.toDF("row", "words", "id"))
    exploded = indexed.select("id", posexplode("words").alias("place", "word"))
    entries = exploded.groupBy("word").count().join(word_list, "word", "left")
    element = struct("place", mapper(col("word"), col("entry")).alias("value"))
    mapped = (
        skew_join_summary(exploded, entries, "word", spread_by="id", how="left")
        .groupBy("id")
        .agg(sort_array(collect_list(element))["value"].alias("mapped"))
    )
    output_row = col("row").withField(
        into, expr("IF(words IS NULL, NULL, coalesce(mapped, array()))")
    )
    return (
        indexed.join(mapped, "id", "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _create_word_df(spark: SparkSession, words: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"word": pa.array(words, pa.string())}))


def _build_inline_lookup(
    lookup_rows: list[Row], entry_type: DataType
) -> Callable[[Column], Column]:
    # Spark map lookups are linear scans, so bucket the words by CRC32 into many small maps.
    buckets: list[dict] = [{} for _ in range(len(lookup_rows) + 1)]
    for row in lookup_rows:
        buckets[zlib.crc32(row.word.encode()) % len(buckets)][row.word] = row.asDict(
            recursive=True
        )["entry"]
    maps_type = ArrayType(MapType(StringType(), entry_type))
    maps = from_json(lit(json.dumps(buckets)), maps_type)
    return lambda word: get(maps, (crc32(word) % len(buckets)).cast("int"))[word]
