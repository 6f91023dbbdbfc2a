"""Test the properties that keep jobs fast and safe on large or skewed data."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    repeat,
    row_number,
    spark_partition_id,
    udf,
)

from mailtremor import schemas
from mailtremor.jobs import stages
from mailtremor.jobs.archive import TrendArchive
from mailtremor.operators import word_lists
from mailtremor.operators.books import join_pages_to_ranges
from mailtremor.operators.cleaning import clean_bodies, explode_tokens, word_rows
from mailtremor.operators.emails import select_month_bodies, filter_by_years
from mailtremor.operators.extraction import deduplicate_by_file
from mailtremor.operators.joins import (
    HotKeys,
    build_bloom_filter,
    broadcast_if_small,
    skew_join_summary,
)
from mailtremor.operators.keywords import score_keyword_sentences
from mailtremor.operators.ranking import rank_rows, get_top_n
from mailtremor.operators.trends import count_phrases, count_senders
from mailtremor.plans import books, network, phases, sentiment, trends
from mailtremor.plans.corpus import Corpus
from mailtremor.session import temporary_options
from mailtremor.settings import Settings
from mailtremor.sources.dumps import read_dump
from mailtremor.sources.scratch import materialize
from mailtremor.sources.tables import Tables, repartition_small_scan
from tests.builders import table, words
from tests.comparison import assert_tables_equal, to_sorted_rows


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    keys = rng.choices(["hot", "warm", "cold", None], weights=[20, 3, 1, 2], k=3_000)
    rows = [(key, rng.randrange(50), i) for i, key in enumerate(keys)]
    return table(spark, "key string, score int, id int", rows)


@pytest.mark.parametrize("by", [["key"], []])
def test_distributed_ranks_match_window_row_number(skewed, by):
    order = [desc("score"), "id"]
    expected_df = skewed.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    assert_tables_equal(rank_rows(skewed, order, by, pieces=7), expected_df)
    for n in (3, 1_500):
        assert_tables_equal(
            get_top_n(skewed, n, order, by), expected_df.filter(col("rank") <= n)
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = table(
        spark,
        "key string, note int",
        [("hot", 1), ("hot", 2), ("cold", 3), ("absent", 4)],
    )
    hot_keys = HotKeys.among(
        skewed.groupBy("key").count(), largest=3_000, rows_per_task=200
    )
    assert_tables_equal(
        hot_keys.join(skewed, lookup_df, "key", spread_by="id", how=how),
        skewed.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("spread_by", ["id", None])
def test_skew_join_summary_matches_plain_join(
    skewed, spread_by, no_automatic_broadcast, monkeypatch
):
    monkeypatch.setattr("mailtremor.operators.joins.ROWS_PER_TASK", 200)
    summary_df = skewed.groupBy("key").count().filter("key IS NULL OR key <> 'warm'")
    joined_df = skew_join_summary(
        skewed, summary_df, "key", spread_by=spread_by, how="left"
    )
    assert "BroadcastHashJoin" in get_query_plan(joined_df)
    assert_tables_equal(joined_df, skewed.join(summary_df, "key", "left"))


def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed, no_automatic_broadcast
):
    hot_keys = HotKeys.among(
        skewed.groupBy("key").count(), largest=3_000, rows_per_task=100
    )
    joined_df = hot_keys.join(
        skewed, table(spark, "key string", [("hot",)]), "key", spread_by="id"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(partition_sizes) < sum(partition_sizes) / 2


@pytest.mark.parametrize("cheap", [False, True])
def test_broadcast_if_small_respects_row_limit(spark, no_automatic_broadcast, cheap):
    left_df = spark.range(100)
    right_df = spark.range(10)
    broadcast_df, shuffled_df = (
        left_df.join(broadcast_if_small(right_df, max_rows, cheap=cheap), "id")
        for max_rows in (10, 9)
    )
    assert "BroadcastHashJoin" in get_query_plan(broadcast_df)
    assert "Broadcast" not in get_query_plan(shuffled_df)
    assert_tables_equal(shuffled_df, broadcast_df)


@pytest.mark.parametrize("cheap", [False, True])
def test_broadcast_if_small_respects_byte_limit(spark, no_automatic_broadcast, cheap):
    wide_df = spark.range(4).withColumn(
        "text", repeat(col("id").cast("string"), 10_000_000)
    )
    assert "Broadcast" not in get_query_plan(
        spark.range(100).join(broadcast_if_small(wide_df, cheap=cheap), "id")
    )


def test_broadcast_if_small_computes_large_expensive_input_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)
    expensive_df = spark.range(10).select(
        udf(lambda value: udf_calls.add(1) or value, "long")("id").alias("id")
    )
    assert (
        broadcast_if_small(expensive_df, max_rows=3)
        .join(spark.range(100), "id")
        .count()
        == udf_calls.value
        == 10
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = build_bloom_filter(spark.range(0, 200_000, 10), "id")(
        spark.range(200_000)
    )
    assert (
        filtered_df.filter("id % 10 = 0").count()
        == 20_000
        <= filtered_df.count()
        < 20_100
    )


def test_joined_stop_list_matches_inlined_stop_list(spark, monkeypatch):
    rows = [
        (None, "omega the words"),
        ("a", "alpha beta"),
        *[("a", "gamma the")] * 2,
        ("b", None),
        ("c", ""),
    ]
    emails_df = table(spark, "file string, body string", rows)
    stop_list = words(spark, "the", "beta")
    inlined_df = clean_bodies(emails_df, stop_list)
    monkeypatch.setattr(word_lists, "INLINE_WORDS", 1)
    monkeypatch.setattr("mailtremor.operators.joins.ROWS_PER_TASK", 1)
    assert_tables_equal(clean_bodies(emails_df, stop_list), inlined_df)


def test_stop_list_too_large_to_broadcast_uses_aqe_skew_join(
    spark, no_automatic_broadcast, monkeypatch
):
    monkeypatch.setattr("mailtremor.operators.joins.BROADCAST_BYTES", 0)
    emails_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "xxhash64(id) AS file", "IF(id % 99 = 0, 'rare', 'audit') AS body"
    )
    size_options = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    with temporary_options(
        spark, {f"spark.sql.adaptive.{option}": "4k" for option in size_options}
    ):
        tokens_df = explode_tokens(emails_df, words(spark, "the"), ["file"])
        assert len(tokens_df.collect()) == 20_000
    assert "skew=true" in get_query_plan(tokens_df)


def test_count_senders_batches_text_with_bounded_size(spark, monkeypatch):
    captured = {}

    def word_rows_spy(texts, *args, **kwargs):
        captured.update(texts=texts, uses=word_rows(texts, *args, **kwargs))
        return captured["uses"]

    monkeypatch.setattr("mailtremor.operators.trends.word_rows", word_rows_spy)
    # Synthetic emails: 2.4 MB from one automated sender and another 2.4 MB spread across 100 people.
    emails_df = spark.range(4_000).selectExpr(
        "'2001-01' AS month",
        "IF(id < 2000, 'machine', string(id % 100)) AS sender",
        "repeat('audit ', 200) || id AS body",
    )
    assert to_sorted_rows(count_senders(emails_df, words(spark))) == [
        ("2001-01", "audit", 101)
    ]
    assert captured["uses"].count() < 110 and captured["uses"].distinct().count() == 2
    assert captured["texts"].filter("length(body) > 700000").isEmpty()


def test_rare_phrases_are_filtered_before_text_shuffle(
    spark, no_automatic_broadcast, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(get_query_plan(df).partition("\n\n")[0])
        return materialize(df)

    monkeypatch.setattr("mailtremor.operators.trends.materialize", materialize_spy)
    # Synthetic emails: every message has one common phrase and one unique phrase.
    emails_df = spark.range(1_000, 5_000).selectExpr(
        "IF(id < 2000, '2001-01', '2001-02') AS month",
        "'audit due ' || translate(id, '0123456789', 'abcdefghij') AS body",
    )
    counts_df = count_phrases(
        emails_df, words(spark), for_trends=Settings(2001, 2001, trends_per_year=1)
    )
    assert to_sorted_rows(counts_df) == [
        ("2001-01", "audit due", 1_000),
        ("2001-02", "audit due", 3_000),
    ]
    assert re.findall("Exchange|LeftSemi|Generate", plans[-1])[:3] == [
        "Exchange",
        "LeftSemi",
        "Generate",
    ]
    assert "Generate" not in get_query_plan(counts_df)


def test_scoring_prunes_partitions_to_keyword_months(spark, awkward_tables):
    corpus = Corpus(spark, awkward_tables)
    corpus.folder.write_trends(corpus.trends)
    corpus.folder.write_month_bodies(select_month_bodies(corpus.emails))
    part_files = Path(corpus.folder.path).glob("month_bodies/*/part-*")
    pruned_files = [
        path
        for path in part_files
        if path.parent.name not in ("sent=2001-03", "sent=2001-07")
    ]
    for path in pruned_files:
        path.write_text("corrupted on purpose")
    stages.score(corpus.folder, corpus.lexicon)
    assert (
        pruned_files
        and corpus.folder.read_scored_sentences().count()
        == corpus.keyword_sentences.count()
    )


def test_page_bounds_are_pushed_down_and_unbounded_range_is_broadcast(
    spark, small_tables, no_automatic_broadcast
):
    pages_df = Tables(spark, small_tables).read("book_pages")
    ranges_df = table(
        spark,
        schemas.INPUT_TABLES["page_ranges"],
        [(1, 3, 1, 2), (2, 40, 1, 2**31 - 1), (3, -9, 1, 10)],
    )
    plan = get_query_plan(join_pages_to_ranges(pages_df, ranges_df))
    assert "BroadcastHashJoin" in plan
    assert (
        "LessThanOrEqual(page_no,4)" in plan
        and "GreaterThanOrEqual(page_no,40)" in plan
    )
    expected_df = pages_df.join(
        ranges_df, expr("page_no - base_page BETWEEN 0 AND page_count - 1")
    )
    for max_broadcast in (0, 1_000):
        result_df = join_pages_to_ranges(
            pages_df, ranges_df, max_broadcast=max_broadcast
        )
        assert assert_tables_equal(result_df, expected_df.select(result_df.columns)) > 0


def test_single_file_dump_is_deduplicated_with_one_shuffle_and_no_presort(
    spark, tmp_path
):
    (tmp_path / "dump.csv").write_text("file,message\na,b\n")
    plan_tree = get_query_plan(
        deduplicate_by_file(read_dump(spark, str(tmp_path)))
    ).partition("\n\n")[0]
    assert (
        plan_tree.count("Exchange") == 1
        and "Sort" not in plan_tree.partition("Exchange")[2]
    )


def test_archived_bodies_are_filtered_before_any_shuffle(
    spark, small_tables, tmp_path, no_automatic_broadcast
):
    emails_df = Tables(spark, small_tables).read("emails")
    file_keys_df = table(
        spark, "file string", [tuple(emails_df.select("file").first()), ("unknown",)]
    )
    matched_df = TrendArchive(emails_df, words(spark), str(tmp_path)).stored_mail(
        file_keys_df
    )
    plan_tree = get_query_plan(matched_df).partition("\n\n")[0]
    assert re.findall("Exchange|BroadcastHashJoin|Scan", plan_tree)[:3] == [
        "Exchange",
        "BroadcastHashJoin",
        "Scan",
    ]
    assert matched_df.count() == 1


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    assert "Exchange" not in get_query_plan(
        repartition_small_scan(spark.range(0, 100, 1, 64))
    )
    assert "Exchange" in get_query_plan(
        repartition_small_scan(spark.range(0, 100, 1, 1))
    )


def test_trends_prune_columns_and_reduce_rows_before_shuffle(spark, small_tables):
    plan = get_query_plan(Corpus(spark, small_tables).trends)
    assert "ReadSchema: struct<date_time:timestamp,body:string>" in plan
    assert "GreaterThanOrEqual(date_time" in plan
    assert "partial_count" in plan
    assert "100, Partial" in plan


def test_keyword_sentence_search_pushes_down_month_filters(spark, awkward_tables):
    pushed_filters = [
        line
        for line in get_query_plan(Corpus(spark, awkward_tables).report).splitlines()
        if "PushedFilters" in line
    ]
    assert re.findall(r"\d{4}-\d\d-\d\d", "".join(pushed_filters)) == [
        "2001-03-01",
        "2001-04-01",
        "2001-07-01",
        "2001-08-01",
    ]


def test_cleaning_and_scoring_do_not_shuffle_text(
    spark, small_tables, no_automatic_broadcast
):
    corpus = Corpus(spark, small_tables)
    emails_df = filter_by_years(corpus.tables.read("emails"))
    scored_df = score_keyword_sentences(
        select_month_bodies(emails_df), corpus.keywords, corpus.lexicon
    )
    for df in (clean_bodies(emails_df, corpus.stop_list), scored_df):
        assert "hashpartitioning" not in get_query_plan(df)


@pytest.mark.parametrize(
    "query",
    [
        books.select_page_ranges,
        network.phase_network_change,
        phases.phase_top_keywords,
        phases.phase_sentiment_comparison,
        phases.early_warning_keywords,
        sentiment.negative_emails,
        trends.phrase_trends,
    ],
    ids=lambda query: query.__name__,
)
def test_range_and_text_matches_avoid_nested_loop_joins_and_python_udfs(
    spark, small_tables, query
):
    plan = get_query_plan(query(spark, small_tables))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoop", "EvalPython")
        if node in plan
    ]
