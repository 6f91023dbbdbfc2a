"""Test that every named query with a SQL equivalent returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from mailtremor.plans import (
    books,
    books_sql,
    mail,
    mail_sql,
    network,
    network_sql,
    phases,
    phases_sql,
    sentiment,
    sentiment_sql,
    trends,
    trends_sql,
)
from tests.comparison import assert_tables_equal, run_sql

SQL_BY_QUERY = {
    mail.extract_headers: mail_sql.HEADER_VALUES,
    mail.extract_emails_legacy: mail_sql.LEGACY_PARSED_EMAILS,
    mail.display_names: mail_sql.DISPLAY_NAMES,
    mail.validate_dump: mail_sql.DUMP_PROBLEMS,
    mail.years_covered: mail_sql.MESSAGES_PER_YEAR,
    mail.distinct_emails: mail_sql.DISTINCT_EMAILS,
    mail.month_bodies: mail_sql.MONTH_BODIES,
    mail.clean_emails: mail_sql.CLEAN_EMAILS,
    mail.clean_emails_legacy: mail_sql.LEGACY_CLEAN_EMAILS,
    mail.stop_list_hits: mail_sql.STOP_LIST_HITS,
    mail.refresh_year_folder: mail_sql.REFRESHED_CLEAN_STORE,
    mail.upsert_emails: mail_sql.MERGED_EMAILS,
    trends.monthly_token_counts: trends_sql.MONTHLY_COUNTS,
    trends.unicode_token_counts: trends_sql.UNICODE_MONTHLY_COUNTS,
    trends.token_acceleration: trends_sql.ACCELERATIONS,
    trends.keyword_trends: trends_sql.TRENDS,
    trends.incremental_trend_refresh: trends_sql.TRENDS_FROM_MERGED_EMAILS,
    trends.trending_keywords: trends_sql.KEYWORDS,
    trends.keywords_by_month: trends_sql.KEYWORDS_BY_MONTH,
    trends.trends_across_years: trends_sql.TRENDS_ACROSS_YEARS,
    trends.trends_zero_filled: trends_sql.ZERO_FILLED_TRENDS,
    trends.trends_by_share: trends_sql.SHARE_TRENDS,
    trends.trends_by_senders: trends_sql.SENDER_TRENDS,
    trends.trends_own_text: trends_sql.OWN_TEXT_TRENDS,
    trends.phrase_trends: trends_sql.PHRASE_TRENDS,
    trends.jargon_trends: trends_sql.JARGON_TRENDS,
    trends.daily_token_bursts: trends_sql.DAILY_BURSTS,
    trends.monthly_vocabulary_drift: trends_sql.VOCABULARY_DRIFT,
    trends.monthly_distinctive_tokens: trends_sql.DISTINCTIVE_TOKENS,
    trends.keyword_associations: trends_sql.KEYWORD_ASSOCIATIONS,
    trends.keyword_sources: trends_sql.GAINS_BY_SENDER,
    trends.top_keywords_by_frequency: trends_sql.MOST_FREQUENT_TRENDS,
    trends.trend_month_totals: trends_sql.TREND_MONTH_TOTALS,
    trends.top_keyword_series: trends_sql.TOP_TOKEN_SERIES,
    sentiment.split_sentences: sentiment_sql.SENTENCES,
    sentiment.word_valences: sentiment_sql.WORD_VALENCES,
    sentiment.sentence_sentiment: sentiment_sql.SENTENCE_SCORES,
    sentiment.keyword_sentiment: sentiment_sql.KEYWORD_SENTENCES,
    sentiment.keyword_sentiment_first_line: sentiment_sql.FIRST_LINE_KEYWORD_SENTENCES,
    sentiment.keyword_sentiment_whole_word: sentiment_sql.WHOLE_WORD_KEYWORD_SENTENCES,
    sentiment.keyword_month_sentiment: sentiment_sql.SENTIMENT_BY_KEYWORD,
    sentiment.negative_report: sentiment_sql.NEGATIVE_REPORT,
    sentiment.report_sample: sentiment_sql.MOST_NEGATIVE_ROWS,
    sentiment.suspicious_senders: sentiment_sql.MOST_REPORTED_SENDERS,
    sentiment.negative_emails: sentiment_sql.FLAGGED_MESSAGES,
    sentiment.sender_monthly_tone: sentiment_sql.MONTHLY_SENTIMENT_BY_SENDER,
    sentiment.finding_origins: sentiment_sql.FINDING_ORIGINS,
    books.export_excerpts: books_sql.EXCERPT_LINES,
    books.select_page_ranges: books_sql.PAGES_IN_RANGES,
    books.extract_page_ranges: books_sql.EXCERPTS,
    books.excerpt_word_counts: books_sql.EXCERPT_WORD_COUNTS,
    books.book_vocabulary_profile: books_sql.BOOK_PROFILES,
    phases.phase_top_keywords: phases_sql.TOP_ACCELERATIONS_BY_PHASE,
    phases.phase_keyword_significance: phases_sql.CHI_SQUARE_BY_TOKEN,
    phases.phase_sentiment_comparison: phases_sql.SENTIMENT_COMPARISON,
    phases.early_warning_keywords: phases_sql.KEYWORD_LEAD_TIMES,
    phases.early_warning_backtest: phases_sql.MONTH_END_WARNINGS,
    network.correspondence_edges: network_sql.EDGES,
    network.recipient_edges: network_sql.ADDRESS_EDGES,
    network.phase_network_change: network_sql.CONTACT_CHANGES,
    network.person_network_profile: network_sql.PERSON_PROFILES,
    network.mail_components: network_sql.COMPONENTS,
    network.source_networks: network_sql.SOURCE_EGO_NETWORKS,
    network.source_distances: network_sql.SOURCE_DISTANCES,
    network.keyword_cascades: network_sql.KEYWORD_CASCADES,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single query on so few rows leaves most cores idle."""

    def compare(query, tables):
        return assert_tables_equal(
            query(spark, tables), run_sql(SQL_BY_QUERY[query], tables)
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["query"], params["tables"]) for params in selected_params]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (query, name): pool.submit(compare, query, request.getfixturevalue(name))
            for query, name in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, tables):
    assert comparisons[query, tables].result() > 0
