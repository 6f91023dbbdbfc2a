"""DuckDB SQL reference queries for `plans.books`."""

from mailtremor.plans.mail_sql import UNICODE_SPACE

PAGES_IN_RANGES = """
SELECT DISTINCT range_id, doc_id, page_no, text
FROM book_pages JOIN page_ranges ON page_no - (base_page::BIGINT + page_offset - 1) BETWEEN 0 AND page_count - 1
"""

EXCERPTS = f"""
SELECT doc_id, range_id, count(*)::INT AS pages, string_agg(coalesce(text, ''), '' ORDER BY page_no) AS text
FROM ({PAGES_IN_RANGES}) GROUP BY ALL
"""

# Tokenize the `texts` relation twice, with colons kept and stripped, and flag dictionary words as `known`.
TEXT_WORDS = f"""
WITH pieces AS (SELECT * EXCLUDE (text), unnest(string_split_regex(text, '[{UNICODE_SPACE}]')) AS piece FROM texts),
spelled AS (
    SELECT *, replace(translate(piece, '’—"“”!?.(),;' || if(colons, '', ':'), ''''), '''s', '') AS spelling
    FROM (SELECT *, unnest([true, false]) AS colons FROM pieces)
), accepted AS (SELECT unnest([word, upper(word[1]) || word[2:], upper(word)]) FROM dictionary_words)
SELECT *, lower(spelling) AS word, spelling IN (FROM accepted) AS known FROM spelled WHERE spelling <> ''
"""

EXCERPT_WORD_COUNTS = f"""
WITH texts AS ({EXCERPTS})
SELECT range_id, if(colons, 'all', 'unknown') AS kind, word, count(*) AS freq
FROM ({TEXT_WORDS}) WHERE colons OR NOT known GROUP BY ALL
"""

BOOK_PROFILES = f"""
WITH texts AS (SELECT DISTINCT * FROM book_pages), found AS (FROM ({TEXT_WORDS}) WHERE NOT colons), top AS (
    SELECT doc_id, first(word ORDER BY freq DESC, word) AS top_unknown
    FROM (SELECT doc_id, word, count(*) AS freq FROM found WHERE NOT known GROUP BY ALL) GROUP BY doc_id
)
SELECT doc_id, count(DISTINCT page_no) AS pages, count(word) AS words, count(DISTINCT word) AS distinct_words,
       count(*) FILTER (NOT known) AS unknown_words, top_unknown
FROM texts LEFT JOIN found USING (doc_id, page_no) LEFT JOIN top USING (doc_id) GROUP BY ALL
"""

EXCERPT_LINES = f"""
SELECT doc_id, range_id, (generate_subscripts(lines, 1) - 1)::INT AS line_no, unnest(lines) AS line
FROM (SELECT *, string_split(text, chr(10)) AS lines FROM ({EXCERPTS}))
"""
