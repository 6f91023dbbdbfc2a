"""DuckDB SQL equivalents of the queries in `plans.trends`."""

from mailtremor.plans.mail_sql import (
    ASCII_SPACE,
    MERGED_EMAILS,
    STOP_LIST,
    STUDY_MAIL,
    TOKENS,
)

MONTHLY_COUNTS = f"SELECT month, token, count(*) AS freq FROM ({TOKENS}) GROUP BY ALL"

UNICODE_MONTHLY_COUNTS = rf"""
WITH words AS (
    SELECT month, unnest(string_split_regex(
        lower(regexp_replace(body, '[^\p{{L}}{ASCII_SPACE}]', '', 'g')), '[{ASCII_SPACE}]')) AS token
    FROM ({STUDY_MAIL})
)
SELECT month, token, count(*) AS freq FROM words
WHERE length(token) >= 3 AND token NOT IN ({STOP_LIST}) GROUP BY ALL
"""

# Computes accelerations from a relation named `counts`.
ACCELERATIONS_FROM_COUNTS = """
SELECT month[:4]::INT AS year, month, token, freq,
       lag(freq) OVER (PARTITION BY month[:4], token ORDER BY month) AS prev_freq,
       freq - prev_freq AS acceleration
FROM counts
"""

_TOP_ACCELERATIONS = """
SELECT year, row_number() OVER (PARTITION BY year ORDER BY acceleration DESC NULLS LAST, month, token)::INT AS rank,
       month, token, freq, prev_freq, acceleration
FROM jumps QUALIFY rank <= 100
"""

# Computes trends from a relation named `counts`.
TRENDS_FROM_COUNTS = (
    f"FROM (WITH jumps AS ({ACCELERATIONS_FROM_COUNTS}) {_TOP_ACCELERATIONS})"
)

ACCELERATIONS = f"WITH counts AS ({MONTHLY_COUNTS}) {ACCELERATIONS_FROM_COUNTS}"

TRENDS = f"WITH counts AS ({MONTHLY_COUNTS}) {TRENDS_FROM_COUNTS}"

TRENDS_FROM_MERGED_EMAILS = f"WITH merged AS ({MERGED_EMAILS}) FROM (WITH emails AS (FROM merged) FROM ({TRENDS}))"

IS_KEYWORD = "acceleration > 10000 AND token NOT IN ('the', 'one', 'to', 'from')"

KEYWORDS = f"SELECT * FROM ({TRENDS}) WHERE {IS_KEYWORD}"

KEYWORDS_BY_MONTH = f"""
SELECT month, string_agg(token, ',' ORDER BY acceleration DESC, token) AS keywords, count(*)::INT AS keyword_count
FROM ({KEYWORDS}) GROUP BY month
"""

TRENDS_ACROSS_YEARS = f"""
SELECT row_number() OVER (ORDER BY acceleration DESC NULLS LAST, month, token)::INT AS rank, *
FROM (SELECT *, lag(freq) OVER (PARTITION BY token ORDER BY month) AS prev_freq, freq - prev_freq AS acceleration
      FROM ({MONTHLY_COUNTS}))
QUALIFY rank <= 100
"""

ZERO_FILLED_TRENDS = f"""
WITH counts AS ({MONTHLY_COUNTS}), jumps AS (
    SELECT c.month[:4]::INT AS year, c.month, c.token, c.freq,
           CASE WHEN c.month[6:] <> '01' THEN coalesce(p.freq, 0) END AS prev_freq,
           c.freq - prev_freq AS acceleration
    FROM counts c LEFT JOIN counts p
      ON p.token = c.token AND p.month = strftime((c.month || '-01')::DATE - 1, '%Y-%m')
) {_TOP_ACCELERATIONS}
"""

SHARE_TRENDS = f"""
WITH shares AS (SELECT *, freq / sum(freq) OVER (PARTITION BY month) AS share FROM ({MONTHLY_COUNTS})), gains AS (
    SELECT *, lag(share) OVER (PARTITION BY month[:4], token ORDER BY month) AS prev_share, share - prev_share AS gain
    FROM shares
)
SELECT month[:4]::INT AS year,
       row_number() OVER (PARTITION BY month[:4] ORDER BY gain DESC NULLS LAST, month, token)::INT AS rank, *
FROM gains QUALIFY rank <= 100
"""

SENDER_TRENDS = f"""
WITH counts AS (SELECT month, token, count(DISTINCT sender) AS freq FROM ({TOKENS}) WHERE sender <> '' GROUP BY ALL)
{TRENDS_FROM_COUNTS}
"""

OWN_TEXT_TRENDS = f"""
WITH originals AS (
    SELECT min(file) AS file, sender, recipient, date_time, string_split(body, chr(10)) AS lines
    FROM emails GROUP BY sender, recipient, date_time, subject, body
), marked AS (
    SELECT *, list_position([contains(line, '-----Original Message-----')
                             OR contains(line, '-----Forwarded Message-----') FOR line IN lines], true) AS marker
    FROM originals
), own AS (
    SELECT file, sender, recipient, date_time,
           array_to_string([line FOR line IN lines[:coalesce(marker - 1, len(lines))]
                            IF NOT starts_with(line, '>')], chr(10)) AS body
    FROM marked
)
FROM (WITH emails AS (FROM own) FROM ({TRENDS}))
"""

PHRASE_TRENDS = f"""
WITH phrases AS (
    SELECT month, token || ' ' || lead(token) OVER (PARTITION BY file ORDER BY place) AS phrase FROM ({TOKENS})
), counts AS (SELECT month, phrase AS token, count(*) AS freq FROM phrases WHERE phrase IS NOT NULL GROUP BY ALL)
SELECT * RENAME (token AS phrase) {TRENDS_FROM_COUNTS}
"""

JARGON_TRENDS = f"""
WITH counts AS (FROM ({MONTHLY_COUNTS}) WHERE token NOT IN (SELECT lower(word) FROM dictionary_words))
{TRENDS_FROM_COUNTS}
"""

DAILY_BURSTS = f"""
WITH days AS (SELECT date, token, count(*) AS freq FROM ({TOKENS}) GROUP BY ALL)
SELECT d.date, d.token, d.freq, coalesce(sum(p.freq), 0)::BIGINT AS prior_freq
FROM days d LEFT JOIN days p ON p.token = d.token AND p.date BETWEEN d.date - 28 AND d.date - 1
WHERE d.freq >= 20 GROUP BY ALL HAVING 28 * d.freq > 5 * prior_freq
"""

VOCABULARY_DRIFT = f"""
WITH shares AS (
    SELECT *, freq / sum(freq) OVER (PARTITION BY month) AS share, min(month) OVER (PARTITION BY token) AS debut
    FROM ({MONTHLY_COUNTS})
), months AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS prev_month, sum(freq)::BIGINT AS tokens,
           count(*) FILTER (debut = month) AS new_tokens
    FROM shares GROUP BY month
), sides AS (
    SELECT m.month, s.share, sum(s.share) OVER (PARTITION BY m.month, s.token) / 2 AS middle
    FROM months m JOIN shares s ON s.month IN (m.month, m.prev_month) WHERE m.prev_month IS NOT NULL
)
SELECT * FROM months
LEFT JOIN (SELECT month, sum(share * log2(share / middle)) / 2 AS divergence FROM sides GROUP BY month) USING (month)
"""

DISTINCTIVE_TOKENS = f"""
WITH counts AS ({MONTHLY_COUNTS}), scored AS (
    SELECT *, count(*) OVER (PARTITION BY token)::INT AS months,
           round(freq * ln((SELECT count(DISTINCT month) FROM counts) / months), 6) AS score
    FROM counts
)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY score DESC, token)::INT AS rank,
       token, freq, months, score
FROM scored QUALIFY rank <= 20
"""

KEYWORD_ASSOCIATIONS = f"""
WITH holds AS (SELECT DISTINCT month, file, token FROM ({TOKENS})),
sizes AS (SELECT month, token, count(*) AS messages FROM holds GROUP BY ALL), pairs AS (
    SELECT a.month, a.token AS keyword, b.token, count(*) AS together
    FROM holds a SEMI JOIN ({KEYWORDS}) USING (month, token) JOIN holds b ON b.file = a.file AND b.token <> a.token
    GROUP BY ALL
), measured AS (
    SELECT p.*, together / (a.messages + b.messages - together) AS overlap
    FROM pairs p JOIN sizes a ON (a.month, a.token) = (p.month, p.keyword)
                 JOIN sizes b ON (b.month, b.token) = (p.month, p.token)
)
SELECT month, keyword, row_number() OVER (PARTITION BY month, keyword ORDER BY overlap DESC, token)::INT AS rank,
       token, together, overlap
FROM measured QUALIFY rank <= 10
"""

GAINS_BY_SENDER = f"""
WITH uses AS (
    SELECT k.month, k.token AS keyword, t.month AS used, coalesce(sender, '') AS sender,
           dense_rank() OVER (PARTITION BY k.month, k.token ORDER BY t.month DESC) AS recency
    FROM ({KEYWORDS}) k JOIN ({TOKENS}) t ON t.token = k.token AND t.month <= k.month
), gains AS (
    SELECT month, keyword, sender, count(*) FILTER (recency = 1) AS freq,
           count(*) FILTER (recency = 2) AS prev_freq, freq - prev_freq AS gain
    FROM uses WHERE recency <= 2 GROUP BY month, keyword, sender
)
SELECT *, row_number() OVER (PARTITION BY month, keyword ORDER BY gain DESC, sender)::INT AS rank FROM gains
"""

_REPORT_YEAR_TRENDS = f"""
SELECT month, (month || '-01')::DATE AS month_start, token, freq, prev_freq FROM ({TRENDS}) WHERE year = 2001
"""

MOST_FREQUENT_TRENDS = f"""
SELECT row_number() OVER (ORDER BY freq DESC, month, token)::INT AS rank, month, token, freq, prev_freq
FROM ({_REPORT_YEAR_TRENDS}) QUALIFY rank <= 20
"""

TREND_MONTH_TOTALS = f"SELECT month, month_start, sum(freq)::BIGINT AS freq FROM ({_REPORT_YEAR_TRENDS}) GROUP BY ALL"

TOP_TOKEN_SERIES = f"""
SELECT token, month, month_start, freq FROM ({_REPORT_YEAR_TRENDS}) SEMI JOIN ({MOST_FREQUENT_TRENDS}) USING (token)
"""

# Point-in-time token accelerations, with a snapshot for each month in which that year's emails were stored or sent.
ACCELERATIONS_BY_SNAPSHOT = f"""
WITH arrivals AS (
    SELECT strftime(make_timestamp(epoch_us(stored_at)), '%Y-%m') AS stored, month, token, count(*) AS freq
    FROM ({TOKENS}) JOIN emails USING (file) GROUP BY ALL
), snapshots AS (SELECT DISTINCT month[:4] AS year, unnest([stored, month]) AS snapshot FROM arrivals), counts AS (
    SELECT snapshot, year, month, token, sum(freq)::BIGINT AS freq
    FROM arrivals JOIN snapshots ON month[:4] = year AND stored <= snapshot GROUP BY ALL
)
SELECT *, lag(freq) OVER (PARTITION BY snapshot, year, token ORDER BY month) AS prev_freq,
       freq - prev_freq AS acceleration
FROM counts
"""
