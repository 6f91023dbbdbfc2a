"""DuckDB SQL equivalents of the `plans.sentiment` queries."""

from mailtremor.plans.mail_sql import STUDY_MAIL, UNICODE_SPACE
from mailtremor.plans.trends_sql import KEYWORDS

# DuckDB regexes do not support lookbehind, so mark sentence boundaries with a Unicode noncharacter and split on it.
SENTENCES = rf"""
SELECT file, (generate_subscripts(pieces, 1) - 1)::INT AS sentence_no, unnest(pieces) AS sentence
FROM (SELECT file, string_split(regexp_replace(body, '([.!?])[{UNICODE_SPACE}]+', '\1' || chr(64976), 'g'),
                                chr(64976)) AS pieces
      FROM emails WHERE regexp_matches(body, '[^{UNICODE_SPACE}]'))
"""

_EXACT_VALENCES = rf"""
WITH pieces AS (
    SELECT file, sentence_no, generate_subscripts(pieces, 1) AS place,
           regexp_replace(unnest(pieces), '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS piece
    FROM (SELECT *, string_split_regex(sentence, '[{UNICODE_SPACE}]') AS pieces FROM ({SENTENCES}))
), words AS (
    SELECT file, sentence_no, lower(piece) AS word,
           (row_number() OVER (PARTITION BY file, sentence_no ORDER BY place) - 1)::INT AS word_no,
           regexp_matches(piece, '\p{{Lu}}') AND NOT regexp_matches(piece, '\p{{Ll}}') AS capitals
    FROM pieces WHERE length(piece) >= 2
), marked AS (
    SELECT *, capitals AND NOT bool_and(capitals) OVER whole AS stressed,
           min(word_no) FILTER (word = 'but') OVER whole AS contrast_at,
           CASE kind WHEN 'up' THEN 1 WHEN 'down' THEN -1 ELSE 0 END * if(stressed, 1.026, 0.293) AS step,
           if(kind = 'negate', -0.74, 1.00) AS flip
    FROM words LEFT JOIN sentiment_modifiers USING (word)
    WINDOW whole AS (PARTITION BY file, sentence_no)
), context AS (
    SELECT *,
           if(stressed, 0.733, 0) + lag(step, 1, 0) OVER w + 0.95 * lag(step, 2, 0) OVER w
               + 0.9 * lag(step, 3, 0) OVER w AS boost,
           lag(flip, 1, 1) OVER w * lag(flip, 2, 1) OVER w * lag(flip, 3, 1) OVER w
               * CASE WHEN word_no < contrast_at THEN 0.5 WHEN word_no > contrast_at THEN 1.5 ELSE 1.0 END AS factor
    FROM marked WINDOW w AS (PARTITION BY file, sentence_no ORDER BY word_no)
)
SELECT file, sentence_no, word_no, word, (base + sign(base) * boost)::DECIMAL(20, 5) * factor AS valence
FROM context JOIN (SELECT word, min(valence) AS base FROM sentiment_lexicon GROUP BY word) USING (word)
"""

WORD_VALENCES = (
    f"SELECT * REPLACE (valence::DOUBLE AS valence) FROM ({_EXACT_VALENCES})"
)

SCORED_SENTENCES = f"""
WITH sums AS (SELECT file, sentence_no, sum(valence) AS total FROM ({_EXACT_VALENCES}) GROUP BY ALL), marks AS (
    SELECT *, len(string_split(sentence, '!')) - 1 AS exclamations, len(string_split(sentence, '?')) - 1 AS questions
    FROM ({SENTENCES})
), emphasised AS (
    SELECT *, coalesce(total + sign(total) * (0.292 * least(exclamations, 4)
        + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END), 0)::DOUBLE AS s
    FROM marks LEFT JOIN sums USING (file, sentence_no)
)
SELECT file, sentence_no, sentence, round(s / sqrt(s * s + 15), 4) AS sentiment FROM emphasised WHERE sentence <> ''
"""

SENTENCE_SCORES = f"SELECT file, sentence_no, sentiment FROM ({SCORED_SENTENCES})"

_CANDIDATES = f"""
SELECT s.*, month, coalesce(sender, '') AS sender, coalesce(recipient, '') AS recipient, token, acceleration
FROM ({SCORED_SENTENCES}) s JOIN ({STUDY_MAIL}) USING (file) JOIN keywords USING (month)
"""

_MATCHES_PER_SENTENCE = """
SELECT file, sentence_no, month, string_agg(token, ',' ORDER BY acceleration DESC, token) AS tokens,
       count(*)::INT AS token_count, sentence, sender, recipient, sentiment
FROM matches GROUP BY ALL
"""

# Sentences that contain a keyword. The enclosing query must define a `keywords` relation.
SUBSTRING_MATCHES = f"""
FROM (WITH matches AS (FROM ({_CANDIDATES}) WHERE contains(lower(sentence), token)) {_MATCHES_PER_SENTENCE})
"""

KEYWORD_SENTENCES = f"WITH keywords AS ({KEYWORDS}) {SUBSTRING_MATCHES}"

# Keyword sentences in each body's first non-blank line. The enclosing query must define a `keywords` relation.
FIRST_LINE_MATCHES = rf"""
WITH openings AS (
    SELECT * REPLACE ([line FOR line IN string_split_regex(body, '[\r\n]')
                       IF regexp_matches(line, '[^{UNICODE_SPACE}]')][1] AS body)
    FROM emails
)
FROM (WITH emails AS (FROM openings) {SUBSTRING_MATCHES})
"""

FIRST_LINE_KEYWORD_SENTENCES = (
    f"WITH keywords AS ({KEYWORDS}) FROM ({FIRST_LINE_MATCHES})"
)

WHOLE_WORD_KEYWORD_SENTENCES = rf"""
WITH keywords AS ({KEYWORDS}),
matches AS (FROM ({_CANDIDATES}) WHERE regexp_matches(lower(sentence), '\b' || token || '\b'))
{_MATCHES_PER_SENTENCE}
"""

SENTIMENT_BY_KEYWORD = f"""
SELECT k.month, token AS keyword, count(file) AS sentences, count(DISTINCT file) AS messages,
       count(*) FILTER (sentiment <= -0.7) AS negative_sentences,
       avg(sentiment) AS mean_sentiment, min(sentiment) AS min_sentiment
FROM ({KEYWORDS}) k
LEFT JOIN ({KEYWORD_SENTENCES}) s ON s.month = k.month AND list_contains(string_split(tokens, ','), token)
GROUP BY ALL
"""

_FLAGGED_SENTENCES = (
    f"FROM ({KEYWORD_SENTENCES}) WHERE token_count >= 2 AND sentiment <= -0.7"
)

NEGATIVE_REPORT = f"SELECT DISTINCT * EXCLUDE (file, sentence_no) FROM ({_FLAGGED_SENTENCES}) WHERE month[:4] = '2001'"

MOST_NEGATIVE_ROWS = f"""
SELECT row_number() OVER (ORDER BY sentiment, month, tokens, sentence, sender, recipient)::INT AS rank, *
FROM ({NEGATIVE_REPORT}) QUALIFY rank <= 5
"""

MOST_REPORTED_SENDERS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, sender)::INT AS rank, sender, count(*) AS report_rows,
       count(DISTINCT recipient) FILTER (recipient <> '') AS recipients, count(DISTINCT month)::INT AS months,
       min(sentiment) AS min_sentiment
FROM ({NEGATIVE_REPORT}) WHERE sender <> '' GROUP BY sender QUALIFY rank <= 10
"""

FLAGGED_MESSAGES = f"""
WITH findings AS (
    SELECT file, count(*) AS flagged, first(sentence ORDER BY sentiment, sentence_no) AS worst_sentence,
           min(sentiment) AS worst_sentiment
    FROM ({_FLAGGED_SENTENCES}) GROUP BY file
), means AS (SELECT file, avg(sentiment) AS mean_sentiment FROM ({SCORED_SENTENCES}) GROUP BY file)
SELECT file, date_time, sender, recipient, subject, flagged, worst_sentence, worst_sentiment, mean_sentiment
FROM findings JOIN emails USING (file) JOIN means USING (file)
"""

MONTHLY_SENTIMENT_BY_SENDER = f"""
SELECT sender, month, count(*) AS sentences, count(*) FILTER (sentiment <= -0.7) AS negative_sentences,
       avg(sentiment) AS mean_sentiment, lag(avg(sentiment)) OVER (PARTITION BY sender ORDER BY month) AS prev_mean
FROM ({SCORED_SENTENCES}) JOIN ({STUDY_MAIL}) USING (file) WHERE sender <> '' GROUP BY sender, month
"""

_NORMALIZED_SENTENCE = (
    f"regexp_replace(sentence, '[>{UNICODE_SPACE}]', '', 'g') AS wording"
)

FINDING_ORIGINS = f"""
WITH carriers AS (
    SELECT DISTINCT {_NORMALIZED_SENTENCE}, file, coalesce(sender, '') AS sender, date_time
    FROM ({SENTENCES}) JOIN ({STUDY_MAIL}) USING (file)
), origins AS (
    SELECT wording, first(file ORDER BY date_time, file) AS origin_file,
           first(sender ORDER BY date_time, file) AS origin_sender, min(date_time) AS origin_sent,
           count(*) AS messages, count(DISTINCT sender) FILTER (sender <> '') AS senders
    FROM carriers GROUP BY wording
)
SELECT month, sentence, sender, recipient, origins.* EXCLUDE (wording)
FROM (SELECT *, {_NORMALIZED_SENTENCE} FROM ({NEGATIVE_REPORT})) JOIN origins USING (wording)
"""
