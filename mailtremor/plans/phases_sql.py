"""DuckDB SQL equivalents of the `plans.phases` queries."""

from mailtremor.plans.mail_sql import STUDY_MAIL, TOKENS
from mailtremor.plans.sentiment_sql import (
    KEYWORD_SENTENCES,
    SUBSTRING_MATCHES,
    SENTIMENT_BY_KEYWORD,
)
from mailtremor.plans.trends_sql import (
    ACCELERATIONS,
    IS_KEYWORD,
    ACCELERATIONS_BY_SNAPSHOT,
    KEYWORDS,
)

# Chi-square critical values at the 0.05 significance level, for one to five degrees of freedom.
_CRITICAL_VALUES = [
    3.841458820694124,
    5.991464547107979,
    7.814727903251179,
    9.487729036781154,
    11.070497693516351,
]

TOP_ACCELERATIONS_BY_PHASE = f"""
WITH peaks AS (
    SELECT * FROM ({ACCELERATIONS}) JOIN event_phases ON (month || '-01')::DATE BETWEEN start_date AND end_date
    WHERE acceleration > 0
    QUALIFY row_number() OVER (PARTITION BY phase, token ORDER BY acceleration DESC, month) = 1
)
SELECT phase, row_number() OVER (PARTITION BY phase ORDER BY acceleration DESC, token)::INT AS rank,
       token, month, freq, acceleration
FROM peaks QUALIFY rank <= 100
"""

CHI_SQUARE_BY_TOKEN = f"""
WITH counts AS (
    SELECT phase, token, count(*) AS freq
    FROM ({TOKENS}) JOIN event_phases ON date BETWEEN start_date AND end_date GROUP BY ALL
), phases AS (SELECT phase, sum(freq) AS size, sum(sum(freq)) OVER () AS everything FROM counts GROUP BY phase),
grid AS (
    SELECT token, total, unnest((SELECT list(phase) FROM phases)) AS phase
    FROM (SELECT token, sum(freq) AS total FROM counts GROUP BY token)
), cells AS (
    SELECT *, coalesce(freq, 0) AS observed, size * total / everything AS expected
    FROM grid JOIN phases USING (phase) LEFT JOIN counts USING (phase, token)
)
SELECT token, total::BIGINT AS freq,
       sum((observed - expected) ** 2
           * (1 / expected + if(total = everything, 0, 1 / (size - expected)))) AS chi_square,
       (count(*) - 1)::INT AS degrees, coalesce(chi_square > {_CRITICAL_VALUES}[degrees], false) AS significant,
       first(phase ORDER BY observed / size DESC, phase) AS top_phase
FROM cells GROUP BY token, total
"""

SENTIMENT_COMPARISON = f"""
WITH samples AS (
    SELECT phase, start_date, count(*) AS n, avg(sentiment) AS mean, var_samp(sentiment) AS var
    FROM ({KEYWORD_SENTENCES}) JOIN ({STUDY_MAIL}) USING (file)
    JOIN event_phases ON date BETWEEN start_date AND end_date GROUP BY ALL
)
SELECT a.phase AS phase_a, b.phase AS phase_b, a.n AS n_a, b.n AS n_b, a.mean AS mean_a, b.mean AS mean_b,
       (b.mean - a.mean) / nullif(sqrt(a.var / a.n + b.var / b.n), 0) AS t
FROM samples a JOIN samples b ON (a.start_date, a.phase) < (b.start_date, b.phase)
"""

KEYWORD_LEAD_TIMES = f"""
SELECT token AS keyword, k.month AS first_month, acceleration,
       count(*) OVER (PARTITION BY token)::INT AS trend_months,
       date_diff('month', (k.month || '-01')::DATE,
                 (SELECT start_date FROM event_phases WHERE phase = 'during'))::INT AS lead_months,
       mean_sentiment
FROM ({KEYWORDS}) k JOIN ({SENTIMENT_BY_KEYWORD}) t ON t.month = k.month AND t.keyword = k.token
QUALIFY k.month = min(k.month) OVER (PARTITION BY token)
"""

MONTH_END_WARNINGS = f"""
WITH keywords AS (
    FROM (FROM ({ACCELERATIONS_BY_SNAPSHOT}) WHERE month <= snapshot
          QUALIFY row_number() OVER (PARTITION BY snapshot, year ORDER BY acceleration DESC, month, token) <= 100)
    WHERE month = snapshot AND {IS_KEYWORD}
), prompt AS (
    SELECT file, month FROM ({STUDY_MAIL}) WHERE strftime(make_timestamp(epoch_us(stored_at)), '%Y-%m') <= month
), found AS (
    SELECT DISTINCT month, sentence, sender, recipient FROM ({SUBSTRING_MATCHES}) SEMI JOIN prompt USING (file)
    WHERE token_count >= 2 AND sentiment <= -0.7
), months AS (
    SELECT strftime(day, '%Y-%m') AS month,
           date_diff('month', day, (SELECT start_date FROM event_phases WHERE phase = 'during'))::INT AS lead_months
    FROM range(DATE '1999-01-01', DATE '2002-01-01', INTERVAL 1 MONTH) days(day)
), replayed AS (
    SELECT month, (SELECT count(*) FROM prompt WHERE month = m.month) AS messages,
           (SELECT coalesce(string_agg(token, ',' ORDER BY acceleration DESC, token), '')
            FROM keywords WHERE month = m.month) AS keywords,
           (SELECT count(*) FROM found WHERE month = m.month) AS findings, lead_months
    FROM months m
)
SELECT *, CASE WHEN lead_months > 3 THEN if(findings > 0, 'false_alarm', 'quiet')
               WHEN lead_months > 0 THEN if(findings > 0, 'hit', 'miss') END AS outcome
FROM replayed
"""
