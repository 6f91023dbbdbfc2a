"""DuckDB SQL equivalents of the `plans.mail` queries, plus fragments shared with the other SQL modules."""

from mailtremor.functions.dates import MONTH_NAMES

# Regex character class contents (without brackets) for ASCII and Unicode whitespace.
ASCII_SPACE = r" \t\n\x0B\f\r"
UNICODE_SPACE = ASCII_SPACE + r"\x{85}\p{Z}"

UTC_TIME = "make_timestamp(epoch_us(date_time))"

DEDUPLICATED_MESSAGES = r"""
SELECT file, replace(min(message), '\n', chr(10)) AS text FROM raw_emails WHERE message IS NOT NULL GROUP BY file
"""

SPLIT_MESSAGES = rf"""
WITH parts AS (
    SELECT file, string_split(replace(text, chr(13) || chr(10), chr(10)), chr(10) || chr(10)) AS blocks
    FROM ({DEDUPLICATED_MESSAGES})
), lines AS (
    SELECT file, string_split(regexp_replace(blocks[1], '\n[ \t]+', ' ', 'g'), chr(10)) AS lines,
           coalesce(array_to_string(blocks[2:], chr(10) || chr(10)), '') AS body
    FROM parts
), headers AS (
    SELECT file, body,
           [coalesce(ltrim([line FOR line IN lines IF starts_with(line, name)][1][length(name) + 1:],
                           ' ' || chr(9)), '')
            FOR name IN ['From:', 'To:', 'Cc:', 'Bcc:', 'Date:', 'Subject:']] AS found
    FROM lines
)
SELECT file, found[1] AS from_header, found[2] AS to_header, found[3] AS cc_header, found[4] AS bcc_header,
       found[5] AS date_header, found[6] AS subject, body
FROM headers
"""

_LEGACY_HEADER_VALUE_PATTERN = (
    rf"[{ASCII_SPACE}]*([^\n\r\x{{85}}\x{{2028}}\x{{2029}}]*)"
)

LEGACY_SPLIT_MESSAGES = rf"""
SELECT file,
       regexp_extract(text, 'From:{_LEGACY_HEADER_VALUE_PATTERN}', 1) AS from_header,
       regexp_extract(text, 'To:{_LEGACY_HEADER_VALUE_PATTERN}', 1) AS to_header,
       regexp_extract(text, 'Date:{_LEGACY_HEADER_VALUE_PATTERN}', 1) AS date_header,
       regexp_extract(text, 'Subject:{_LEGACY_HEADER_VALUE_PATTERN}', 1) AS subject,
       regexp_extract(text, '(?s)\n\n(.*)', 1) AS body
FROM ({DEDUPLICATED_MESSAGES})
"""

_NAMES_FROM_SPLIT = """
WITH accounts AS (
    SELECT address, CASE WHEN contains(address, '@') THEN split_part(address, '@', 1) ELSE '' END AS account
    FROM (SELECT from_header AS address FROM split UNION SELECT to_header FROM split)
), parts AS (
    SELECT *, [trim(upper(part[1]) || lower(part[2:]), '<') FOR part IN string_split(account, '.')] AS p
    FROM accounts
)
SELECT address,
       CASE len(p) WHEN 2 THEN p[2] || ', ' || p[1]
                   WHEN 3 THEN p[3] || ', ' || p[1] || ', ' || p[2]
                   ELSE account END AS display_name
FROM parts
"""

_SHORT_MONTH_PATTERN = "|".join(name[:3] for name in MONTH_NAMES)

_EMAILS_FROM_SPLIT = rf"""
WITH names AS ({_NAMES_FROM_SPLIT}), dated AS (
    SELECT *, regexp_extract(date_header, '\d\d? (?i:{_SHORT_MONTH_PATTERN}) \d{{4}} \d\d:\d\d:\d\d [+-]\d{{4}}') AS stamp
    FROM split
)
SELECT file, s.display_name AS sender, r.display_name AS recipient,
       CASE WHEN stamp[-4:] <= '1800' AND stamp[-2:] < '60'
            THEN try_strptime(stamp, '%d %b %Y %H:%M:%S %z') END AS date_time,
       subject, body
FROM dated JOIN names s ON s.address = from_header JOIN names r ON r.address = to_header
"""

HEADER_VALUES = (
    f"SELECT file, from_header, to_header, date_header, subject FROM ({SPLIT_MESSAGES})"
)

DISPLAY_NAMES = f"WITH split AS ({SPLIT_MESSAGES}) FROM ({_NAMES_FROM_SPLIT})"

PARSED_EMAILS = f"WITH split AS ({SPLIT_MESSAGES}) FROM ({_EMAILS_FROM_SPLIT})"

LEGACY_PARSED_EMAILS = (
    f"WITH split AS ({LEGACY_SPLIT_MESSAGES}) FROM ({_EMAILS_FROM_SPLIT})"
)

DUMP_PROBLEMS = f"""
WITH files AS (
    SELECT file, count(*) AS raw_rows, count(DISTINCT message) AS messages FROM raw_emails GROUP BY file
), parsed AS ({PARSED_EMAILS}), problems AS (
    SELECT file, 'repeated' AS problem FROM files WHERE raw_rows > 1
    UNION ALL SELECT file, 'conflicting' FROM files WHERE messages > 1
    UNION ALL SELECT file, 'no_message' FROM files WHERE messages = 0
    UNION ALL SELECT file, 'no_sender' FROM parsed WHERE sender = ''
    UNION ALL SELECT file, 'no_recipient' FROM parsed WHERE recipient = ''
    UNION ALL SELECT file, 'no_body' FROM parsed WHERE body = ''
    UNION ALL SELECT file, 'bad_date' FROM parsed WHERE date_time IS NULL
    UNION ALL SELECT file, 'outside_years' FROM parsed WHERE year({UTC_TIME}) NOT BETWEEN 1999 AND 2001
)
SELECT file, problem, raw_rows FROM problems JOIN files USING (file)
"""

MESSAGES_PER_YEAR = f"""
SELECT year, count(*) AS messages, coalesce(year BETWEEN 1999 AND 2001, false) AS kept
FROM (SELECT year({UTC_TIME})::INT AS year FROM emails) GROUP BY year
"""

DISTINCT_EMAILS = """
SELECT min(file) AS file, sender, recipient, date_time, subject, body, count(*) AS copies
FROM emails WHERE sender <> '' AND recipient <> '' AND body <> '' GROUP BY ALL
"""

MONTH_BODIES = f"""
SELECT strftime({UTC_TIME}, '%Y-%m') AS month, coalesce(sender, '') AS sender,
       coalesce(recipient, '') AS recipient, body
FROM emails WHERE regexp_matches(body, '[^{UNICODE_SPACE}]')
"""

STUDY_MAIL = f"""
SELECT *, {UTC_TIME}::DATE AS date, year({UTC_TIME})::INT AS year, strftime({UTC_TIME}, '%Y-%m') AS month
FROM emails WHERE year({UTC_TIME}) BETWEEN 1999 AND 2001
"""

STOP_LIST = f"""
SELECT word FROM stop_words UNION SELECT lower(word) FROM first_names
UNION SELECT unnest({list(MONTH_NAMES)} || ['the', '[IMAGE]', chr(10)])
"""

_NORMALIZED_BODY = f"lower(regexp_replace(body, '[^A-Za-z{ASCII_SPACE}]', '', 'g'))"

MAIL_WORDS = f"""
SELECT * EXCLUDE (words), unnest(words) AS token, generate_subscripts(words, 1) AS place
FROM (SELECT file, sender, recipient, date_time, date, month,
             regexp_extract_all({_NORMALIZED_BODY}, '[a-z]+') AS words
      FROM ({STUDY_MAIL}))
"""

TOKENS = f"SELECT * FROM ({MAIL_WORDS}) WHERE length(token) >= 3 AND token NOT IN ({STOP_LIST})"

_JOINED_TOKENS = f"""
SELECT file, date, year, sender, recipient, coalesce(cleaned_body, '') AS cleaned_body
FROM ({STUDY_MAIL})
LEFT JOIN (SELECT file, string_agg(token, ' ' ORDER BY place) AS cleaned_body FROM kept GROUP BY file) USING (file)
"""

CLEAN_EMAILS = f"WITH kept AS ({TOKENS}) {_JOINED_TOKENS}"

LEGACY_CLEAN_EMAILS = f"""
WITH pieces AS (
    SELECT file, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT file, string_split({_NORMALIZED_BODY}, ' ') AS pieces FROM ({STUDY_MAIL}))
), kept AS (
    SELECT file, place,
           regexp_replace(replace(piece, chr(10), ' '), '^[{ASCII_SPACE}]+|[{ASCII_SPACE}]+$', '', 'g') AS token
    FROM pieces WHERE piece NOT IN ({STOP_LIST}) AND length(token) >= 3
) {_JOINED_TOKENS}
"""

STOP_LIST_HITS = f"""
SELECT word, count(token) AS hits FROM ({STOP_LIST}) LEFT JOIN ({MAIL_WORDS}) ON token = word GROUP BY word
"""

REFRESHED_CLEAN_STORE = f"""
WITH fresh AS (WITH emails AS ({PARSED_EMAILS}) FROM ({CLEAN_EMAILS}) WHERE year = 2001)
SELECT year, date, cleaned_body FROM fresh
UNION ALL SELECT year, date, cleaned_body FROM ({CLEAN_EMAILS}) WHERE year NOT IN (SELECT year FROM fresh)
"""

MERGED_EMAILS = f"""
WITH parsed AS ({PARSED_EMAILS})
SELECT *, CASE WHEN file IN (SELECT file FROM emails) THEN 'updated' ELSE 'inserted' END AS action FROM parsed
UNION ALL
SELECT file, sender, recipient, date_time, subject, body, 'kept' FROM emails ANTI JOIN parsed USING (file)
"""
