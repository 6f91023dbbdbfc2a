"""DuckDB SQL equivalents of the `plans.network` queries that can be expressed exactly in SQL."""

from mailtremor.plans.mail_sql import ASCII_SPACE, SPLIT_MESSAGES, TOKENS, UTC_TIME
from mailtremor.plans.sentiment_sql import MOST_REPORTED_SENDERS, NEGATIVE_REPORT
from mailtremor.plans.trends_sql import KEYWORDS

_PERSON_TO_PERSON_MAIL = (
    "FROM emails WHERE sender <> '' AND recipient <> '' AND sender <> recipient"
)

EDGES = f"""
WITH edges AS (
    SELECT sender, recipient, count(*) AS messages, min(date_time) AS first_sent, max(date_time) AS last_sent
    {_PERSON_TO_PERSON_MAIL} GROUP BY ALL
)
SELECT *, EXISTS (FROM edges r WHERE r.sender = e.recipient AND r.recipient = e.sender) AS mutual FROM edges e
"""

_BIDIRECTIONAL_MAIL = f"""
SELECT sender AS person, recipient AS contact, true AS outgoing, date_time {_PERSON_TO_PERSON_MAIL}
UNION ALL SELECT recipient, sender, false, date_time {_PERSON_TO_PERSON_MAIL}
"""

_CONTACTS = f"""
SELECT person, contact, count(*) FILTER (outgoing) AS sent, count(*) FILTER (NOT outgoing) AS received
FROM ({_BIDIRECTIONAL_MAIL}) GROUP BY ALL
"""

_ADDRESS_PATTERN = f"""[^{ASCII_SPACE},;<>"]*@[^{ASCII_SPACE},;<>"]*"""

ADDRESS_EDGES = f"""
WITH fields AS (
    SELECT file, lower(regexp_extract(from_header, '{_ADDRESS_PATTERN}')) AS sender_address,
           unnest(['to', 'cc', 'bcc']) AS field, unnest([to_header, cc_header, bcc_header]) AS value
    FROM ({SPLIT_MESSAGES})
)
SELECT sender_address, recipient_address, field, count(DISTINCT file) AS messages
FROM (SELECT *, lower(unnest(regexp_extract_all(value, '{_ADDRESS_PATTERN}'))) AS recipient_address FROM fields)
WHERE sender_address <> '' GROUP BY ALL
"""

CONTACT_CHANGES = f"""
WITH phases AS (SELECT *, row_number() OVER (ORDER BY start_date, phase) AS place FROM event_phases), circles AS (
    SELECT DISTINCT place, person, contact, true AS present
    FROM ({_BIDIRECTIONAL_MAIL}) JOIN phases ON {UTC_TIME}::DATE BETWEEN start_date AND end_date
), earlier AS (SELECT place + 1 AS place, person, contact, true AS past FROM circles)
SELECT phase, person, count(present) AS contacts, count(*) FILTER (past IS NULL) AS gained,
       count(*) FILTER (present IS NULL) AS lost
FROM circles FULL JOIN earlier USING (place, person, contact) JOIN phases USING (place) GROUP BY ALL
"""

PERSON_PROFILES = f"""
WITH ties AS ({_CONTACTS}), closed AS (
    SELECT a.person, count(*) AS found
    FROM ties a JOIN ties b ON b.person = a.contact AND b.person < b.contact
                JOIN ties c ON c.person = b.contact AND c.contact = a.person
    GROUP BY ALL
)
SELECT person, count(*) FILTER (sent > 0) AS out_degree, count(*) FILTER (received > 0) AS in_degree,
       sum(sent)::BIGINT AS sent, sum(received)::BIGINT AS received, count(*) AS contacts,
       coalesce(found, 0) AS triangles, if(contacts = 1, 0, triangles / (contacts * (contacts - 1) / 2)) AS clustering
FROM ties LEFT JOIN closed USING (person) GROUP BY person, found
"""

COMPONENTS = f"""
WITH RECURSIVE ties AS ({_CONTACTS}), reach(root, person) AS (
    SELECT person, person FROM ties GROUP BY person HAVING person < min(contact)
    UNION SELECT root, contact FROM reach JOIN ties USING (person) WHERE root < contact
)
SELECT person, min(root) AS component, count(*) OVER (PARTITION BY min(root)) AS members FROM reach GROUP BY person
"""

SOURCE_EGO_NETWORKS = f"""
WITH ties AS ({_CONTACTS}), report AS ({NEGATIVE_REPORT})
SELECT person AS source, contact, sent, received,
       (SELECT count(*) FROM report WHERE sender = t.person AND recipient = t.contact) AS report_rows,
       (SELECT count(*) FROM ties a JOIN ties b USING (contact)
        WHERE a.person = t.person AND b.person = t.contact) AS shared_contacts
FROM ties t WHERE person IN (SELECT sender FROM ({MOST_REPORTED_SENDERS}))
"""

SOURCE_DISTANCES = f"""
WITH RECURSIVE links AS ({EDGES}), reached(person, hops, source) USING KEY (person) AS (
    SELECT sender, 0, sender FROM ({MOST_REPORTED_SENDERS})
    UNION ALL
    SELECT recipient, min(hops) + 1, min(source) FROM reached JOIN links ON sender = person
    WHERE recipient NOT IN (SELECT person FROM recurring.reached) GROUP BY recipient
)
FROM reached
"""

KEYWORD_CASCADES = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT month, token AS keyword, sender, recipient, date_time
    FROM ({TOKENS}) SEMI JOIN ({KEYWORDS}) USING (month, token) WHERE sender <> ''
), users AS (SELECT month, keyword, sender AS person, min(date_time) AS first_sent FROM uses GROUP BY ALL),
forest AS (
    SELECT p.*, first(u.sender ORDER BY u.date_time DESC, u.sender) AS parent
    FROM users p LEFT JOIN uses u
      ON u.month = p.month AND u.keyword = p.keyword AND u.recipient = p.person AND u.date_time < p.first_sent
    GROUP BY ALL
), traced AS (
    SELECT *, person AS origin, 0 AS depth FROM forest WHERE parent IS NULL
    UNION ALL
    SELECT f.*, t.origin, t.depth + 1
    FROM forest f JOIN traced t ON t.month = f.month AND t.keyword = f.keyword AND t.person = f.parent
)
FROM traced
"""
