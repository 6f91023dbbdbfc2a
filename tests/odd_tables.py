"""A small edge-case dataset covering every input table.

All names, addresses and text, including the deliberately malformed values, are synthetic test data.
"""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from mailtremor.schemas import INPUT_TABLES
from tests.builders import make_arrow_table, make_email

_NEGATIVE_TEXT = "The audit error is a TERRIBLE failure!"
_LONG_REPEATED_TEXT = "audit error one " * 10_050
_MIXED_SENTIMENT_TEXT = (
    "good bad! GOOD BAD. NOT VERY GOOD 42 . “good” (good) :) never not good????"
)
_LONG_WORD = "x" * 5_000

_EMAILS = [
    make_email("a/1", "2001-01-15", "audit error one deal. Merger talk."),
    make_email(
        "a/2",
        "2001-03-01T00:00:00",
        _LONG_REPEATED_TEXT + "deal " * 10_001,
        sender="batch",
    ),
    make_email(
        "a/3",
        "2001-03-02",
        f"Hello.\n{_NEGATIVE_TEXT}  Terror in AUDIT's wake? Not bad!! ",
        "Lee, Ann",
        "Diaz, Bo",
    ),
    make_email(
        "a/3 copy",
        "2001-03-02",
        f"Hello.\n{_NEGATIVE_TEXT}  Terror in AUDIT's wake? Not bad!! ",
        stored="2001-09-01",
    ),
    make_email(
        "a/4",
        "2001-03-03",
        f"\u00a0\r\n {_NEGATIVE_TEXT} More\rtext",
        "Diaz, Bo",
        "Fox, Cy, ",
    ),
    make_email(
        "a/5",
        "2001-03-03",
        "An auditor_error, audit-related fraud is very bad???",
        "Éon, Ød",
        "Fox, Cy, ",
    ),
    make_email(
        "a/6",
        "2001-03-31T23:59:59.999999",
        _NEGATIVE_TEXT,
        "Fox, Cy, ",
        "Lee, Ann",
        stored="2001-04-30T23:59:59",
    ),
    make_email(
        "a/7",
        "2001-03-05",
        _NEGATIVE_TEXT,
        None,
        None,
        stored="2001-05-01",
        subject=None,
    ),
    make_email("a/8", "2001-03-05", _NEGATIVE_TEXT, "", "Lee, Ann", subject=""),
    make_email("a/9", "2001-03-06", _NEGATIVE_TEXT, "hermit", "hermit"),
    make_email("b/1", "2001-06-30", "merger audit", "Diaz, Bo", "Lee, Ann"),
    make_email("b/2", "2001-07-01", "merger " * 10_002, "batch", "lee, ann"),
    make_email(
        "b/3",
        "2001-07-09",
        "The merger is good, BUT slightly bad but great.",
        "desk",
        "Lee, Ann",
    ),
    make_email("c/1", "1998-12-31T23:59:59", "too early"),
    make_email(
        "c/2",
        "1999-01-01",
        "Don't e-mail Q3 café [IMAGE] cost of\nthe deal\tis\vup\fnow, May Ann señor",
    ),
    make_email(
        "c/3",
        "1999-03-10",
        f'Отчёт 予算会議 no\u00a0break e\u0301tude 👍👍 {_LONG_WORD} \\n "q", \0 nul',
    ),
    make_email(
        "c/4",
        "2000-12-31T23:30:00",
        "own deal\n> quoted deal\n >kept\nx -----Original Message----- y\nold deal",
    ),
    make_email("c/5", "2000-12-15", _MIXED_SENTIMENT_TEXT, "far", "away"),
    make_email(
        "c/6", "2001-12-31T23:59:59", "last deal", "away", "far", stored="2001-02-01"
    ),
    make_email("c/7", "2002-01-01", "too late", stored="2002-01-20"),
    make_email(
        "c/8", "2044-01-01", "far future", "farther", "far", stored="2000-01-01"
    ),
    make_email("d/1", None, "undated mail.", "Lee, Ann", "undated"),
    make_email("d/2", "2000-02-29", None),
    make_email("d/3", "2000-02-29", ""),
    make_email("d/4", "2000-02-29", " \u00a0\u3000\n"),
]

_HEADER_TEMPLATE = (
    "Date: {}\nFrom: ann.lee@example.com\nTo: bo.k.DIAZ@example.com\nSubject: Note\n\n"
)
_RAW_EMAILS = [
    ("r/1", _HEADER_TEMPLATE.format("Mon, 1 Jan 2001 09:00:00 +0000") + "audit error"),
    (
        "r/2",
        _HEADER_TEMPLATE.format("Wed, 31 Jan 2001 18:30:00 -0800 (PST)")
        + f"{_LONG_REPEATED_TEXT}. {_NEGATIVE_TEXT}",
    ),
    (
        "r/3",
        _HEADER_TEMPLATE.format("4 MAY 2000 09:05:00 +0530").replace("\n", "\r\n")
        + ' "one",\r\n\r\ntwo ',
    ),
    (
        "r/4",
        _HEADER_TEMPLATE.format("Fri, 30 Feb 2001 10:00:00 -0800").replace("\n", "\\n")
        + "escaped\\nbody",
    ),
    (
        "r/5",
        "Subject: \nX-To: All\nfrom: low@example.com\n\nFrom: quoted.one@example.com\nhi",
    ),
    (
        "r/6",
        'From:\t<di.wu@x>\nTo: a@x,\n\tB@x; "A" <A@X>\nCc: di.wu@x\nBcc: nobody\nSubject: a\u2028b\rc \n',
    ),
    ("r/7", "no headers at all"),
    ("r/8", "\n\nonly a body"),
    ("r/9", ""),
    ("r/10", None),
    ("r/10", None),
    ("r/11", "From: cy..fox@x\nTo: @x\nDate: soon\n\nsame"),
    ("r/11", "From: cy..fox@x\nTo: @x\nDate: soon\n\nsame"),
    (
        "r/12",
        "From: a.b.c.d@x\nTo: éva.ØST@x\nDate: 1 Jan 2044 00:00:00 +0000\n\nsmaller",
    ),
    ("r/12", "From: zed@x\n\nlarger"),
    ("r/12", None),
    (
        "a/1",
        _HEADER_TEMPLATE.format("2 Mar 1999 00:00:00 +0000") + "replaces archived mail",
    ),
    ("a/4", None),
]

_PUNCTUATED_TEXT = (
    "“Ann’s\tIT’S up—down o'shea well-fed, — note: ‘tis\u00a0ﬁne ''ss ':s"
)
_MIXED_CASE_TEXT = "The THE tHe Paris PARIS paris Zorp zorp 42 Élan"

ROWS_BY_TABLE = {
    "emails": _EMAILS,
    "raw_emails": _RAW_EMAILS,
    "book_pages": [
        (1, 1, "fox\nran"),
        (1, 0, "red"),
        (1, 0, "red"),
        (1, 2, None),
        (1, 4, _PUNCTUATED_TEXT),
        (1, 1023, _MIXED_CASE_TEXT),
        (1, 1024, "\r\nend"),
        (2, 0, ""),
        (3, -1, "the"),
        (3, 2**31 - 1, "last"),
    ],
    "page_ranges": [
        (1, 0, 1, 3),
        (2, 0, 1, 3),
        (3, 0, 0, 2),
        (4, 2, 1, 1_500),
        (5, 0, 1, 0),
        (6, 0, None, 5),
        (7, 5, 1, -3),
        (8, 2**31 - 1, 1, 5),
        (2**40, 9_000, 1, 10),
    ],
    "prose_lines": [
        (_PUNCTUATED_TEXT,),
        (_MIXED_CASE_TEXT,),
        (_MIXED_CASE_TEXT,),
        ("",),
        ("  \t",),
    ],
    "rated_sentences": [
        *(
            (
                sentence_id,
                f"A {'good' if sentence_id % 2 else 'bad'} day.",
                0.5 if sentence_id % 2 else -0.5,
            )
            for sentence_id in range(14)
        ),
        (20, None, 0.1),
        (21, "", 0.0),
        (22, "A good day.", None),
    ],
    "stop_words": [
        ("of",),
        ("is",),
        ("is",),
        ("and",),
        ("don't",),
        ("Hello",),
        ("talk ",),
        ("señor",),
    ],
    "first_names": [("Ann", "female"), ("Ann", "male"), ("May", "female")],
    "dictionary_words": [
        ("the",),
        ("the",),
        ("Paris",),
        ("élan",),
        ("note",),
        ("Deal",),
    ],
    "sentiment_lexicon": [
        (word, Decimal(valence))
        for word, valence in [
            ("terrible", "-2.5"),
            ("failure", "-2"),
            ("fraud", "-3"),
            ("bad", "-1"),
            ("bad", "-1.9"),
            ("good", "1.9"),
            ("great", "3"),
            ("never", "-0.3"),
            ("but", "0.1"),
            ("wake", "0"),
            ("Terror", "-3"),
            (":)", "2"),
        ]
    ],
    "sentiment_modifiers": [
        ("very", "up"),
        ("slightly", "down"),
        ("not", "negate"),
        ("never", "negate"),
    ],
    "event_phases": [
        ("after", date(2001, 7, 1), date(2044, 1, 1)),
        ("before", date(1999, 1, 1), date(2001, 3, 3)),
        ("during", date(2001, 3, 3), date(2001, 6, 29)),
        ("backwards", date(2001, 5, 1), date(2000, 5, 1)),
    ],
}


def write(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table to `folder` as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)
