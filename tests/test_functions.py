"""Unit tests for the column expressions. All addresses and messages are synthetic test data."""

from datetime import date

import pytest
from pyspark.sql.functions import lit, to_timestamp

from mailtremor.functions import dates, mail, text
from tests.builders import parse_utc, evaluate_expression


@pytest.mark.parametrize(
    ("message", "name", "strict", "loose"),
    [
        ("Subject: \nX-To: All\n\nhi", "Subject", "", "X-To: All"),
        ("Subject: \nX-To: All\n\nhi", "To", "", "All"),
        ("To: a@x,\n\t b@x\n\nhi", "To", "a@x, b@x", "a@x,"),
        ("to: a@x\n\nTo: quoted@x", "To", "", "quoted@x"),
        ("To:\t first \nTo: second", "To", "first ", "first "),
        ("Subject: a\u2028b", "Subject", "a\u2028b", "a"),
    ],
)
def test_extract_header_strict_and_legacy(spark, message, name, strict, loose):
    assert (
        evaluate_expression(
            spark, mail.extract_header(mail.extract_header_block("text"), name), message
        )
        == strict
    )
    assert (
        evaluate_expression(spark, mail.extract_header_legacy("text", name), message)
        == loose
    )


@pytest.mark.parametrize(
    ("message", "body"),
    [("To: é👍\n\n\none\n\ntwo ", "\none\n\ntwo "), ("To: a\n", ""), ("\n\nx", "x")],
)
def test_body_starts_after_first_blank_line(spark, message, body):
    assert evaluate_expression(spark, mail.extract_body("text"), message) == body


@pytest.mark.parametrize(
    ("address", "name"),
    [
        ("ann.lee@x", "Lee, Ann"),
        ("bo.k.DIAZ@x", "Diaz, Bo, K"),
        ("cy..fox@x", "Fox, Cy, "),
        ("<di.wu@x>", "Wu, di"),
        ("mary ann.lee@x", "Lee, Mary ann"),
        ("desk@x", "desk"),
        ("a.b.c.d@x", "a.b.c.d"),
        ("ann.lee@x, bo.diaz@x", "Lee, Ann"),
        ("nobody", ""),
        ("@x", ""),
        (None, ""),
    ],
)
def test_display_name(spark, address, name):
    assert evaluate_expression(spark, mail.display_name("text"), address) == name


@pytest.mark.parametrize(
    ("value", "instant"),
    [
        ("Wed, 31 Oct 2001 18:30:00 -0800 (PST)", "2001-11-01T02:30:00"),
        ("4 mAY 2001 09:05:00 +0530", "2001-05-04T03:35:00"),
        ("Fri, 30 Feb 2001 10:00:00 -0800", None),
        ("1 Jan 2001 24:00:00 +0000", None),
        ("1 Jan 2001 10:00:60 +0000", None),
        ("1 Jan 01 10:00:00 +0000", None),
        ("1 Jan 2001 10:00:00", None),
        ("soon", None),
    ],
)
def test_parse_mail_date(spark, value, instant):
    assert evaluate_expression(spark, mail.parse_mail_date("text"), value) == parse_utc(
        instant
    )


@pytest.mark.parametrize(
    ("instant", "day"),
    [
        ("2001-01-01 00:00:00Z", date(2001, 1, 1)),
        ("1969-12-31 23:59:59.5Z", date(1969, 12, 31)),
    ],
)
def test_utc_date_ignores_session_time_zone(spark, instant, day):
    assert (
        evaluate_expression(spark, dates.utc_date(to_timestamp("text")), instant) == day
    )


def test_normalization_removes_characters_without_splitting_tokens(spark):
    body = "Don't e-mail Q3 café\u00a0[IMAGE]"
    assert (
        evaluate_expression(spark, text.normalize_text("text"), body)
        == "dont email q cafimage"
    )
    assert evaluate_expression(
        spark, text.tokenize_body("text", unicode=True), body
    ) == ["dont", "email", "caféimage"]


def test_sentences_split_at_punctuation_followed_by_whitespace(spark):
    actual = evaluate_expression(
        spark, text.split_sentences("text"), "Dr. Lee left. Why?\u00a0 No.Gap\nhere! "
    )
    assert actual == ["Dr.", "Lee left.", "Why?", "No.Gap\nhere!", ""]


def test_tokenize_sentence_strips_only_ascii_punctuation(spark):
    actual = evaluate_expression(
        spark, text.tokenize_sentence("text"), "(Don't) a! “go” $5 :) 👍 x-y\u3000ok..."
    )
    assert actual == ["Don't", "“go”", "x-y", "ok"]


def test_tokenize_prose(spark):
    line = "“Ann’s IT’S\u00a0up—down o'shea well-fed, — note:"
    expected = ["Ann", "IT'S", "updown", "ohea", "well-fed"]
    assert evaluate_expression(spark, text.tokenize_prose("text"), line) == [
        *expected,
        "note:",
    ]
    assert evaluate_expression(
        spark, text.tokenize_prose("text", drop_colons=True), line
    ) == [*expected, "note"]


def test_strip_quoted_text(spark):
    body = "mine\n> theirs\n >also mine\n> -----Forwarded Message-----\nolder"
    assert evaluate_expression(spark, text.strip_quoted_text("text"), body).split() == [
        "mine",
        ">also",
        "mine",
    ]


@pytest.mark.parametrize(
    ("body", "line"), [("\u00a0\r\n  two words \rnext", "  two words "), (" \n ", "")]
)
def test_first_nonblank_line(spark, body, line):
    assert evaluate_expression(spark, text.first_nonblank_line("text"), body) == line


@pytest.mark.parametrize(
    ("whole_word", "found"), [(False, ["error", "audit"]), (True, ["audit"])]
)
def test_find_keywords_preserves_keyword_order(spark, whole_word, found):
    keywords_col = text.find_keywords(
        "text", lit(["deal", "error", "audit"]), whole_word=whole_word
    )
    assert evaluate_expression(spark, keywords_col, "AUDIT's terror, audit.") == found


@pytest.mark.parametrize("filler", [" ", "!", "-", "a", "a! "])
def test_regexes_handle_very_long_lines(spark, filler):
    line = "x" + filler * 300_000
    assert evaluate_expression(spark, text.strip_quoted_text("text"), line) == line
    assert evaluate_expression(spark, text.first_nonblank_line("text"), line) == line
    assert len(evaluate_expression(spark, text.tokenize_sentence("text"), line)) <= 1
