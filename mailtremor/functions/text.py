r"""Column expressions for splitting text into lines, sentences and tokens.

In Java regexes, `\s` and `\p{Punct}` match only ASCII unless the `U` flag is set.
Every pattern here runs in linear time, so large inputs such as multi-megabyte logs are safe.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
)

from mailtremor.functions.arrays import evaluate_once

MIN_TOKEN_LENGTH = 3
ASCII_WHITESPACE = " \t\n\v\f\r"

# Java matches an explicitly enumerated character class with one table lookup. Extracting these
# runs is about twice as fast as removing the equivalent [^A-Za-z\s].
_ASCII_LETTER_RUNS = rf"[{string.ascii_letters} \t\n\x0B\f\r]+"
_LETTER_RUNS = r"[\p{L}\s]+"

# Separator lines that email clients insert before a quoted or forwarded message.
_QUOTE_MARKERS = "-----Original Message-----|-----Forwarded Message-----"

# Punctuation removed when tokenizing prose.
_PROSE_PUNCTUATION = '—"“”!?.(),;'


def has_text(text: Column | str) -> Column:
    """Check whether the text contains anything other than Unicode whitespace; null for null input."""
    return rlike(text, lit(r"(?U)\S"))


def normalize_text(text: Column | str, *, unicode: bool = False) -> Column:
    """Remove everything except letters and ASCII whitespace, then lowercase: "E-mail" becomes "email".

    Only ASCII letters are kept unless `unicode` is set.
    """
    letter_runs = regexp_extract_all(
        text, lit(_LETTER_RUNS if unicode else _ASCII_LETTER_RUNS), 0
    )
    return lower(array_join(letter_runs, ""))


def tokenize_body(
    body: Column | str, *, unicode: bool = False, min_length: int = MIN_TOKEN_LENGTH
) -> Column:
    """Return a body's normalized tokens of at least `min_length` letters, in order, including stop words."""
    char_class = r"\S" if unicode else "[a-z]"
    return regexp_extract_all(
        normalize_text(body, unicode=unicode), lit(f"{char_class}{{{min_length},}}"), 0
    )


def split_on_whitespace(text: Column | str) -> Column:
    """Split on ASCII whitespace, keeping empty tokens. Avoids regex matching."""
    for character in ASCII_WHITESPACE.replace(" ", ""):
        text = replace(text, lit(character), lit(" "))
    return split(text, " ")


def strip_quoted_text(body: Column | str) -> Column:
    """Remove '>' lines and any trailing quoted or forwarded message from a body."""
    return regexp_replace(body, rf"(?dm)^(?:.*?(?:{_QUOTE_MARKERS})(?s:.*)|>.*)", "")


def first_nonblank_line(body: Column | str) -> Column:
    """Return the first non-blank line, untrimmed, or an empty string if there is none."""
    return regexp_extract(body, r"(?U)(?<![^\r\n])[^\S\r\n]*\S[^\r\n]*", 0)


def split_sentences(text: Column | str) -> Column:
    """Split text on whitespace that follows '.', '!' or '?', leaving it otherwise unchanged."""
    return split(text, r"(?U)(?<=[.!?])\s+")


def tokenize_sentence(sentence: Column | str) -> Column:
    """Split a sentence into words, stripping surrounding ASCII punctuation and dropping single characters."""
    return regexp_extract_all(
        sentence, lit(r"(?!\p{Punct})(?U:\S{2,})(?<!\p{Punct})"), 0
    )


def tokenize_prose(text: Column | str, *, drop_colons: bool = False) -> Column:
    """Split prose into words, preserving case and removing common punctuation and possessive 's."""
    punctuation = _PROSE_PUNCTUATION + (":" if drop_colons else "")
    cleaned = replace(regexp_replace(text, f"[{punctuation}]", ""), lit("’"), lit("'"))
    return regexp_extract_all(replace(cleaned, lit("'s"), lit("")), lit(r"(?U)\S+"), 0)


def find_keywords(
    text: Column | str, keywords: Column | str, *, whole_word: bool = False
) -> Column:
    """Return the lowercase `keywords` that occur in the text, ignoring case and preserving keyword order.

    Keywords match as substrings unless `whole_word` is set.
    """
    if whole_word:
        return array_intersect(keywords, split(lower(text), r"\W+"))
    return evaluate_once(
        lower(text),
        lambda lowered: F.filter(keywords, lambda keyword: lowered.contains(keyword)),
    )
