"""Rule-based sentence sentiment scoring from lexicon valences.

Implements the five heuristics of Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for
Sentiment Analysis of Social Media Text" (ICWSM 2014): capitalization, degree modifiers, negation,
contrastive conjunctions and punctuation.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_position,
    coalesce,
    forall,
    get,
    least,
    lit,
    lower,
    octet_length,
    replace,
    rint,
    signum,
    sqrt,
    struct,
    transform,
    upper,
    when,
)

from mailtremor.functions.arrays import evaluate_once

# Valences have at most twelve decimal places, so scaling by this factor makes them integers. Sums
# are then exact and opposite valences cancel to zero, at a fraction of the cost of decimal arithmetic.
_FIXED_POINT_SCALE = 1e12


@dataclass(frozen=True)
class SentimentRules:
    """Weights for the scoring rules. Defaults are the published VADER values."""

    capitals: float = 0.733
    degree: float = 0.293
    weight_by_distance: tuple[float, ...] = (1.0, 0.95, 0.9)
    negation: float = -0.74
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    exclamation: float = 0.292
    max_exclamations: int = 4
    question: float = 0.18
    max_questions: int = 3
    many_questions: float = 0.96
    normalizer: float = 15.0


DEFAULT_RULES = SentimentRules()


def word_valences(
    words: Column, entries: Column, rules: SentimentRules = DEFAULT_RULES
) -> Column:
    """Return a struct of `word_no` and context-adjusted `valence` for each lexicon word in a sentence.

    Args:
        words: The sentence's words in their original case.
        entries: For each word, null or a struct of its lexicon `valence`, its `degree` (1 if it
            intensifies the following words, -1 if it dampens them), whether it `negates` them and
            whether it `contrasts` the clauses of the sentence.
        rules: The weights to apply.
    """
    context = struct(
        words.alias("words"),
        entries.alias("entries"),
        (~forall(words, _is_all_caps)).alias("mixed_case"),
        (array_position(entries["contrasts"], True) - 1)
        .cast("int")
        .alias("contrast_at"),
    )

    def compute_valences(sentence: Column) -> Column:
        indices = transform(
            sentence["entries"],
            lambda entry, index: when(entry["valence"].isNotNull(), index),
        )
        return transform(
            array_compact(indices),
            lambda index: struct(
                index.alias("word_no"),
                _contextual_valence(index, sentence, rules).alias("valence"),
            ),
        )

    return evaluate_once(context, compute_valences)


def sentence_score(
    valences: Column, sentence: Column, rules: SentimentRules = DEFAULT_RULES
) -> Column:
    """Score a sentence from -1 to 1, rounded to four decimals, using its `word_valences` and punctuation."""

    def finalize(scaled_sum: Column) -> Column:
        raw_score = scaled_sum / _FIXED_POINT_SCALE + signum(
            scaled_sum
        ) * _punctuation_emphasis(sentence, rules)
        normalized = evaluate_once(
            raw_score, lambda total: total / sqrt(total * total + rules.normalizer)
        )
        return when(scaled_sum == 0, 0.0).otherwise(F.round(normalized, 4))

    return aggregate(
        valences,
        lit(0.0),
        lambda acc, word: acc + rint(word["valence"] * _FIXED_POINT_SCALE),
        finalize,
    )


def _is_all_caps(word: Column) -> Column:
    return (word != lower(word)) & (word == upper(word))


def _contextual_valence(
    index: Column, sentence: Column, rules: SentimentRules
) -> Column:
    words = sentence["words"]
    entries = sentence["entries"]
    mixed_case = sentence["mixed_case"]
    contrast_index = sentence["contrast_at"]

    def caps_boost(word_index: Column) -> Column:
        return when(
            mixed_case & _is_all_caps(get(words, word_index)), rules.capitals
        ).otherwise(0.0)

    boost = caps_boost(index)
    factor = (
        when((contrast_index < 0) | (index == contrast_index), 1.0)
        .when(index < contrast_index, rules.before_contrast)
        .otherwise(rules.after_contrast)
    )
    for distance, weight in enumerate(rules.weight_by_distance, start=1):
        modifier_index = index - distance
        modifier = get(entries, modifier_index)
        boost += coalesce(
            modifier["degree"] * (caps_boost(modifier_index) + rules.degree) * weight,
            lit(0.0),
        )
        factor *= when(modifier["negates"], rules.negation).otherwise(1.0)
    valence = get(entries, index)["valence"]
    return (
        rint((valence + signum(valence) * boost) * factor * _FIXED_POINT_SCALE).cast(
            "long"
        )
        / _FIXED_POINT_SCALE
    )


def _punctuation_emphasis(sentence: Column, rules: SentimentRules) -> Column:
    exclamation_count, question_count = (
        octet_length(sentence) - octet_length(replace(sentence, lit(mark)))
        for mark in "!?"
    )
    question_emphasis = (
        when(question_count < 2, 0.0)
        .when(question_count <= rules.max_questions, question_count * rules.question)
        .otherwise(rules.many_questions)
    )
    return (
        least(exclamation_count, lit(rules.max_exclamations)) * rules.exclamation
        + question_emphasis
    )
