"""Identify the languages in a text and estimate their proportions.

Each text is modelled as a mixture: every word comes from one language, with a likelihood given by its
character n-grams. Expectation-maximisation estimates the proportions. An additional language is included
only if it improves the log-likelihood by more than a penalty (based on Lui, Lau and Baldwin, "Automatic
detection and language identification of multilingual documents", TACL 2014).

Texts are split into tokens on ASCII whitespace. Tokens in a script without spaces, or too long to be a
word, are split further into roughly word-sized units, each of which counts as a word.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, isnotnull, struct

from mailtremor.llm.batches import (
    SLICE_BYTES,
    Words,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from mailtremor.sources.scratch import materialize_and_measure

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LANGUAGE_PENALTY = 10.0
MIN_SCORE = 0.5

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BACKGROUND_SHARE = 0.01
# Cap the evidence of a single word or unit against a language so that it stays below the penalty.
_MAX_EVIDENCE = 9.0
_TOLERANCE = 1e-3
_RESULT_TYPE = "struct<lang: string, score: double, shares: map<string, double>>"

# In scripts with spaces, a token with more letters than this is treated as multiple words.
_MAX_WORD_LENGTH = 30
# A unit holds about six letters, or fewer in scripts without spaces, which are listed by code point range.
_UNIT_WIDTH, _LETTER_WIDTH = 12, 2
_UNSPACED_WIDTHS = {
    (0x0E00, 0x109F): 3,  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x17FF): 3,  # Khmer
    (0x3005, 0x312F): 6,  # Kana, Bopomofo
    (0x31A0, 0xA4CF): 6,  # Han, Yi
    (0xF900, 0xFAFF): 6,  # Compatibility forms of Han
    (0xFF66, 0xFF9F): 6,  # Half-width Katakana
    (0x20000, 0x3FFFF): 6,  # Rare Han
}


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model with a broadcast table of log-probabilities by language and hashed n-gram."""

    languages: list[str]
    table: Broadcast

    def identify(self, text: Column | str, penalty: float = LANGUAGE_PENALTY) -> Column:
        """Return a struct of the text's primary `lang`, its `score`, and the `shares` of words by language.

        The score is the primary language's share times the probability that its words belong to that language
        rather than any other. Ties are broken by language name. Null texts and texts without letters are
        `UNDETERMINED`, with a score of 0 and no shares, as is every text if the model has no languages.
        """
        limit = SLICE_BYTES * 8 // max(8, len(self.languages))
        return map_slices(
            text, lambda texts: self._identify(texts, penalty), _RESULT_TYPE, limit
        )

    def _identify(self, texts: pa.Array, penalty: float) -> pa.Array:
        labels = pa.array([*self.languages, UNDETERMINED])
        primary_lang = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        shares = np.zeros((len(texts), len(self.languages)))
        if self.languages:
            log_likelihoods, word_counts = _word_log_likelihoods(
                texts, self.table.value
            )
            if len(non_empty := np.flatnonzero(word_counts)):
                mixtures = _Mixtures(np.exp(log_likelihoods), word_counts[non_empty])
                fitted_shares = mixtures.select(penalty)
                shares[non_empty], primary_lang[non_empty] = (
                    fitted_shares.T,
                    fitted_shares.argmax(axis=0),
                )
                score[non_empty] = np.minimum(
                    1,
                    fitted_shares.max(axis=0)
                    * mixtures.certainty(fitted_shares, log_likelihoods),
                )
        _, lang_indices = np.nonzero(shares)
        shares_by_lang = pa.MapArray.from_arrays(
            lengths_to_offsets((shares > 0).sum(axis=1)),
            labels.take(lang_indices),
            shares[shares > 0],
        )
        return pa.StructArray.from_arrays(
            [labels.take(primary_lang), score, shares_by_lang],
            ["lang", "score", "shares"],
        )


def train_language_model(
    documents: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train a model on n-gram counts from the full `text` of every row with a non-null `lang`.

    Languages whose texts contain no letters are skipped. The table takes half a megabyte per language
    regardless of corpus size. Raises `ValueError` if there are more than `max_languages` languages.
    """
    ngram_counts = (
        documents.filter(isnotnull("lang"))
        .select("lang", "text")
        .mapInArrow(_count_ngrams, "lang string, gram int, count double")
        .groupBy("lang", "gram")
        .agg(F.sum("count").cast("float").alias("count"))
        .groupBy("lang")
        .agg(collect_list(struct("gram", "count")).alias("grams"))
    )
    ngram_counts, metrics = materialize_and_measure(ngram_counts, languages=count("*"))
    if metrics["languages"] > max_languages:
        raise ValueError(
            f"lang has {metrics['languages']} values, but max_languages is {max_languages}"
        )
    rows = ngram_counts.toArrow().sort_by("lang")
    counts = np.zeros((len(rows), 1 << _HASH_BITS), np.float32)
    for lang_counts, ngrams in zip(counts, rows["grams"]):
        lang_counts[ngrams.values.field("gram")] = ngrams.values.field("count")
    # Smooth each language with the pooled distribution so that unseen n-grams do not favour any language.
    background = (counts.sum(axis=0) + 1) / (counts.sum() + counts.shape[1])
    smoothed = (1 - _BACKGROUND_SHARE) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _BACKGROUND_SHARE * background
    return LanguageModel(
        rows["lang"].to_pylist(),
        documents.sparkSession.sparkContext.broadcast(np.log(smoothed)),
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose primary language scores at least `min_score`, and set `lang` to that language.

    Null texts and texts without letters are dropped. Other columns and duplicate rows are preserved. A model
    with no languages cannot score texts, so every text with a letter is kept and `lang` is left unchanged.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    scored = documents.select(
        struct("*").alias("row"), model.identify("text").alias("found")
    )
    accepted = scored.filter(
        (col("found.lang") != UNDETERMINED) & (col("found.score") >= min_score)
    )
    return accepted.select(
        col("row").withField("lang", col("found.lang")).alias("row")
    ).select("row.*")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(1 << _HASH_BITS))
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for sub_batch in split_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], "text", 4 * SLICE_BYTES
            ):
                vocabulary, vocab_indices = Words.of(sub_batch["text"]).distinct()
                frequencies = np.bincount(vocab_indices).astype(float)
                chars, is_letter, token_indices = _to_code_points(vocabulary)
                for positions, hashes in _hash_ngrams(chars, is_letter):
                    counts_by_lang[lang] += np.bincount(
                        hashes, frequencies[token_indices[positions]], 1 << _HASH_BITS
                    )
    for lang, counts in counts_by_lang.items():
        seen_hashes = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(seen_hashes)),
                "gram": seen_hashes,
                "count": counts[seen_hashes],
            }
        )


def _to_code_points(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased code points of the newline-prefixed tokens, a letter mask, and each one's token index."""
    text = (
        b"\n".join([b"", *tokens, b"\n" * _MAX_NGRAM_LENGTH])
        .decode(errors="replace")
        .lower()
    )
    chars = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return chars, np.char.isalpha(chars.view("<U1")), np.cumsum(chars == ord("\n")) - 1


def _hash_ngrams(
    chars: np.ndarray, is_letter: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start positions and hashes of all letter n-grams, for each length from 1 to `_MAX_NGRAM_LENGTH`.

    The boundary of a run of letters counts as a character at either end of an n-gram.
    """
    codes = np.where(is_letter, chars, np.uint32(ord(" ")))
    hashes = codes * _HASH_MULTIPLIER
    is_valid = is_letter
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        positions = np.flatnonzero(is_valid)
        yield positions, (hashes[positions] >> (32 - _HASH_BITS)).astype(np.intp)
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ codes[length:]) * _HASH_MULTIPLIER
        is_valid = (
            is_letter[:-1] | is_letter[1:]
            if length == 1
            else is_valid[:-1] & is_letter[length - 1 : -1]
        )


def _assign_units(
    chars: np.ndarray, is_letter: np.ndarray, token_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit index for each n-gram start position, and each token's unit count (0 if it has no letters)."""
    widths = is_letter * np.uint8(_LETTER_WIDTH)
    for (first, last), width in _UNSPACED_WIDTHS.items():
        widths[is_letter & (first <= chars) & (chars <= last)] = width
    starts = np.flatnonzero(chars == ord("\n"))
    width_offsets = lengths_to_offsets(widths)
    token_widths = np.diff(width_offsets[starts], append=width_offsets[-1])
    needs_split = (np.maximum.reduceat(widths, starts) > _LETTER_WIDTH) | (
        token_widths > _MAX_WORD_LENGTH * _LETTER_WIDTH
    )
    unit_counts = np.maximum(
        needs_split * (token_widths // _UNIT_WIDTH), token_widths > 0
    )
    units = lengths_to_offsets(unit_counts)[token_indices]
    positions = np.flatnonzero(needs_split[token_indices])
    split_tokens = token_indices[positions]
    units[positions] += (
        (width_offsets[positions] - width_offsets[starts[split_tokens]])
        * unit_counts[split_tokens]
        // token_widths[split_tokens]
    )
    return units, unit_counts


def _word_log_likelihoods(
    texts: pa.Array, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-likelihoods by language and word, and the word count of each text.

    Log-likelihoods are relative to each word's most likely language. Words without letters are excluded.
    """
    words = Words.of(texts)
    vocabulary, vocab_indices = words.distinct()
    chars, is_letter, token_indices = _to_code_points(vocabulary)
    units, unit_counts = _assign_units(chars, is_letter, token_indices)
    unit_offsets = lengths_to_offsets(unit_counts)
    log_likelihoods = np.zeros((len(table), unit_offsets[-1]), np.float32)
    for positions, hashes in _hash_ngrams(chars, is_letter):
        ngram_units = units[positions]
        for lang_scores, log_probabilities in zip(log_likelihoods, table):
            # N-grams of all lengths cover the same letters, so average their log-likelihoods.
            lang_scores += (
                np.bincount(
                    ngram_units, log_probabilities.take(hashes), len(lang_scores)
                )
                / _MAX_NGRAM_LENGTH
            )
    log_likelihoods = np.maximum(
        log_likelihoods - log_likelihoods.max(axis=0), -_MAX_EVIDENCE
    )
    units_per_token = unit_counts[vocab_indices]
    return log_likelihoods.take(
        concat_ranges(unit_offsets[vocab_indices], units_per_token), axis=1
    ), np.diff(lengths_to_offsets(units_per_token)[words.first])


@dataclass(frozen=True)
class _Mixtures:
    """Language mixture models for a batch of non-empty texts, with `sizes` giving each text's word count.

    `likelihoods` is indexed by (language, word). Shares (mixture weights) are indexed by (language, text).
    """

    likelihoods: np.ndarray
    sizes: np.ndarray

    def select(self, penalty: float) -> np.ndarray:
        """Return the shares for the best subset of languages, adding candidates by their share in the full mixture."""
        num_languages = len(self.likelihoods)
        num_texts = len(self.sizes)
        language_cost = penalty + np.log(self.sizes) / 2
        full_shares = self.fit(np.ones((num_languages, num_texts), bool))
        upper_bound = self.log_likelihood(full_shares)
        ranks = np.argsort(-full_shares, 0, kind="stable").argsort(0)
        monolingual_scores = self._sum_by_text(np.log(self.likelihoods))
        shares = (
            np.arange(num_languages)[:, None] == monolingual_scores.argmax(axis=0)
        ).astype(float)
        best_scores = monolingual_scores.max(axis=0)
        for num_extra in range(1, num_languages):
            can_improve = upper_bound - num_extra * language_cost > best_scores
            if not can_improve.any():
                break
            subset = self._only(can_improve)
            indices = np.flatnonzero(can_improve)
            candidate_shares = subset.fit(ranks[:, indices] <= num_extra)
            scores = (
                subset.log_likelihood(candidate_shares)
                - num_extra * language_cost[indices]
            )
            improved = scores > best_scores[indices]
            shares[:, indices[improved]], best_scores[indices[improved]] = (
                candidate_shares[:, improved],
                scores[improved],
            )
        return shares

    def fit(self, allowed: np.ndarray) -> np.ndarray:
        """Run expectation-maximisation over the `allowed` languages, stopping each text once its shares converge."""
        shares = allowed / allowed.sum(axis=0)
        active = self
        indices = np.arange(len(self.sizes))
        while len(indices):
            updated = (
                active._sum_by_text(active._responsibilities(shares[:, indices]))
                / active.sizes
            )
            unconverged = np.abs(updated - shares[:, indices]).max(axis=0) > _TOLERANCE
            shares[:, indices] = updated
            active = active._only(unconverged)
            indices = indices[unconverged]
        return shares

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        return self._sum_by_text(np.log(self._weighted(shares).sum(axis=0)))

    def certainty(self, shares: np.ndarray, log_likelihoods: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each text's primary language, given the words attributed to it."""
        primary_lang = shares.argmax(axis=0)[None]
        word_weights = np.take_along_axis(
            self._responsibilities(shares),
            np.repeat(primary_lang, self.sizes, axis=1),
            axis=0,
        )
        logits = self._sum_by_text(word_weights * log_likelihoods)
        odds = np.exp(logits - logits.max(axis=0))
        return np.take_along_axis(odds, primary_lang, axis=0)[0] / odds.sum(axis=0)

    def _weighted(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(
            shares.astype(np.float32), self.sizes, axis=1
        )

    def _responsibilities(self, shares: np.ndarray) -> np.ndarray:
        weighted = self._weighted(shares)
        return np.divide(weighted, weighted.sum(axis=0), out=weighted)

    def _sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values, lengths_to_offsets(self.sizes)[:-1], axis=-1
        ).astype(float)

    def _only(self, text_mask: np.ndarray) -> "_Mixtures":
        if text_mask.all():
            return self
        return _Mixtures(
            self.likelihoods.compress(np.repeat(text_mask, self.sizes), axis=1),
            self.sizes[text_mask],
        )
