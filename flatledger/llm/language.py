"""Identify the languages of each document and the share of its words in each language.

A document is modelled as a mixture in which each word comes from one language (following Lui, Lau
and Baldwin, TACL 2014). Word likelihoods are computed from character n-grams. In addition to the
trained languages, the mixture includes an unknown language with a uniform n-gram distribution.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, struct, try_element_at

from flatledger.llm.arrays import lengths_to_offsets, parent_indices
from flatledger.llm.tasks import add_columns, map_slices, text_or_empty
from flatledger.llm.words import tokenize_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 200
MAX_NGRAM_ORDER = 4
BUCKET_BITS = 16
HASH_FACTOR = np.uint32(0x9E3779B1)
SPACE_CODE_POINT = np.uint32(ord(" "))

# Smoothing weight: the expected share of a language's n-grams that were not seen in training.
NOVELTY = 0.01
# Limit the influence of any one word, since a foreign-looking word may be a name or a loanword.
MIN_LIKELIHOOD = 1e-4
MAX_ITERATIONS, TOLERANCE = 50, 2e-3
# Languages below this share of the full mixture cannot outweigh the penalty and are skipped.
NEGLIGIBLE_SHARE = 0.005

PREDICTION_SCHEMA = "lang_pred string, score double, languages map<string, double>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams, indexed by order, bucket and language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train an n-gram model on every ``text`` with a non-null ``lang``, including duplicate rows.

    Counts are pre-aggregated in each task and then summed by Spark. The model takes 1 MiB per
    language regardless of corpus size. More than ``MAX_LANGUAGES`` languages raise ``ValueError``.
    """
    training_df = labelled_docs.select(
        col("lang").cast("string"), text_or_empty("text")
    ).dropna()
    distinct_labels = (
        training_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(distinct_labels) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    totals = (
        map_slices(
            training_df, _count_ngrams, "lang string, gram int, occurrences long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((MAX_NGRAM_ORDER << BUCKET_BITS, len(languages)), np.float32)
    language_indices = pc.index_in(totals["lang"], languages).to_numpy()
    counts[totals["gram"].to_numpy(), language_indices] = totals[
        "occurrences"
    ].to_numpy()
    counts = counts.reshape(MAX_NGRAM_ORDER, 1 << BUCKET_BITS, len(languages))
    counts /= np.maximum(counts.sum(axis=1, keepdims=True, dtype=np.float64), 1)
    smoothed = (1 - NOVELTY) * counts + NOVELTY / (1 << BUCKET_BITS)
    return LanguageModel(tuple(languages.to_pylist()), np.log(smoothed))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    penalty_per_word: float = 0.05,
) -> DataFrame:
    """Add ``languages`` (share per language), ``lang_pred`` and its share as ``score``.

    Shares are estimated by expectation-maximisation from the full text in ``text_col`` only. A
    language is selected only if it raises the log-likelihood by more than
    ``penalty_per_word * n + log(n)`` for ``n`` words. ``lang_pred`` is the trained language with
    the largest share, with ties broken by likelihood and then by name. Text that matches no
    trained language is reported under ``und``.

    Null texts and texts without letters get ``und``, no languages and a score of 0, as do all
    texts if the model has no languages. Rows are scored independently. Existing columns with the
    three output names are replaced; all others pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(
        docs,
        [text_or_empty(text_col)],
        lambda texts: _predict_languages(
            broadcast_model.value, penalty_per_word, texts
        ),
        PREDICTION_SCHEMA,
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_share: float = 0.5
) -> DataFrame:
    """Keep rows where the model's languages total at least ``min_share``, preserving the columns."""
    wrapped = docs.select(struct("*").alias("document"))
    scored = identify_languages(wrapped, model, "document.text")
    unknown_share = coalesce(try_element_at("languages", lit(UNDETERMINED)), lit(0.0))
    return scored.filter(
        (size("languages") > 0) & (1 - unknown_share >= min_share)
    ).select("document.*")


class _WordCodePoints:
    """A vocabulary as a flat code point array, with all but letters and marks replaced by spaces."""

    def __init__(self, vocabulary: pa.Array) -> None:
        joined = "".join(
            f" {word} " for word in vocabulary.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        categories = _unicode_categories()[code_points]
        self.offsets = lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy() + 2)
        self.has_letter = np.logical_or.reduceat(categories == b"L", self.offsets[:-1])
        self._is_letter = (categories == b"L") | (categories == b"M")
        self._points = np.where(self._is_letter, code_points, SPACE_CODE_POINT)

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-gram word indices and hash buckets per order. Spaces occur only at n-gram ends."""
        word_ids = parent_indices(self.offsets)
        hashes = self._points * HASH_FACTOR
        is_valid = self._is_letter
        for order in range(1, MAX_NGRAM_ORDER + 1):
            yield word_ids[: len(hashes)][is_valid], hashes[is_valid] >> (
                32 - BUCKET_BITS
            )
            hashes = ((hashes ^ hashes >> 15)[:-1] + self._points[order:]) * HASH_FACTOR
            if order == 1:
                is_valid = is_valid[:-1] | is_valid[1:]
            else:
                is_valid = is_valid[:-1] & self._is_letter[order - 1 : -1]


@cache
def _unicode_categories() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.frombuffer("".join(categories)[::2].encode(), "S1")


def _count_ngrams(labels: pa.Array, texts: pa.Array) -> list:
    languages, ngrams, counts = [], [], []
    for language in labels.unique():
        words = tokenize_texts(texts.filter(pc.equal(labels, language)))
        word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
        totals = np.concatenate(
            [
                np.bincount(buckets, word_counts[word_ids], 1 << BUCKET_BITS)
                for word_ids, buckets in _WordCodePoints(words.vocabulary).grams()
            ]
        )
        ngrams.append(np.flatnonzero(totals))
        counts.append(totals[ngrams[-1]].astype(np.int64))
        languages.append(pa.repeat(language, len(ngrams[-1])))
    return [pa.concat_arrays(languages), np.concatenate(ngrams), np.concatenate(counts)]


def _predict_languages(
    model: LanguageModel, penalty_per_word: float, texts: pa.Array
) -> list:
    vocabulary, codes, offsets = tokenize_texts(texts)
    code_points = _WordCodePoints(vocabulary)
    likelihoods = _word_likelihoods(model, code_points)
    labels = (*model.languages, UNDETERMINED)

    predictions = [UNDETERMINED] * len(texts)
    scores = [0.0] * len(texts)
    mixtures = [{}] * len(texts)
    for row, (start, end) in enumerate(pairwise(offsets)):
        word_ids = codes[start:end][code_points.has_letter[codes[start:end]]]
        if len(word_ids) and model.languages:
            best, shares = _select_language_mixture(
                likelihoods.take(word_ids, axis=1), penalty_per_word
            )
            predictions[row], scores[row] = labels[best], shares[best]
            mixtures[row] = {
                labels[index]: shares[index] for index in np.flatnonzero(shares)
            }
    return [predictions, scores, mixtures]


def _word_likelihoods(model: LanguageModel, code_points: _WordCodePoints) -> np.ndarray:
    """Return language-by-word likelihoods relative to each word's maximum, averaged over n-gram orders."""
    num_words = len(code_points.has_letter)
    log_likelihoods = np.zeros((len(model.languages) + 1, num_words))
    for table, (word_ids, buckets) in zip(
        model.log_probabilities, code_points.grams(), strict=True
    ):
        for language, log_probs in enumerate(table.T):
            log_likelihoods[language] += np.bincount(
                word_ids, log_probs.take(buckets), num_words
            )
        log_likelihoods[-1] -= np.bincount(word_ids, minlength=num_words) * np.log(
            len(table)
        )
    relative = np.exp((log_likelihoods - log_likelihoods.max(axis=0)) / MAX_NGRAM_ORDER)
    return (relative + MIN_LIKELIHOOD).astype(np.float32)


def _select_language_mixture(
    likelihoods: np.ndarray, penalty_per_word: float
) -> tuple[int, np.ndarray]:
    """Return the index of the dominant trained language and the shares of all languages.

    Greedy forward selection starts from the best single language and tries the others in
    descending order of their shares in the full mixture.
    """
    num_languages, num_words = likelihoods.shape
    monolingual_logliks = np.log(likelihoods).sum(axis=1)
    full_shares, max_loglik = _run_em(likelihoods, np.ones(num_languages, np.float32))
    penalty = penalty_per_word * num_words + np.log(num_words)

    selected = [monolingual_logliks.argmax()]
    shares = [1.0]
    loglik = monolingual_logliks.max()
    for language in np.argsort(-full_shares, kind="stable"):
        if max_loglik - loglik <= penalty or full_shares[language] < NEGLIGIBLE_SHARE:
            break
        if language not in selected:
            trial = [*selected, language]
            initial_shares = full_shares[trial] + np.float32(NEGLIGIBLE_SHARE)
            trial_shares, trial_loglik = _run_em(likelihoods[trial], initial_shares)
            if trial_loglik - loglik > penalty:
                selected = trial
                shares = trial_shares
                loglik = trial_loglik

    all_shares = np.zeros(num_languages)
    all_shares[selected] = shares
    return (
        np.lexsort((-monolingual_logliks[:-1], -all_shares[:-1]))[0],
        all_shares / all_shares.sum(),
    )


def _run_em(likelihoods: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the mixture shares by expectation-maximisation and return them with the log-likelihood."""
    for _ in range(MAX_ITERATIONS):
        previous_shares = shares
        shares = (
            shares * (likelihoods @ (1 / (shares @ likelihoods))) / likelihoods.shape[1]
        )
        if np.abs(shares - previous_shares).max() < TOLERANCE:
            break
    return shares, np.log(shares @ likelihoods).sum()
