"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's score for a language is the sum of the weights of its prefix, suffix, byte n-gram and
lexicon features. Learned transition weights model language switches, and forward-backward computes
per-word posteriors. Each document is assigned the language with the highest expected word count.
"""

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from tapewright.llm.arrays import (
    sizes_to_offsets,
    expand_groups,
    find,
    mix64,
    find_runs,
)
from tapewright.llm.broadcasts import broadcast_with_code
from tapewright.llm.chains import forward_backward
from tapewright.llm.fitting import minimise, sample_by_label
from tapewright.llm.tables import text_or_empty
from tapewright.llm.words import Words, apply_text_udf, span_hashes, split_terms

logger = logging.getLogger(__name__)

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 400
PASSAGE_CHARS = 600

_LETTER = r"\p{L}"
_FEATURES = 1 << 16
_AFFIX_BYTES = (1, 2, 3, 4)
_NGRAM_BYTES = (2, 3)
_LEXICON_MIN_COUNT = 3
_SPAN_WORDS = 25
_SPANS_PER_CHAIN = 4
_PENALTY = 0.5
_PREDICTION_SCHEMA = (
    "struct<lang: string, score: double, "
    "spans: array<struct<lang: string, first_word: long, n_words: long>>>"
)


class Lexicon(NamedTuple):
    """Sorted hashes of frequent words, each paired with a hash of the languages that use it."""

    words: np.ndarray
    used_by: np.ndarray


class LanguageModel(NamedTuple):
    """Fitted CRF parameters. `weights` has shape (languages, hashed features)."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray


def fit_languages(
    labelled_df: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    passage_chars: int = PASSAGE_CHARS,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on `text` and `lang`, sampling `rows_per_language` rows per language.

    Each sampled row contributes a passage of up to `passage_chars` from a random offset, which
    bounds the data collected to the driver. Documents have a single label, so code-switched chains
    are synthesised by splicing random spans of the passages. Rows with no label or no letters are
    ignored; if no rows remain, the model predicts `und` for every text.
    """
    sample_hash = xxhash64(lit(seed), "text")
    examples_df = labelled_df.select(
        text_or_empty().alias("text"), col("lang").cast("string")
    )
    sample_df, _ = sample_by_label(examples_df, "lang", rows_per_language, sample_hash)
    start = (
        pmod(sample_hash, greatest(length("text") - passage_chars, lit(0)) + 1).cast(
            "int"
        )
        + 1
    )
    passage = substring("text", start, lit(passage_chars)).alias("passage")
    passages = (
        sample_df.where(col("text").rlike(_LETTER)).select("lang", passage).toArrow()
    )
    passages = passages.sort_by([(name, "ascending") for name in passages.column_names])

    encoded_langs = passages["lang"].combine_chunks().dictionary_encode()
    words = split_terms(passages["passage"].combine_chunks(), digits=False)
    labels = encoded_langs.indices.to_numpy().astype(np.intp)[words.owners()]
    return _fit(
        encoded_langs.dictionary.to_pylist(), words, labels, np.random.default_rng(seed)
    )


def predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    """Return a struct column with the predicted `lang`, `score` and `spans` of the full `text`.

    Words are runs of letters. The score is the expected fraction of words in the predicted
    language, and spans are runs of words with the same most likely language. Null texts and texts
    without letters get `und` with score 0. Ties go to the first language in sort order.
    """
    broadcast_model = broadcast_with_code(spark, model)
    return apply_text_udf(
        lambda texts: _label(broadcast_model.value, texts), _PREDICTION_SCHEMA
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id` and the `predict_language` fields per row, including null or duplicate ids.

    Other columns are ignored. Empty input produces no rows.
    """
    prediction = predict_language(documents.sparkSession, model)
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_score`, preserving all columns.

    If the model has no languages, only texts without letters are filtered out.
    """
    if not model.languages:
        logger.warning("No language was learned, so every text with a letter is kept")
        return documents.where(text_or_empty().rlike(_LETTER))
    prediction = predict_language(documents.sparkSession, model)
    scored_df = documents.select(struct("*").alias("row"), prediction.alias("found"))
    is_confident = (col("found.lang") != UNDETERMINED) & (
        col("found.score") >= min_score
    )
    return scored_df.where(is_confident).select("row.*")


def chain_negative_log_likelihood(
    scores: np.ndarray,
    transitions: np.ndarray,
    is_chain_start: np.ndarray,
    labels: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of `labels` and its score and transition gradients."""
    emissions = _potentials(scores)
    transition_potentials = np.exp(transitions)
    forward, backward = forward_backward(
        emissions, is_chain_start, transition_potentials
    )
    beliefs = forward * emissions
    evidence = beliefs.sum(axis=0)
    normalisers = (beliefs * backward).sum(axis=0)
    non_starts = np.flatnonzero(~is_chain_start)
    positions = np.arange(len(labels))

    expected_counts = (beliefs / evidence)[:, non_starts - 1] @ (
        emissions * backward / normalisers
    )[:, non_starts].T
    observed_counts = np.zeros_like(transitions)
    np.add.at(observed_counts, (labels[non_starts - 1], labels[non_starts]), 1)
    score_grad = beliefs * backward / normalisers
    score_grad[labels, positions] -= 1
    gold_score = (scores[labels, positions] - scores.max(axis=0)).sum() + (
        observed_counts * transitions
    ).sum()
    return (
        np.log(evidence).sum() - gold_score,
        score_grad,
        transition_potentials * expected_counts - observed_counts,
    )


def _fit(
    languages: list[str], words: Words, labels: np.ndarray, rng: np.random.Generator
) -> LanguageModel:
    num_languages = len(languages)
    vocabulary, word_ids = words.vocabulary()
    vocab_size = len(vocabulary.starts)
    lexicon = _build_lexicon(vocabulary, word_ids, labels, num_languages)
    if not vocab_size:
        return LanguageModel([], lexicon, np.zeros((0, _FEATURES)), np.zeros((0, 0)))
    vocab_indices, features = _extract_features(vocabulary, lexicon)
    active_features, features = np.unique(features, return_inverse=True)
    order, is_chain_start = _build_training_chains(words, rng)
    word_ids, labels = word_ids[order], labels[order]

    def unpack_params(params: np.ndarray) -> list[np.ndarray]:
        return np.hsplit(params.reshape(num_languages, -1), [num_languages])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions, weights = unpack_params(params)
        scores = _sum_by(vocab_indices, weights, features, vocab_size)[:, word_ids]
        loss, score_grad, transition_grad = chain_negative_log_likelihood(
            scores, transitions, is_chain_start, labels
        )
        word_grad = _sum_by(word_ids, score_grad, slice(None), vocab_size)
        gradient = np.hstack(
            (
                transition_grad,
                _sum_by(features, word_grad, vocab_indices, len(active_features)),
            )
        )
        return (
            loss + _PENALTY * (params @ params),
            gradient.ravel() + 2 * _PENALTY * params,
        )

    transitions, fitted_weights = unpack_params(
        minimise(
            objective,
            np.zeros(num_languages * (num_languages + len(active_features))),
            1e-2,
        )
    )
    weights = np.zeros((num_languages, _FEATURES))
    weights[:, active_features] = fitted_weights
    return LanguageModel(languages, lexicon, weights, transitions.copy())


def _build_training_chains(
    words: Words, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return a word permutation that shuffles random spans, and a mask of chain starts.

    Some spans are split into chains of a few words so the model also trains on short texts.
    """
    is_boundary = rng.random(len(words.starts)) < 1 / _SPAN_WORDS
    starts, sizes = find_runs(np.cumsum(is_boundary), words.owners())
    span_order = rng.permutation(len(starts))
    span_ids, offsets = expand_groups(sizes[span_order])
    is_chain_start = (offsets == 0) & (span_ids % _SPANS_PER_CHAIN == 0)
    is_chain_start |= (span_ids % (2 * _SPANS_PER_CHAIN) == 0) & (
        rng.random(len(span_ids)) < 1 / 3
    )
    return starts[span_order][span_ids] + offsets, is_chain_start


def _build_lexicon(
    vocabulary: Words, word_ids: np.ndarray, labels: np.ndarray, count: int
) -> Lexicon:
    pairs, pair_counts = np.unique(word_ids * count + labels, return_counts=True)
    frequent_ids, languages = np.divmod(
        pairs[pair_counts >= _LEXICON_MIN_COUNT], max(count, 1)
    )
    hashes, inverse = np.unique(vocabulary.hashes()[frequent_ids], return_inverse=True)
    language_set_hashes = np.zeros(len(hashes), np.uint64)
    np.add.at(
        language_set_hashes, inverse, mix64(languages.astype(np.uint64) + np.uint64(1))
    )
    return Lexicon(hashes, language_set_hashes)


def _extract_features(
    vocabulary: Words, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse word features as parallel arrays of vocabulary indices and feature ids."""
    data, starts, ends, _ = vocabulary
    all_indices = np.arange(len(starts))
    hashes = vocabulary.hashes()
    lexicon_indices = find(lexicon.words, hashes)
    matched = np.flatnonzero(lexicon_indices >= 0)
    feature_groups = [
        (matched, hashes[matched]),
        (matched, lexicon.used_by[lexicon_indices[matched]]),
    ]
    for size in _AFFIX_BYTES:
        feature_groups.append(
            (all_indices, span_hashes(data, starts, np.minimum(starts + size, ends)))
        )
        feature_groups.append(
            (all_indices, span_hashes(data, np.maximum(ends - size, starts), ends))
        )
    for size in _NGRAM_BYTES:
        vocab_indices, offsets = expand_groups(np.maximum(ends - starts - size + 1, 0))
        ngram_starts = starts[vocab_indices] + offsets
        feature_groups.append(
            (vocab_indices, span_hashes(data, ngram_starts, ngram_starts + size))
        )
    feature_ids = [
        (group_hashes.view(np.int64) + i) % _FEATURES
        for i, (_, group_hashes) in enumerate(feature_groups)
    ]
    return np.concatenate(
        [vocab_indices for vocab_indices, _ in feature_groups]
    ), np.concatenate(feature_ids)


def _sum_by(
    group_ids: np.ndarray, values: np.ndarray, columns: np.ndarray | slice, size: int
) -> np.ndarray:
    """Sum the selected `columns` of each row of `values` into `size` groups."""
    return np.stack([np.bincount(group_ids, row[columns], size) for row in values])


def _potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(axis=0), -40))


def _label(model: LanguageModel, texts: pa.Array) -> pa.Array:
    has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)
    words = split_terms(texts, digits=False)
    words = words.where(np.repeat(has_letter & bool(model.languages), words.counts()))
    doc_indices = words.owners()
    word_counts = words.counts()
    posteriors = _posteriors(model, words) if len(doc_indices) else np.zeros((1, 0))
    doc_scores = _sum_by(doc_indices, posteriors, slice(None), len(texts)) / np.maximum(
        word_counts, 1
    )
    label_names = pa.array([*model.languages, UNDETERMINED])
    doc_labels = np.where(
        word_counts > 0, doc_scores.argmax(axis=0), len(model.languages)
    )

    word_labels = posteriors.argmax(axis=0)
    starts, sizes = find_runs(doc_indices, word_labels)
    spans = pa.StructArray.from_arrays(
        [
            label_names.take(word_labels[starts]),
            starts - words.bounds[doc_indices[starts]],
            sizes,
        ],
        ["lang", "first_word", "n_words"],
    )
    offsets = sizes_to_offsets(
        np.bincount(doc_indices[starts], minlength=len(texts))
    ).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            label_names.take(doc_labels),
            doc_scores.max(axis=0).clip(0, 1),
            pa.ListArray.from_arrays(offsets, spans),
        ],
        ["lang", "score", "spans"],
    )


def _posteriors(model: LanguageModel, words: Words) -> np.ndarray:
    vocabulary, word_ids = words.vocabulary()
    vocab_indices, features = _extract_features(vocabulary, model.lexicon)
    scores = _sum_by(vocab_indices, model.weights, features, len(vocabulary.starts))
    emissions = _potentials(scores).astype(np.float32).take(word_ids, axis=1)
    is_chain_start = np.zeros(len(word_ids) + 1, bool)
    is_chain_start[words.bounds] = True
    transition_potentials = np.exp(model.transitions).astype(np.float32)
    forward, backward = forward_backward(
        emissions, is_chain_start[:-1], transition_potentials
    )
    emissions *= forward
    emissions *= backward
    return emissions / emissions.sum(axis=0)
