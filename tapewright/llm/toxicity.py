"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

A linear model over sparse text features gives each text a score s. All grades share the same
coefficients and differ only in their ordered thresholds: P(grade <= k) = logistic(threshold[k] - s).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from tapewright.llm.arrays import sizes_to_offsets, find, find_runs
from tapewright.llm.fitting import minimise, sample_by_label
from tapewright.llm.tables import select_id_and_text
from tapewright.llm.words import Words, apply_text_udf, span_hashes, split_terms
from tapewright.scratch import materialise_as_parquet

ROWS_PER_GRADE = 6000

_STEM_BYTES = (5, 6, 7)
# Wide enough to make hash collisions between harmless and toxic words rare.
_FEATURE_DTYPE = np.int32
_PENALTY = 0.02
_LASSO = 1.0
# Initial size of the active set, which can double on each iteration with no upper limit.
_INITIAL_FEATURE_COUNT = 256


class Examples(NamedTuple):
    """A sparse COO matrix with one row per labelled text and one column per hash in `features`.

    `weights` holds the sample weights: the number of labelled texts each row represents.
    """

    features: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    grades: np.ndarray
    weights: np.ndarray

    def scores(self, coefficients: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * coefficients[self.columns], len(self.grades)
        )

    def sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return the sum of `value ** power` for each feature, weighted by `row_weights`."""
        terms = row_weights[self.rows]
        terms *= self.values**power
        return np.bincount(self.columns, terms, len(self.features))

    def with_features(self, mask: np.ndarray) -> "Examples":
        entry_indices = np.flatnonzero(mask[self.columns])
        return self._replace(
            features=self.features[mask],
            rows=self.rows[entry_indices].astype(np.intp),
            columns=sizes_to_offsets(mask)[self.columns[entry_indices]],
            values=self.values[entry_indices],
        )


class SeverityModel(NamedTuple):
    """A fitted ordinal regression model whose `thresholds` separate the ascending `grades`."""

    features: np.ndarray
    coefficients: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_grade: int = ROWS_PER_GRADE,
    seed: int = 0,
) -> Examples:
    """Sample `rows_per_grade` distinct, untruncated texts per grade and extract their features.

    `labels` has a `doc_id` and an integer `grade`, where 0 is harmless. Features are 32-bit hashes
    of all words and their stems; the driver collects eight bytes per feature per text. Labels
    containing nulls are ignored. A label applies to every text with its id, and identical texts are
    deduplicated, keeping the highest grade.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("grade").cast("int")
    ).dropna()
    keyed_docs = select_id_and_text(documents).withColumn("text_key", xxhash64("text"))
    deduplicated = (
        keyed_docs.join(valid_labels, "doc_id")
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("doc_id"), F.max("grade").alias("grade"))
    )
    sample_hash = xxhash64(lit(seed), "text_key")
    sampled_keys, rates = sample_by_label(
        materialise_as_parquet(deduplicated, "graded"),
        "grade",
        rows_per_grade,
        sample_hash,
    )
    joined = keyed_docs.join(broadcast(sampled_keys), ["doc_id", "text_key"])
    sample = joined.groupBy("text_key", "grade").agg(F.max("text").alias("text"))

    def extract_features(texts: pa.Array) -> pa.Array:
        features, rows, columns, values = _feature_matrix(texts)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts))).astype(
            np.int32
        )
        fields = {"feature": features[columns], "value": values.astype(np.float32)}
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )

    features_col = apply_text_udf(
        extract_features, "array<struct<feature: int, value: float>>"
    )
    table = (
        sample.select("text_key", "grade", features_col.alias("cells"))
        .toArrow()
        .sort_by("text_key")
    )
    matrix = table["cells"].combine_chunks()
    grades = table["grade"].to_numpy()
    hashes, values = matrix.flatten().flatten()
    encoded = hashes.dictionary_encode()
    features, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    rows = np.repeat(
        np.arange(len(grades), dtype=np.int32), matrix.value_lengths().to_numpy()
    )
    columns = inverse.astype(np.int32)[encoded.indices.to_numpy()]
    weights = np.array([1 / rates[grade] for grade in grades])
    return Examples(features, rows, columns, values.to_numpy(), grades, weights)


def grades_from_flags(examples: Examples, levels: int = 2) -> Examples:
    """Derive grades from binary labels by splitting the toxic texts into `levels` quantile bins.

    Texts are ranked by their length-normalised score from a model fitted to the binary labels.
    """
    is_toxic = examples.grades > 0
    grades = is_toxic.astype(int)
    if is_toxic.any():
        model = fit_severity(examples._replace(grades=grades))
        model_examples = examples.with_features(
            find(model.features, examples.features) >= 0
        )
        scores = model_examples.scores(model.coefficients)[is_toxic]
        bin_edges = np.quantile(scores, np.arange(1, levels) / levels)
        grades[is_toxic] += np.searchsorted(bin_edges, scores)
    return examples._replace(grades=grades)


def fit_severity(examples: Examples) -> SeverityModel:
    """Fit the model over all features by maximum likelihood with an elastic-net penalty.

    Each feature has its own L1 penalty, and most optimal coefficients are 0. The solver therefore
    optimises an active set, growing it until no inactive feature's absolute gradient exceeds its
    penalty. To reduce shrinkage bias, a final refit lowers each penalty according to the magnitude
    of the fitted coefficient.

    With a single grade, the model always predicts that grade. With no examples, it predicts 0.
    """
    grades, ranks = np.unique(examples.grades, return_inverse=True)
    if len(grades) < 2:
        constant_grade = np.array([grades.max(initial=0)])
        return SeverityModel(
            examples.features[:0], np.zeros(0), constant_grade, np.zeros(0)
        )
    ranked = examples._replace(
        grades=ranks, weights=examples.weights / examples.weights.mean()
    )
    l1_penalties = _compute_l1_penalties(ranked)
    coefficients = np.zeros(len(l1_penalties))
    spacing = np.zeros(len(grades) - 1)
    active = np.zeros(len(l1_penalties), bool)
    while True:
        subset = ranked.with_features(active)
        coefficients[active], spacing = _fit(
            subset, l1_penalties[active], coefficients[active], spacing
        )
        _, grad_score, _ = _loss(subset, coefficients[active], spacing)
        grad_ratio = np.abs(ranked.sums(grad_score)) / l1_penalties
        candidates = np.flatnonzero((grad_ratio > 1) & ~active)
        if not len(candidates):
            break
        active[
            candidates[
                np.argsort(-grad_ratio[candidates])[
                    : max(active.sum(), _INITIAL_FEATURE_COUNT)
                ]
            ]
        ] = True
    active_coefs = coefficients[active]
    active_coefs, spacing = _fit(
        subset, l1_penalties[active] / (1 + np.abs(active_coefs)), active_coefs, spacing
    )
    return SeverityModel(subset.features, active_coefs, grades, _thresholds(spacing))


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Return `doc_id`, `toxic`, `p_toxic`, `expected_severity` and the median `grade` for each row.

    `p_toxic` is the probability of a grade above 0, and `toxic` is true when it exceeds 0.5. Texts
    are scored in full; a null or empty text scores as one with no model features. Null and duplicate
    ids are preserved, other columns are ignored, and empty input returns no rows.
    """

    def predict(texts: pa.Array) -> pa.Array:
        _, rows, columns, values = _feature_matrix(texts, model.features)
        scores = np.bincount(rows, values * model.coefficients[columns], len(texts))
        cdf = _logistic(np.append(model.thresholds, np.inf) - scores[:, None])
        probabilities = np.diff(cdf, prepend=0)
        median = model.grades[(cdf < 0.5).sum(axis=1)].astype(np.int32)
        p_toxic = (probabilities @ (model.grades > 0)).clip(0, 1)
        return pa.StructArray.from_arrays(
            [median > 0, p_toxic, probabilities @ model.grades, median],
            ["toxic", "p_toxic", "expected_severity", "grade"],
        )

    schema = (
        "struct<toxic: boolean, p_toxic: double, expected_severity: double, grade: int>"
    )
    prediction = apply_text_udf(predict, schema)
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def _compute_l1_penalties(examples: Examples) -> np.ndarray:
    """Return per-feature L1 penalties, low for toxic terms and high for common words.

    The penalty increases with the feature's frequency in the lowest grade, and decreases with the
    log-likelihood ratio of its over-representation in the others. It is always finite, so any
    feature can get a non-zero coefficient.
    """
    is_toxic = examples.grades > 0
    toxic_counts = examples.sums(1.0 * is_toxic, 0)
    benign_counts = examples.sums(1.0 - is_toxic, 0)
    toxic_rate = is_toxic.mean()
    doc_counts = np.maximum(toxic_counts + benign_counts, 1)
    log_likelihood_ratio = (toxic_counts > doc_counts * toxic_rate) * sum(
        observed * np.log(np.maximum(observed, 1) / (doc_counts * expected_rate))
        for observed, expected_rate in (
            (toxic_counts, toxic_rate),
            (benign_counts, 1 - toxic_rate),
        )
    )
    return (
        _LASSO
        * np.sqrt(1 + examples.sums(examples.weights * ~is_toxic, 2))
        / (1 + log_likelihood_ratio)
    )


def _fit(
    examples: Examples,
    l1_penalties: np.ndarray,
    coefficients: np.ndarray,
    spacing: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Optimise the coefficients and threshold spacing, warm-starting from the given values.

    Each coefficient is reparameterised as a product u * v. The minimum of (u^2 + v^2) / 2 equals
    the coefficient's absolute value, which makes the L1 penalty differentiable.
    """
    num_features = len(coefficients)
    scale = 1 / np.sqrt(l1_penalties)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        factors = params[: 2 * num_features].reshape(2, num_features) * scale
        products = factors.prod(axis=0)
        loss, grad_score, grad_spacing = _loss(
            examples, products, params[2 * num_features :]
        )
        penalty = (
            _PENALTY * (products @ products) + (l1_penalties * factors**2).sum() / 2
        )
        grad_product = examples.sums(grad_score) + 2 * _PENALTY * products
        grad_factor = grad_product * factors[::-1] + l1_penalties * factors
        return loss + penalty, np.append(grad_factor * scale, grad_spacing)

    # The gradient vanishes when both factors are 0, so initialise one to a non-zero value.
    first_factor = np.sqrt(np.abs(coefficients) + 0.1 * _LASSO / l1_penalties)
    initial_params = np.concatenate(
        (first_factor / scale, coefficients / first_factor / scale, spacing)
    )
    solution = minimise(objective, initial_params, 1e-7)
    return (
        solution[:num_features]
        * solution[num_features : 2 * num_features]
        / l1_penalties,
        solution[2 * num_features :],
    )


def _loss(
    examples: Examples, coefficients: np.ndarray, spacing: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to scores and `spacing`.

    Grades must be encoded as consecutive ranks starting at 0.
    """
    ranks = examples.grades
    weights = examples.weights
    scores = examples.scores(coefficients)
    cutpoints = np.r_[-np.inf, _thresholds(spacing), np.inf]
    low = cutpoints[ranks] - scores
    high = cutpoints[ranks + 1] - scores
    gap = -np.expm1(low - high)
    loss = weights @ (np.logaddexp(0, -high) + np.logaddexp(0, low) - np.log(gap))
    grad_high = weights * (-_logistic(-high) - (1 - gap) / gap)
    grad_low = weights * (_logistic(low) + (1 - gap) / gap)
    grad_threshold = (
        np.bincount(ranks, grad_high)[:-1] + np.bincount(ranks, grad_low)[1:]
    )
    grad_spacing = np.cumsum(grad_threshold[::-1])[::-1] * np.append(
        1, np.exp(spacing[1:])
    )
    return loss, -(grad_high + grad_low), grad_spacing


def _thresholds(spacing: np.ndarray) -> np.ndarray:
    """Convert `spacing` (the first threshold, then log gaps) to strictly increasing thresholds."""
    return np.cumsum(np.append(spacing[0], np.exp(spacing[1:])))


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _word_features(vocabulary: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, feature hashes) for whole words, then for each stem length."""
    data, starts, ends, _ = vocabulary
    yield np.arange(len(starts)), vocabulary.hashes().astype(_FEATURE_DTYPE)
    for size in _STEM_BYTES:
        indices = np.flatnonzero(ends - starts > size)
        yield indices, ~span_hashes(
            data, starts[indices], starts[indices] + size
        ).astype(_FEATURE_DTYPE)


def _occurrences(
    words: Words, vocab_indices: np.ndarray, feature_groups: list, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text indices, feature indices, counts) in text order. `features` must be sorted."""
    text_indices, coords = words.owners(), []
    for word_indices, hashes in feature_groups:
        columns = np.full(len(vocab_indices), -1)
        columns[word_indices] = find(features, hashes)
        columns = columns[vocab_indices]
        matched = np.flatnonzero(columns >= 0)
        coords.append(text_indices[matched] << 32 | columns[matched])
    coords = np.sort(np.concatenate(coords))
    starts, counts = find_runs(coords)
    return coords[starts] >> 32, coords[starts] & 0xFFFFFFFF, counts


def _feature_matrix(
    texts: pa.Array, features: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse matrix as (features, rows, columns, values), using all features by default.

    Counts are normalised by the square root of the text length, so that a single word cannot
    dominate the score of a long text.
    """
    words = split_terms(texts)
    vocabulary, vocab_indices = words.vocabulary()
    feature_groups = [*_word_features(vocabulary)]
    if features is None:
        features = np.sort(np.concatenate([hashes for _, hashes in feature_groups]))
        features = features[find_runs(features)[0]]
    rows, columns, counts = _occurrences(words, vocab_indices, feature_groups, features)
    return features, rows, columns, counts / np.sqrt(1 + words.counts()[rows] / 100)
