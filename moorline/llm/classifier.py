"""A naive Bayes SVM (NBSVM) text classifier (Wang and Manning, ACL 2012).

Binary hashed n-gram features are scaled by their log-count ratio between classes, and a linear model with
hinge loss is fitted by dual coordinate descent (Hsieh et al., ICML 2008). Both word and word-shape n-grams
are used, so all-caps text, repeated words and symbol noise are detected even for out-of-vocabulary words.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from moorline.llm.tasks import to_bytes_and_offsets, splitmix64, text_arrow_column
from moorline.sources.scratch import materialize

_FEATURE_BITS = 20
_WORD_ORDERS, _SHAPE_ORDERS = 2, 3
_CASE_PREDICATES = (
    pc.utf8_is_lower,
    pc.utf8_is_upper,
    pc.utf8_is_title,
    pc.utf8_is_digit,
)
_PUNCTUATION_CODES = np.array(
    [0 if byte > 0x7F or chr(byte).isalnum() else byte for byte in range(256)]
)

# Every nth example is held out from training and used to calibrate margins into probabilities.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class Classifier:
    """A fitted model. Its size is fixed and independent of the training data."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: pa.ListArray) -> np.ndarray:
        """Return each document's linear score, after L2-normalizing its scaled features."""
        feature_ids = features.flatten().to_numpy()
        doc_idx = pc.list_parent_indices(features).to_numpy()
        scaled = self.ratios[feature_ids]
        norms = np.sqrt(np.bincount(doc_idx, scaled**2, len(features)))
        return (
            np.bincount(doc_idx, scaled * self.weights[feature_ids], len(features))
            / norms.clip(1e-12)
            + self.bias
        )

    def probability(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null and empty texts are scored by the bias alone."""
        model_bc = SparkSession.active().sparkContext.broadcast(self)
        return text_arrow_column(
            lambda texts: pa.array(_sigmoid(model_bc.value.margins(ngrams(texts)))),
            "double",
            text,
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_examples: int = 10_000,
    max_indicators: int = 12_000_000,
    seed: int = 0,
) -> Classifier:
    """Train on the ``text`` of a random sample of documents with a ``label`` of 0 or 1, joined on ``doc_id``.

    The sample is capped at ``max_examples`` full documents and ``max_indicators`` n-grams in total. Null IDs
    and other labels are ignored, duplicate rows count once, and a document with both labels counts for both.
    With too few training examples, predictions fall back to roughly the positive class prior, or 0.5.
    """
    sample = (
        _bounded_sample(docs, labels, max_examples, max_indicators, seed)
        .toArrow()
        .sort_by("rank")
    )
    features = sample["features"].combine_chunks()
    signs = 2.0 * sample["label"].to_numpy() - 1

    holdout_mask = np.arange(1, len(signs) + 1) % _CALIBRATION_STRIDE == 0
    svm = fit_linear_svm(
        features.filter(~holdout_mask), signs[~holdout_mask], cost, seed
    )
    calibration_mask = (
        holdout_mask
        if len(set(signs[holdout_mask])) == 2
        else np.ones_like(holdout_mask)
    )
    slope, intercept = _fit_platt_scaling(
        svm.margins(features.filter(calibration_mask)), signs[calibration_mask] > 0
    )
    return Classifier(svm.ratios, slope * svm.weights, slope * svm.bias + intercept)


def _bounded_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_indicators: int,
    seed: int,
) -> DataFrame:
    """Take the first examples in seeded hash order. Only up to ``max_examples`` keys and sizes go to one partition."""
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .select("doc_id", "label")
        .distinct()
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(valid_labels.orderBy(sample_hash, "label").limit(max_examples)),
        "doc_id",
    )
    examples = texts.select(
        "doc_id",
        "label",
        text_arrow_column(ngrams, "array<int>", "text").alias("features"),
    ).distinct()
    sort_key = F.struct(
        sample_hash.alias("draw"), "label", F.xxhash64("features").alias("content")
    )
    examples = materialize(
        examples.withColumns({"place": sort_key, "size": F.size("features")})
    )

    window = Window.partitionBy(F.lit(0)).orderBy("place")
    candidates = examples.select("place", "size").orderBy("place").limit(max_examples)
    ranked = candidates.withColumns(
        {"rank": F.row_number().over(window), "so_far": F.sum("size").over(window)}
    )
    within_budget = ranked.filter(F.col("so_far") <= max_indicators).select(
        "place", "rank"
    )
    return examples.join(F.broadcast(within_budget), "place").select(
        "rank", "label", "features"
    )


def ngrams(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashed word and word-shape n-grams of each text.

    A word's shape encodes its case, any trailing punctuation, and whether it repeats the previous word.
    """
    token_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(token_lists.flatten(), "")
    doc_idx = (
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy().astype(np.uint64)
    )
    words = token_lists.flatten().filter(is_word).dictionary_encode()
    vocab = words.dictionary
    word_ids = words.indices.to_numpy()

    data, offsets = to_bytes_and_offsets(vocab)
    vocab_shapes = _PUNCTUATION_CODES[data[offsets[1:] - 1]]
    for has_case in _CASE_PREDICATES:
        vocab_shapes = 2 * vocab_shapes + has_case(vocab).to_numpy(zero_copy_only=False)
    shapes = 2 * vocab_shapes[word_ids]
    shapes[1:] += (word_ids[1:] == word_ids[:-1]) & (doc_idx[1:] == doc_idx[:-1])
    lowercase_vocab = pc.utf8_lower(vocab).cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(map(xxh64_intdigest, lowercase_vocab), np.uint64)[
        word_ids
    ]

    key_arrays = []
    for tokens, max_order in (
        (word_hashes, _WORD_ORDERS),
        (splitmix64(shapes + 1), _SHAPE_ORDERS),
    ):
        ngram_hashes = tokens
        for shift in range(max_order):
            ngram_hashes = (
                splitmix64(ngram_hashes[:-1] * np.uint64(31) + tokens[shift:])
                if shift
                else ngram_hashes
            )
            keys = doc_idx[shift:] << np.uint64(
                _FEATURE_BITS
            ) | ngram_hashes >> np.uint64(64 - _FEATURE_BITS)
            key_arrays.append(keys[doc_idx[shift:] == doc_idx[: len(ngram_hashes)]])
    keys = np.sort(np.concatenate(key_arrays)).view(np.int64)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    starts = np.searchsorted(keys, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return pa.ListArray.from_arrays(
        starts.astype(np.int32), (keys & ((1 << _FEATURE_BITS) - 1)).astype(np.int32)
    )


def log_count_ratios(
    features: pa.ListArray, signs: np.ndarray, smoothing: float = 1.0
) -> np.ndarray:
    """Return each n-gram's smoothed log-count ratio of the positive to the negative class, or 0 if unseen."""
    pos_counts, neg_counts = (
        np.bincount(
            features.filter(class_mask).flatten().to_numpy(),
            minlength=1 << _FEATURE_BITS,
        )
        for class_mask in (signs > 0, signs < 0)
    )
    seen = pos_counts + neg_counts > 0
    pos_counts = pos_counts[seen] + smoothing
    neg_counts = neg_counts[seen] + smoothing
    ratios = np.zeros(len(seen))
    ratios[seen] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def fit_linear_svm(
    features: pa.ListArray,
    signs: np.ndarray,
    cost: float,
    seed: int,
    tolerance: float = 0.02,
    max_passes: int = 50,
) -> Classifier:
    """Minimize half the squared L2 norm of the weights plus ``cost`` times hinge loss by dual coordinate descent."""
    ratios = log_count_ratios(features, signs)
    feature_ids = features.values.to_numpy()
    rows = [
        feature_ids[start:end] for start, end in pairwise(features.offsets.to_pylist())
    ]
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    active_set = all_indices = np.arange(len(rows))
    for _ in range(max_passes):
        max_step = 0.0
        for i in rng.permutation(active_set):
            row, sign = rows[i].astype(np.intp), signs[i]
            values = ratios[row]
            values /= max(np.linalg.norm(values), 1e-12)
            gradient = sign * (weights[row] @ values + bias) - 1
            step = (
                min(max(duals[i] - gradient / (values @ values + 1), 0), cost)
                - duals[i]
            )
            if step:
                duals[i] += step
                weights[row] += step * sign * values
                bias += step * sign
                max_step = max(max_step, abs(step))
        if max_step < tolerance and active_set is all_indices:
            break
        # Shrink the active set to the support vectors until they converge, then recheck all examples.
        active_set = all_indices if max_step < tolerance else np.flatnonzero(duals)
    return Classifier(ratios, weights, bias)


def _fit_platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to log odds (Platt, 1999), using damped Newton steps."""
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 0.01 * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (targets - probabilities) - 0.01 * coefficients
        )
        coefficients += step / max(1, np.abs(step).max())
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
