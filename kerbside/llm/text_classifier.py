"""Text quality classifier: per-defect logistic regression on shape features (text statistics) and marker words.

A marker is a whole word or a stem (a prefix written with a trailing ``*``). A stem pools related words that are too
rare to be informative individually, and generalises to variants that are absent from the training data.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    endswith,
    explode,
    greatest,
    lit,
    log,
    transform,
    xxhash64,
)

from kerbside.llm.sampling import bounded_sample
from kerbside.llm.tasks import SLICE_BYTES, split_batch, make_text_udf, to_utf8_bytes
from kerbside.ml.vectors import as_matrix
from kerbside.scratch import materialize
from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The fraction of a text in each of these character classes is a feature.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`~",
    "|[]{}/",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _CHARACTER_CLASSES] for byte in range(256)], float
)
_NUM_SHAPE_FEATURES = len(_CHARACTER_CLASSES) + 7
_LOG_WORDS_INDEX = len(_CHARACTER_CLASSES)
_NORMALISATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)

# Knots of the piecewise linear shape terms, in standard deviations from the feature mean.
_HINGE_KNOTS = (0.0, 1.0, 2.0)
_SHAPE_TERMS_SLICE = slice(1, 1 + 2 * len(_HINGE_KNOTS) * _NUM_SHAPE_FEATURES)
# Significance threshold for markers. About 1 in 100,000 unrelated words reaches it by chance.
_MIN_G_STATISTIC = 18.0
# A marker must be at least this many times as frequent in texts with the defect as in texts without it.
_MIN_LIFT = 4
_MAX_MARKER_BYTES = 64
_STEM_LENGTHS = range(4, 9)
# Cannot occur inside a word, because tokenization splits on punctuation.
_STEM_WILDCARD = b"*"
# Number of top-ranked candidates to collect per requested marker.
_CANDIDATES_PER_MARKER = 16
_RIDGE_PENALTY = 0.1
# Shape features predict some defects well and others not at all, so the penalty is selected per model.
_SHAPE_RIDGE_PENALTIES = (0.1, 100.0)
_MAX_NEWTON_STEPS = 50


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _extract_stems(words: Collection[bytes]) -> list[bytes]:
    return [
        word[:length] + _STEM_WILDCARD
        for length in _STEM_LENGTHS
        for word in words
        if len(word) >= length
    ]


def _extract_candidate_markers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's ``defects``, words and stems, in small batches as the output is several times the input size."""
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in split_batch(batch["text"], SLICE_BYTES // 8)
    ):
        texts = chunk["text"].to_pylist()
        vocabularies = (
            {word for word in _tokenize(text) if len(word) <= _MAX_MARKER_BYTES}
            for text in texts
        )
        markers = pa.array(
            [list(words.union(_extract_stems(words))) for words in vocabularies],
            pa.list_(pa.binary()),
        )
        yield pa.record_batch({"defects": chunk["defects"], "markers": markers})


def _measure(texts: Sequence[bytes], markers: Mapping[bytes, int]) -> np.ndarray:
    """Return one row per text: shape features, then marker counts (occurrences per word, distinct words per stem)."""
    features = np.zeros((len(texts), _NUM_SHAPE_FEATURES + len(markers)), np.float32)
    prefix_len = _STEM_LENGTHS[0]
    prefixes = {
        marker[:prefix_len] for marker in markers if marker.endswith(_STEM_WILDCARD)
    }
    for row, text in zip(features, texts):
        words = _tokenize(text) or [b""]
        lines = text.splitlines() or [b""]
        counts = Counter(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        row[:_NUM_SHAPE_FEATURES] = (
            *np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _BYTE_CLASS_MATRIX
            / max(len(text), 1),
            math.log(len(words)),
            math.log1p(lengths.mean()),
            (lengths <= 3).mean(),
            len(counts) / len(words),
            (max(counts.values()) - 1) / len(words),
            sum(map(operator.eq, words, words[1:])) / len(words),
            len(set(lines)) / len(lines),
        )
        for word in markers.keys() & counts.keys():
            row[_NUM_SHAPE_FEATURES + markers[word]] = counts[word]
        for stem in filter(
            markers.__contains__,
            _extract_stems([word for word in counts if word[:prefix_len] in prefixes]),
        ):
            row[_NUM_SHAPE_FEATURES + markers[stem]] += 1
    return features


def _compute_scaling_stats(features: np.ndarray) -> np.ndarray:
    shapes = features[:, :_NUM_SHAPE_FEATURES]
    return np.stack(
        [
            shapes.min(axis=0),
            shapes.max(axis=0),
            shapes.mean(axis=0),
            shapes.std(axis=0) + 1e-2,
        ]
    )


def _build_design_matrix(
    features: np.ndarray, scaling_stats: np.ndarray, marker_mask: np.ndarray
) -> np.ndarray:
    """Stack the intercept, shape hinge terms, marker counts, and each defect's pooled marker count and density.

    The pooled terms let a rare marker share the weight of its defect's other markers. Shape features are clipped to
    the training range; otherwise a very long text would amplify a spurious weight.
    """
    mins, maxs, means, stds = scaling_stats
    scaled = (np.clip(features[:, :_NUM_SHAPE_FEATURES], mins, maxs) - means) / stds
    hinges = [
        np.maximum(sign * scaled - knot, 0) for sign in (1, -1) for knot in _HINGE_KNOTS
    ]
    counts = features[:, _NUM_SHAPE_FEATURES:]
    pooled = counts @ marker_mask
    density = 100 * pooled / np.exp(features[:, [_LOG_WORDS_INDEX]])
    return np.hstack(
        [
            np.ones((len(features), 1)),
            *hinges,
            *(np.log2(1 + term) for term in (counts, pooled, density)),
        ]
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _logistic_loss(
    design: np.ndarray,
    outcomes: np.ndarray,
    ridge: float | np.ndarray,
    weights: np.ndarray,
) -> float:
    logits = design @ weights
    return (
        np.logaddexp(0, logits).sum()
        - logits @ outcomes
        + ridge * weights @ weights / 2
    )


def _hessian(
    design: np.ndarray, probs: np.ndarray, ridge: float | np.ndarray
) -> np.ndarray:
    return (design.T * (probs * (1 - probs))) @ design + ridge * np.eye(design.shape[1])


def fit_logistic(
    design: np.ndarray, outcomes: np.ndarray, ridge: float | np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method with step halving, and return the weights."""
    loss = partial(_logistic_loss, design, outcomes, ridge)
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        step = np.linalg.solve(
            _hessian(design, probs, ridge),
            design.T @ (outcomes - probs) - ridge * weights,
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _fit_defect_model(design: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
    """Fit one model per shape penalty and return the weights of the best by marginal likelihood (Laplace's method)."""
    fits = []
    for shape_ridge in _SHAPE_RIDGE_PENALTIES:
        ridge = np.full(design.shape[1], _RIDGE_PENALTY)
        ridge[_SHAPE_TERMS_SLICE] = shape_ridge
        weights = fit_logistic(design, outcomes, ridge)
        complexity = (
            np.linalg.slogdet(
                _hessian(design, sigmoid(design @ weights), ridge) / ridge
            ).logabsdet
            / 2
        )
        fits.append(
            (_logistic_loss(design, outcomes, ridge, weights) + complexity, weights)
        )
    return min(fits, key=operator.itemgetter(0))[1]


def _g_statistic(bad: Column, good: Column, total_bad: int, total_good: int) -> Column:
    """Compute the G-test statistic for independence of a marker and a defect, from counts of bad and good texts."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * log(greatest(count, lit(1))) for count in counts)

    total = lit(total_bad + total_good)
    cell_terms = sum_xlogx(bad, good, total_bad - bad, total_good - good, total)
    return 2 * (
        cell_terms
        - sum_xlogx(bad + good, total - bad - good, lit(total_bad), lit(total_good))
    )


def _select_top_markers(
    ranked: Iterable[bytes], max_words: int, max_stems: int
) -> set[bytes]:
    """Select the top words and stems, skipping stems that extend, or are a prefix of, an already accepted prefix."""
    words, prefixes = [], []
    for marker in ranked:
        if not marker.endswith(_STEM_WILDCARD):
            words.append(marker)
        # Terminate whole words with a space so that they cannot be a prefix of another marker.
        candidate = (marker + b" ").partition(_STEM_WILDCARD)[0]
        if not any(
            candidate.startswith(prefix) or prefix.startswith(candidate)
            for prefix in prefixes
        ):
            prefixes.append(candidate)
    stems = [
        prefix + _STEM_WILDCARD for prefix in prefixes if not prefix.endswith(b" ")
    ]
    return {*words[:max_words], *stems[:max_stems]}


def _find_markers(
    sample: DataFrame, defects: int, max_words: int, max_stems: int
) -> list[set[bytes]]:
    """For each defect, return the words and stems most significantly overrepresented in texts with that defect."""
    flags = [col("defects")[index] for index in range(defects)]
    aggs = [
        array(*map(count_if, flags)).alias("bad"),
        array(*[count_if(~f) for f in flags]).alias("good"),
    ]
    texts = sample.select("defects", to_utf8_bytes("text").alias("text"))
    candidates = texts.mapInArrow(
        _extract_candidate_markers, "defects array<boolean>, markers array<binary>"
    )
    exploded = candidates.select("defects", explode("markers").alias("marker"))
    counts = materialize(
        exploded.groupBy("marker").agg(*aggs).filter(array_max("bad") > 1)
    )
    markers = []
    for index, (total_bad, total_good) in enumerate(zip(*sample.agg(*aggs).first())):
        bad = col("bad")[index]
        good = col("good")[index]
        g_stat = _g_statistic(bad, good, total_bad, total_good)
        significant = counts.filter(
            (bad * total_good > _MIN_LIFT * good * total_bad)
            & (g_stat >= _MIN_G_STATISTIC)
        )
        # Break ties in favour of the most specific marker.
        is_stem = endswith("marker", lit(_STEM_WILDCARD))
        ranked = significant.orderBy(
            g_stat.desc(), is_stem, F.length("marker").desc(), "marker"
        )
        top_rows = ranked.take(_CANDIDATES_PER_MARKER * (max_words + max_stems))
        markers.append(
            _select_top_markers(
                (bytes(row.marker) for row in top_rows), max_words, max_stems
            )
        )
    return markers


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, defects: Sequence[Column], size: int
) -> DataFrame:
    """Sample up to ``size`` labelled texts, deduplicated so that words of a much-copied text do not become markers."""
    flags = labels.select("doc_id", array(*defects).alias("defects")).filter(
        array_max("defects").isNotNull()
    )
    sampled = bounded_sample(flags, size)
    texts = docs.select("doc_id", col("text").cast("string")).join(
        broadcast(sampled), "doc_id"
    )
    # Keep one text per id, so that duplicate ids cannot inflate the sample.
    return materialize(
        texts.groupBy("doc_id", "defects")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
        .distinct()
    )


@dataclass(frozen=True)
class TextClassifier:
    """One logistic model per defect type, each with a column in ``weights`` and in the marker mask ``marked``."""

    markers: dict[bytes, int]
    marked: np.ndarray
    scales: np.ndarray
    weights: np.ndarray

    def predict(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each full text has no defects, or 0 for a blank text."""
        logits = (
            _build_design_matrix(
                _measure(texts, self.markers), self.scales, self.marked
            )
            @ self.weights
        )
        return sigmoid(-logits).prod(axis=1) * [bool(text.strip()) for text in texts]

    def evidence(self, column: str) -> Column:
        """Apply :meth:`predict` to a text column."""
        return make_text_udf(self.predict, pa.float64())(column)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    defects: Sequence[Column],
    max_examples: int = 10_000,
    words_per_defect: int = 128,
    stems_per_defect: int = 32,
) -> TextClassifier:
    """Train a classifier on at most ``max_examples`` rows of ``labels``, sampled by hash.

    Each of ``defects`` is a predicate on ``labels``; rows where it is null are ignored for that defect. A defect with
    no positive examples is never predicted, so without labels every non-blank text passes. Only a fixed-size feature
    vector per example is collected to the driver, regardless of text length.
    """
    sample = _sample_labelled_texts(docs, labels, defects, max_examples)
    markers_by_defect = _find_markers(
        sample, len(defects), words_per_defect, stems_per_defect
    )
    markers = {
        marker: index
        for index, marker in enumerate(sorted(set().union(*markers_by_defect)))
    }
    marker_mask = np.array(
        [[marker in selected for marker in markers] for selected in markers_by_defect],
        np.float32,
    ).T
    featurize = make_text_udf(
        lambda texts: list(_measure(texts, markers)), pa.list_(pa.float32())
    )
    flags = transform("defects", lambda flag: coalesce(flag.cast("int"), lit(-1)))
    examples = sample.select(
        xxhash64("text", flags).alias("order"), featurize("text"), flags.alias("flags")
    ).toArrow()
    if examples.num_rows:
        features, outcomes = map(as_matrix, examples.sort_by("order").columns[1:])
    else:
        features, outcomes = _measure([b""], markers), np.zeros((1, 0))
    scaling_stats = _compute_scaling_stats(features)
    design = _build_design_matrix(features, scaling_stats, marker_mask)
    weights = [
        _fit_defect_model(design[y >= 0], y[y >= 0])
        for y in outcomes.T
        if (y == 1).any()
    ]
    return TextClassifier(
        markers,
        marker_mask,
        scaling_stats,
        np.reshape(weights, (-1, design.shape[1])).T,
    )
