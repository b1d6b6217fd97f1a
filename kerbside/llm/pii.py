"""Detect and redact personally identifiable information (PII).

Plain email addresses, IPv4 addresses, card numbers and international phone numbers are matched by rules and always
reported (the base spans). High-recall generators then produce overlapping candidates: obfuscated addresses, local
phone numbers, concatenated numbers, identity and account numbers, keys and passwords. Boosted trees score each
candidate on its format and context, and those above a calibrated threshold are added in descending probability order.

Each row is scanned independently and in full, without a shuffle. A null text has no spans.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.boosting import CalibratedForest
from kerbside.llm.pii_patterns import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidates,
    features,
    in_text_order,
)
from kerbside.llm.tasks import batch_by_size, make_text_udf
from kerbside.ml.vectors import as_matrix
from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CANDIDATE_BATCH_SIZE = 4096
# One in this many texts is held out from training and used for calibration.
_HOLDOUT_MODULUS = 3

_DETECTED_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "chance": pa.float64(),
        "is_base": pa.bool_(),
    }
)
_LABELLED_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "held_out": pa.bool_(),
        "label": pa.int8(),
        "features": pa.list_(pa.float32()),
    }
)


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def label_example(text: str, spans: list[dict]) -> Iterator[dict]:
        true_spans = {
            Span(span["kind"], span["start"], span["end"]) for span in spans if span
        }
        held_out = zlib.crc32(text.encode()) % _HOLDOUT_MODULUS == 0
        for span in find_candidates(text):
            feature_values = list(map(float, features(text, span)))
            yield {
                "kind": span.kind,
                "held_out": held_out,
                "label": int(span in true_spans),
                "features": feature_values,
            }

    rows = (
        row
        for batch in batches
        for example in batch.to_pylist()
        for row in label_example(**example)
    )
    return (
        pa.RecordBatch.from_pylist(chunk, _LABELLED_SCHEMA)
        for chunk in batch_by_size(rows, lambda _: 1, _CANDIDATE_BATCH_SIZE)
    )


def _resolve_overlaps(text: str, accepted: list[tuple[float, Span]]) -> list[dict]:
    """Return all base spans plus the most probable non-overlapping accepted spans not fully covered by base spans."""
    selected = dict.fromkeys(find_base_spans(text), {"chance": 1.0, "is_base": True})
    base_mask = bytearray(len(text))
    accepted_mask = bytearray(len(text))
    for _, start, end in selected:
        base_mask[start:end] = b"\1" * (end - start)
    # When probabilities are similar, prefer the longer span because it redacts more.
    for prob, span in sorted(
        accepted,
        key=lambda pair: (-round(pair[0], 1), pair[1].start - pair[1].end, -pair[0]),
    ):
        if (
            0 in base_mask[span.start : span.end]
            and 1 not in accepted_mask[span.start : span.end]
        ):
            accepted_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            selected[span] = {"chance": prob, "is_base": False}
    return [
        span._asdict() | selected[span] for span in sorted(selected, key=in_text_order)
    ]


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, last_end = [], 0
    for span in spans:
        if span["start"] >= last_end:
            parts += [text[last_end : span["start"]], f"[{span['kind'].upper()}]"]
        last_end = max(last_end, span["end"])
    return "".join([*parts, text[last_end:]])


@dataclass(frozen=True)
class SpanModel:
    """A PII detector with one calibrated classifier per candidate kind. With no classifiers, it finds only base spans."""

    judges: dict[str, CalibratedForest]

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        precision: float = 0.98,
        max_candidates: int = 60_000,
    ) -> "SpanModel":
        """Train on rows of ``text`` and all its ground-truth ``spans`` (structs of ``kind``, ``start`` and ``end``).

        At most ``max_candidates`` candidates are sampled by hash. Each kind's threshold is calibrated to reach
        ``precision`` on held-out texts. A kind is skipped unless both the training and holdout sets have positives.
        """
        labelled_df = (
            examples_df.select("text", "spans")
            .dropna()
            .mapInArrow(_label_candidates, from_arrow_schema(_LABELLED_SCHEMA))
        )
        sample = (
            labelled_df.orderBy(xxhash64(*labelled_df.columns))
            .limit(max_candidates)
            .toArrow()
        )
        classifiers = {}
        for kind in KINDS:
            rows = sample.filter(pc.field("kind") == kind)
            labels = rows["label"].to_numpy()
            held_out = rows["held_out"].to_numpy()
            if len(set(held_out[labels == 1])) == 2:
                classifiers[kind] = CalibratedForest.fit(
                    as_matrix(rows["features"]), labels, held_out, precision
                )
        return cls(classifiers)

    def _accepted(self, texts: dict[int, str]) -> Iterator[tuple[int, float, Span]]:
        candidates = (
            (idx, span) for idx, text in texts.items() for span in find_candidates(text)
        )
        for batch in batch_by_size(candidates, lambda _: 1, _CANDIDATE_BATCH_SIZE):
            for kind, classifier in self.judges.items():
                if kind_candidates := [
                    (idx, span) for idx, span in batch if span.kind == kind
                ]:
                    probs = classifier.chances(
                        np.array(
                            [features(texts[i], span) for i, span in kind_candidates],
                            np.float32,
                        )
                    )
                    yield from (
                        (i, p, span)
                        for (i, span), p in zip(kind_candidates, probs.tolist())
                        if p >= classifier.threshold
                    )

    def find(self, texts: list[str]) -> list[list[dict]]:
        """Return the PII spans in each text, sorted by start offset and then by kind."""
        prefilter_mask = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), PREFILTER_PATTERN
        )
        matched_texts = {
            idx: texts[idx] for idx in pc.indices_nonzero(prefilter_mask).to_pylist()
        }
        accepted = defaultdict(list)
        for idx, prob, span in self._accepted(matched_texts):
            accepted[idx].append((prob, span))
        return [
            _resolve_overlaps(text, accepted[idx]) if idx in matched_texts else []
            for idx, text in enumerate(texts)
        ]


def _decode_texts(texts: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def find_personal_data(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace ``spans``, the PII in ``text`` as structs of ``kind``, ``start``, ``end``, ``chance`` and ``is_base``."""
    return docs_df.withColumn(
        "spans",
        make_text_udf(
            lambda texts: model.find(_decode_texts(texts)),
            pa.list_(_DETECTED_SPAN_TYPE),
        )("text"),
    )


def redact_personal_data(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``. Overlapping spans are merged; nulls are preserved."""

    def redact(encoded_texts: list[bytes]) -> list[str]:
        texts = _decode_texts(encoded_texts)
        return list(map(_mask_spans, texts, model.find(texts)))

    return docs_df.withColumn(
        "text",
        when(col("text").isNotNull(), make_text_udf(redact, pa.string())("text")),
    )
