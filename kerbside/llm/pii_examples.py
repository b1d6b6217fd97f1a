"""Synthetic training examples for the PII span classifier, for unlabeled corpora.

Randomly generated PII values and similar-looking non-PII values (hard negatives) are injected into passages from the
corpus. The examples are used only for training and never appear in the output.
"""

import string
import uuid
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.pii_patterns import (
    PII_CUES,
    NON_PII_CUES,
    KINDS,
    Span,
    iban_remainder,
    passes_luhn,
)
from kerbside.llm.sampling import bounded_sample
from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# In a template, each placeholder expands to a random character and "~" to a random word. Other characters are literal.
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": "23456789",
    "^": string.ascii_uppercase,
    "&": "0123456789abcdef",
    "$": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
    "?": "!#$%&*",
}
_PII_TEMPLATES = {
    "email": (
        "~ at ~ dot com",
        "~.~ at ~ dot org",
        "~## [at] ~ [dot] net",
        "~(at)~.de",
        "~.~ @ ~.com",
        "~[at]~.~.fr",
    ),
    "ip": (
        "2001:db8::&&&&",
        "2&&&:&&&:&&&&::&&:&&&&",
        "fe80::&&&&:&&&:&&&&:&&&&",
        ":".join(["&&&&"] * 8),
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###.####.####.####",
        "37## ###### #####",
        "4############",
    ),
    "phone": (
        *("(%##) %##-####", "%##-%##-####", "%##.%##.####", "0% ## ## ## ##"),
        *("+1 (%##) %##-####", "+%# %## #######"),
    ),
    "national_id": ("%##-##-####", "1##-##-####", "%## ## ####"),
    "iban": (
        "DE00" + "#" * 18,
        "FR00" + " ####" * 5 + " ###",
        "GB00 ^^^^ #### #### #### ##",
        "ES00" + "#" * 20,
    ),
    "secret": (
        "AKIA" + "$" * 16,
        "ghp_" + "*" * 36,
        "sk_live_" + "*" * 24,
        "xoxb-###########-" + "*" * 24,
    ),
}
# Values from these templates count as PII only when preceded by a PII cue word.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("%#########", "%##-####", "0##########", "%## ### ###"),
    "national_id": ("%########",),
    "secret": (
        "&" * 12,
        "&" * 18,
        "&" * 32,
        "&" * 40,
        "&" * 64,
        "#" + "*" * 9,
        "*#" * 12,
        "~##?",
        "^~####",
    ),
}
_NON_PII_TEMPLATES = (
    *(
        "~ at ~.~",
        "~ at ~.^~",
        "~ at www.~.com",
        "https://~.com/~",
        "~.~(~)",
        "~",
        "~_~_~_~",
        "~-~-20##-~",
    ),
    *(
        "1#:3#:0#",
        "0#:1#:2#:3#",
        "&&::&&",
        "^" * 16,
        "^" * 20,
        "^^## #### #### ####",
        "^^##" + "$" * 14,
    ),
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/1#/20##",
        "20##-0%-2# 1#:3#",
        "19##-20##",
        "(19##) ###-###",
        "%.##.#####",
    ),
    *(
        "978-#-###-#####-#",
        "978##########",
        "1#########",
        "1############",
        "% ### ###",
        "%## ### ### ###.##",
    ),
    *(
        "%#.######",
        "%.##############",
        "## ## ### # ## ####",
        "20## 20## 20## 20##",
        "#####-####",
    ),
    *("%##-#######-#######", "#" * 16, "#### #### #### ####", "%#.###.%##.%##"),
)
_CUE_TEMPLATES = ("{} ", "{}: ", "{} is ", "{}=", '{} = "', "{}: '")

_PASSAGE_CHARS = 300
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_EXAMPLE_SCHEMA = pa.schema({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def _fill_template(template: str, words: list[str], rng: Random) -> str:
    return "".join(
        rng.choice(words if char == "~" else _PLACEHOLDER_CHARSETS.get(char, char))
        for char in template
    )


def _with_check_digits(value: str, kind: str) -> str:
    if kind == "card":
        payload = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            digit for digit in string.digits if passes_luhn(payload + digit)
        )
    return (
        f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
        if kind == "iban"
        else value
    )


def _generate_value(words: list[str], rng: Random) -> tuple[str, str, str | None]:
    """Return a random ``(cue prefix, value, kind)`` tuple, where ``kind`` is None for a non-PII value."""

    def sample_prefix(cues: tuple[str, ...] | list[str], probability: float) -> str:
        return (
            rng.choice(_CUE_TEMPLATES).format(rng.choice(cues))
            if rng.random() < probability
            else ""
        )

    kind = rng.choice(KINDS)
    is_pii = rng.random() < 0.5
    is_ambiguous = kind in _AMBIGUOUS_TEMPLATES and rng.random() < 0.5
    templates = (
        _AMBIGUOUS_TEMPLATES[kind]
        if is_ambiguous
        else _PII_TEMPLATES[kind] if is_pii else _NON_PII_TEMPLATES
    )
    value = _fill_template(rng.choice(templates), words, rng)
    if is_pii:
        return (
            sample_prefix(PII_CUES[kind], 1.0 if is_ambiguous else 0.4),
            _with_check_digits(value, kind),
            kind,
        )
    if rng.random() < 0.03:
        value = str(uuid.UUID(int=rng.getrandbits(128)))
    return sample_prefix(rng.choice([NON_PII_CUES, words]), 0.5), value, None


def _generate_example(passage: str, rng: Random) -> dict:
    """Build a labeled example from synthetic values and passage words, skipping tokens that might be real PII."""
    tokens = [word for word in passage.split() if word.rstrip(".,").isalpha()] or [
        "and",
        "so",
        "on",
    ]
    words = [word.rstrip(".,").lower() for word in tokens]
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        start = rng.randrange(len(tokens))
        prefix, value, kind = _generate_value(words, rng)
        text += " ".join([*tokens[start : start + rng.choice([0, 2, 4, 8])], prefix])
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += (
            value
            + (prefix[-1] if prefix.endswith(("'", '"')) else "")
            + rng.choice([" ", " ", ". ", ",\n"])
        )
    return {
        "text": text + " ".join(tokens[: rng.randrange(4)]),
        "spans": [span._asdict() for span in spans],
    }


def generate_synthetic_examples(
    docs: DataFrame, count: int = 8000, max_passages: int = 500, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ground-truth ``spans`` from up to ``max_passages`` excerpts of ``docs``."""
    passages = docs.select(
        make_valid_utf8(col("text").cast("string"))
        .substr(1, _PASSAGE_CHARS)
        .alias("text")
    )
    sample = [
        row.text
        for row in bounded_sample(passages, max_passages, seed).collect()
        if row.text
    ] or [""]

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                _generate_example(sample[n % len(sample)], Random(f"{seed}:{n}"))
                for n in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(examples, _EXAMPLE_SCHEMA)

    return docs.sparkSession.range(count).mapInArrow(
        generate_batches, from_arrow_schema(_EXAMPLE_SCHEMA)
    )
