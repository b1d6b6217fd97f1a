"""Near-duplicate document detection with SimHash.

Each fingerprint is split into segments whose popcounts form a point on an integer grid. Flipping a bit changes one
coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming distance between their
fingerprints. A range join on the grid therefore has no false negatives, and an exact check removes the false positives.
"""

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)

from kerbside.llm.components import connected_components
from kerbside.llm.tasks import make_text_udf
from kerbside.operators.frames import named
from kerbside.operators.joins import Lookup, lookup_join
from kerbside.operators.ordering import get_first_row_per_key
from kerbside.scratch import materialize
from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "big", signed=True
    )


def fingerprint(column: str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the full text. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, only A to Z are lowercased, and every occurrence of a shingle is counted. A text
    with fewer than ``shingle_words`` words forms a single shingle. A null or blank text has fingerprint 0.
    """
    return make_text_udf(
        lambda texts: [_compute_fingerprint(text, shingle_words) for text in texts],
        pa.int64(),
    )(column)


def _segment_popcounts(bits: Column, segment_bits: int) -> Column:
    """Replace each segment of ``bits`` with its popcount, packed at the same bit offset."""
    mask = 2**segment_bits - 1
    offsets = range(0, _FINGERPRINT_BITS, segment_bits)
    counts = [
        shiftleft(
            bit_count(shiftright(bits, offset).bitwiseAND(mask)).cast("long"), offset
        )
        for offset in offsets
    ]
    return reduce(Column.bitwiseOR, counts)


def _explode_neighbour_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each fingerprint into one row per ``cell`` within Manhattan distance ``radius`` of its own cell."""
    moves = [
        [0, 0],
        *(
            [offset, delta]
            for offset in range(0, _FINGERPRINT_BITS, segment_bits)
            for delta in (-1, 1)
        ),
    ]
    offset, delta = col("move")[0], col("move")[1]
    popcount = call_function("shiftright", "cell", offset).bitwiseAND(
        2**segment_bits - 1
    )
    neighbour = col("cell").bitwiseXOR(
        call_function("shiftleft", popcount.bitwiseXOR(popcount + delta), offset)
    )
    for hop in range(radius):
        exploded = points.withColumn("move", explode(lit(moves))).filter(
            (popcount + delta).between(0, segment_bits)
        )
        points = exploded.select("fingerprint", neighbour.alias("cell"))
        points = points.distinct() if hop else points
    return points


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Return all pairs ``left < right`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Two points are in range if and only if some cell is within half the range of both, which turns the range join into
    an equi-join on cells. A cell holds only distinct fingerprints from its own neighbourhood, so neither exact
    duplicates nor corpus size can turn it into a hot key.

    Narrower segments give a tighter bound. At distance 2, 2-bit segments map a fingerprint to about 49 cells with a
    false positive rate of 1 in 5e10 unrelated pairs; 4-bit segments use 31 cells with a rate of 1 in 3e6.
    """
    if segment_bits not in (2, 4, 8, 16) or max_distance < 0:
        raise ValueError(
            "Segments have 2, 4, 8 or 16 bits, and a distance is not negative."
        )
    points = fingerprints.select(
        "fingerprint",
        _segment_popcounts(col("fingerprint"), segment_bits).alias("cell"),
    )
    left = _explode_neighbour_cells(points, max_distance // 2, segment_bits).toDF(
        "left", "cell"
    )
    right = _explode_neighbour_cells(
        points, max_distance - max_distance // 2, segment_bits
    ).toDF("right", "cell")
    is_within_distance = bit_count(col("left").bitwiseXOR(col("right"))) <= max_distance
    candidates = left.join(right.hint("merge"), "cell").filter(
        col("left") < col("right")
    )
    return candidates.filter(is_within_distance).select("left", "right").distinct()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's lowest ``doc_id``).

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost and blank texts form one
    group. Duplicate rows are preserved, rows with a null ``doc_id`` are dropped, and other columns are ignored.
    """
    valid_docs = docs.select("doc_id", "text").dropna(subset="doc_id")
    fingerprints = materialize(
        valid_docs.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    deduplicated = materialize(
        fingerprints.groupBy("fingerprint").agg(
            *named(first_id=F.min("doc_id"), n=count("*"))
        )
    )
    roots = connected_components(
        find_similar_fingerprint_pairs(deduplicated, max_distance, segment_bits)
    ).toDF("fingerprint", "root")
    members = lookup_join(deduplicated, roots, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = (
        members.groupBy("root")
        .agg(F.min("first_id").alias("component_id"), F.sum("n").alias("n"))
        .filter("n > 1")
    )
    component_ids = (
        Lookup.computed(groups.drop("n"), ["root"])
        .join(members, "inner")
        .select("fingerprint", "component_id")
    )
    labelled = Lookup.computed(component_ids, ["fingerprint"]).join(fingerprints)
    return labelled.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all columns, for the lowest ``doc_id`` in each :func:`find_near_duplicate_groups` group."""
    canonical_ids = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("tie"), struct("*").alias("document")
    )
    return (
        get_first_row_per_key(keyed_docs, ["doc_id"], ["tie"])
        .join(canonical_ids.hint("merge"), "doc_id", "left_semi")
        .select("document.*")
    )
