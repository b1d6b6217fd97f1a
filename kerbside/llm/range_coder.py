"""Arithmetic coding of token ids with an adaptive order-0, order-1 and order-2 context-mixing model.

Each block of ids is split into equal-length lanes. Every lane has its own range coder, and all lanes advance one id per
step, so a step takes only a few vectorized operations. The lanes share one model, which is reset for every block and
updated after each step. Only integer arithmetic is used, so the encoded data is portable across machines.
"""

import numpy as np

from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

_IDS_PER_LANE = 384
_SLOT_BITS, _WEIGHT_BITS = 20, 10
MAX_VOCABULARY = 2 ** (_SLOT_BITS - 1)
_PAIR_HASH_BITS = 17
_PAIR_HASH_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)
_CONFIDENCE_BITS = 4
_FULL_TRUST, _REWARD = 2**_CONFIDENCE_BITS - 1, 4
_NUM_MIXER_CONTEXTS = 2 << 2 * _CONFIDENCE_BITS
_WEIGHT_UPDATE_INTERVAL = 8

_TOTAL_BITS = np.uint64(_SLOT_BITS + _WEIGHT_BITS)
_WORD_BITS = np.uint64(32)
_WIDEST = np.uint64(2**64 - 1)
_NARROWEST = np.uint64(2**32)


class _ContextMixingModel:
    """Models the probability of each lane's next id as an interval within 2^30, mixing three weighted predictions.

    Order 0 allocates slots to each id in proportion to its count so far. Orders 1 and 2 each predict a single id from
    the previous one or two ids. A prediction gains confidence on a hit and is replaced on a miss at zero confidence.
    The two confidence levels, and whether the predictions agree, form the mixer context. This selects the weights,
    which are the predictions' observed hit rates in that context.

    Indices are always in range; ``mode="wrap"`` is used only because it is NumPy's fastest lookup mode.
    """

    def __init__(self, vocab_size: int, num_lanes: int) -> None:
        self.vocabulary = vocab_size
        self.steps = 0
        self.uncounted = []
        self.counts = np.zeros(vocab_size, np.int64)
        # Per context: the last write's sequence number in the high 32 bits, prediction and confidence in the low 32.
        self.successors = np.zeros(vocab_size + 2**_PAIR_HASH_BITS, np.int64)
        self.stamps = np.arange(num_lanes, dtype=np.int64) << 32
        self.contexts = np.zeros((2, num_lanes), np.intp)
        self.last = np.zeros(num_lanes, np.uint32)
        # Per mixer context: how often neither prediction hit, only order 1, only order 2, or both.
        self.outcomes = np.tile([6, 1, 1, 0], (_NUM_MIXER_CONTEXTS, 1))
        self._deal_slots()
        self._weigh()
        self._predict(self.last)

    def _deal_slots(self) -> None:
        frequencies = self.counts if self.steps else np.ones_like(self.counts)
        min_slots = max(
            2**_SLOT_BITS * 256 // (256 + int(self.counts.sum())) // self.vocabulary, 1
        )
        remaining_slots = 2**_SLOT_BITS - min_slots * self.vocabulary
        self.slots = (
            min_slots + frequencies * remaining_slots // frequencies.sum()
        ).astype(np.int32)
        self.first_slots = np.cumsum(self.slots, dtype=np.int32) - self.slots
        self.slot_owners = None

    def _weigh(self) -> None:
        _, order1_hits, order2_hits, both_hits = self.outcomes.T
        hits = np.stack([order1_hits, order2_hits + both_hits])
        self.guess_weights = (
            hits * (2**_WEIGHT_BITS - 1) // self.outcomes.sum(axis=1)
        ).astype(np.int32)

    def _predict(self, ids: np.ndarray) -> None:
        pair_hash = (
            ids * _PAIR_HASH_MULTIPLIERS[0] + self.last * _PAIR_HASH_MULTIPLIERS[1]
        ) >> (32 - _PAIR_HASH_BITS)
        self.contexts[0], self.contexts[1], self.last = (
            ids,
            pair_hash + self.vocabulary,
            ids,
        )
        entries = self.successors.take(self.contexts, mode="wrap").astype(np.int32)
        self.guesses, self.trust = entries >> _CONFIDENCE_BITS, entries & _FULL_TRUST
        agree = self.guesses[0] == self.guesses[1]
        self.situations = (
            (self.trust[0] << _CONFIDENCE_BITS | self.trust[1]) << 1 | agree
        ).astype(np.intp)
        self.weights = self.guess_weights.take(self.situations, axis=1, mode="wrap")
        self.slot_size = 2**_WEIGHT_BITS - self.weights[0] - self.weights[1]
        self.weights <<= _SLOT_BITS

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval."""
        weight_below = self.weights * (self.guesses < ids)
        weight_at = self.weights * (self.guesses == ids)
        indices = ids.astype(np.intp)
        start = (
            self.slot_size * self.first_slots.take(indices, mode="wrap")
            + weight_below[0]
            + weight_below[1]
        )
        size = (
            self.slot_size * self.slots.take(indices, mode="wrap")
            + weight_at[0]
            + weight_at[1]
        )
        return start.astype(np.uint64), size.astype(np.uint64)

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``targets``.

        Subtracting the order-1 and order-2 weights reduces the search to an order-0 table lookup.
        """
        if self.slot_owners is None:
            ids = np.arange(self.vocabulary, dtype=np.min_scalar_type(self.vocabulary))
            self.slot_owners = np.repeat(ids, self.slots)
        offsets = targets - self.slot_size * self.first_slots.take(
            self.guesses, mode="wrap"
        )
        is_swapped = self.guesses[1] < self.guesses[0]
        offsets[0] -= self.weights[1] * is_swapped
        offsets[1] -= self.weights[0] * ~is_swapped
        weight_below = np.minimum(offsets * (offsets > 0), self.weights)
        slots = (targets - weight_below[0] - weight_below[1]).view(
            np.uint32
        ) // self.slot_size.view(np.uint32)
        return self.slot_owners.take(slots, mode="wrap").astype(np.int32)

    def learn(self, ids: np.ndarray) -> None:
        is_hit = self.guesses == ids
        outcome_indices = self.situations << 2 | (
            is_hit[1].view(np.uint8) * 2 + is_hit[0]
        )
        self.outcomes += np.bincount(
            outcome_indices, minlength=self.outcomes.size
        ).reshape(self.outcomes.shape)
        confidence = self.trust + (is_hit.view(np.int8) * (_REWARD + 1) - 1)
        is_replaced = confidence < 0
        confidence -= (confidence - _FULL_TRUST) * (confidence > _FULL_TRUST)
        entries = (
            self.guesses + is_replaced * (ids - self.guesses)
        ) << _CONFIDENCE_BITS | confidence + is_replaced
        # When lanes share a context, the highest lane's write wins. Plain assignment would not guarantee that order.
        self.stamps += len(ids) << 32
        np.maximum.at(
            self.successors, self.contexts.ravel(), (self.stamps + entries).ravel()
        )
        self.uncounted.append(ids)
        self.steps += 1
        # Frequencies converge quickly, so reallocate slots only when the step count reaches a power of two.
        if self.steps.bit_count() == 1:
            self.counts += np.bincount(
                np.concatenate(self.uncounted), minlength=self.vocabulary
            )
            self.uncounted = []
            self._deal_slots()
        if (
            self.steps < _WEIGHT_UPDATE_INTERVAL
            or self.steps % _WEIGHT_UPDATE_INTERVAL == 0
        ):
            self._weigh()
        self._predict(ids.view(np.uint32))


def _compute_lane_layout(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and the number of ids per lane. The last lane is zero-padded."""
    num_lanes = max(-(-num_ids // _IDS_PER_LANE), 1)
    return num_lanes, -(-num_ids // num_lanes)


def _pack_lanes(
    num_lanes: int, emitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
) -> bytes:
    """Serialize the per-lane word counts, then each lane's words, propagating carries into the preceding words."""
    lane_ids, words, carries = map(np.concatenate, zip(*emitted))
    order = np.argsort(lane_ids.astype(np.min_scalar_type(num_lanes)), kind="stable")
    words = words.astype("<u4")[order]
    carry_indices = np.flatnonzero(carries[order])
    while len(carry_indices):
        carry_indices -= 1
        words[carry_indices] += 1
        carry_indices = carry_indices[words[carry_indices] == 0]
    return (
        np.bincount(lane_ids, minlength=num_lanes).astype("<u2").tobytes()
        + words.tobytes()
    )


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress token ids in the range ``[0, vocab_size)``."""
    if (
        vocab_size > MAX_VOCABULARY
        or len(ids)
        and not 0 <= ids.min() <= ids.max() < vocab_size
    ):
        raise ValueError(
            f"Ids must lie within a vocabulary of at most {MAX_VOCABULARY}."
        )
    num_lanes, num_steps = _compute_lane_layout(len(ids))
    ids_by_step = (
        np.pad(ids, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.astype(np.int32, order="C")
    )
    model = _ContextMixingModel(vocab_size, num_lanes)
    emitted = []
    low, prev_low, width = (
        np.zeros(num_lanes, np.uint64),
        np.zeros(num_lanes, np.uint64),
        np.full(num_lanes, _WIDEST),
    )

    def emit_words(lane_ids: np.ndarray) -> None:
        # A lane's lower bound only increases between emitted words, so a smaller value means it overflowed (a carry).
        lows = low[lane_ids]
        emitted.append((lane_ids, lows >> _WORD_BITS, lows < prev_low[lane_ids]))
        low[lane_ids] = prev_low[lane_ids] = lows << _WORD_BITS
        width[lane_ids] <<= _WORD_BITS

    for step_ids in ids_by_step:
        start, size = model.interval(step_ids)
        width >>= _TOTAL_BITS
        low += width * start
        width *= size
        emit_words(np.flatnonzero(width < _NARROWEST))
        model.learn(step_ids)
    for _ in range(2):
        emit_words(np.arange(num_lanes))
    return _pack_lanes(num_lanes, emitted)


def decode(encoded: bytes, num_ids: int, vocab_size: int) -> np.ndarray:
    """Decompress ``num_ids`` token ids from the output of :func:`encode`."""
    num_lanes, num_steps = _compute_lane_layout(num_ids)
    word_counts = np.frombuffer(encoded, "<u2", num_lanes).astype(np.intp)
    words = np.frombuffer(encoded, "<u4", offset=2 * num_lanes).astype(np.uint64)
    cursor = np.cumsum(word_counts) - word_counts + 2
    offset = words[cursor - 2] << _WORD_BITS | words[cursor - 1]
    width = np.full(num_lanes, _WIDEST)
    model = _ContextMixingModel(vocab_size, num_lanes)
    ids_by_step = np.empty((num_steps, num_lanes), np.int32)
    for step_ids in ids_by_step:
        width >>= _TOTAL_BITS
        step_ids[:] = model.locate((offset // width).astype(np.int32))
        start, size = model.interval(step_ids)
        offset -= width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < _NARROWEST)
        word_indices = cursor[renorm_lanes]
        offset[renorm_lanes] = offset[renorm_lanes] << _WORD_BITS | words[word_indices]
        width[renorm_lanes] <<= _WORD_BITS
        cursor[renorm_lanes] = word_indices + 1
        model.learn(step_ids)
    return ids_by_step.T.ravel()[:num_ids]
