"""Range coder for token ids, using an adaptive mixture of order-0, order-1 and order-2 context models.

Each block is split into lanes of consecutive ids. Every lane has its own coder state, but all lanes advance in lockstep
and share one model, so each step takes only a few vectorized operations. No state is shared between blocks and all
arithmetic is integer-only, so any block can be decoded independently on any machine.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets

MAX_VOCABULARY_SIZE = 2**19

# Part of the encoded format. A power-of-two lane stride would cause CPU cache conflict misses.
_LANE_LENGTH = 503
_WEIGHT_BITS = 8
_FREQUENCY_BITS = 20
_PROBABILITY_BITS = _WEIGHT_BITS + _FREQUENCY_BITS
_PAIR_SLOTS = 2**18
_DIGIT_BITS = 32
_FULL_RANGE = 2**62
_MIN_RANGE = _FULL_RANGE >> _DIGIT_BITS


def encode(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Encode token ids as a header of per-lane digit counts, followed by each lane's 32-bit digits."""
    if len(ids) == 0:
        return b""
    if (
        vocabulary_size > MAX_VOCABULARY_SIZE
        or ids.min() < 0
        or ids.max() >= vocabulary_size
    ):
        raise ValueError(
            f"Ids must lie within a vocabulary of at most {MAX_VOCABULARY_SIZE}"
        )
    n_lanes, n_steps = _lane_shape(len(ids))
    model = _MixtureModel(n_lanes, vocabulary_size)
    # Interleave the lanes' digits so that unused buffer memory is never touched.
    digits = np.zeros((n_steps + 2) * n_lanes, np.int64)
    lane_offsets = np.arange(n_lanes) * n_steps
    cursor = n_lanes + np.arange(n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, _FULL_RANGE)
    ids = np.ascontiguousarray(ids, np.int32)
    for step in range(n_steps):
        model.predict()
        start, size = model.observe(ids.take(lane_offsets + step, mode="clip"))
        scale = width >> _PROBABILITY_BITS
        low += scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        positions = cursor.take(renorm_lanes)
        digits[positions], cursor[renorm_lanes] = (
            low.take(renorm_lanes),
            positions + n_lanes,
        )
        low[renorm_lanes] = 0
        width[renorm_lanes] <<= _DIGIT_BITS
    digits[cursor] = low
    lengths = cursor // n_lanes + 1
    lane_digits = _propagate_carry(digits.reshape(-1, n_lanes)[: lengths.max()]).T
    return (
        lengths.astype("<u2").tobytes()
        + lane_digits[np.arange(lengths.max()) < lengths[:, None]].tobytes()
    )


def decode(encoded: bytes, n_tokens: int, vocabulary_size: int) -> np.ndarray:
    """Decode ``n_tokens`` ids from the output of :func:`encode`, as little-endian unsigned 32-bit integers."""
    if n_tokens == 0:
        return np.zeros(0, "<u4")
    n_lanes, n_steps = _lane_shape(n_tokens)
    model = _MixtureModel(n_lanes, vocabulary_size)
    digits = np.frombuffer(encoded, "<u4", offset=2 * n_lanes)
    cursor = lengths_to_offsets(np.frombuffer(encoded, "<u2", n_lanes))[:-1] + 2
    code = digits[cursor - 2].astype(np.int64) << _DIGIT_BITS | digits[cursor - 1]
    width = np.full(n_lanes, _FULL_RANGE)
    ids = np.empty((n_lanes, n_steps), "<u4")
    for step in range(n_steps):
        model.predict()
        scale = width >> _PROBABILITY_BITS
        ids[:, step] = decoded_ids = model.id_at(
            (code.view(np.uint64) // scale.view(np.uint64)).astype(np.int32)
        )
        start, size = model.observe(decoded_ids)
        code -= scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        positions = cursor.take(renorm_lanes)
        code[renorm_lanes], cursor[renorm_lanes] = (
            code.take(renorm_lanes) << _DIGIT_BITS | digits[positions],
            positions + 1,
        )
        width[renorm_lanes] <<= _DIGIT_BITS
    return ids.ravel()[:n_tokens]


def _lane_shape(n_tokens: int) -> tuple[int, int]:
    n_lanes = -(-n_tokens // _LANE_LENGTH)
    return n_lanes, -(-n_tokens // n_lanes)


def _propagate_carry(digits: np.ndarray) -> np.ndarray:
    """Carry each digit's overflow into the preceding digit. A lane's first digit never overflows."""
    for i in range(len(digits) - 1, 0, -1):
        digits[i - 1] += digits[i] >> _DIGIT_BITS
    return digits.astype("<u4")


def _mask(condition: np.ndarray) -> np.ndarray:
    """Return an all-ones bitmask where ``condition`` is true. Masking is much faster than selecting or multiplying."""
    return (-condition.view(np.int8)).astype(np.int32)


class _SuccessorModel:
    """Context model storing the predicted next id and a confidence counter (0-3) in one packed integer per context."""

    def __init__(self, n_contexts: int):
        self._table = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        entries = self._table.take(self._contexts)
        self.ids, self.confidence = entries >> 2, entries.astype(np.int8) & 3

    def observe(self, actual_ids: np.ndarray) -> np.ndarray:
        """Update the model and return a hit mask. A miss decrements confidence, or replaces the id if already at 0."""
        hit = self.ids == actual_ids
        is_confident = self.confidence > 0
        confidence = (
            self.confidence
            + (hit & (self.confidence < 3)).view(np.int8)
            - (is_confident & ~hit).view(np.int8)
        )
        self._table[self._contexts] = (
            actual_ids ^ (actual_ids ^ self.ids) & _mask(is_confident)
        ) << 2 | confidence
        return hit


class _FrequencyModel:
    """Order-0 model of the relative frequency of each id seen so far, rebuilt at exponentially growing intervals."""

    def __init__(self, vocabulary_size: int):
        self._counts = np.ones(vocabulary_size, np.int64)
        self._recent: list[np.ndarray] = []
        self._due = 1
        self._renew()

    def id_at(self, slots: np.ndarray) -> np.ndarray:
        if self._ids is None:
            self._ids = np.repeat(
                np.arange(len(self.sizes), dtype=np.min_scalar_type(len(self.sizes))),
                self.sizes,
            )
        return self._ids.take(slots).astype(np.int32)

    def observe(self, actual_ids: np.ndarray) -> None:
        self._recent.append(actual_ids)
        if len(self._recent) == self._due:
            self._counts += 64 * np.bincount(
                np.concatenate(self._recent), minlength=len(self._counts)
            )
            self._recent, self._due = [], 3 * self._due
            self._renew()

    def _renew(self) -> None:
        scaled_counts = (
            self._counts
            * (2**_FREQUENCY_BITS - len(self._counts))
            // self._counts.sum()
        )
        self.sizes = (1 + scaled_counts).astype(np.int32)
        self.starts = lengths_to_offsets(self.sizes).astype(np.int32)
        self._ids = None


class _MixtureModel:
    """Mixture model: an id's probability is its weighted order-0 frequency plus the weights of orders predicting it.

    The weights are each order's past hit rate in the same mixing context, which consists of the order-1 and order-2
    confidences, whether their predictions agree, and whether order 2 was correct in each of the lane's last two steps.
    """

    def __init__(self, n_lanes: int, vocabulary_size: int):
        self._order0 = _FrequencyModel(vocabulary_size)
        self._order1 = _SuccessorModel(vocabulary_size)
        self._order2 = _SuccessorModel(_PAIR_SLOTS)
        self._last = self._before_last = np.zeros(n_lanes, np.int32)
        self._streak = np.zeros(n_lanes, np.int8)
        self._successes = np.ones((3, 128), np.int64)

    def predict(self) -> None:
        order1, order2 = self._order1, self._order2
        order1.predict(self._last)
        order2.predict((self._before_last * 162_013 + self._last) & (_PAIR_SLOTS - 1))
        mixing_context = (
            32 * self._streak
            + 8 * order2.confidence
            + 2 * order1.confidence
            + (order1.ids == order2.ids)
        )
        self._situation = mixing_context.astype(np.intp)
        weights = 1 + self._successes * (2**_WEIGHT_BITS - 3) // self._successes.sum(
            axis=0
        )
        weights[1:] <<= _FREQUENCY_BITS
        self._weights = [
            order_weights.take(self._situation)
            for order_weights in weights.astype(np.int32)
        ]

    def id_at(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``points``: subtract higher-order weights, then look up in order 0."""
        (weight0, weight1, weight2), pred1, pred2 = (
            self._weights,
            self._order1.ids,
            self._order2.ids,
        )
        ordered_mask = _mask(pred1 <= pred2)
        offset1 = (
            points
            - weight0 * self._order0.starts.take(pred1)
            - (weight2 & ~ordered_mask)
        )
        offset2 = (
            points
            - weight0 * self._order0.starts.take(pred2)
            - (weight1 & ordered_mask)
        )
        preceding_weight = np.minimum(
            offset1 & _mask(offset1 > 0), weight1
        ) + np.minimum(offset2 & _mask(offset2 > 0), weight2)
        return self._order0.id_at(
            (points - preceding_weight).view(np.uint32) // weight0.view(np.uint32)
        )

    def observe(self, actual_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed ids and return the start and size of their pre-update intervals."""
        (weight0, weight1, weight2), pred1, pred2 = (
            self._weights,
            self._order1.ids,
            self._order2.ids,
        )
        hit1 = self._order1.observe(actual_ids)
        hit2 = self._order2.observe(actual_ids)
        indices = actual_ids.astype(np.intp)
        preceding_weight = (weight1 & _mask(pred1 < actual_ids)) + (
            weight2 & _mask(pred2 < actual_ids)
        )
        start = weight0 * self._order0.starts.take(indices) + preceding_weight
        size = (
            weight0 * self._order0.sizes.take(indices)
            + (weight1 & _mask(hit1))
            + (weight2 & _mask(hit2))
        )
        self._order0.observe(indices)
        best_order = hit2.view(np.int8) + (hit1 | hit2).view(np.int8)
        hit_counts = np.bincount(
            3 * self._situation + best_order, minlength=self._successes.size
        )
        self._successes += hit_counts.reshape(-1, 3).T
        self._before_last, self._last, self._streak = (
            self._last,
            actual_ids,
            (2 * self._streak + hit2) & 3,
        )
        return start, size
