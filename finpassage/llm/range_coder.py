"""Adaptive range coder for token ids that mixes the predictions of three contexts.

A block of ids is coded on its own, with a model that starts empty. For every id the model has a
guess from the last two ids (order 2), one from the last id (order 1), and the ids seen lately
(order 0). Each order keeps its own frequencies of which of them turns out right. They are mixed by
how well each order did so far, and the mixture drives the range coder. An id that nothing
predicted is coded as a plain number. Many blocks are coded side by side, one id of each at a time.

All arithmetic is on whole numbers, so every machine decodes what another one encoded.
"""

from __future__ import annotations

import numpy as np

#: Guesses kept after two ids and after one id, and ids seen lately, as powers of two.
TWO_BITS, ONE_BITS, LATE_BITS = 10, 10, 8
#: Ways to code an id: the guess of order 2 or 1, the place among ids seen lately, a plain number.
ORDER_2, ORDER_1, ORDER_0, PLAIN = range(4)
#: The frequencies of the four ways are 16-bit fields of one number. They add up to 4,000 at most, and
#: every step moves 1/32 of them to the way taken.
EVEN = np.uint64(0x03E803E803E803E8)
MOVED = np.uint64(0x007F007F007F007F)
STEP = np.uint64(120)
FIELD = np.uint64(0xFFFF)
LOWER_FIELDS = np.uint64(0x0000FFFFFFFFFFFF)
#: Multiplying by this puts the sum of a field and all lower ones into each field.
SUMS = np.uint64(0x0001000100010001)
#: The orders are weighed anew after so many ids.
WEIGH_AGAIN = 32
MAX_ID = (1 << 30) - 1
LEAST_RANGE = np.uint64(1 << 32)
WORD, TOP = np.uint64(16), np.uint64(48)
SPREAD, SPREAD_MORE = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)


class _Coder:
    """Model and interval of some blocks, whose ``words`` are written, or read, 16 bits at a time."""

    def __init__(self, bits: np.ndarray, words: np.ndarray, reads: bool):
        n = len(bits)
        self.bits, self.wide = bits.astype(np.uint64), bool((bits > 16).any())
        self.words, self.place, self.reads = words.ravel(), np.arange(n) * words.shape[1], reads
        self.low, self.range, self.code = np.zeros(n, dtype=np.uint64), np.full(n, ~np.uint64(0)), np.zeros(n, dtype=np.uint64)
        if reads:
            for _ in range(4):
                self.code = (self.code << WORD) | self.words[self.place]
                self.place += 1
        self.kind = kind = np.uint32 if self.wide else np.uint16
        self.after_two, self.after_one, self.late = (np.zeros(n << bits, dtype=kind) for bits in (TWO_BITS, ONE_BITS, LATE_BITS))
        self.two_first, self.one_first, self.late_first = (np.arange(n) << bits for bits in (TWO_BITS, ONE_BITS, LATE_BITS))
        self.tables, self.first = [np.full(n * 16, EVEN) for _ in range(3)], np.arange(n) * 16
        self.weights, self.credit, self.steps = [np.full(n, 5, dtype=np.uint64) for _ in range(3)], np.zeros((3, n), dtype=np.uint64), 0
        self.last, self.before = np.zeros(n, dtype=np.uint32), np.zeros(n, dtype=np.uint32)
        #: The last two ways, and whether each guess was right the last three times.
        self.ways, self.two_right, self.one_right = (np.zeros(n, dtype=np.int64) for _ in range(3))

    def _settle(self, narrow: np.ndarray) -> None:
        """Move the top 16 bits out of intervals that have become narrow."""
        while len(narrow):
            low, width = self.low[narrow], self.range[narrow]
            # An interval across a change of the top bits is cut there.
            across = np.flatnonzero((low ^ (low + (width - np.uint64(1)))) >> TOP)
            width[across] = (~low[across] + np.uint64(1)) & (LEAST_RANGE - np.uint64(1))
            place = self.place[narrow]
            if self.reads:
                self.code[narrow] = (self.code[narrow] << WORD) | self.words[place]
            else:
                self.words[place] = (low >> TOP).astype(np.uint16)
            self.place[narrow] = place + 1
            width <<= WORD
            self.low[narrow], self.range[narrow] = low << WORD, width
            narrow = narrow[width < LEAST_RANGE]

    def _number(self, lanes: np.ndarray, bits: np.ndarray, value: np.ndarray | None) -> np.ndarray:
        """Code or decode plain numbers of up to 16 bits."""
        part = self.range[lanes] >> bits
        if value is None:
            value = (self.code[lanes] - self.low[lanes]) // part
        self.low[lanes] += part * value
        self.range[lanes] = part
        return value

    def step(self, n: int, ids: np.ndarray | None = None) -> np.ndarray:
        """Code the next id of the first ``n`` blocks, or decode it if ``ids`` isn't given."""
        last, first, low, width = self.last[:n], self.first[:n], self.low[:n], self.range[:n]
        one_at = last * SPREAD
        two_at = self.two_first[:n] + ((one_at + self.before[:n] * SPREAD_MORE) >> np.uint32(32 - TWO_BITS))
        one_at = self.one_first[:n] + (one_at >> np.uint32(32 - ONE_BITS))
        two, one = self.after_two[two_at], self.after_one[one_at]
        agree = first + (two == one)
        contexts = agree + self.two_right[:n], agree + self.one_right[:n], first + self.ways[:n]
        rows = [table[context] for table, context in zip(self.tables, contexts)]
        # The weights add up to 15 at most, so no field runs over.
        upto = (rows[0] * self.weights[0][:n] + rows[1] * self.weights[1][:n] + rows[2] * self.weights[2][:n]) * SUMS

        part = width >> WORD
        if ids is None:
            aim = self.code[:n] - low
            way = (aim >= part * (upto & FIELD)).astype(np.uint64)
            way += aim >= part * (upto >> np.uint64(16) & FIELD)
            way += aim >= part * (upto >> np.uint64(32) & FIELD)
        else:
            late_at = self.late_first[:n] + (ids * SPREAD >> np.uint32(32 - LATE_BITS))
            short = ids.astype(self.kind)
            missed = (self.late[late_at] != short).view(np.uint8)
            way = ((short != two) * ((short != one) * (missed + np.uint8(1)) + np.uint8(1))).astype(np.uint64)
        field = way << np.uint64(4)
        below = (upto << WORD) >> field & FIELD
        low += part * below
        # The last way has all that the others leave.
        np.multiply(part, ((upto & LOWER_FIELDS) >> field) - below & FIELD, out=width)

        rest = np.flatnonzero(way > 1)
        plain = way[rest] == PLAIN
        bits = np.where(plain, self.bits[rest], np.uint64(LATE_BITS))
        if ids is None:
            ids = np.where(way == ORDER_2, two, one).astype(np.uint32)
            number = self._number(rest, np.minimum(bits, WORD), None)
            late_at = self.late_first[rest] + np.where(plain, 0, number).astype(np.int64)
            ids[rest] = np.where(plain, number, self.late[late_at])
        else:
            number = np.where(plain, ids[rest], late_at[rest] - self.late_first[rest]).astype(np.uint64)
            self._number(rest, np.minimum(bits, WORD), number & FIELD)
        if self.wide:
            rest = rest[bits > WORD]
            self._settle(rest[self.range[rest] < LEAST_RANGE])
            upper = self._number(rest, self.bits[rest] - WORD, None if self.reads else ids[rest].astype(np.uint64) >> WORD)
            ids[rest] = (ids[rest] & np.uint32(0xFFFF)) | (upper << WORD).astype(np.uint32)
        if self.reads:
            late_at = self.late_first[:n] + (ids * SPREAD >> np.uint32(32 - LATE_BITS))
            short = ids.astype(self.kind)
        self._settle(np.flatnonzero(width < LEAST_RANGE))

        step = STEP << field
        for table, context, row, credit in zip(self.tables, contexts, rows, self.credit):
            credit[:n] += row >> field & FIELD
            table[context] = row - (row >> np.uint64(5) & MOVED) + step
        self.steps += 1
        if self.steps % WEIGH_AGAIN == 0:
            self.credit **= 2
            self.weights = list(np.uint64(1) + np.uint64(12) * self.credit // (self.credit.sum(axis=0) + np.uint64(1)))
            self.credit[:] = 0
        self.two_right[:n] = ((self.two_right[:n] + (short == two)) << 1) & 14
        self.one_right[:n] = ((self.one_right[:n] + (short == one)) << 1) & 14
        self.ways[:n] = ((self.ways[:n] << 2) + way.view(np.int64)) & 15
        self.after_two[two_at] = self.after_one[one_at] = self.late[late_at] = short
        self.before[:n] = last
        self.last[:n] = ids
        return ids

    def finish(self) -> np.ndarray:
        """Write two more words, which tell each interval from all others; returns where each block's words end."""
        end = self.low + (LEAST_RANGE - np.uint64(1))
        for shift in (TOP, TOP - WORD):
            self.words[self.place] = end >> shift & FIELD
            self.place += 1
        return self.place


def _by_length(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of blocks from the longest, and how many are longer than each place."""
    order = np.argsort(-lengths, kind="stable")
    return order, np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))


def encode(blocks: list[np.ndarray]) -> list[bytes]:
    """Code blocks of ids, each for itself; blocks of about the same length are coded fastest."""
    lengths = np.array([len(block) for block in blocks], dtype=np.int64)
    order, active = _by_length(lengths)
    ids = np.zeros((len(active), len(blocks)), dtype=np.uint32)
    for lane, i in enumerate(order):
        ids[:lengths[i], lane] = blocks[i]
    if ids.max(initial=0) > MAX_ID:
        raise ValueError(f"ids above {MAX_ID} can't be coded")
    # A way takes 10 bits at most, a plain number 30.
    coder = _Coder(id_bits(ids.max(axis=0, initial=0)), np.empty((len(blocks), 3 * len(active) + 4), dtype=np.uint16), False)
    for n, row in zip(active, ids):
        coder.step(n, row[:n])
    found, ends = [b""] * len(blocks), coder.finish()
    words = coder.words.astype("<u2", copy=False)
    for lane, i in enumerate(order):
        found[i] = words[lane * (3 * len(active) + 4):ends[lane]].tobytes()
    return found


def decode(coded: list[bytes], lengths: np.ndarray, bits: np.ndarray) -> list[np.ndarray]:
    """The blocks that ``encode`` coded, given the length and the ``id_bits`` of each."""
    order, active = _by_length(lengths)
    words = np.zeros((len(coded), max(map(len, coded), default=0) // 2 + 8), dtype=np.uint16)
    for lane, i in enumerate(order):
        words[lane, :len(coded[i]) // 2] = np.frombuffer(coded[i], dtype="<u2")
    coder, ids = _Coder(bits[order], words, True), np.zeros((len(active), len(coded)), dtype=np.uint32)
    for n, row in zip(active, ids):
        row[:n] = coder.step(n)
    found = [np.zeros(0, dtype=np.uint32)] * len(coded)
    for lane, i in enumerate(order):
        found[i] = ids[:lengths[i], lane].copy()
    return found


def id_bits(greatest: np.ndarray) -> np.ndarray:
    """Bits that plain numbers take in a block with this greatest id."""
    return np.maximum(1, np.ceil(np.log2(greatest.astype(np.float64) + 1))).astype(np.int64)
