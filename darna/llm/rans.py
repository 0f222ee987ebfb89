"""Interleaved range asymmetric numeral systems for token ids.

A frequency table gives every id a share of 2**20 slots.  ``lanes`` coders run
side by side, one numpy operation for all; token t of a block belongs to lane
t modulo ``lanes``.  States stay within [2**31, 2**63) and move 32 bits at a
time into one stream of words, which the decoder reads in the order of the
tokens.  Every ``CHECKPOINT`` rows of lanes the states and the place in the
stream are kept, so decoding can start there.
"""

from __future__ import annotations

import zlib

import numpy as np

BITS = 20
CHECKPOINT = 256
_LOW = np.uint64(1 << 31)
_SHIFT, _WORD, _UP = np.uint64(BITS), np.uint64(32), np.uint64(63 - BITS)
_MASK, _LOW_WORD = np.uint64((1 << BITS) - 1), np.uint64(0xFFFFFFFF)


class SlotTable:
    """Slots for ids 0, 1, 2, ... in proportion to their counts; ids that occur get one at least."""

    def __init__(self, counts):
        counts = np.asarray(counts, np.float64)
        used = counts > 0
        spare = (1 << BITS) - int(used.sum())
        if spare < 0:
            raise ValueError(f"more than {1 << BITS} different ids")
        self.freq = used + np.floor(counts * (spare / max(counts.sum(), 1.0))).astype(np.int64)
        if used.any():
            self.freq[np.argmax(self.freq)] += (1 << BITS) - self.freq.sum()
        self.start = (np.cumsum(self.freq) - self.freq).astype(np.uint64)
        self.owner = np.repeat(np.arange(len(self.freq), dtype=np.uint16 if len(self.freq) <= 1 << 16 else np.uint32), self.freq)
        self.freq = self.freq.astype(np.uint64)


def encode(ids: np.ndarray, table: SlotTable) -> dict:
    """One block: its number of ids and lanes, states and places at checkpoints, words and checksum."""
    lanes = int(min(1024, max(1, len(ids) // 256)))
    state, chunks, states, places, written = np.full(lanes, _LOW), [], [], [], 0
    freq, start = table.freq[ids], table.start[ids]
    for row in range(-(-len(ids) // lanes) - 1, -1, -1):
        f, s = freq[row * lanes:(row + 1) * lanes], start[row * lanes:(row + 1) * lanes]
        x = state[:len(f)]
        full = x >= f << _UP
        words = x[full]
        chunks.append((words & _LOW_WORD).astype("<u4"))
        written += len(words)
        x[full] = words >> _WORD
        whole = x // f
        x[:] = (whole << _SHIFT) + (x - whole * f) + s
        if row % CHECKPOINT == 0:
            states.append(state.astype("<u8").tobytes())
            places.append(written)
    return {"n_ids": len(ids), "lanes": lanes, "states": b"".join(states[::-1]),
            "places": [written - p for p in places[::-1]],
            "words": np.concatenate(chunks[::-1]).tobytes() if chunks else b"",
            "checksum": zlib.crc32(np.asarray(ids, "<u4").tobytes())}


def decode(block: dict, table: SlotTable, first: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``end`` of a block, read from the last checkpoint before them.

    A whole block is checked against its checksum; damage raises ValueError.
    """
    n, lanes = block["n_ids"], block["lanes"]
    end = n if end is None else min(end, n)
    if first >= end:
        return np.empty(0, np.uint32)
    at = first // (lanes * CHECKPOINT)
    state = np.frombuffer(block["states"], "<u8")[at * lanes:(at + 1) * lanes].astype(np.uint64)
    words, place = np.frombuffer(block["words"], "<u4").astype(np.uint64), block["places"][at]
    begin = at * lanes * CHECKPOINT
    out = np.empty(end - begin, np.uint32)
    for row in range(begin, end, lanes):
        x = state[:min(lanes, n - row)]
        slot = x & _MASK
        ids = table.owner[slot]
        out[row - begin:row - begin + lanes] = ids[:end - row]
        x[:] = table.freq[ids] * (x >> _SHIFT) + slot - table.start[ids]
        short = np.flatnonzero(x < _LOW)
        if place + len(short) > len(words):
            raise ValueError("a block of token ids ends early")
        x[short] = (x[short] << _WORD) | words[place:place + len(short)]
        place += len(short)
    if first == 0 and end == n and zlib.crc32(out.astype("<u4").tobytes()) != block["checksum"]:
        raise ValueError("a block of token ids is damaged")
    return out[first - begin:]
