"""Range asymmetric numeral system for token ids.

One static frequency table serves all blocks of a segment. Inside a block, token ``i``
belongs to lane ``i % lanes``; all lanes advance together as one vector and share one
stream of 32-bit words. A block's header is its checkpoint (token count, place in the
stream, state of every lane) with a checksum of its tokens, so that any block decodes
alone.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

SCALE = 20  # frequencies add up to 2 ** SCALE
LOW = np.uint64(1 << 31)  # states stay in [2 ** 31, 2 ** 63)
BLOCK = 1 << 20  # tokens
LANES = 4096

_U32, _SCALE = np.uint64(32), np.uint64(SCALE)
HEADER = np.dtype([("tokens", "<u4"), ("lanes", "<u4"), ("words", "<u4"), ("crc32", "<u4")])


@dataclass(frozen=True)
class Table:
    """Ids in ascending order with their scaled frequencies."""

    ids: np.ndarray
    freq: np.ndarray

    @property
    def start(self) -> np.ndarray:
        return np.cumsum(self.freq) - self.freq

    def to_bytes(self) -> bytes:
        return zlib.compress(np.diff(self.ids, prepend=0).astype("<u4").tobytes() + self.freq.astype("<u4").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> Table:
        steps, freq = np.frombuffer(zlib.decompress(data), "<u4").astype(np.int64).reshape(2, -1)
        return cls(np.cumsum(steps), freq)


def frequency_table(tokens: np.ndarray) -> Table:
    """Frequencies of ``tokens``, scaled to 2 ** SCALE, each at least 1."""
    counts = np.bincount(tokens) if len(tokens) else np.zeros(0, np.int64)
    ids = np.flatnonzero(counts)
    counts = counts[ids]
    if len(ids) > 1 << SCALE:
        raise ValueError(f"more than {1 << SCALE} different token ids in one segment")
    freq = np.maximum(1, counts * (1 << SCALE) // max(1, counts.sum()))
    # Rounding leaves a difference: take it from, or give it to, the most frequent ids.
    rest = (1 << SCALE) - int(freq.sum())
    for i in np.argsort(-freq, kind="stable") if len(ids) else ():
        change = max(rest, 1 - int(freq[i]))
        freq[i] += change
        rest -= change
        if not rest:
            break
    return Table(ids.astype(np.int64), freq.astype(np.int64))


def _encode_block(symbols: np.ndarray, freq: np.ndarray, start: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    state = np.full(lanes, LOW)
    words = []
    for at in range((len(symbols) - 1) // lanes * lanes, -1, -lanes):
        s = symbols[at : at + lanes]
        x, f = state[: len(s)], freq[s]
        full = x >= f << np.uint64(63 - SCALE)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> _U32, x)
        q = x // f
        state[: len(s)] = (q << _SCALE) + (x - q * f) + start[s]
    return state, np.concatenate(words[::-1])


def encode(tokens: np.ndarray, table: Table, block: int = BLOCK) -> bytes:
    """All blocks of ``tokens``, one after another."""
    out = []
    freq, start = table.freq.astype(np.uint64), table.start.astype(np.uint64)
    symbol = np.zeros(int(table.ids.max(initial=0)) + 1, dtype=np.int32)
    symbol[table.ids] = np.arange(len(table.ids))
    for at in range(0, len(tokens), block):
        part = tokens[at : at + block]
        lanes = min(LANES, max(1, len(part) // 64))
        state, words = _encode_block(symbol[part], freq, start, lanes)
        head = np.array([(len(part), lanes, len(words), zlib.crc32(part.astype("<u4").tobytes()))], HEADER)
        out += [head.tobytes(), state.astype("<u8").tobytes(), words.tobytes()]
    return b"".join(out)


def checkpoints(data: bytes) -> list[int]:
    """Where each block starts, found by hopping over the headers."""
    at, found = 0, []
    while at < len(data):
        head = np.frombuffer(data, HEADER, 1, at)[0]
        found.append(at)
        at += HEADER.itemsize + 8 * int(head["lanes"]) + 4 * int(head["words"])
    return found


def decode_block(data: bytes, at: int, table: Table, slots: np.ndarray | None = None) -> np.ndarray:
    """Tokens of the block at ``at``. Raises ValueError if they don't match the checksum."""
    head = np.frombuffer(data, HEADER, 1, at)[0]
    n, lanes = int(head["tokens"]), int(head["lanes"])
    at += HEADER.itemsize
    state = np.frombuffer(data, "<u8", lanes, at).astype(np.uint64)
    words = np.frombuffer(data, "<u4", int(head["words"]), at + 8 * lanes).astype(np.uint64)
    slots = slot_symbols(table) if slots is None else slots
    freq, start = table.freq.astype(np.uint64), table.start.astype(np.uint64)
    symbols = np.empty(n, dtype=np.int64)
    used, mask = 0, np.uint64((1 << SCALE) - 1)
    for i in range(0, n, lanes):
        x = state[: min(lanes, n - i)]
        slot = x & mask
        s = slots[slot]
        symbols[i : i + lanes] = s
        x = freq[s] * (x >> _SCALE) + slot - start[s]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << _U32) | words[used : used + len(low)]
        used += len(low)
        state[: len(x)] = x
    tokens = table.ids[symbols].astype("<u4")
    if zlib.crc32(tokens.tobytes()) != head["crc32"]:
        raise ValueError("a block of token ids does not match its checksum")
    return tokens


def slot_symbols(table: Table) -> np.ndarray:
    """The symbol of every slot of the scaled range."""
    return np.repeat(np.arange(len(table.ids), dtype=np.int32), table.freq)


def decode(data: bytes, table: Table) -> np.ndarray:
    """Tokens of all blocks."""
    slots = slot_symbols(table)
    parts = [decode_block(data, at, table, slots) for at in checkpoints(data)]
    return np.concatenate(parts) if parts else np.empty(0, "<u4")
