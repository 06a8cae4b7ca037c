"""Maximal repeats of a set of byte strings, from an enhanced suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from brewvault.llm.shingles import mix

DIVERSE = -1  # left neighbours of a group's occurrences that are not all the same


def _shared_starts(data: np.ndarray, left: np.ndarray, least: int) -> np.ndarray:
    """Places whose next ``least`` bytes probably stand at another place too. Equal strings
    are never missed; two different ones with the same hash only cost a comparison."""
    places = np.flatnonzero(left >= least)
    size = min(8, least)
    words = np.zeros((len(data) - size + 1, 8), dtype=np.uint8)
    words[:, :size] = np.lib.stride_tricks.sliding_window_view(data, size)
    words = words.view("<u8").ravel()
    hashes = np.zeros(len(places), dtype=np.uint64)
    for at in [*range(0, least - size, size), least - size]:
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) ^ words[places + at])
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    return places[np.sort(order[np.append(same, False) | np.insert(same, 0, False)])]


def suffix_array(texts: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(suffixes in order, common prefix of each with the one before, byte before each).

    Suffixes that share fewer than ``least`` bytes with every other are left out before
    sorting. The rest are compared as rows of a table as wide as the longest text, so the
    texts should be short. A common prefix never reaches past the end of a text.
    """
    lengths = np.array([len(t) for t in texts])
    longest = int(lengths.max())
    data = np.frombuffer(b"\0".join([*texts, bytes(longest)]), np.uint8)
    ends = np.cumsum(lengths + 1) - 1
    left = np.repeat(ends, lengths + 1) - np.arange(ends[-1] + 1)
    places = _shared_starts(data, left, least)
    left = left[places]
    # The length closes each row: it tells a text's end from zero bytes.
    rows = np.zeros((len(places), longest + 4), dtype=np.uint8)
    rows[:, :longest] = np.lib.stride_tricks.sliding_window_view(data, longest)[places]
    rows[:, :longest][np.arange(longest) >= left[:, None]] = 0
    rows[:, longest:] = left.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = np.argsort(rows.view(f"S{longest + 4}").ravel(), kind="stable")
    rows, left, places = rows[order], left[order], places[order]
    common = np.zeros(len(order), dtype=np.int64)
    differs = rows[1:, :longest] != rows[:-1, :longest]
    common[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), longest)
    common[1:] = np.minimum(common[1:], np.minimum(left[1:], left[:-1]))
    first = np.isin(places, ends + 1) | (places == 0)
    return places, common, np.where(first, DIVERSE, data[places - 1].astype(np.int64))


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every maximal repeat of at least ``least`` bytes, with all its occurrences:
    (length, index of the text, place in it).

    A scan over the common prefixes keeps the open intervals on a stack; together they form
    the interval tree. An interval closes when a shorter common prefix follows. It is a
    maximal repeat if the bytes before its occurrences are not all the same, so that it
    cannot be extended to the left; the beginning of a text counts as a byte of its own.
    """
    if max(map(len, texts), default=0) < least:
        return
    order, common, before = suffix_array(texts, least)
    starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
    merge = lambda a, b: a if a == b else DIVERSE

    def occurrences(first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        places = order[first:end]
        owner = np.searchsorted(starts, places, side="right") - 1
        return owner, places - starts[owner]

    # Only runs of suffixes that share enough bytes can hold a repeat.
    long = np.flatnonzero(common >= least)
    for run in np.split(long, np.flatnonzero(np.diff(long) > 1) + 1) if len(long) else ():
        first, end = int(run[0]) - 1, int(run[-1]) + 1
        stack: list[list[int]] = []  # [common prefix, first suffix, left neighbour]
        for i, shared in zip(range(first + 1, end + 1), [*common[first + 1 : end].tolist(), 0]):
            begin, left = i - 1, int(before[i - 1])
            while stack and stack[-1][0] > shared:
                length, begin, own = stack.pop()
                left = merge(own, left)
                if left == DIVERSE:
                    yield length, *occurrences(begin, i)
            if stack and stack[-1][0] == shared:
                stack[-1][2] = merge(stack[-1][2], left)
            elif shared:
                stack.append([shared, begin, left])
