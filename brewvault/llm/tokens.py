"""Token ids of whole texts with a public tokenizer file."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import Any

import numpy as np
from tokenizers import Tokenizer

# Closes every document.
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content. Jobs carry it to their tasks, so that the file is
    needed on the driver only."""
    return Path(path).read_text(encoding="utf-8")


# Encoded words kept per Python worker, and the length up to which a word is kept.
KEPT_WORDS, KEPT_LENGTH = 1_500_000, 64
# New words encoded as one text.
JOINED_WORDS = 500

# The tokenizer never joins what stands before a single space with what follows it.
_CUT = re.compile(r"(?<=\S) (?=\S)")
# Signs that a text may have a single space next to other white space. Finding a fixed
# string is far cheaper than matching the pattern above at every space.
_RARE_SPACES = ["\x0b", "\x0c", *map(chr, (*range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))]
_IRREGULAR = ["  ", " \n", "\n ", " \t", "\t ", " \r", "\r ", *_RARE_SPACES]


def cut_words(text: str) -> list[str]:
    """``text`` in pieces: the first as it is, the others without the space before them."""
    if text[:1] == " " or text[-1:] == " " or any(s in text for s in _IRREGULAR):
        return _CUT.split(text)
    return text.split(" ")


class WordCache:
    """What is computed for the words that follow a single space, kept from one batch to the next."""

    def __init__(self, compute: Callable[[list[str]], Iterable[Any]], kept_words: int = KEPT_WORDS):
        self.compute, self.kept_words = compute, kept_words
        self.known: dict[str, Any] = {}

    def look_up(self, cut: list[list[str]]) -> list[list[Any]]:
        """The values of every word of every text."""
        if len(self.known) > self.kept_words:
            self.known.clear()
        known = self.known
        new = list({w for words in cut for w in words}.difference(known))
        known.update(zip(new, self.compute(new)))
        out = [[known[w] for w in words] for words in cut]
        for w in new:
            if len(w) > KEPT_LENGTH:
                del known[w]
        return out


class ByteLevelIds:
    """Ids by a byte-level tokenizer file. ``plain_specials`` makes the names of special tokens
    ordinary text; otherwise they are encoded as the library does by default."""

    def __init__(self, content: str, plain_specials: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = plain_specials
        vocabulary = self.tokenizer.get_vocab()
        self.starts_with_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_with_space[[i for piece, i in vocabulary.items() if piece.startswith("Ġ")]] = True
        self.words = WordCache(self.encode_words)

    def encode_each(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word after a space, as little-endian unsigned 32-bit integers. Several words are encoded as one text, in which a
        token that starts with a space starts a word; those that hold or touch further white
        space are encoded alone."""
        alone = {w for w in words if " " in w or not w or w[0].isspace() or w[-1].isspace()}
        joined = [w for w in words if w not in alone] if alone else words
        found: list[bytes] = []
        texts = [" " + " ".join(joined[i : i + JOINED_WORDS]) for i in range(0, len(joined), JOINED_WORDS)]
        for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            ids = np.array(encoded.ids, "<u4")
            raw, cuts = ids.tobytes(), [*(4 * np.flatnonzero(self.starts_with_space[ids])).tolist(), 4 * len(ids)]
            found += [raw[a:b] for a, b in zip(cuts, cuts[1:])]
        if not alone:
            return found
        known = dict(zip(joined, found)) | dict(zip(alone, self.encode_each([f" {w}" for w in alone])))
        return [known[w] for w in words]


@lru_cache(maxsize=1)
def _encoder(content: str) -> ByteLevelIds:
    return ByteLevelIds(content)


def encode(content: str, texts: list[str | None]) -> list[np.ndarray]:
    """Ids of each text as little-endian unsigned 32-bit integers, closed by ``END_ID``.
    A null or empty text has the end id alone.

    Texts are cut at single spaces, where no token can cross, and a word met before is not
    encoded again. Names of special tokens in a text get those tokens' ids.
    """
    encoder = _encoder(content)
    cut = [cut_words(t or "") for t in texts]
    heads = encoder.encode_each([words[0] for words in cut])
    end = np.array([END_ID], dtype="<u4").tobytes()
    return [np.frombuffer(b"".join([head, *ids, end]), "<u4") for head, ids in zip(heads, encoder.words.look_up([w[1:] for w in cut]))]
