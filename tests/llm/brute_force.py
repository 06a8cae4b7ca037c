"""Plain restatements of what the corpus jobs return, one text at a time."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from brewvault.llm.tokens import tokenizer_path


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        d = d * 2 if i % 2 else d
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _digest(spans: list[tuple]) -> str:
    return hashlib.sha256(",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted(spans)).encode()).hexdigest()


def personal_data(text: str | None) -> tuple:
    text = text or ""
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [
        (m.start(), i, k, m.end()) for i, (k, (pattern, ok)) in enumerate(kinds.items()) for m in re.finditer(pattern, text) if ok(m[0])
    ]
    n = Counter(k for _, _, k, _ in found)
    return (*[n[k] for k in kinds], _digest(found))


def secrets(text: str | None) -> tuple:
    text = text or ""
    assign = r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD])|(?:[pP][aA][sS][sS][wW][dD])|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    n = Counter(k for _, _, k, _ in found)
    return n["assign"], n["access"], n["hex"], _digest(found)


def text_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def token_ids(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    return [[*e.ids, 2] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def ids_crc32(ids: list[int]) -> int:
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def kept_bytes(docs: dict[int, str | None], width: int = 50) -> dict[int, tuple]:
    """n_bytes, n_removed, n_spans and digest of what is left, by document."""
    data = {d: (t or "").encode() for d, t in docs.items()}
    first: dict[bytes, int] = {}
    for d in sorted(data):
        for i in range(len(data[d]) - width + 1):
            first.setdefault(data[d][i : i + width], d)
    out = {}
    for d, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - width + 1):
            if first[b[i : i + width]] < d:
                gone[i : i + width] = b"\1" * width
        spans = len(re.findall(b"\1+", bytes(gone)))
        out[d] = len(b), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(b, gone) if not g)).hexdigest()
    return out


def duplicate_groups(docs: dict[int, str | None]) -> dict[int, tuple]:
    """n_shingles and component_id by document."""
    sets = {}
    for d, text in docs.items():
        words = [w for w in re.split(rb"[\x20\x09-\x0D]+", (text or "").encode().lower()) if w]
        sets[d] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    holders = defaultdict(list)
    for d, s in sets.items():
        for x in s:
            holders[x].append(d)
    parent = {d: d for d in docs}

    def top(d: int) -> int:
        while parent[d] != d:
            d = parent[d]
        return d

    for d, s in sets.items():
        for e, both in Counter(e for x in s for e in holders[x] if e < d).items():
            if 100 * both >= 75 * (len(s) + len(sets[e]) - both):
                a, b = sorted((top(d), top(e)))
                parent[b] = a
    return {d: (len(sets[d]), top(d)) for d in docs}
