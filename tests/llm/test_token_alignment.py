"""Token alignment against a restatement that encodes whole texts and compares offsets. All
texts are made up for the tests."""

import hashlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from brewvault.llm.token_alignment import align_tokens, byte_level_bytes, piece_bytes, piece_model_path
from brewvault.llm.tokens import read_tokenizer, tokenizer_path
from brewvault.sources.tables import read_table
from tests.conftest import data_root

TEXTS = [
    None, "", " ", "a", "two words", "two words", "  spaces   between\n\n lines ", "mark ▁ of the pieces", "x▁y z", "<|endoftext|> and <s> </s> <0x41>",
    "é\U0001f600\U0001f468‍\U0001f469 漢字かな \x00 \x1c\x85\xa0", "a" * 3_000, "b" + "a" * 7_001 + " c", "-=" * 900 + "unalignedrepresentations", "\ttab\r\n", "The theory of " * 50,
]


def by_hand(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=piece_model_path())
    table_a, table_b = byte_level_bytes(tokenizer.get_vocab()), piece_bytes(pieces)
    groups = []
    for text in texts:
        a, b = (tokenizer.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        if any(b"".join(t[i] for i in ids) != f" {text}".encode() for ids, t in ((a, table_a), (b, table_b))):
            a, b = [], []
        found, i, j, at_a, at_b = [], 0, 0, 0, 0
        while i < len(a):
            left, right = [], []
            while not left or at_a != at_b:
                if at_a <= at_b and i < len(a) and (not left or at_a < at_b):
                    left.append(a[i]); at_a += len(table_a[a[i]]); i += 1
                else:
                    right.append(b[j]); at_b += len(table_b[b[j]]); j += 1
            found.append((left, right))
        groups.append(found)
    texts_with = Counter(p for g in groups for p in {(x, y) for left, right in g for x in left for y in right})
    best = defaultdict(int)
    for (x, _), n in texts_with.items():
        best[x] = max(best[x], n)
    out = []
    for g in groups:
        links = Counter()
        for left, right in g:
            n_left, n_right = Counter(left), Counter(right)
            links.update({(x, y): n * m for x, n in n_left.items() for y, m in n_right.items()})
        written = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in g)
        out.append((
            sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(links.values()), sum(n for (x, y), n in links.items() if texts_with[x, y] == best[x]),
            sum(n * texts_with[p] for p, n in links.items()), hashlib.sha256(written.encode()).hexdigest() if g else "",
        ))
    return out


def run(docs, **options):
    model = Path(piece_model_path()).read_bytes()
    return align_tokens(docs, read_tokenizer(tokenizer_path()), model, **options)


@pytest.mark.parametrize("common_pairs", [1_000_000, 5, 0])
def test_odd_texts(spark, common_pairs):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "no id"), (3, "a")], "doc_id long, text string").withColumn("key", F.lit("extra"))
    texts = [*TEXTS, "no id", "a"]
    keys = [*range(len(TEXTS)), None, 3]
    rows = run(docs, common_pairs=common_pairs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(((k, *r) for k, r in zip(keys, by_hand(texts))), key=str)


def test_documents(spark):
    docs = read_table(spark, data_root("sf0.001"), "documents").select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r[0]: tuple(r[1:]) for r in run(docs).collect()} == dict(zip(texts, by_hand(texts.values())))


def test_empty_table(spark):
    assert run(spark.createDataFrame([], "doc_id long, text string")).count() == 0
