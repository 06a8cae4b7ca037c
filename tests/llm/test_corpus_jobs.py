"""Jobs over whole corpora, against plain restatements. All texts are made up for the
tests."""

import random
import uuid
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from brewvault.llm import rans, repeated_passages
from brewvault.llm.archives import convert_arc, read_arc, read_warc
from brewvault.llm.decontaminate import MIN_SCORE, align, can_align, find_test_items, without_test_items
from brewvault.llm.near_duplicates import near_duplicates
from brewvault.llm.packing import pack, plan_sequences, token_pieces
from brewvault.llm.shards import balanced_shards
from brewvault.llm.shingles import shingle_hashes, word_hashes
from brewvault.llm.suffix_repeats import maximal_repeats
from brewvault.llm.token_archive import read_token_archive, write_token_archive
from brewvault.llm.tokens import read_tokenizer, tokenizer_path
from brewvault.session import checkpoint_root, materialize
from brewvault.sources.tables import read_table
from tests.conftest import data_root
from tests.llm import brute_force

rng = random.Random(11)
WORDS = ["".join(rng.choices("abcdeéöst", k=rng.randint(2, 7))) for _ in range(400)]


def prose(n):
    return " ".join(rng.choices(WORDS, k=n))


def edited(text, share):
    return " ".join(rng.choice(WORDS) if rng.random() < share else w for w in text.split(" "))


def corpus():
    one, passage = prose(200), prose(30)
    texts = [None, "", "  ", "two words", "Two  WORDS", one, one, one.upper(), prose(4000), "a" * 400, "a" * 300, "ab" * 90]
    texts += [edited(one, rng.choice([0.01, 0.03, 0.06])) for _ in range(40)]
    texts += [f"{prose(20)} {passage} {prose(20)}" for _ in range(20)] + [f"{passage} {passage}", passage[3:60]]
    return dict(enumerate(texts))


DOCS = corpus()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in DOCS.items()] + [(5, DOCS[5], "again"), (None, "no id at all", None), (None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, shard string").repartition(5)


def _known(rows):
    return {r.doc_id: tuple(r)[1:] for r in rows if r.doc_id is not None}


def test_near_duplicates(docs):
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(DOCS) + 3
    assert {d: r[:2] for d, r in _known(rows).items()} == brute_force.duplicate_groups(DOCS)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows if r.doc_id is not None)


def test_near_duplicates_away_from_the_original(spark):
    """Copies too far from their original to be linked with it, some with copies of their own."""
    draw = random.Random(3)
    edit = lambda text, n: " ".join(draw.choice(WORDS) if i in places else w for places in [draw.sample(range(150), n)] for i, w in enumerate(text.split(" ")))
    one = " ".join(draw.choices(WORDS, k=150))
    far = [edit(one, draw.choice([2, 6, 8])) for _ in range(40)]
    texts = dict(enumerate([edit(t, 1) for t in far[::3]] + far + [one]))
    rows = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {r.doc_id: tuple(r)[1:3] for r in rows} == brute_force.duplicate_groups(texts)
    assert 1 < sum(r.kept for r in rows) < len(texts) - 10


def test_unrelated_texts_under_one_id_stay(spark):
    a, b, c, d = (prose(80) for _ in range(4))
    rows = [(0, a), (1, a + " more"), (1, b), (1, b), (1, c), (2, d), (2, d), (3, d + " more"), (None, c), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.near_duplicate_stage(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted([a, b, c, d, "no id"])
    assert {r.text: r.doc_id for r in kept if r.text in (a, b, d)} == {a: 0, b: 1, d: 2}


@pytest.mark.parametrize("crowded", [5_000, 1])
def test_repeated_passages(docs, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    from hashlib import sha256

    rows = repeated_passages.remove_repeated_passages(docs).collect()
    found = {d: (*r[:3], sha256(r[3]).hexdigest()) for d, r in _known(rows).items()}
    assert len(rows) == len(DOCS) + 3 and found == brute_force.kept_bytes(DOCS)


def test_shared_segments_go_before_texts_are_compared(docs, monkeypatch):
    stored, compare = [], repeated_passages._repeats_in_groups
    root = Path(checkpoint_root(docs.sparkSession).removeprefix("file:"))
    before = set(root.glob("brewvault-*/*"))

    def look(rows):
        stored.extend(p.name for p in set(root.glob("brewvault-*/*")) - before)
        return compare(rows)

    monkeypatch.setattr(repeated_passages, "_repeats_in_groups", look)
    repeated_passages.remove_repeated_passages(docs)
    assert "differing-segments" in stored and not {"shared-segments", "distinct-segments"} & set(stored)


def test_maximal_repeats():
    for _ in range(300):
        texts = [bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(rng.randint(1, 4))]
        places = {}
        for n, t in enumerate(texts):
            for i in range(len(t)):
                for j in range(i + 2, len(t) + 1):
                    places.setdefault(t[i:j], set()).add((n, i))
        want = set()
        for s, at in places.items():
            left = {texts[n][i - 1] if i else (n,) for n, i in at}
            right = {texts[n][i + len(s)] if i + len(s) < len(texts[n]) else (n,) for n, i in at}
            if len(left) > 1 and len(right) > 1:
                want.add((len(s), frozenset(at)))
        assert {(n, frozenset(zip(o.tolist(), p.tolist()))) for n, o, p in maximal_repeats(texts, 2)} == want


@pytest.mark.parametrize("size", [0, 1, 2, 63, 64, 5_000, 70_000])
def test_token_coding_round_trip(size):
    tokens = np.minimum(np.random.default_rng(size).zipf(1.3, size), 50_256).astype("<u4")
    table = rans.Table.from_bytes(rans.frequency_table(tokens).to_bytes())
    data = rans.encode(tokens, table, block=20_000)
    assert (rans.decode(data, table) == tokens).all()
    if size:
        assert (rans.decode_block(data, rans.checkpoints(data)[-1], table) == tokens[(size - 1) // 20_000 * 20_000 :]).all()
        with pytest.raises((ValueError, IndexError)):
            rans.decode(data[:8] + b"\1\0\0\0" + data[12:-4] + b"\7\7\7\7", table)


def test_token_archive(spark, docs, scratch_dir):
    path = f"{scratch_dir}/archive"
    write_token_archive(docs, read_tokenizer(tokenizer_path()), path)
    rows = read_token_archive(spark, path).orderBy("start").collect()
    keys = [r.key for r in rows]
    assert keys == sorted([None, None, 5, *DOCS], key=lambda k: (k is not None, k))
    ids = dict(zip(DOCS, brute_force.token_ids(list(DOCS.values()))))
    at = 0
    for r in rows:
        assert r.start == at and r.n_tokens * 4 == len(r.ids)
        at += r.n_tokens
        if r.key is not None:
            assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.key]


def test_packing(docs):
    pieces = token_pieces(docs, read_tokenizer(tokenizer_path()), sequence=128)
    rows = pack(pieces.drop("ids"), sequence=128).collect()
    assert len(rows) == pieces.count()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    assert len(places) <= 1.1 * sum(r.length for r in rows) / 128 + 1


def test_plan_fills_gaps_exactly():
    counts = np.zeros(11, dtype=int)
    counts[[7, 3, 5, 4, 1, 2]] = [2, 1, 2, 1, 1, 3]
    plan = plan_sequences(counts)
    used = np.bincount([n for pattern, times in plan for n in pattern * times], minlength=11)
    assert (used == counts).all() and all(sum(p) <= 10 for p, _ in plan) and sum(t for _, t in plan) == 4
    assert plan_sequences(np.zeros(11, dtype=int)) == []


def test_shards(spark, docs):
    from pyspark.sql import functions as F

    sized = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 8)
    rows = balanced_shards(sized, "size", [F.col("doc_id")], 4).collect()
    by_shard = [sorted((r.slot, r.doc_id) for r in rows if r.shard == s) for s in range(4)]
    order = [d for shard in by_shard for _, d in shard]
    assert all([slot for slot, _ in shard] == list(range(len(shard))) for shard in by_shard)
    assert order == sorted(order, key=lambda d: (d is not None, d))
    totals = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(totals) - min(totals) <= 2 * max(r["size"] for r in rows)
    assert balanced_shards(sized.limit(0), "size", [F.col("doc_id")], 4).count() == 0


def test_items_in_documents(spark):
    items = {1: prose(30), 2: prose(12), 3: "two words", 4: None}
    texts = [prose(100), f"{prose(50)} {items[1]} {prose(50)}", edited(items[1], 0.1).upper(), prose(5) + " " + items[2], None, "", items[1][:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    table = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    rows = {(r.doc_id, r.item_id): r for r in find_test_items(docs, table).collect()}
    assert set(rows) == {(1, 1), (2, 1), (3, 2)}
    assert (rows[1, 1].score, rows[1, 1].start_word, rows[1, 1].end_word) == (1.0, 50, 80)
    assert sorted(r.doc_id for r in without_test_items(docs, table).collect()) == [0, 4, 5, 6]
    assert find_test_items(docs, table.limit(0)).count() == 0 and find_test_items(docs.limit(0), table).count() == 0


def test_items_with_every_sixth_word_changed(spark):
    words = [f"w{i}" for i in range(47)]
    copy = " ".join("changed" if i % 6 == 0 else w for i, w in enumerate(words))
    docs = spark.createDataFrame([(1, f"{prose(30)} {copy} {prose(30)}"), (2, prose(90))], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id bigint, text string")
    assert [(r.doc_id, r.item_id, round(r.score, 2)) for r in find_test_items(docs, items).collect()] == [(1, 7, 0.68)]
    assert [r.doc_id for r in without_test_items(docs, items).collect()] == [2]


def test_no_alignment_at_the_least_score_is_ruled_out():
    draw, reached = random.Random(5), 0
    for _ in range(2_000):
        item = draw.choices("abcdefghijklmnop", k=draw.randint(3, 30))
        share = draw.random() / 2
        # Each word is kept, changed, left out or followed by another one.
        copy = [x for w in item for x in (draw.choice([[w]] if draw.random() > share else [["x"], [], [w, "y"]]))]
        a, b = (word_hashes(" ".join(t)) for t in (item, ["z"] * 9 + copy + ["z"] * 9))
        if align(a, b)[0] >= MIN_SCORE * len(a):
            reached += 1
            assert can_align(np.sort(shingle_hashes(a, 2)), shingle_hashes(b, 2))
    assert 500 < reached < 2_000


def test_archives(spark, scratch_dir):
    html = ["<p>one</p>\r\n\r\n", "", "é\n" * 500, "<p>one</p>\r\n\r\n", "WARC/1.0\r\n\r\nx\r\n"]
    head = b"HTTP/1.0 200 OK\r\nServer: s\r\n\r\n"
    bodies = [head + h.encode() for h in html] + [b"not http"]
    for version, more in ((1, b""), (2, b" 200 - - 0 f.arc")):
        about = f"{version} 0 test\nfields\n".encode()
        data = b"filedesc://f.arc 0.0.0.0 20010203 text/plain%s %d\n%s\n" % (b"", len(about), about)
        for i, body in enumerate(bodies):
            data += b"http://h/%d a 1.2.3.4 20010203040506 text/html%s %d\n%s\n" % (i, more, len(body), body)
        import gzip

        source, target = f"{scratch_dir}/arc{version}", f"{scratch_dir}/warc-{uuid.uuid4().hex}"
        import os

        os.makedirs(source)
        with gzip.open(f"{source}/f.arc.gz", "wb") as f:
            f.write(data)
        old = read_arc(spark, source).collect()
        assert [r.type for r in old] == ["warcinfo", *["response"] * 5, "resource"] and all(r.complete for r in old)
        assert [bytes(r.payload).decode() for r in old[1:6]] == html and old[1].date == "2001-02-03T04:05:06Z"
        convert_arc(spark, source, target)
        new = {r.url: r for r in read_warc(spark, target).collect() if r.url}
        assert {u: r.type for u, r in new.items() if r.type != "response"} == {"http://h/3 a": "revisit", "http://h/5 a": "resource"}
        assert new["http://h/3 a"].refers_to == new["http://h/0 a"].record_id
        assert bytes(new["http://h/4 a"].payload).decode() == html[4]


def test_pipeline_with_odd_column_names(spark):
    """All stages run beside columns whose names need quoting, and keep them."""
    docs = read_table(spark, data_root("sf0.001"), "documents").withColumn("a.b", F.lit(1)).withColumn("crawl date", F.lit("x"))
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, materialize(stage(spark, docs, data_root("sf0.001")), name)
        assert docs.count() > 0
        if name != "sequence_packing":
            assert docs.columns == before.columns
            assert docs.select("doc_id").exceptAll(before.select("doc_id")).isEmpty()
