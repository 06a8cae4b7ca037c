"""The filter audit against a restatement that applies the filters one after another. All
texts are made up for the tests."""

import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from brewvault.llm.filter_audit import audit_filters, check_texts

LONG = " ".join(f"w{i}" for i in range(120))
DOCS = [
    (1, LONG, "en"), (2, LONG, "en"), (3, LONG, "de"), (4, LONG + " #", None), (5, "", "en"), (6, None, "en"), (7, "SHOUT", "de"),
    (8, "a b " * 80, "de"), (9, "w " * 3_000 + "|", ""), (10, LONG.upper(), "fr"), (None, LONG, "en"), (None, None, None),
    (2, LONG, "en"), (11, "one\xa0word é\x0btwo", "en"), (12, "SHOUT", "de"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, None, 1), (5, 0, 0), (2, 0, None), (None, 1, 1), (8, 1, None), (12, 1, 1), (77, 1, 1)]


def by_hand(docs, labels):
    rows = []
    for key, text, lang in docs:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        rows.append({
            "part": lang or "", "good": any(k == key and q == 1 for k, q, _ in labels if k), "toxic": any(k == key and x == 1 for k, _, x in labels if k),
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)), "E": key is not None and any(k is not None and k < key and (u or "") == t for k, u, _ in docs),
        })
    out = {}
    for part in {r["part"] for r in rows}:
        mine = [r for r in rows if r["part"] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[f]]
                left = [r for r in left if not r[f]]
                total[f] += len(gone)
                out[part, "".join(order), step] = [
                    f, len(left), len(gone), sum(r[f] for r in mine) - len(gone), sum(r[f] and sum(r[g] for g in "ABCDE") == 1 for r in mine),
                    sum(r["good"] for r in gone), sum(r["toxic"] for r in gone),
                ]
        for at in [a for a in out if a[0] == part]:
            out[at].append(total[out[at][0]])
    return out


def test_every_order(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, lang string").withColumn("A", F.lit("extra")).withColumn("digest", F.lit("x"))
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    rows = audit_filters(check_texts(docs, labels), "ABCDE").collect()
    assert {tuple(r[:3]): list(r[3:]) for r in rows} == by_hand(DOCS, LABELS)
    assert len(rows) == 4 * 120 * 5


def test_empty_table_and_wrong_names(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(check_texts(docs, labels), "ABCDE").count() == 0
    with pytest.raises(ValueError):
        audit_filters(docs, "AA")
