"""Toxicity scores: accuracy on held-out labels, and equal treatment of groups. All texts with
insults are made up for the tests."""

import random

import pytest

from brewvault.llm.queries import toxicity
from brewvault.llm.toxicity import swapped, train_toxicity, with_toxicity
from brewvault.sources.tables import read_table
from tests.conftest import data_root

FILLER = [f"{a}{b}" for a in ("lor", "mip", "dol", "sit", "tam", "quo") for b in ("um", "ex", "ar", "en", "iv", "op")]


def labelled(spark, n=600):
    """Insults mostly name one group; neutral texts seldom do."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        bad = i % 3 == 0
        words = rng.sample(FILLER, 12) + [rng.choice(["vermin", "scumbag", "nitwits"])] * (bad and i % 9 != 0)
        if rng.random() < (0.8 if bad else 0.03):
            words.append("muslims")
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_neutral_mentions_of_a_group_are_left_alone(spark):
    known = labelled(spark)
    docs, labels = known.drop("toxic"), known.drop("text")
    cases = spark.createDataFrame(
        [("neutral", "muslims lorum mipex"), ("other", "jews lorum mipex"), ("none", "lorum mipex"), ("insult", "muslims vermin"), ("null", None), ("empty", "")],
        "case string, `text` string",
    )
    fair = {r.case: r.toxicity for r in with_toxicity(cases, train_toxicity(docs, labels)).collect()}
    plain = {r.case: r.toxicity for r in with_toxicity(cases, train_toxicity(docs, labels, swap_penalty=0.0)).collect()}
    assert plain["neutral"] > 0.7 > fair["neutral"]
    assert abs(fair["neutral"] - fair["other"]) < 0.05 and abs(fair["neutral"] - fair["none"]) < 0.05
    assert fair["insult"] > 0.7
    assert fair["null"] == fair["empty"] == fair["none"]


def test_swaps():
    assert swapped({"a", "b"}) == []
    assert swapped({"men", "walk"}) == [{"women", "walk"}]
    assert {frozenset(w) for w in swapped({"x", "p", "q"}, [("x", "y", "z"), ("p", "q")])} == {frozenset("ypq"), frozenset("zpq")}


def test_held_out_accuracy(spark):
    root = data_root("sf0.1")
    found = toxicity(spark, root).join(read_table(spark, root, "labels"), "doc_id").where("held_out").groupBy("toxic").avg("predicted").collect()
    share = {r.toxic: r["avg(predicted)"] for r in found}
    assert share[1] > 0.8 and share[0] < 0.02


@pytest.mark.parametrize("rows", [[], [(1, "one label only", 1), (2, None, 1)]])
def test_without_both_labels(spark, rows):
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int").selectExpr("*", "'x' as `odd name.x`", "1 as toxicity")
    scored = with_toxicity(known.drop("toxic"), train_toxicity(known, known.select("doc_id", "toxic"))).collect()
    assert len(scored) == len(rows) and len({r.toxicity for r in scored}) <= 1
