"""Mixing sources: targets, even spread, and blocks that hold the planned words."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialflow.llm.mixing import mix_sources, mixed_blocks


def fair_targets(sizes, weights, share, most):
    """Share out by weight, cap, and share out the excess again until none is left."""
    given = {s: 0.0 for s in sizes}
    left, open_ = share * sum(sizes.values()), set(sizes)
    while left > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            given[s] += left * weights[s] / total
        left = sum(max(0.0, given[s] - most * sizes[s]) for s in open_)
        given = {s: min(g, most * sizes[s]) for s, g in given.items()}
        open_ = {s for s in open_ if given[s] < most * sizes[s]}
    return given


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts whose words name their document and place; one source holds most
    rows, one document is very long, and some rows are odd."""
    count = np.random.default_rng(3).integers(0, 80, 300)
    rows = [(i, " ".join(f"{i}.{k}" for k in range(n)), "abc"[0 if i % 3 else i % 2 + 1]) for i, n in enumerate(count)]
    rows += [(900, "\t ".join(f"900.{k}" for k in range(5000)), "c"), (901, None, "a"), (902, "", None), (903, "903.0 903.1", None), (904, "904.0", "")]
    rows += [(7, " ".join(f"7.{k}" for k in range(30)), "a")] * 3
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, slot int")


WEIGHTS = {"a": 3.0, "b": 1.0, "c": 2.0, None: 1.0, "": 5.0}


def test_mix_meets_targets_and_blocks_hold_its_words(spark, docs):
    weights = spark.createDataFrame(list(WEIGHTS.items()), "source string, weight double")
    mix = mix_sources(docs, weights, share=1.5, block_words=64).cache()
    rows = mix.collect()
    assert len(rows) == docs.count()
    words = {r.doc_id: r.size for r in rows}
    assert words[900] == 5000 and words[901] == words[902] == 0
    source, sizes = {r.doc_id: r.source for r in docs.collect()}, Counter()
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").split())
    targets = fair_targets(sizes, WEIGHTS, 1.5, 2.0)
    taken = Counter()
    for r in rows:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(targets[source[r.doc_id]])
        assert sum(p.words for p in r.pieces) <= 2 * r.size
        taken[source[r.doc_id]] += sum(p.words for p in r.pieces)
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)

    blocks = {r.slot: r.text.split(" ") for r in mixed_blocks(docs, mix).collect()}
    assert sorted(blocks) == list(range(len(blocks)))
    held, planned = Counter(w for b in blocks.values() for w in b), Counter()
    for r in rows:
        planned.update(f"{r.doc_id}.{k}" for p in r.pieces for k in range(p.first_word, p.first_word + p.words))
    assert held == planned
    # Every stretch of the schedule has nearly the whole mix's share of each source.
    owner = [source[int(blocks[i][0].split(".")[0])] for i in sorted(blocks)]
    for name in ("a", "c"):
        share = owner.count(name) / len(owner)
        assert all(abs(owner[i : i + 30].count(name) - 30 * share) <= 3 for i in range(len(owner) - 40))


def test_mix_is_repeatable_and_takes_odd_tables(spark, docs):
    weights = spark.createDataFrame([("a", 1.0), ("b", 0.0)], "source string, weight double")
    plan = lambda rows: sorted(map(str, mix_sources(rows, weights, block_words=10).collect()))
    assert plan(docs) == plan(docs.repartition(5).orderBy("text"))
    assert {r.target for r in mix_sources(docs, weights).where(F.size("pieces") == 0).where("size > 0").collect()} == {0.0}
    assert mix_sources(docs.limit(0), weights).collect() == []
    assert [r.pieces for r in mix_sources(docs.where("doc_id in (901, 902)"), weights).collect()] == [[], []]
