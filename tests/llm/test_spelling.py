"""Spelling variants against a comparison of all words with each other."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialflow.llm import spelling


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def plain(counts, ratio):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("block", [40_000, 7])
def test_equals_comparing_all_words(spark, monkeypatch, block):
    """With few letters, nearly every word has neighbours; small indexes split common halves."""
    monkeypatch.setattr(spelling, "INDEX_WORDS", block)
    random = np.random.default_rng(1)
    words = {"".join(random.choice(list("abé𝄞"), random.integers(2, 8))) for _ in range(250)}
    counts = {w: int(2 ** random.integers(0, 9)) for w in sorted(words)}
    rows = spark.createDataFrame(list(counts.items()), "word string, n int").withColumn("near", F.explode(F.array_repeat(F.lit("x"), F.col("n"))))
    got = spelling.spelling_variants(rows, 2, 1).collect()
    assert len(got) == len(counts) and set(map(tuple, got)) == plain(counts, 2)


def test_odd_words(spark):
    long = "ab" * 50_000
    words = [long] * 4 + [long[1:]] * 2 + ["", None, "tiny"] + ["alone"] * 2 + ["rare!"]
    got = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), 5, 2).collect()
    assert {(r.word, r.root, r.n_near) for r in got} == {(long, long, 1), (long[1:], long, 1), ("alone", "alone", 0)}
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_letter_runs(spark):
    text = spark.createDataFrame([("ÀB-c d1É  x",), (None,)], "text string")
    assert [r[0] for r in text.select(spelling.letter_runs(F.col("text"))).collect()] == [["Àb", "c", "d", "É", "x"], None]
