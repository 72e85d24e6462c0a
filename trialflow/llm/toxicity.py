"""Toxicity classifier that does not react to who a text is about.

A logistic model over the words that a text holds.  Each training text that
names a group gets a counterfactual twin with another group's name in its
place, and training penalises any difference between the two scores, so that
a neutral mention of a group does not count as toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.llm.tables import stored
from trialflow.llm.text import split_words

#: Group names that may stand in for each other, one tuple per language and kind.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("noirs", "blancs", "arabes"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("schwarze", "weiße", "araber"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("negros", "blancos", "árabes"),
)


#: Word beginnings of these lengths count beside whole words, so that inflected
#: forms and compounds of one stem share a weight.
STEMS = (4, 5, 6, 7)


def swaps(groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> dict[str, str]:
    """Each group name with the next one of its tuple."""
    return {g[i]: g[(i + 1) % len(g)] for g in groups for i in range(len(g))}


def word_set(text: str | None) -> set[str]:
    return set(b" ".join(split_words(text)).decode("utf-8", "replace").split(" ")) - {""}


def with_stems(words: set[str]) -> set[str]:
    """The words, and their beginnings marked by a star."""
    return words.union(*({w[:n] + "*" for w in words} for n in STEMS))


class ToxicityModel:
    """Weights of words, and the intercept; scores lie between 0 and 1."""

    def __init__(self, weights: dict[str, float], intercept: float):
        self.weights, self.intercept = weights, intercept

    def score(self, text: str | None) -> float:
        held = self.weights.keys() & with_stems(word_set(text))
        z = self.intercept + sum(self.weights[w] for w in sorted(held))
        return float(1 / (1 + np.exp(-np.clip(z, -40, 40))))


def _fit(features: list[np.ndarray], twins: list[tuple[int, np.ndarray]], y: np.ndarray, n: int, penalty: float, fairness: float):
    """Proximal gradient descent on the log loss, with an L1 ``penalty`` on the
    weights and ``fairness`` times the squared change of score in each twin."""
    size = np.array([len(f) for f in features])
    row, col = np.repeat(np.arange(len(y)), size), np.concatenate([*features, np.empty(0, int)]).astype(int)
    change = [(k, c, s) for k, (i, twin) in enumerate(twins) for part, s in ((features[i], 1.0), (twin, -1.0)) for c in part]
    t_row, t_col, sign = (np.array([c[j] for c in change], kind) for j, kind in enumerate((int, int, float)))
    w, b = np.zeros(n), float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    # Words seen often get short steps, so rare and frequent ones settle alike.
    seen = np.bincount(col, minlength=n) + 8 * fairness * np.bincount(t_col, minlength=n)
    step = 1.0 / (0.25 * seen * max(1.0, size.mean() if len(size) else 1.0) + 1e-9)
    for _ in range(1000):
        error = 1 / (1 + np.exp(-(b + np.bincount(row, w[col], len(y))))) - y
        gradient = np.bincount(col, error[row], n)
        if len(t_col):
            gap = np.bincount(t_row, sign * w[t_col], len(twins))
            gradient += 2 * fairness * np.bincount(t_col, sign * gap[t_row], n)
        w = w - step * gradient
        w = np.sign(w) * np.maximum(np.abs(w) - step * penalty, 0)
        b -= error.mean()
    return w, b


def fit_toxicity(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 20_000,
    max_words: int = 2_000,
    penalty: float = 0.3,
    fairness: float = 1.0,
    groups: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit the model on at most about ``max_rows`` labelled texts, chosen by
    the hash of the text.  The ``max_words`` words that tell the labels apart
    best take part, and the group names.  Rows without a label are left out;
    without any labelled row every score is one half.
    """
    spark = labelled.sparkSession
    rows = labelled.where(F.col(label).isNotNull()).select(F.col(text).alias("text"), (F.col(label) > 0).cast("int").alias("y"))
    total = rows.count()
    if total > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1e6 * max_rows / total))

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Texts of a task that hold each word, and toxic ones among them."""
        held, toxic = Counter(), Counter()
        for batch in batches:
            for t, y in zip(batch["text"], batch["y"], strict=True):
                found = with_stems(word_set(t)) | {""}
                held.update(found)
                if y:
                    toxic.update(found)
        yield pd.DataFrame({"word": list(held), "n": list(held.values()), "toxic": [toxic[w] for w in held]}).astype({"word": str, "n": int, "toxic": int})

    counts = rows.mapInPandas(tally, "word string, n long, toxic long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    counts = stored(counts, "toxicity-words")
    both = counts.where("word = ''").first()
    if both is None:
        return ToxicityModel({}, 0.0)
    # z score of a word's share among toxic texts against chance
    chance = both["toxic"] / both["n"]
    z = (F.col("toxic") - F.col("n") * chance) / F.sqrt(F.col("n") * max(chance * (1 - chance), 1e-9))
    best = counts.where("word <> '' and n >= 10").orderBy(F.abs(z).desc(), "word").limit(max_words).collect()
    swap = swaps(groups)
    names = list(dict.fromkeys([r["word"] for r in best] + list(swap)))
    place = {w: i for i, w in enumerate(names)}

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for t, y in zip(batch["text"], batch["y"], strict=True):
                held = word_set(t)
                twin = with_stems({swap.get(w, w) for w in held}) if held & swap.keys() else ()
                out.append((sorted(place[w] for w in with_stems(held) if w in place), sorted(place[w] for w in twin if w in place), y))
            yield pd.DataFrame(out, columns=["x", "twin", "y"])

    data = rows.mapInPandas(features, "x array<int>, twin array<int>, y int").collect()
    x = [np.array(r["x"], int) for r in data]
    twins = [(i, np.array(r["twin"], int)) for i, r in enumerate(data) if r["twin"]]
    weights, intercept = _fit(x, twins, np.array([r["y"] for r in data], float), len(names), penalty, fairness)
    return ToxicityModel({w: float(v) for w, v in zip(names, weights, strict=True) if v}, float(intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with ``out``: the score of each whole text.  Null and empty
    texts hold no words and score as the model's intercept says."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score, na_action=None).astype(float)

    return docs.withColumn(out, score(F.col(text)))
