"""Groups of spelling variants in a vocabulary, by FM-index search schemes.

Two words that differ by one code point share either the first or the second half of
each: the error lies in the other one.  Each half is therefore matched exactly and
the search extended across the rest with one error.  It runs on suffix-rank
intervals of the vocabulary's text, in which delimiters part the words: backwards
from the end for second halves, and on the reversed words for first halves.

The vocabulary is dealt out by its halves, so words that can match meet in one index of
bounded size.  Words with a very common half are dealt over several indexes and looked up
in each.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialflow.llm.tables import stored

#: Entries of an index on average, and of one half in an index at most.
INDEX_WORDS = 40_000
#: States of a search that are extended at once.
STATES = 1 << 20


def letter_runs(text: Column) -> Column:
    """The longest runs of Latin letters in a text, with A to Z in lower case."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(text, letters, letters.lower()), F.lit(r"[A-Za-zÀ-ÿ]+"), F.lit(0))


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)


class FMIndex:
    """Suffix-rank intervals over ``words`` (distinct, in code-point order), each between delimiters."""

    def __init__(self, words: list[str]):
        text = _codes(["\0" + w for w in words] + ["\0"])
        self.alphabet, text = np.unique(text, return_inverse=True)
        self.size, rank, width = len(text), text.astype(np.int64), 1
        while True:  # ranks of ever longer prefixes of all suffixes
            later = np.zeros(self.size, np.int64)
            later[:-width] = rank[width:] + 1
            kinds, rank = np.unique(rank * (self.size + 1) + later, return_inverse=True)
            if len(kinds) == self.size:
                break
            width *= 2
        before = np.empty(self.size, np.int64)
        before[rank] = np.roll(text, 1)
        # Sorted by letter and rank, so one search counts smaller letters and earlier equal ones.
        self.steps = np.sort(before * self.size + np.arange(self.size))

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that have ``letter`` before those in ``[low, high)``."""
        return np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high)

    def near(self, asked: list[str], longer_end: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (of a place in ``asked`` and one in the index's words) of words that share the
        second half of the asked one and differ by one code point at most, each once.  The middle
        of an odd word belongs to its second half if ``longer_end``."""
        found = [np.empty(0, np.int64)]
        together = max(1, STATES // len(self.alphabet))
        count = np.int64(self.size)
        for start in range(0, len(asked), together):
            pair = self._near(asked[start : start + together], longer_end)
            found.append((pair[0] + start) * count + pair[1])
        pairs = np.unique(np.concatenate(found))
        return pairs // count, pairs % count

    def _near(self, asked: list[str], longer_end: bool) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, asked), np.int64, len(asked))
        first = np.cumsum(lengths) - lengths
        codes = _codes(asked)
        letters = np.searchsorted(self.alphabet, codes)
        letters[self.alphabet[np.minimum(letters, len(self.alphabet) - 1)] != codes] = len(self.alphabet)

        def match(word, left, low, high, until):
            """Extend by the words' own letters until ``until`` of them are left."""
            while len(busy := np.flatnonzero(left > until[word])):
                left[busy] -= 1
                low[busy], high[busy] = self.extend(letters[first[word[busy]] + left[busy]], low[busy], high[busy])
                keep = low < high
                word, left, low, high = word[keep], left[keep], low[keep], high[keep]
            return word, left, low, high

        # Exact second halves, from the delimiter behind the word.
        word, zero = np.arange(len(asked)), np.zeros(len(asked), np.int64)
        low, high = self.extend(zero, zero, zero + self.size)
        word, left, low, high = match(word, lengths.copy(), low, high, (lengths + (not longer_end)) // 2)
        wrong = []
        every = np.arange(1, len(self.alphabet))
        while len(word):
            state, letter = np.repeat(np.arange(len(word)), len(every)), np.tile(every, len(word))
            lows, highs = self.extend(letter, low[state], high[state])
            keep = lows < highs
            state, letter, lows, highs = state[keep], letter[keep], lows[keep], highs[keep]
            wrong.append((word[state], left[state], lows, highs))  # a letter more
            some = left > 0
            wrong.append((word[some], left[some] - 1, low[some], high[some]))  # a letter less
            own = letters[first[word[state]] + np.maximum(left[state] - 1, 0)] == letter
            other = (left[state] > 0) & ~own
            wrong.append((word[state][other], left[state][other] - 1, lows[other], highs[other]))
            go = (left[state] > 0) & own
            word, left, low, high = word[state][go], left[state][go] - 1, lows[go], highs[go]
        word, left, low, high = match(*[np.concatenate(x) for x in zip(*wrong, strict=True)], 0 * lengths)
        low, high = self.extend(0 * low, low, high)
        # Suffixes that start with a delimiter come first, in the order of the words behind it.
        return word[low < high], low[low < high] - 1


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words among the rows of one index: ``word, near, near_n``."""
    turn = -1 if rows["side"].iloc[0] == 0 else 1
    held = {w[::turn]: n for w, n in zip(rows["word"][rows["held"]], rows["n"][rows["held"]])}
    words, asked = sorted(held), sorted({w[::turn] for w in rows["word"][rows["asks"]]})
    ask, near = FMIndex(words).near(asked, turn == 1) if words else ([], [])
    pairs = [(asked[a][::turn], words[b][::turn], held[words[b]]) for a, b in zip(ask, near) if asked[a] != words[b]]
    return pd.DataFrame(pairs, columns=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` of every two words of ``word, n`` (distinct, two code points
    at least) that differ by one inserted, deleted or replaced code point, both ways round."""
    length = F.length("word")
    sizes = F.array(length - 1, length, length + 1)  # of words that may look for this one
    half = lambda side, cut, own: F.transform(sizes, lambda k: F.struct(F.lit(side).alias("side"), cut(k).alias("half"), (own(k) == own(length)).alias("asks")))
    head, tail = lambda k: F.floor(k / 2).cast("int"), lambda k: F.ceil(k / 2).cast("int")
    halves = F.concat(half(0, lambda k: F.left("word", head(k)), head), half(1, lambda k: F.right("word", tail(k)), tail))
    keys = words.select("word", "n", F.explode(F.array_distinct(halves)).alias("key")).select("word", "n", "key.*")
    common = keys.groupBy("side", "half").agg(F.ceil(F.count("*") / INDEX_WORDS).cast("int").alias("blocks")).where("blocks > 1")
    keys = keys.join(common, ["side", "half"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), "blocks").cast("int")
    blocks = F.when(F.col("asks"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    dealt = keys.withColumn("own", own).withColumn("block", F.explode(blocks))
    indexes = max(1, words.count() * 4 // INDEX_WORDS)
    dealt = dealt.select(
        "side", F.pmod(F.xxhash64("half", "block"), F.lit(indexes)).alias("index"), "word", "n", "asks", (F.col("block") == F.col("own")).alias("held")
    )
    # A pair may meet twice, as when both halves are equal.
    return dealt.groupBy("side", "index").applyInPandas(_search, "word string, near string, near_n long").distinct()


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2.0, word: str = "word") -> DataFrame:
    """The usual spelling of every word: ``word, form, root, n, n_near, form_n``.

    ``words`` has a row per occurrence.  Words of at least ``min_length`` (2 or more) code points
    and ``min_count`` occurrences count.  ``n_near`` is the number of words that differ by one
    code point, ``form`` the most frequent of them (of equals the first in code-point
    order), if it occurs at least ``ratio`` (over 1) times as often, else null; ``form_n`` is its
    count.  ``root`` is where following forms ends, the word itself if it has none.

    Null words are left out; other columns are ignored.
    """
    if min_length < 2 or ratio <= 1:
        raise ValueError("min_length must be 2 or more and ratio over 1")
    counts = words.select(F.col(word).alias("word")).where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counts = stored(counts.where(F.col("n") >= min_count), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = counts.join(near, "word", "left").withColumn("form_n", F.when(-F.col("best.less") >= F.col("n") * ratio, -F.col("best.less")))
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "form_n")
    found = stored(found, "spelling-forms")

    # Counts grow by ratio from form to form, so chains are short; each round doubles the step.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    longest = math.log(max(2, counts.agg(F.max("n")).first()[0] or 0), ratio) + 1
    for _ in range(math.ceil(math.log2(longest))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root")), "spelling-roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
