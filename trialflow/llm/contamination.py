"""Benchmark decontamination by greedy string tiling.

A filter of fixed size, built from all five-word windows of the benchmark,
picks out the stretches of each document that may quote an item.  They are
joined with the items on the windows they really share, and greedy string
tiling then covers each item with the longest common stretches first.  Order
plays no part in the coverage, so reordered passages count in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.llm.tables import BITMAP_BITS, FILTER_BITS, free_name, stored
from trialflow.llm.text import split_words, window_hashes, word_hashes

#: Words of the shortest tile, and the share of an item that counts as a leak.
WORDS = 5
COVERAGE = 0.8


def tiles(a: np.ndarray, b: np.ndarray, least: int = WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (start in a, start in b, length) of the longest
    common unmarked stretches, marked and repeated down to ``least`` tokens.

    Common stretches of one length are found by Karp-Rabin hashes of all
    unmarked windows, and the longest length by bisection.
    """
    free_a, free_b = np.ones(len(a), bool), np.ones(len(b), bool)
    found: list[tuple[int, int, int]] = []

    def windows(x: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        marked = np.concatenate([[0], np.cumsum(~free)])
        at = np.flatnonzero(marked[size:] == marked[:-size]) if size <= len(x) else np.empty(0, int)
        return window_hashes(x, size)[at], at

    longest = min(len(a), len(b))
    while longest >= least:
        low, high = least - 1, longest
        while low < high:  # a common stretch holds one of every shorter length
            middle = (low + high + 1) // 2
            if len(np.intersect1d(windows(a, free_a, middle)[0], windows(b, free_b, middle)[0])):
                low = middle
            else:
                high = middle - 1
        longest = low
        if longest < least:
            break
        places: dict[int, list[int]] = {}
        for h, at in zip(*(x.tolist() for x in windows(a, free_a, longest)), strict=True):
            places.setdefault(h, []).append(at)
        hashes, starts = windows(b, free_b, longest)
        hit = np.isin(hashes, np.fromiter(places, np.uint64, len(places)))
        for h, j in zip(hashes[hit].tolist(), starts[hit].tolist(), strict=True):
            if not free_b[j : j + longest].all():
                continue
            # A place once marked never comes free again.
            while places[h] and not free_a[places[h][0] : places[h][0] + longest].all():
                places[h].pop(0)
            if places[h]:
                i = places[h].pop(0)
                free_a[i : i + longest] = free_b[j : j + longest] = False
                found.append((i, j, longest))
    return found


def _window_filter(windows: DataFrame) -> np.ndarray:
    """Bitmap of all window hashes; its size is fixed by ``FILTER_BITS``."""
    bit = F.pmod("seed", F.lit(FILTER_BITS))
    parts = windows.groupBy(F.floor(bit / BITMAP_BITS).alias("part")).agg(F.bitmap_construct_agg(F.pmod(bit, F.lit(BITMAP_BITS))).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        at = row["part"] * BITMAP_BITS // 8
        bits[at : at + BITMAP_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item_key: str = "item_id", item_text: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Returns ``key``, ``item_key``, ``coverage`` (share of the item's words that
    tiles of five or more words cover) and ``words`` (covered words), one row
    per pair of keys with at least ``coverage``.  Case, punctuation and spacing do
    not matter.  Null or empty texts, and items of fewer than five words,
    match nothing.  Rows that repeat a key count as one text each, and their best
    coverage is kept; rows without a key are left out, as nothing could name them.
    """

    def read_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = [word_hashes(split_words(t)) for t in batch["text"]]
            seeds = [np.unique(window_hashes(t, WORDS)).view(np.int64) for t in tokens]
            yield pd.DataFrame({"item": batch["item"], "tokens": [t.view(np.int64) for t in tokens], "seeds": seeds})

    item_type = items.schema[item_key].dataType.simpleString()
    named = items.where(F.col(item_key).isNotNull()).select(F.col(item_key).alias("item"), F.col(item_text).alias("text"))
    read = named.mapInPandas(read_items, f"item {item_type}, tokens array<long>, seeds array<long>")
    read = stored(read.where(F.size("seeds") > 0).withColumn("item_row", F.monotonically_increasing_id()), "benchmark-items")
    seeds = read.select("item_row", F.explode("seeds").alias("seed"))
    shared = docs.sparkSession.sparkContext.broadcast(_window_filter(seeds))

    def find_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = shared.value
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc"], batch["text"], strict=True):
                tokens = word_hashes(split_words(text))
                hashes = window_hashes(tokens, WORDS)
                bit = hashes.view(np.int64) % FILTER_BITS
                hits = np.flatnonzero(bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                for run in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1) if len(hits) else ():
                    part = tokens[run[0] : run[-1] + WORDS].view(np.int64)
                    out.append((doc, int(run[0]), part, np.unique(hashes[run]).view(np.int64)))
            yield pd.DataFrame(out, columns=["doc", "start", "tokens", "seeds"])

    doc_type = docs.schema[key].dataType.simpleString()
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("text"))
    stretches = rows.mapInPandas(find_stretches, f"doc {doc_type}, start int, tokens array<long>, seeds array<long>")
    stretches = stored(stretches.withColumn("stretch", F.monotonically_increasing_id()), "benchmark-stretches")
    pairs = stretches.select("stretch", F.explode("seeds").alias("seed")).join(seeds, "seed").select("stretch", "item_row").distinct()
    quotes = pairs.join(stretches.select("stretch", "doc", "start", "tokens"), "stretch")
    quotes = quotes.groupBy("doc", "item_row").agg(F.sort_array(F.collect_list(F.struct("start", "tokens"))).alias("quotes"))
    quotes = quotes.join(read.select("item_row", "item", F.col("tokens").alias("item_tokens")), "item_row")

    def tile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gap = np.zeros(1, np.int64)  # parts stretches that do not touch
        for batch in batches:
            covered = []
            for parts, wanted in zip(batch["quotes"], batch["item_tokens"], strict=True):
                own = np.concatenate([x for p in parts for x in (np.asarray(p["tokens"], np.int64), gap)]).view(np.uint64)
                covered.append(sum(size for *_, size in tiles(own, np.asarray(wanted, np.int64).view(np.uint64))))
            share = np.array(covered, float) / batch["item_tokens"].map(len).to_numpy(float)
            yield pd.DataFrame({"doc": batch["doc"], "item": batch["item"], "coverage": share, "words": covered})

    found = quotes.mapInPandas(tile, f"doc {doc_type}, item {item_type}, coverage double, words int").where(F.col("coverage") >= coverage)
    best = found.groupBy("doc", "item").agg(F.max("coverage").alias("coverage"), F.max("words").alias("words"))
    return best.select(F.col("doc").alias(key), F.col("item").alias(item_key), "coverage", "words")


def remove_leaks(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, whether they have a key or not."""
    row = free_name(docs, "_row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-docs")
    leaks = find_leaks(numbered, items, text, row, **options).select(row).distinct()
    return numbered.join(leaks, row, "left_anti").drop(row)
