"""Katz back-off n-gram model: counts, discounts and text scores on Spark.

Texts are packed into blocks of a few million tokens.  A block asks for each
of its distinct words, then for each of its distinct word pairs, then triples,
only once, so the traffic follows the distinct n-grams of a block and not its
tokens, and a very frequent word or pair sends one entry per block.

Steps:

1. ``_pack_blocks`` tokenises and packs texts with a vocabulary per block.
2. The vocabulary is counted and numbered by falling count.  The count of a
   number is then a step function with at most sqrt(2 x tokens) steps, which
   is small enough to hand to every task at any corpus size.
3. N-grams go to buckets by their context, the number of the n-gram one word
   shorter; a very frequent context is spread over several buckets.  A bucket adds
   up the counts of all blocks, numbers the n-grams and answers every block.
   An n-gram that only one block holds gets no number: that block counts what
   follows it by itself and asks nobody.  Most long n-grams are so rare.
4. Good-Turing discounts come from the counts of counts.  What they free in a
   context goes to the words not seen there, in proportion to their
   probability in the next shorter context, so each context sums to exactly one.
5. Steps 3 and 4 repeat with n-grams one word longer, up to the model's order.
   Then blocks sum the log-probabilities of their tokens by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialflow.llm.tables import drop_stored, stored
from trialflow.llm.text import mix

#: Good-Turing discounts apply to counts up to this one.
DISCOUNTED = 5
#: Bytes of text per block and n-grams per bucket: what one task holds.
BLOCK_BYTES = 16 << 20
BUCKET_GRAMS = 2_000_000
#: N-grams whose probabilities a block works out at once.
OWN_GRAMS = 1 << 17
_CODEC = "zstd"


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers, first bytes first: the high bytes of most are equal."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec=_CODEC, asbytes=True)


def _unpacked(data: bytes, dtype) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    if not size:
        return np.empty(0, dtype)
    planes = np.frombuffer(pa.decompress(data[8:], size * width, codec=_CODEC, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(dtype).ravel()


def _packed_rising(values: np.ndarray) -> bytes:
    """Compressed steps between numbers: short where most are small."""
    return _packed(np.diff(values.astype(np.int64, copy=False), prepend=0))


def _unpacked_rising(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.int64))


def discounts(counts_of_counts: dict[int, int], k: int = DISCOUNTED) -> np.ndarray:
    """Good-Turing factors for counts 0..k in Katz's form, which leaves counts
    above ``k`` alone.

    The counts of counts are smoothed first by a power law through those up to
    ``k + 1``, each weighted by its size.  A law that falls faster than 1/r gives
    factors between 0 and 1, so one that does not is made to.  Where fewer than
    two are known, the law is Zipf's, 1/r^2.
    """
    known = np.array([(r, counts_of_counts[r]) for r in range(1, k + 2) if counts_of_counts.get(r)], float).reshape(-1, 2)
    slope = np.polyfit(*np.log(known.T), 1, w=np.sqrt(known[:, 1]))[0] if len(known) > 1 else -2.0
    slope = min(slope, -1.01)
    r = np.arange(1, k + 1)
    top = (k + 1) ** (slope + 1)
    return np.concatenate([[0.0], ((1 + 1 / r) ** (slope + 1) - top) / (1 - top)])


def _discounted(counts: np.ndarray, factor: np.ndarray) -> np.ndarray:
    return counts * np.where(counts < len(factor), factor[np.minimum(counts, len(factor) - 1)], 1.0)


def _denominator(total, kept):
    """The total, or one more where no discount frees any mass, so that words
    not seen in a context always keep a share."""
    return np.where(total - kept > 1e-9 * total, total, total + 1.0)


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """How many tokens each text has, and the tokens of all.

    ASCII letters are lowered and ASCII white space parts words.  The empty
    string, which no text can hold as a word, marks the end of each text.
    """
    # A copy, as Arrow splits slices of larger arrays in wrong places.
    texts = pc.fill_null(texts, "").take(pa.array(np.arange(len(texts)))).cast(pa.large_string())
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = lists.flatten()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(real)])[lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()]
    coded = pa.concat_arrays([pa.array([""], flat.type), flat.filter(pa.array(real))]).dictionary_encode()
    codes = np.insert(coded.indices.to_numpy()[1:], ends, 0)
    return np.diff(ends, prepend=0) + 1, pa.DictionaryArray.from_arrays(pa.array(codes, pa.int32()), coded.dictionary)


def _pack_blocks(id_type: pa.DataType):
    def flush(parts: list[tuple[pa.Array, np.ndarray, np.ndarray, pa.Array]]) -> pa.RecordBatch:
        ids, train, lengths, tokens = zip(*parts)
        train, lengths = np.concatenate(train), np.concatenate(lengths)
        tokens = pa.chunked_array(tokens).unify_dictionaries()
        words, codes = tokens.chunk(0).dictionary, np.concatenate([part.indices for part in tokens.chunks])
        counts = np.bincount(codes[np.repeat(train, lengths)], minlength=len(words))
        one = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
        return pa.record_batch(
            {
                "block": pa.array([int.from_bytes(np.random.default_rng().bytes(7), "little")], pa.int64()),
                "ids": one(pa.concat_arrays(ids).cast(id_type)),
                "train": one(pa.array(train)),
                "lengths": one(pa.array(lengths)),
                "codes": pa.array([_packed(codes)], pa.binary()),
                "words": one(words.cast(pa.string())),
                "counts": one(pa.array(counts.astype(np.int64))),
            }
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                held.append((part["id"], part["train"].to_numpy(zero_copy_only=False).astype(bool), *_tokenise(part["text"])))
                size += part.nbytes
                if size >= BLOCK_BYTES:
                    yield flush(held)
                    held, size = [], 0
        if held:
            yield flush(held)

    return pack


class _Counts:
    """Count of each word number: numbers fall in count from first to last."""

    def __init__(self, starts: np.ndarray, values: np.ndarray, sizes: np.ndarray):
        self.starts, self.values = starts, values
        self.total = int((values * sizes).sum())
        self.words = int(sizes.sum())
        self.factor = discounts({int(r): int(sizes[values == r].sum()) for r in range(1, DISCOUNTED + 2)})
        kept = float((_discounted(values, self.factor) * sizes).sum())
        self.denominator = float(_denominator(float(self.total), kept))
        self.unknown = (self.denominator - kept) / self.denominator

    def of(self, numbers: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(len(numbers), np.int64)
        found = self.values[np.maximum(np.searchsorted(self.starts, numbers, "right") - 1, 0)]
        return np.where(numbers < 0, 0, found)

    def probability(self, numbers: np.ndarray) -> np.ndarray:
        counts = self.of(numbers)
        return np.where(counts > 0, _discounted(counts, self.factor) / self.denominator, self.unknown)


def _vocabulary(blocks: DataFrame) -> tuple[DataFrame, _Counts]:
    """Known words with their number, and the count of each number."""
    words = (
        blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w"))
        .where("w.counts > 0")
        .groupBy(F.col("w.words").alias("word"))
        .agg(F.sum("w.counts").alias("count"))
    )
    words = stored(words.orderBy(F.desc("count"), "word").withColumn("number", F.monotonically_increasing_id()), "katz-words")
    steps = (
        words.groupBy(F.shiftright("number", 33).alias("part"), "count")
        .agg(F.min("number").alias("start"), F.count("*").alias("size"))
        .toPandas()
        .sort_values("start")
    )
    return words, _Counts(*(steps[c].to_numpy(np.int64) for c in ("start", "count", "size")))


#: Answers to a block: its word numbers (length 1), or what a bucket knows of its
#: longer n-grams.  ``context`` and ``sums`` hold a context spread over buckets.
_ANSWER = "block long, length int, bucket long, number binary, alone binary, n binary, types binary, seen binary, spread array<long>, context long, sums array<double>"
_ASK = "bucket long, block long, contexts binary, sizes binary, after binary, n binary, lower_n binary, lower_total binary, spread array<long>, own array<long>"
_ANSWER_COLUMNS, _ASK_COLUMNS = ([c.split()[0] for c in schema.split(", ")] for schema in (_ANSWER, _ASK))
#: Stands for the context of a bucket's own counts of counts.
_ALL = -1


def _answers(rows: list[dict]) -> pd.DataFrame:
    """Rows of answers; what a row does not name is null."""
    return pd.DataFrame({c: pd.Series([row.get(c) for row in rows], dtype=object) for c in _ANSWER_COLUMNS})


def _times(n: np.ndarray) -> np.ndarray:
    """How many n-grams occur once, twice and so on, as far as discounts need it."""
    return np.bincount(np.minimum(n, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]


def _after_contexts(run: np.ndarray, n: np.ndarray, lower: np.ndarray, contexts: int) -> tuple[np.ndarray, np.ndarray]:
    """For each context, how many words follow it once, twice and so on, and the
    probability that those seen after it have in the shorter context."""
    types = np.stack([np.bincount(run[n == r], minlength=contexts) for r in range(1, DISCOUNTED + 1)], axis=1)
    return types, np.bincount(run, np.where(n > 0, lower, 0.0), contexts)


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct key, in order, and which of them every key is."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = _run_starts(keys)
    del keys
    which = np.empty(len(order), np.int32)
    which[order] = np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(order)))
    return order[starts], which


class _BlockGrams:
    """The distinct n-grams of a block: words at first, then one word longer
    with each call of ``lengthen``, whose probabilities ``learn`` fills in.

    A block has millions of n-grams, so each keeps only the places of its context, of
    the n-gram without its first word and of its last word.  ``number``, ``n``,
    ``below`` and ``alone`` are those of the contexts until ``learn`` replaces them.
    """

    def __init__(self, block: pd.Series, answers: pd.DataFrame, counts: _Counts, buckets: int, bucket_grams: int):
        self.answers, self.buckets, self.spread_from = answers, buckets, max(1, bucket_grams // 4)
        self.codes = _unpacked(block["codes"], np.int32)
        self.trained = np.repeat(np.asarray(block["train"], bool), np.asarray(block["lengths"]))
        self.words = np.full(int(block["n_words"]), -1, np.int64)
        for data in answers.loc[answers["length"] == 1, "number"]:
            known = _unpacked(data, np.int64)
            self.words[: len(known)] = known
        # In the order of their numbers, n-grams of a bucket have rising numbers too.
        order = np.argsort(self.words, kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        self.codes, self.words, self.end = place[self.codes], self.words[order], place[0]
        self.length, self.where, self.number = 1, self.codes, self.words
        self.n, self.p = counts.of(self.words), counts.probability(self.words)
        self.below = np.zeros(len(self.words), np.int64)
        self.alone = np.zeros(len(self.words), bool)

    def lengthen(self) -> None:
        """The end of a text precedes the next one's first word, so it stands for
        the start; contexts of more than one word don't reach across it."""
        before = np.concatenate([[self.end], self.where[:-1]], dtype=np.int32)
        if self.length > 1:
            before[np.concatenate([[True], self.codes[:-1] == self.end])] = -1
        place, where = _distinct((before + 1) * np.int64(len(self.words)) + self.codes)
        self.context, self.shorter, self.last = before[place], self.where[place], self.codes[place]
        del before, place
        self.where, self.length = where, self.length + 1
        # The probability in the shorter context, until the one in this context is learnt.
        self.p = self.p[self.shorter]
        seen, alone = (self.context >= 0) & (self.n > 0)[self.context], self.alone[self.context]
        # What follows a context that no other block holds is counted here.
        self.own = np.flatnonzero(seen & alone).astype(np.int32)
        self.asked = np.flatnonzero(seen & ~alone).astype(np.int32)

    def counted(self) -> np.ndarray:
        """How often each n-gram occurs in the block's training texts."""
        return np.bincount(self.where[self.trained], minlength=len(self.context))

    def parts(self) -> list[tuple[int, np.ndarray]]:
        """Buckets and the places of their n-grams.  Those in contexts never seen
        have none: their probability is that in the shorter context."""
        # Longer contexts stay in the bucket that numbered them, where their numbers are close.
        number = self.number.astype(np.uint64)
        home = (mix(number) if self.length == 2 else number >> np.uint64(32)) % np.uint64(self.buckets)
        context = self.context[self.asked]
        bucket = home.astype(np.int32)[context]
        spread = np.flatnonzero((self.n >= self.spread_from)[context])
        pieces = (self.n[context[spread]] // self.spread_from + 1).astype(np.uint64)
        piece = mix(self.words[self.last[self.asked[spread]]].astype(np.uint64)) % pieces
        bucket[spread] = (bucket[spread] + piece.astype(np.int64)) % self.buckets
        # Numbers of two bytes are sorted in one pass.
        order = np.argsort(bucket.astype(np.uint16) if self.buckets <= 1 << 16 else bucket, kind="stable")
        bucket, at = bucket[order], self.asked[order]
        return [(int(bucket[start]), at[start:end]) for start, end in pairwise([*_run_starts(bucket), len(at)])]

    def own_parts(self) -> Iterator[np.ndarray]:
        """Places of the n-grams that are counted here, some whole contexts at a time."""
        starts = np.append(_run_starts(self.context[self.own]), len(self.own))
        cuts = np.unique(starts[np.searchsorted(starts, np.arange(0, len(self.own) + OWN_GRAMS, OWN_GRAMS).clip(max=len(self.own)))])
        return (self.own[start:end] for start, end in pairwise(cuts))

    def asks(self, block: pd.Series) -> pd.DataFrame:
        """What to ask each bucket, with the counts in the block's training texts."""
        n = self.counted()
        nothing = (None,) * (len(_ASK_COLUMNS) - 3)
        rows = [(block["at"] % self.buckets, block["at"], *nothing, _times(n[self.own]).tolist())] if len(self.own) else []
        for bucket, at in self.parts():
            starts = _run_starts(self.context[at])
            context = self.context[at[starts]]
            spread = self.number[context[self.n[context] >= self.spread_from]]
            sizes = np.diff(starts, append=len(at))
            # A seen n-gram's shorter one was seen too: its count and its context's
            # total give its probability, and take less room.  Buckets know those of words.
            shorter = (self.n[self.shorter[at[n[at] > 0]]], self.below[self.shorter[at[starts]]]) if self.length > 2 else (np.empty(0, np.int64),) * 2
            after = self.words[self.last[at]]
            rows.append((bucket, block["at"], _packed_rising(self.number[context]), *map(_packed, (sizes, after, n[at], *shorter)), spread.tolist(), None))
        return pd.DataFrame(rows, columns=_ASK_COLUMNS)

    def learn(self, factor: np.ndarray, last: bool) -> None:
        """Probabilities of the n-grams, from the answers, and unless they are the
        ``last`` to be learnt, what is known of them as contexts."""
        answers = self.answers[self.answers["length"] == self.length]
        told = answers[answers["context"].notna()].sort_values("context")
        spread = told["context"].to_numpy(np.int64)
        sums = np.stack(told["sums"].to_numpy()).astype(float) if len(told) else np.empty((0, DISCOUNTED + 1))
        by_bucket = answers[answers["context"].isna()].set_index("bucket")
        freed = np.arange(1, DISCOUNTED + 1) * (1 - factor[1:])
        size = 0 if last else len(self.context)
        number, alone = np.full(size, -1, np.int64), np.zeros(size, bool)
        count, totals = np.zeros((2, size), np.int64)

        def fill(at, starts, n, types, seen) -> None:
            total = self.n[self.context[at[starts]]].astype(float)
            kept = total - types @ freed
            below = _denominator(total, kept)
            weight = (below - kept) / below / np.maximum(1 - seen, 1e-300)
            run = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(at)))
            self.p[at] = np.where(n > 0, _discounted(n, factor) / below[run], self.p[at] * weight[run])
            if not last:
                count[at], totals[at] = n, below[run]

        for bucket, at in self.parts():
            row = by_bucket.loc[bucket]
            starts = _run_starts(self.context[at])
            context = self.context[at[starts]]
            types, seen = _unpacked(row["types"], np.int64).reshape(DISCOUNTED, -1).T.astype(float), _unpacked(row["seen"], np.float64).copy()
            for run in np.flatnonzero(self.n[context] >= self.spread_from):
                *types[run], seen[run] = sums[np.searchsorted(spread, self.number[context[run]])]
            n = _unpacked(row["n"], np.int64)
            fill(at, starts, n, types, seen)
            if not last:
                known = at[n > 0]
                alone[known] = _unpacked(row["alone"], bool)
                number[known[~alone[known]]] = (bucket << 32) + _unpacked_rising(row["number"])
        if len(self.own):
            counted = self.counted()
            for at in self.own_parts():
                n, starts = counted[at], _run_starts(self.context[at])
                run = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(at)))
                fill(at, starts, n, *_after_contexts(run, n, self.p[at], len(starts)))
            if not last:
                alone[self.own] = True
        self.number, self.n, self.below, self.alone = number, count, totals, alone


def _count_bucket(asks: pd.DataFrame, counts: _Counts, factors: tuple[np.ndarray, ...], last: bool) -> pd.DataFrame:
    """Add up a bucket's n-grams over all blocks and answer each of them.

    An answer holds the n-grams' counts, and for each context how many words follow
    it once, twice and so on, and the probability that those seen after it have in
    the shorter context.  N-grams that will be contexts (not the ``last``) get numbers
    if several blocks hold them.
    """
    length, bucket = len(factors) + 2, asks["bucket"].iloc[0]
    times = np.sum([np.zeros(DISCOUNTED + 1), *asks["own"].dropna()], axis=0)
    asks = asks[asks["own"].isna()]
    if asks.empty:
        return _answers([{"length": length, "bucket": bucket, "context": _ALL, "sums": times}])
    column = lambda name: [_unpacked(x, np.int64) for x in asks[name]]
    contexts, sizes, afters = [_unpacked_rising(x) for x in asks["contexts"]], column("sizes"), column("after")
    after, n = np.concatenate(afters), np.concatenate(column("n"))
    place, run = _distinct(np.concatenate(contexts))
    known = np.concatenate(contexts)[place]
    words, word = _distinct(after)
    before = np.repeat(run, np.concatenate(sizes))
    place, gram = _distinct(before * np.int64(len(words)) + word)
    total = np.bincount(gram, n).astype(np.int64)
    if length == 2:
        lower = counts.probability(after[place])
    else:
        lower = np.zeros(len(total))
        shorter = np.repeat(np.concatenate(column("lower_total")), np.concatenate(sizes))[n > 0]
        lower[gram[n > 0]] = _discounted(np.concatenate(column("lower_n")), factors[-1]) / shorter
    before = before[place]
    types, seen = _after_contexts(before, total, lower, len(known))
    alone = np.bincount(gram) == 1
    rows, cut = [], lambda values, parts: np.split(values, np.cumsum([len(p) for p in parts])[:-1])
    for block, mine, run, size, spread in zip(asks["block"], cut(gram, afters), cut(run, contexts), sizes, asks["spread"], strict=True):
        n = total[mine]
        # Only n-grams that back off need the probability of those seen.
        backs_off = np.minimum.reduceat(n, np.cumsum(size) - size) == 0
        row = {"n": n, "types": types[run].T.ravel(), "seen": np.where(backs_off, seen[run], 0.0)}
        if not last:
            row["alone"] = alone[mine[n > 0]]
        rows.append({"block": block, "spread": spread} | {name: _packed(values) for name, values in row.items()})
        if not last:
            rows[-1]["number"] = _packed_rising(mine[(n > 0) & ~alone[mine]])
    for context in sorted({c for spread in asks["spread"] for c in spread}):
        run = np.searchsorted(known, context)
        rows.append({"context": context, "sums": [*types[run].astype(float), seen[run]]})
    rows.append({"context": _ALL, "sums": times + _times(total)})
    return _answers([row | {"length": length, "bucket": bucket} for row in rows])


def _number_words(found: pd.DataFrame) -> pd.DataFrame:
    numbers = np.full(int(found["pos"].max()) + 1, -1, np.int64)
    numbers[found["pos"].to_numpy()] = found["number"].to_numpy()
    return _answers([{"block": found["block"].iloc[0], "length": 1, "number": _packed(numbers)}])


def katz_scores(
    docs: DataFrame, train: str, text: str = "text", key: str = "doc_id", order: int = 3, bucket_grams: int = BUCKET_GRAMS
) -> DataFrame:
    """Score every text of ``docs`` with a model of the rows where ``train`` holds.

    ``order`` is the length of the longest n-grams, and ``bucket_grams`` about how
    many of them one task counts.

    Returns one row per input row: ``key``, ``held_out``, ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` (add-one unigram model) and
    ``score``, both log10.  A null or empty text is one end token.  A null
    ``train`` counts as false.  Repeated rows each count and each return.
    Without training rows every token is unknown with probability one.
    Words not seen in training share one outcome, as in the base model.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(F.expr(train), F.lit(False)).alias("train"))
    id_type = rows.schema["id"].dataType
    pack_schema = T.StructType(
        [
            T.StructField("block", T.LongType()),
            T.StructField("ids", T.ArrayType(id_type)),
            T.StructField("train", T.ArrayType(T.BooleanType())),
            T.StructField("lengths", T.ArrayType(T.LongType())),
            T.StructField("codes", T.BinaryType()),
            T.StructField("words", T.ArrayType(T.StringType())),
            T.StructField("counts", T.ArrayType(T.LongType())),
        ]
    )
    from pyspark.sql.pandas.types import to_arrow_type

    blocks = stored(rows.mapInArrow(_pack_blocks(to_arrow_type(id_type)), pack_schema), "katz-blocks")
    words, counts = _vocabulary(blocks)
    buckets = max(1, -(-counts.total // bucket_grams))
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    texts = blocks.select(F.col("block").alias("at"), "ids", "train", "lengths", "codes", F.size("words").alias("n_words"))
    numbers = (
        blocks.select("block", F.posexplode("words").alias("pos", "word"))
        .join(words.select("word", "number"), "word")
        .select("block", "pos", "number")
    )
    answers = stored(numbers.groupBy("block").applyInPandas(_number_words, _ANSWER), "katz-numbers")
    drop_stored(words)

    def known_grams(answers: pd.DataFrame, block: pd.Series, factors: tuple) -> _BlockGrams:
        grams = _BlockGrams(block, answers, shared.value, buckets, bucket_grams)
        for length, factor in enumerate(factors, 2):
            grams.lengthen()
            grams.learn(factor, last=length == order)
        return grams

    def asker(factors: tuple):
        def ask(answers: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
            grams = known_grams(answers, block.iloc[0], factors)
            grams.lengthen()
            return grams.asks(block.iloc[0])

        return ask

    def counter(factors: tuple):
        return lambda asks: _count_bucket(asks, shared.value, factors, last=len(factors) + 2 == order)

    factors: tuple[np.ndarray, ...] = ()
    for _ in range(2, order + 1):
        asks = answers.groupBy("block").cogroup(texts.drop("ids").groupBy("at")).applyInPandas(asker(factors), _ASK)
        found = stored(asks.groupBy("bucket").applyInPandas(counter(factors), _ANSWER), "katz-counts")
        sums = found.where("block is null").groupBy("context").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(DISCOUNTED + 1))).alias("sums"))
        of = sums.where(F.col("context") == _ALL).first()
        factors += (discounts({r: int(n) for r, n in enumerate(of["sums"], 1)} if of else {}),)
        # Contexts spread over several buckets need their sums over all of them.
        spread = found.where("block is not null").select("block", "length", F.explode("spread").alias("context")).distinct().join(sums, "context")
        answers = answers.unionByName(found.where("block is not null")).unionByName(spread, allowMissingColumns=True)

    def add_up(answers: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        counts, block = shared.value, block.iloc[0]
        grams = known_grams(answers, block, factors)
        lengths = np.asarray(block["lengths"])
        starts = np.cumsum(lengths) - lengths
        count = counts.of(grams.words)
        base = np.log10((count + 1) / (counts.total + 1.0 * (counts.words + 1)))
        return pd.DataFrame(
            {
                "id": pd.Series(list(block["ids"]), dtype=object),
                "held_out": ~np.asarray(block["train"], bool),
                "n_tokens": lengths,
                "n_known": np.add.reduceat((count > 0)[grams.codes], starts, dtype=np.int64),
                "train_tokens": counts.total,
                "base_score": np.add.reduceat(base[grams.codes], starts),
                "score": np.add.reduceat(np.log10(grams.p)[grams.where], starts),
            }
        )

    scored = T.StructType(
        [
            T.StructField("id", id_type),
            T.StructField("held_out", T.BooleanType()),
            *(T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")),
            *(T.StructField(c, T.DoubleType()) for c in ("base_score", "score")),
        ]
    )
    out = answers.groupBy("block").cogroup(texts.groupBy("at")).applyInPandas(add_up, scored)
    return out.withColumnRenamed("id", key)
