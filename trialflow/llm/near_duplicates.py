"""Near-duplicate groups by BagMinHash signatures.

A text is the bag of its five-word windows.  BagMinHash draws random points
for every window from Poisson processes whose rate is the window's count, and
keeps the earliest point per signature place.  Two signatures agree in a place
with a probability equal to the weighted Jaccard similarity of the bags.

Signatures meet in bands.  Within a band every text is first compared with a few
leaders instead of with all others, and pairs that look alike are checked on
the bags themselves.  The links found make connected components.  Bands that
still hold texts of several components are then searched for pairs between
these.  First the texts that look like one of another component are found; then
their bags are brought together and compared, and a pair is returned only if it
joins two components.  A large band is searched in blocks that together hold every
such pair.  Equal texts are one node throughout, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.llm.tables import drop_stored, free_name, keep_likely, stored
from trialflow.llm.text import mix, split_words, window_hashes, word_hashes

WORDS = 5
SIMILARITY = 0.8
#: Bands of signature places: a pair at the threshold shares one in 99.997 %.
BANDS, ROWS = 20, 4
#: Texts of a band that are compared with their leaders at a time, and texts on
#: either side of a block.  There a long text counts once more per ``LONG`` windows.
PIECE, LONG = 2_000, 2_000
#: Agreement of signatures from which a pair is checked: four standard deviations
#: of the estimate below the threshold.
ALIKE = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / (BANDS * ROWS)) ** 0.5
#: Characters of the texts read at a time, and windows that draw points together.
BATCH_CHARS, SLICE = 1_000_000, 1 << 17
#: Bins of the finer sketch that tells which of the alike pairs to check.
BINS = 512
_STEP = np.uint64(0xD1342543DE82EF95)


def bag_signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int, places: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures of ``n`` bags of (owner, element, whole weight).

    Levels 1, 2-3, 4-7, ... of an element's weight form one process each, with
    as many points per unit of time as levels.  A point belongs to one level
    and counts if the weight reaches it, so bags share the points of the levels
    they share.  Processes run until their next point cannot enter the
    signature any more.  Bags without elements keep zeros.
    """
    best = np.full((n, places), np.inf)
    for at in range(0, len(element), SLICE):
        _draw_points(owner[at : at + SLICE], element[at : at + SLICE], weight[at : at + SLICE], best)
    return np.where(np.isinf(best), np.uint64(0), mix(np.where(np.isinf(best), 0, best).view(np.uint64)))


def _draw_points(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, best: np.ndarray) -> None:
    """Enter the earliest points of the elements into ``best`` (bags x places)."""
    places = best.shape[1]
    parts, k = [], 0
    while (has := weight >> k > 0).any():
        parts.append((owner[has], mix(element[has] + np.uint64(int(_STEP) * k % 2**64)), np.full(has.sum(), k), weight[has]))
        k += 1
    own, seed, power, limit = (np.concatenate(x) for x in zip(*parts, strict=True))
    time = np.zeros(len(own))
    while len(own):
        seed = mix(seed + _STEP)
        time = time - np.log(((seed >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / (1 << power)
        live = time < best.max(axis=1)[own]
        own, seed, power, limit, time = own[live], seed[live], power[live], limit[live], time[live]
        draw = mix(seed ^ _STEP)
        level = (1 << power) + ((draw >> np.uint64(32)) % (np.uint64(1) << power.astype(np.uint64))).astype(np.int64)
        counts = level <= limit
        place = own * places + (draw % np.uint64(places)).astype(np.int64)
        np.minimum.at(best.reshape(-1), place[counts], time[counts])


def _windows(text: str | None) -> tuple[bytes, np.ndarray]:
    """Digest of the word sequence, and its window hashes; a shorter text is
    one window, a text without words is told by its characters and has none."""
    words = split_words(text)
    digest = xxhash.xxh3_128_digest(b" ".join(words) if words else b"\0" + (text or "").encode("utf-8", "replace"))
    hashes = word_hashes(words)
    return digest, window_hashes(hashes, min(WORDS, len(hashes))) if len(hashes) else hashes


def _read_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for whole in batches:
        # Long texts are read in smaller batches.
        part = np.cumsum([len(text or "") for text in whole["text"]]) // BATCH_CHARS
        for _, batch in whole.groupby(part):
            digests, bags = zip(*map(_windows, batch["text"]), strict=True)
            owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
            flat = np.concatenate(bags)
            order = np.lexsort((flat, owner))
            owner, flat = owner[order], flat[order]
            first = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(flat) != 0)])[: len(flat)])
            weight = np.diff(np.append(first, len(flat)))
            signature = bag_signatures(owner[first], flat[first], weight, len(bags))
            band = np.zeros((len(bags), BANDS), np.uint64)
            for r in range(ROWS):
                band = mix(band * _STEP + signature[:, r::ROWS] + np.arange(BANDS, dtype=np.uint64))
            yield pd.DataFrame(
                {
                    "key": batch["key"].array,
                    "digest": digests,
                    "windows": [len(b) for b in bags],
                    "bands": [b if len(bag) else [] for b, bag in zip(band.view(np.int64), bags, strict=True)],
                    "signature": [s.tobytes() for s in signature.astype(np.uint8)],
                    "bag": [np.sort((b >> np.uint64(32)).astype(np.uint32)).tobytes() for b in bags],
                }
            )


def _compare_with_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each member with the leader of its group that it resembles most.

    Rows come sorted by group.  The first text of a group that resembles no
    earlier leader becomes one itself, and all others are compared with it.
    Leaders are also returned alone (``b`` is -1), for groups cut into pieces.
    """
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        group = np.cumsum(np.concatenate([[0], (np.diff(rows["bucket"]) != 0) | (np.diff(rows["piece"]) != 0)]))
        signature = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
        node, bucket, pieces = (rows[c].to_numpy() for c in ("node", "bucket", "pieces"))
        alone, todo, leaders = np.ones(len(rows), bool), np.arange(len(rows)), []
        best, nearest = np.zeros(len(rows)), np.full(len(rows), -1)
        while len(todo):
            free = todo[alone[todo]]
            groups, at = np.unique(group[free], return_index=True)
            leaders.append(free[at])
            todo = todo[np.isin(group[todo], groups)]
            leader = free[at][np.searchsorted(groups, group[todo])]
            same = np.where(todo == leader, 0, (signature[todo] == signature[leader]).mean(axis=1))
            alone[free[at]] = False
            alone[todo[same >= ALIKE]] = False
            nearer = (same >= ALIKE) & (same > best[todo])
            best[todo[nearer]], nearest[todo[nearer]] = same[nearer], leader[nearer]
            todo = todo[np.isin(group[todo], group[todo[alone[todo]]])]
        led = np.flatnonzero(nearest >= 0)
        lone = np.concatenate(leaders)
        lone = lone[pieces[lone] > 1]
        pairs = pd.DataFrame({"bucket": bucket[led], "a": node[nearest[led]], "b": node[led]})
        return pd.concat([pairs, pd.DataFrame({"bucket": bucket[lone], "a": node[lone], "b": -1})])

    yield from map(link, _whole_groups(batches))


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sorted rows again, cut only between groups (bucket and piece)."""
    held: pd.DataFrame | None = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        last = (rows["bucket"] == rows["bucket"].iloc[-1]) & (rows["piece"] == rows["piece"].iloc[-1])
        held = rows[last].reset_index(drop=True)
        if not last.all():
            yield rows[~last].reset_index(drop=True)
    if held is not None:
        yield held


def bin_sketch(bag: np.ndarray) -> np.ndarray:
    """One byte per bin: the least of the bag's hashes that fall into it, 0 if none.

    Repeats of a window count as further elements, so two sketches agree in about
    as many of the bins in use as their bags overlap.
    """
    bag = np.sort(bag).astype(np.uint64)
    first = np.flatnonzero(np.concatenate([[True], np.diff(bag) != 0])[: len(bag)])
    copy = np.arange(len(bag)) - np.repeat(first, np.diff(np.append(first, len(bag))))
    drawn = mix(bag + copy.astype(np.uint64) * _STEP)
    least = np.full(BINS, np.iinfo(np.uint64).max)
    np.minimum.at(least, (drawn % np.uint64(BINS)).astype(np.int64), drawn >> np.uint64(9))
    return np.where(least == np.iinfo(np.uint64).max, 0, 1 + least % np.uint64(255)).astype(np.uint8)


def _sketch_bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        bags = [np.frombuffer(b, np.uint32) for b in batch["bag"]]
        yield batch[["node", "signature", "bands"]].assign(sketch=[bin_sketch(b).tobytes() for b in bags])


def likely_overlap(sketch: np.ndarray, windows: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Estimated overlap of the pairs (i, j); 0 where it is over four standard
    deviations (and one bin) below the threshold."""
    found = np.zeros(len(i))
    for at in range(0, len(i), 10_000):
        x, y = i[at : at + 10_000], j[at : at + 10_000]
        used = np.count_nonzero(sketch[x] | sketch[y], axis=1)
        share = (np.count_nonzero(sketch[x] == sketch[y], axis=1) - (BINS - used)) / used
        # Bins in use are a sample of all windows of a pair at the threshold.
        seen = np.minimum(used / ((windows[x] + windows[y]) / (1 + SIMILARITY)), 1)
        error = 4 * np.sqrt(SIMILARITY * (1 - SIMILARITY) / used * (1 - seen)) + 1 / used
        found[at : at + 10_000] = np.where(share >= SIMILARITY - error, share, 0)
    return found


def _alike_pairs(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group (bucket and piece) that look alike and are of
    different components, most alike first: texts that ``seek`` against those
    ``sought``."""
    signature = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
    sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
    node, windows, root, seek, sought, largest = (rows[c].to_numpy() for c in ("node", "windows", "root", "seek", "sought", "largest"))
    cuts = np.flatnonzero((np.diff(rows["bucket"]) != 0) | (np.diff(rows["piece"]) != 0)) + 1
    for at in np.split(np.arange(len(rows)), cuts):
        x, y = at[seek[at]], at[sought[at]]
        same = np.zeros((len(x), len(y)), np.uint8)
        for place in signature.T:
            same += place[x, None] == place[y]
        # Two texts that both seek meet twice; the lesser one's search counts.
        apart = (root[x, None] != root[y]) & (largest[y] | (node[x, None] < node[y]))
        i, j = np.nonzero((same >= ALIKE * signature.shape[1]) & apart)
        i, j = x[i], y[j]
        overlap = likely_overlap(sketch, windows, i, j)
        order = np.argsort(-overlap, kind="stable")[: np.count_nonzero(overlap)]
        yield i[order], j[order]


def _find_alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows that look like one of another component in their group."""
    for rows in _whole_groups(batches):
        found = [np.concatenate(pair) for pair in _alike_pairs(rows)]
        yield rows.iloc[np.unique(np.concatenate(found))].drop(columns=["signature", "sketch"])


def _join_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Similar pairs that join the components of each group: fewer than it has rows.

    A pair that shares several bands is compared in the first of them.
    """
    for rows in _whole_groups(batches):
        bags = [tell_copies(np.frombuffer(b, np.uint32)) for b in rows["bag"]]
        bands, bucket, node = np.stack(rows["bands"].to_list()), rows["bucket"].to_numpy(), rows["node"].to_numpy()
        out = []
        for i, j in _alike_pairs(rows):
            first = np.argmax(bands[i] == bands[j], axis=1)
            here = bands[i, first] == bucket[i]
            # Each component points to one that it was joined to, or to itself.
            joined = {root: root for root in rows["root"]} if here.any() else {}
            of = rows["root"].to_numpy()
            for x, y in zip(i[here], j[here], strict=True):
                a, b = _top(joined, of[x]), _top(joined, of[y])
                if a != b and similar(bags[x], bags[y]):
                    joined[a] = b
                    out.append((min(node[x], node[y]), max(node[x], node[y])))
        yield pd.DataFrame(out, columns=["a", "b"], dtype=np.int64)


def _top(joined: dict[int, int], name: int) -> int:
    while joined[name] != name:
        joined[name] = name = joined[joined[name]]
    return name


def _blocks(members: DataFrame) -> DataFrame:
    """Members (bucket, node, windows, root) of buckets with several components, dealt to blocks.

    Pairs within the largest component, often most of a bucket, need no search.
    Its other texts seek, and all are sought.  Either side is cut into parts of
    about ``PIECE``, and every part of one meets every part of the other in a block
    (``piece``).  While few texts seek, the rows stay below twice the members.
    """
    parts = members.groupBy("bucket", "root").agg(F.sum(1 + F.floor(F.col("windows") / LONG)).alias("n"))
    mixed = parts.groupBy("bucket").agg(F.sum("n").alias("size"), F.max(F.struct("n", "root")).alias("top")).where("top.n < size")
    mixed = mixed.select(
        "bucket",
        F.col("top.root").alias("top"),
        F.ceil((F.col("size") - F.col("top.n")) / PIECE).alias("across"),
        F.ceil(F.col("size") / PIECE).alias("down"),
    )
    rows = members.join(mixed, "bucket").withColumn("largest", F.col("root") == F.col("top"))
    rows = rows.withColumn("i", F.pmod(F.xxhash64("node", "bucket"), "across")).withColumn("j", F.pmod(F.xxhash64("bucket", "node"), "down"))
    block = lambda i, j, seek, sought: F.struct((i * F.col("down") + j).alias("piece"), seek.alias("seek"), sought.alias("sought"))
    as_sought = F.transform(F.sequence(F.lit(0), F.col("across") - 1), lambda i: block(i, F.col("j"), ~F.col("largest") & (i == F.col("i")), F.lit(True)))
    elsewhere = F.filter(F.sequence(F.lit(0), F.col("down") - 1), lambda j: ~F.col("largest") & (j != F.col("j")))
    as_seeking = F.transform(elsewhere, lambda j: block(F.col("i"), j, F.lit(True), F.lit(False)))
    columns = ["bucket", "node", "windows", "root", "largest"]
    return rows.select(*columns, F.explode(F.concat(as_sought, as_seeking)).alias("at")).select(*columns, "at.*")


def _bridges(members: DataFrame, sketches: DataFrame, bags: DataFrame, roots: DataFrame) -> DataFrame:
    """Similar pairs of nodes that join components which share a band."""
    members = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    blocks = _blocks(members)
    together = lambda rows: rows.repartition("bucket", "piece").sortWithinPartitions("bucket", "piece")
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in blocks.schema)
    alike = together(blocks.join(sketches.drop("bands"), "node").select(*blocks.columns, "signature", "sketch"))
    alike = stored(alike.mapInPandas(_find_alike, schema), "alike-texts")
    wanted = alike.select("node").distinct()
    found = keep_likely(bags, "node", wanted).join(keep_likely(sketches, "node", wanted), "node")
    return together(alike.join(found, "node")).mapInPandas(_join_components, "a long, b long").distinct()


def _candidates(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Distinct pairs of nodes that look alike in some band: enough to link most
    texts of a group, not all pairs there are."""
    pairs = None
    while True:
        sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        pieces = F.ceil(F.col("size") / PIECE).cast("int")
        rows = members.join(sizes, "bucket").join(signatures, "node")
        rows = rows.select("bucket", pieces.alias("pieces"), F.pmod(F.xxhash64("node", "bucket"), pieces).cast("int").alias("piece"), "node", "signature")
        # Every other bucket counts from the far end, which gives other leaders.
        turn = F.when(F.col("bucket") % 2 == 0, F.xxhash64("node")).otherwise(-F.xxhash64("node"))
        rows = rows.repartition("bucket", "piece").sortWithinPartitions("bucket", "piece", turn)
        found = stored(rows.mapInPandas(_compare_with_leaders, "bucket long, a long, b long"), "alike")
        new = found.where("b >= 0").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        pairs = new if pairs is None else pairs.union(new)
        # Leaders of a bucket that was cut into pieces meet in the next pass,
        # unless the texts of the bucket are so unlike that leading them is no help.
        leaders = found.where("b < 0").select(F.col("a").alias("node"), "bucket")
        before = sizes.where(F.col("size") > PIECE)
        fewer = leaders.groupBy("bucket").agg(F.count("*").alias("left")).join(before, "bucket").where("left * 2 <= size").select("bucket")
        members = stored(leaders.join(fewer, "bucket"), "leaders")
        if members.isEmpty():
            return pairs.distinct()


def tell_copies(bag: np.ndarray) -> np.ndarray:
    """The sorted bag as a set: repeats of a window count as further elements."""
    first = np.flatnonzero(np.concatenate([[True], np.diff(bag) != 0])[: len(bag)])
    copy = np.arange(len(bag)) - np.repeat(first, np.diff(np.append(first, len(bag))))
    return (bag.astype(np.uint64) << np.uint64(32)) | copy.astype(np.uint64)


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity: shared over all elements."""
    x, y = (x, y) if len(x) < len(y) else (y, x)
    if not len(x) or len(x) < SIMILARITY * len(y):
        return False
    shared = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
    return bool(shared >= SIMILARITY * (len(x) + len(y) - shared))


def _overlap(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep pairs whose bags are similar."""
    read = lambda bag: tell_copies(np.frombuffer(bag, np.uint32))
    for batch in batches:
        keep = [similar(read(x), read(y)) for x, y in zip(batch["x"], batch["y"], strict=True)]
        yield batch.loc[np.array(keep, bool), ["a", "b"]]


def _similar(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs of nodes whose bags of windows are similar enough."""
    left = keep_likely(bags, "node", pairs.select("a")).select(F.col("node").alias("a"), F.col("bag").alias("x"))
    right = keep_likely(bags, "node", pairs.select("b")).select(F.col("node").alias("b"), F.col("bag").alias("y"))
    both = pairs.join(right, "b").join(left, "a")
    return both.select("a", "b", "x", "y").mapInPandas(_overlap, "a long, b long")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node of the edges (a, b): the component's least node.

    Each pass renames every node to its least neighbour and keeps the edges
    between different names, until none is left.
    """
    edges = stored(edges.select("a", "b"), "links")
    roots = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("root", F.col("node"))
    roots = stored(roots, "roots")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        least = stored(both.groupBy(F.col("a").alias("root")).agg(F.least(F.col("root"), F.min("b")).alias("to")), "least")
        renamed = stored(roots.join(least, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots")
        left = edges.join(least.select(F.col("root").alias("a"), F.col("to").alias("x")), "a")
        left = left.join(least.select(F.col("root").alias("b"), F.col("to").alias("y")), "b")
        left = stored(left.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        drop_stored(edges, least, roots)
        edges, roots = left, renamed
    drop_stored(edges)
    return roots


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``key`` and ``group_id``, the least key of its
    group.

    Texts whose five-word windows overlap by 0.8 or more (weighted Jaccard) are
    linked, and chains of links form one group.  Case, punctuation and spacing
    do not matter.  Texts without words only group with equal ones; null counts
    as empty.  A row without key has a group like any other; a group none of
    whose rows has a key has a null id.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = stored(rows.mapInPandas(_read_texts, f"key {kind}, digest binary, windows int, bands array<long>, signature binary, bag binary"), "bags")
    look = [F.first(c).alias(c) for c in ("windows", "bands", "signature")]
    nodes = rows.groupBy("digest").agg(F.min("key").alias("least"), F.count("*").alias("size"), *look)
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "bag-nodes")

    # Only texts that share a band with another one matter from here on.
    banded = nodes.select("node", "windows", F.explode("bands").alias("bucket"))
    crowded = stored(banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), "crowded-bands")
    banded = stored(keep_likely(banded, "bucket", crowded).join(crowded, "bucket"), "bands")
    mates = nodes.select("node", "digest", "bands", "signature").join(banded.select("node").distinct(), "node", "left_semi")
    mates = stored(mates, "alike-signatures")
    bags = keep_likely(rows.select("digest", "bag"), "digest", mates.select("digest"))
    bags = bags.groupBy("digest").agg(F.first("bag").alias("bag")).join(mates.select("digest", "node"), "digest")
    bags = stored(bags.select("node", "bag"), "alike-bags")

    tried = stored(_candidates(banded, mates), "alike-pairs")
    links = stored(_similar(tried, bags), "links")
    roots = connected_components(links)
    sketches = mates.join(bags, "node").mapInPandas(_sketch_bags, "node long, signature binary, bands array<long>, sketch binary")
    sketches = stored(sketches, "alike-sketches")
    bridges = stored(_bridges(banded, sketches, bags, roots), "links")
    drop_stored(crowded, banded, mates, tried, bags, sketches)
    if not bridges.isEmpty():
        drop_stored(roots)
        roots = connected_components(links.union(bridges))
    members = nodes.select("digest", "node", "least", "size").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = members.groupBy("root").agg(F.min("least").alias("group_id"), F.sum("size").alias("n")).where("n > 1")
    shared = members.join(groups, "root").select("digest", "group_id", F.lit(True).alias("shared"))
    out = rows.select("key", "digest").join(shared, "digest", "left")
    return out.select(F.col("key").alias(key), F.when(F.col("shared"), F.col("group_id")).otherwise(F.col("key")).alias("group_id"))


def drop_near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group; other rows all stay."""
    row = free_name(docs, "_row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-docs")
    kept = near_duplicate_groups(numbered, text, row).where(F.col(row) == F.col("group_id")).select(row)
    return numbered.join(kept, row, "left_semi").drop(row)
