"""Mixing text sources to target weights by a low-discrepancy schedule.

The training order is a sequence of slots, each filled by a block of words from
one source.  Slot ``i`` has the point ``i * golden ratio mod 1``; the source whose
share of the cumulative weights holds that point gets the slot.  Such points
spread so evenly that every stretch of the schedule has nearly the wanted mix.
The documents of a source are shuffled and laid end to end, repeated as often as
its target asks, and cut into as many equal blocks as the source has slots.

Everything runs in Spark's own functions.  A source with a large share of all rows is
laid out in many pieces of its shuffled order, so that no task holds it whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialflow.llm.tables import stored
from trialflow.operators.ordered import carry_last, number_rows

WORD = r"[^\x20\x09-\x0D]+"
#: Points are whole multiples of 1 / POINTS; STEP is POINTS / golden ratio, rounded
#: to an odd number, so each of the points comes once before any repeats.
POINTS = 1 << 31
STEP = 1_327_217_885
#: Parts of a source's shuffled order, and slots that are ranked in one go.
PARTS = 1024
SLOTS_TOGETHER = 2048


def _source_key(source: str) -> Column:
    """Text that is never null and differs between null and the empty source."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def target_words(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: the words that each source gives to the mix.

    ``sources`` has ``weight`` and ``source_size`` and a row per source.  Together they
    give ``share`` times all words, by weight, but none over ``most`` times its own
    size; what such a source can't give is shared out among the others by weight.
    """
    room = F.col("source_size") * F.lit(most)
    by_room = Window.orderBy(room / F.col("weight"), "key")
    earlier = F.coalesce(F.sum(room).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    # Were all sources with less room full, the others would get this much per weight.
    # It rises up to the first source that doesn't fill up and falls from there.
    levels = sources.withColumn("level", (total - earlier) / open_weight)
    level = F.max("level").over(Window.partitionBy())
    return levels.withColumn("target", F.least(room, level * F.col("weight"))).drop("level")


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """``slot``, ``key`` and ``rank`` (from 0 within the source) of every slot.

    ``sources`` has ``key`` and the ``words`` it gives.  Slots go by the golden-ratio
    points; a source too small for any point gets one more slot at the end.
    """
    spark = sources.sparkSession
    before = F.coalesce(F.sum("words").over(Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("words").over(Window.partitionBy())
    giving = sources.where("words > 0")
    edges = giving.select(F.ceil(before / total * POINTS).cast("long").alias("point"), F.lit(-1).cast("long").alias("slot"), "key")
    # Of sources that start at one point, only the last has any points.
    edges = edges.groupBy("point", "slot").agg(F.max("key").alias("key"))
    points = spark.range(slots).select(
        F.pmod(F.col("id") % POINTS * STEP, F.lit(POINTS)).alias("point"), F.col("id").alias("slot"), F.lit(None).cast("string").alias("key")
    )
    rows = edges.unionByName(points).withColumn("part", F.floor(F.col("point") * PARTS / POINTS))
    held = carry_last(rows, [], "part", ["point", "slot"], "key", "owner").where("slot >= 0").select("slot", F.col("owner").alias("key"))
    held = stored(held, "mix-slots")
    extra = giving.join(held.select("key").distinct(), "key", "left_anti")
    extra = extra.select((F.row_number().over(Window.orderBy("key")) + slots - 1).cast("long").alias("slot"), "key")
    every = held.unionByName(extra).withColumn("part", F.floor(F.col("slot") / SLOTS_TOGETHER))
    return number_rows(every, ["key"], "part", ["slot"], "rank").select("slot", "key", "rank")


def _lay_out(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the columns of ``plan`` (null for sources that it lacks) and ``start``: the words
    before each document in its source's shuffled order."""
    rows = rows.withColumn("part", F.floor(F.pmod("mark", F.lit(1 << 40)) * PARTS / (1 << 40)))
    inside = Window.partitionBy("key", "part").orderBy(F.pmod("mark", F.lit(1 << 40)), "mark", "row").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("key", "part").agg(F.sum("size").alias("words"))
    offsets = parts.select("key", "part", F.coalesce(F.sum("words").over(across), F.lit(0)).alias("offset"))
    rows = rows.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return rows.join(offsets.join(plan, "key", "left"), ["key", "part"]).withColumn("start", F.col("start") + F.col("offset"))


def _pieces() -> Column:
    """Where a laid-out document meets the blocks of its source: ``rank, at, first_word, words``."""
    length = F.col("words") / F.col("blocks")
    edge = lambda block: F.when(block >= F.col("blocks"), F.col("words")).otherwise(F.floor(block * length))

    def in_turn(turn: Column) -> Column:
        begin = F.col("start") + turn * F.col("source_size")
        end = F.least(begin + F.col("size"), F.col("words"))

        def in_block(block: Column) -> Column:
            left, right = F.greatest(begin, edge(block)), F.least(end, edge(block + 1))
            return F.struct(block.alias("rank"), (left - edge(block)).alias("at"), (left - begin).alias("first_word"), (right - left).alias("words"))

        # Blocks around both ends, in case of rounding; those without any word go.
        first, last = F.floor(begin / length) - 1, F.floor(end / length) + 1
        blocks = F.sequence(F.greatest(first, F.lit(0)), F.greatest(F.least(last, F.col("blocks") - 1), first, F.lit(0)))
        return F.filter(F.transform(blocks, in_block), lambda piece: piece["words"] > 0)

    turns = F.sequence(F.lit(0).cast("long"), F.floor((F.col("words") - 1) / F.col("source_size")))
    return F.when((F.col("size") > 0) & (F.col("blocks") > 0), F.flatten(F.transform(turns, in_turn)))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    most: float = 2.0,
    block_words: int = 512,
    seed: int = 0,
    text: str = "text",
    id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Where each document stands in a mix of all sources.

    ``weights`` has ``source`` and ``weight``; the mix takes ``share`` times all words of
    ``docs`` and at most ``most`` times those of a source (see ``target_words``), in
    blocks of about ``block_words``.  Returns a row per document: ``id``, ``mark`` (a
    hash of id and text), ``size`` in words, ``source_size``, ``target`` and ``pieces``,
    an array of ``slot, at, first_word, words``: that many words of the document, from
    ``first_word`` on, stand in the block of that slot, after ``at`` others.

    The same rows and seed always give the same mix.  Null texts have no words.  Null is a
    source like any other.  Repeated rows are documents of their own.  A source
    without a positive weight has the target 0; other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(id).alias("id"),
        F.xxhash64(F.col(id), body, F.lit(seed)).alias("mark"),
        F.regexp_count(body, F.lit(WORD)).cast("long").alias("size"),
        _source_key(source).alias("key"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = stored(rows, "mix-documents")
    shares = weights.where("weight > 0").groupBy(_source_key("source").alias("key")).agg(F.max("weight").cast("double").alias("weight"))
    sizes = rows.groupBy("key").agg(F.sum("size").alias("source_size"))
    plan = target_words(sizes.join(shares, "key"), share, most).withColumn("words", F.round("target").cast("long"))
    plan = stored(plan, "mix-targets")
    total = plan.agg(F.sum("words")).first()[0] or 0
    slots = stored(schedule(plan, -(-total // block_words)), "mix-schedule")

    plan = plan.join(slots.groupBy("key").agg(F.count("*").alias("blocks")), "key", "left").select("key", "target", "words", "blocks")
    laid = _lay_out(rows, sizes.join(plan, "key", "left"))
    document = ["row", "id", "mark", "size", "source_size", "target"]
    pieces = laid.select("key", *document, F.explode_outer(_pieces()).alias("piece"))
    # Documents that the mix leaves out have no slot; ranks below 0 spread them over the tasks.
    pieces = pieces.withColumn("rank", F.coalesce("piece.rank", -1 - F.col("row") % PARTS)).join(slots, ["key", "rank"], "left")
    piece = F.when(F.col("slot").isNotNull(), F.struct("slot", "piece.at", "piece.first_word", "piece.words"))
    found = pieces.groupBy(*document).agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    return found.select(F.col("id").alias(id), "mark", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), "pieces")


def mixed_blocks(docs: DataFrame, mix: DataFrame, seed: int = 0, text: str = "text", id: str = "doc_id") -> DataFrame:
    """The blocks of a mix in full: ``slot`` and its ``text``, words parted by a space.

    ``docs`` and ``seed`` are those that ``mix`` was made from."""
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.xxhash64(F.col(id), body, F.lit(seed)).alias("mark"), body.alias("body")).dropDuplicates(["mark"])
    cut = texts.join(mix.where("size > 0").select("mark", F.explode("pieces").alias("piece")), "mark")
    words = F.slice(F.regexp_extract_all("body", F.lit(WORD), F.lit(0)), (F.col("piece.first_word") + 1).cast("int"), F.col("piece.words").cast("int"))
    parts = cut.select("piece.slot", F.struct("piece.at", F.array_join(words, " ").alias("words")).alias("part"))
    return parts.groupBy("slot").agg(F.array_join(F.sort_array(F.collect_list("part")).getField("words"), " ").alias("text"))
