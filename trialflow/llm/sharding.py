"""Shards of near-equal bytes, tokens and rows by vector bin packing.

Equal texts form groups that stay together.  A group goes to the shard where the
dot product of its (bytes, tokens, rows) with the capacity left is highest.
Groups too small to matter one by one are hashed into a fixed number of parcels,
which are placed like groups.  So the sums that reach the driver are as many at
any input size.  Only a group that fits in no shard is split.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialflow.llm.tables import stored
from trialflow.operators.ordered import number_rows

#: Parcels per shard.  A group of more than an average parcel is placed by itself.
PARCELS_PER_SHARD = 256
#: Slices per shard that a group would fill: each of its rows has one by its key.
#: They are numbered in parallel, and placed one by one if the group is split.
SLICES = 64


def pack_vectors(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each vector (rows of ``sizes``), heaviest first, each into the
    shard with room whose remaining capacity has the highest dot product with
    it.  A shard without room in some dimension takes none until all are full
    there."""
    sizes = sizes / np.maximum(sizes.sum(axis=0), 1e-12) * shards
    left = np.ones((shards, sizes.shape[1]))
    out = np.zeros(len(sizes), np.int32)
    for i in np.argsort(-sizes.max(axis=1), kind="stable"):
        room = np.min(left - sizes[i], axis=1)
        fits = room >= 0
        best = np.argmax(np.where(fits, left @ sizes[i], -np.inf)) if fits.any() else np.argmax(room)
        left[best] -= sizes[i]
        out[i] = best
    return out


def assign_shards(docs: DataFrame, shards: int = 16, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``shard`` and
    ``slot`` (position in the shard from 0) of every row.

    Equal texts share a shard unless they have more bytes, tokens or rows than
    one shard's part of all.  Null texts have no bytes and form one group with the
    empty ones.  Repeated rows and null keys each get a slot.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    n_parcels = shards * PARCELS_PER_SHARD
    rows = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        (F.length(body) - F.length(F.replace(body, F.lit(" "), F.lit(""))) + 1).cast("long").alias("tokens"),
        F.xxhash64(body).alias("group"),
    )
    rows = stored(rows, "shard-rows")
    size = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*size).first()
    # The shards that a group would fill.  At most 3 * n_parcels groups exceed a parcel.
    fills = F.greatest(*[F.col(c) * float(shards) / (total[c] or 1) for c in ("bytes", "tokens", "rows")])
    large = rows.groupBy("group").agg(*size).select("group", fills.alias("fills")).where(F.col("fills") > 1 / PARCELS_PER_SHARD)
    large = [(r["group"], n_parcels + i, math.ceil(r["fills"] * SLICES), r["fills"] > 1) for i, r in enumerate(large.orderBy("group").collect())]
    own = docs.sparkSession.createDataFrame(large, "group long, own int, slices int, split boolean")
    slices = F.coalesce("slices", F.lit(1))
    rows = rows.join(F.broadcast(own), "group", "left").select(
        "key",
        "size",
        "text_crc32",
        "tokens",
        F.coalesce("own", F.pmod("group", F.lit(n_parcels)).cast("int")).alias("parcel"),
        F.pmod(F.xxhash64("key", F.lit(1)), slices).cast("int").alias("slice"),
        F.coalesce("split", F.lit(False)).alias("split"),
    )
    rows = rows.withColumn("part", F.when(F.col("split"), F.col("slice")).otherwise(0))
    parts = rows.groupBy("parcel", "part").agg(*size).orderBy("parcel", "part").toPandas()  # bounded by the parameters
    totals = parts[["bytes", "tokens", "rows"]].to_numpy(float)
    parts["shard"] = pack_vectors(totals, shards) if len(parts) else np.zeros(0, np.int32)
    plan_type = T.StructType([T.StructField(c, T.IntegerType()) for c in ("parcel", "part", "shard")])
    plan = docs.sparkSession.createDataFrame([tuple(map(int, r)) for r in parts[["parcel", "part", "shard"]].to_numpy()], plan_type)
    placed = rows.join(F.broadcast(plan), ["parcel", "part"])  # its size is fixed by the parameters
    # Runs of a shard, numbered one by one and put end to end.
    placed = placed.withColumn("run", F.col("parcel").cast("long") * (SLICES * shards + 1) + F.col("slice"))
    return number_rows(placed, ["shard"], "run", ["key"], "slot").select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot")
