"""Stored tables that change in one step.

A snapshot table is a list of layers, each a folder of Parquet files that is written once
and never altered.  A small numbered file names the layers that make up the table.
Writing a layer changes nothing for readers; naming it does.  So readers never see
half-written rows, and a job that stops midway leaves the table as it was.

What a key's rows in several layers mean is up to the table's ``merge``: the newest
layer's rows replace older ones (``newest``), the greatest row stays (``greatest``), or
numbers add up (``added``).  Small layers are merged as they pile up, so that the cost of
reading and writing doesn't grow with the number of writes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Layers that a table may have before small ones are merged.
MOST_LAYERS = 8


def newest(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """All rows of the newest layer that has any of their key; keys are not null."""

    def merge(rows: DataFrame) -> DataFrame:
        last = rows.groupBy(*keys).agg(F.max("layer").alias("layer"))
        return rows.join(last, [*keys, "layer"], "left_semi")

    return merge


def greatest(keys: Sequence[str], order: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """One row per key: the greatest by ``order``, of equal ones the newest."""

    def merge(rows: DataFrame) -> DataFrame:
        row = F.max_by(F.struct(*rows.columns), F.struct(*order, "layer")).alias("row")
        return rows.groupBy(*keys).agg(row).select("row.*")

    return merge


def added(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """One row per key with the sums of all other columns."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in rows.columns if c not in (*keys, "layer")])

    return merge


class SnapshotTable:
    """A stored table with one writer at a time and any number of readers.

    Writes may carry the id of a stream's micro-batch: writing it again replaces what it
    wrote before, and ``read(before=...)`` gives the table without it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path.rstrip("/"), schema, merge
        self._jvm = spark.sparkContext._jvm
        self._files = self._at("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._made: set[str] = set()
        self._retired: list[str] = []

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def _current(self) -> tuple[int, list[dict]]:
        """Number of the newest snapshot, and its layers from old to new."""
        folder = self._at("_snapshots")
        names = [f.getPath().getName() for f in self._files.listStatus(folder)] if self._files.exists(folder) else []
        numbers = [int(name) for name in names if name.isdigit()]
        if not numbers:
            return 0, []
        source = self._files.open(self._at(f"_snapshots/{max(numbers)}"))
        try:
            return max(numbers), json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
        finally:
            source.close()

    def _publish(self, number: int, layers: list[dict]) -> None:
        draft, final = f"_snapshots/_{uuid.uuid4().hex}", f"_snapshots/{number}"
        target = self._files.create(self._at(draft), False)
        target.write(bytearray(json.dumps(layers), "utf-8"))
        target.close()
        if self._files.exists(self._at(final)) or not self._files.rename(self._at(draft), self._at(final)):
            raise RuntimeError(f"{self.path} has another writer")
        self._made.add(final)
        self._remove(f"_snapshots/{number - 2}")

    def _remove(self, name: str) -> None:
        """Delete a file or folder, if this object made it."""
        if name in self._made:
            self._files.delete(self._at(name), True)
            self._made.discard(name)

    def _write(self, rows: DataFrame, layer: int, batch: int | None) -> dict:
        folder = f"layer={layer}/part={uuid.uuid4().hex}"
        self._made.add(folder)
        rows.select(*self.schema.names).write.parquet(f"{self.path}/{folder}")
        return {"layer": layer, "folder": folder, "batch": batch, "bytes": self._files.getContentSummary(self._at(folder)).getLength()}

    def _rows(self, layers: list[dict]) -> DataFrame:
        if not layers:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType([*self.schema.fields, T.StructField("layer", T.IntegerType())])
        folders = [f"{self.path}/{x['folder']}" for x in layers]
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).select(*schema.names)
        return (self.merge(rows) if len(layers) > 1 else rows).select(*self.schema.names)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Add a layer.  A key's rows are merged with those of other layers, not within it."""
        number, layers = self._current()
        layer = max((x["layer"] for x in layers), default=0) + 1
        kept = [x for x in layers if batch is None or x["batch"] != batch]
        self._publish(number + 1, [*kept, self._write(rows, layer, batch)])

    def read(self, before: int | None = None) -> DataFrame:
        """The rows as they are now, or without the micro-batches from ``before`` on."""
        return self._rows([x for x in self._current()[1] if before is None or x["batch"] < before])

    def written(self, batch: int) -> DataFrame:
        """The rows that a micro-batch wrote, as long as it is the last."""
        return self._rows([x for x in self._current()[1] if x["batch"] == batch])

    def compact(self, before: int | None = None) -> None:
        """Merge the newest layers if there are many, without those of micro-batches from
        ``before`` on.  An older layer joins in unless it is over twice their size, so a row is
        rewritten few times however long the table lives.

        Replaced folders that this object wrote are deleted at its next merge, when
        readers have moved on; those of earlier runs stay until someone removes them."""
        number, layers = self._current()
        done = [x for x in layers if before is None or x["batch"] < before]
        if len(done) <= MOST_LAYERS:
            return
        first = len(done) - 2
        while first and done[first - 1]["bytes"] <= 2 * sum(x["bytes"] for x in done[first:]):
            first -= 1
        old = done[first:]
        merged = self._write(self._rows(old), old[-1]["layer"], old[-1]["batch"])
        self._publish(number + 1, [*done[:first], merged, *layers[len(done) :]])
        for folder in self._retired:
            self._remove(folder)
        self._retired = [x["folder"] for x in old]
