"""Writing and reading back the tables that jobs store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialflow import schema as S
from trialflow.operators.sessions import materialize, temporary_steps
from trialflow.sources.snapshots import SnapshotTable, newest


def write_samples(samples: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store sample rows as Parquet, one folder per run.

    A rebalance on the run lets adaptive execution pack small runs together
    and split a very large run over several tasks, so the table gets few,
    evenly sized files; sorting inside each task keeps one open file.
    """
    (
        samples.hint("rebalance", "run_id")
        .sortWithinPartitions("run_id", "seq")
        .write.mode(mode)
        .partitionBy("run_id")
        .parquet(path)
    )


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.SAMPLES).parquet(path).select(*S.SAMPLE_COLUMNS)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    return spark.read.schema(df.schema).parquet(path)


class KeyedStore:
    """A stored table whose rows are replaced key by key (such as run by run), in one step.

    ``keys`` are never null.  Readers see the rows before or after a change, never a mix,
    and a change that stops midway leaves the table as it was."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]):
        self.spark, self.keys, self.columns = spark, list(keys), schema.names
        self._table = SnapshotTable(spark, path, T.StructType([*schema.fields, T.StructField("gone", T.BooleanType())]), newest(*keys))

    def read(self) -> DataFrame:
        return self._table.read().where("not gone").select(*self.columns)

    def update(self, rows: DataFrame, complete: bool = False) -> bool:
        """Replace the rows of every key in ``rows``; if ``complete``, other keys go.

        Only keys whose rows differ from the stored ones are written.  Returns whether
        there were any, so the same rows again change nothing."""
        rows = rows.select(*self.columns)
        digest = lambda df: df.groupBy(*self.keys).agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*self.columns)).alias("digest"))
        new, old = digest(rows), digest(self.read())
        changed = new.join(old, [*self.keys, "n", "digest"], "left_anti").select(*self.keys, F.lit(False).alias("gone"))
        if complete:
            changed = changed.unionByName(old.join(new, self.keys, "left_anti").select(*self.keys, F.lit(True).alias("gone")))
        with temporary_steps(self.spark):
            changed = materialize(changed)
            if changed.isEmpty():
                return False
            self._table.compact()
            # Keys that go have no rows; the others', often few, are sent to the rows.
            kept = rows.join(changed.where("not gone"), self.keys)
            self._table.append(kept.unionByName(changed.where("gone"), allowMissingColumns=True))
        return True


def sample_store(spark: SparkSession, path: str) -> KeyedStore:
    """Sample rows that are replaced by whole runs."""
    return KeyedStore(spark, path, S.SAMPLES, S.RUN)
