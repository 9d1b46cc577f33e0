"""A left join of two streams that arrive in any order, kept exact with state.

Parents (calls, movements) and children (durations, container lines) arrive
as two streams in any order and any batch sizes.  A watermark-based
stream-stream outer join would have to give up on late children; instead:

* Spark's stream-stream inner join keeps the rows of both sides in its state
  and emits every (parent, child) pair once, when the later of the two arrives,
  so a micro-batch costs what it brings, not what came before;
* every parent is also written once on its own, as it arrives;
* readers leave out the lone copies of parents whose key has a pair, so a
  parent that first appeared without children is superseded once they arrive;
* the file sink's commit log makes every micro-batch land exactly once across
  failures and restarts, and the state is checkpointed with it.

The state lies in RocksDB, on the executors' disks, because it grows with all
rows ever seen.  The fact projection (date parsing, flags, ...) is applied by the
batch operators of ``operators.facts`` when the rows are read.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from portflow.operators import facts
from portflow.session import session_setting
from portflow.sources.tables import (
    CALL_TIME_COLUMNS,
    CARGO_MOVE_COLUMNS,
    CONTAINER_LINE_COLUMNS,
    PORT_CALL_COLUMNS,
)

#: State on disk, in one store for each shuffle partition instead of four, and one bound on the memory of all
#: stores in an executor.  A join that was begun with four stores goes on with them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
#: Tells a pair from the lone copy of its parent.
PAIRED = "_paired"


@dataclass(frozen=True)
class KeyedJoin:
    """A parent/child left join: key, both sides' columns, and the fact projection
    applied to joined rows (parent columns plus the child's own columns)."""

    key: str
    parent_columns: list[str]
    child_columns: list[str]
    project: Callable[[DataFrame], DataFrame]

    @property
    def own_child_columns(self) -> list[str]:
        return [c for c in self.child_columns if c not in self.parent_columns]


def _cargo_projection(joined: DataFrame) -> DataFrame:
    flagged = joined.withColumn("carga_conteinerizada", facts.container_flag("carga_geral_acondicionamento"))
    return flagged.select(*facts.cargo_projection())


BERTHING = KeyedJoin("id_atracacao", PORT_CALL_COLUMNS, CALL_TIME_COLUMNS, facts.berthing_projection)
CARGO = KeyedJoin("id_carga", CARGO_MOVE_COLUMNS, CONTAINER_LINE_COLUMNS, _cargo_projection)


def _source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def start_keyed_join(
    spark: SparkSession,
    spec: KeyedJoin,
    parent_dir: str,
    child_dir: str,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stateful join over two Parquet folders that receive new files.

    ``root`` holds the joined rows and the checkpoint (progress and state).
    """
    parent_schema = spark.read.parquet(parent_dir).select(*spec.parent_columns).schema
    child_schema = spark.read.parquet(child_dir).select(*spec.child_columns).schema
    parents = _source(spark, parent_dir, parent_schema, max_files_per_trigger)
    children = _source(spark, child_dir, child_schema, max_files_per_trigger).select(spec.key, *spec.own_child_columns)
    pairs = parents.join(children, spec.key).withColumn(PAIRED, F.lit(True))
    alone = parents.withColumn(PAIRED, F.lit(False))
    writer = (
        pairs.unionByName(alone, allowMissingColumns=True)
        .writeStream.format("parquet")
        .option("path", os.path.join(root, "joined"))
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with ExitStack() as settings:
        for name, value in STATE_SETTINGS.items():
            settings.enter_context(session_setting(spark, name, value))
        return writer.start()


def read_joined(
    spark: SparkSession, spec: KeyedJoin, root: str, parent_schema: T.StructType, child_schema: T.StructType
) -> DataFrame:
    """The fact built so far: all pairs, and the parents whose key has none."""
    own = [child_schema[c] for c in spec.own_child_columns]
    schema = T.StructType([*parent_schema.fields, *own, T.StructField(PAIRED, T.BooleanType())])
    rows = spark.read.schema(schema).parquet(os.path.join(root, "joined"))
    pairs, alone = rows.where(F.col(PAIRED)), rows.where(~F.col(PAIRED))
    joined = pairs.unionByName(alone.join(pairs.select(spec.key).distinct(), spec.key, "left_anti"))
    return spec.project(joined.drop(PAIRED))
