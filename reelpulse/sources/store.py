"""Result tables that take each micro-batch once and rewrite little of what they hold.

Every writer keeps a ``CommitLog``. A batch first writes its rows into folders
of its own and then adds one small file to the log, which names the folders in
force and the queue positions that the tables now cover. Only that file counts:
a crash before it leaves the tables as they were, and what the batch had written
is replaced or never read.

``DayTable`` holds one folder per day and replaces those of the days that a
batch touches. ``LayeredTable`` is for keys that any batch may touch, such as
devices: a batch writes the rows of its own keys as a new layer on top.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.sources import fs

SEED = -1
# A batch of daily counts is small; more tasks would only cost time.
MOST_WRITERS = 64
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"

# First offset and end of what a batch holds of each queue partition.
Positions = dict[tuple[str, int], tuple[int, int]]


def positions_of(records: DataFrame) -> Positions:
    """The offsets that ``records`` span, one entry per queue partition."""
    spans = records.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    return {(r["topic"], int(r["partition"])): (r["first"], r["last"] + 1) for r in spans.collect()}


class CommitLog:
    """The batches that a set of tables has taken, each committed by one small file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = f"{path.rstrip('/')}/_commits"
        self._last: dict | None = None

    def last(self) -> dict | None:
        """The newest commit. Only the first call looks at the files, as a table has one writer."""
        if self._last is None:
            names = [name for name in fs.child_files(self.spark, self.path) if name.endswith(".json")]
            if names:
                self._last = json.loads(fs.read_text(self.spark, f"{self.path}/{max(names)}"))
        return self._last

    def number(self) -> int | None:
        """Number of the newest batch; ``SEED`` after the seed, None before."""
        last = self.last()
        return last["number"] if last else None

    def has(self, batch_id: int) -> bool:
        number = self.number()
        return number is not None and batch_id <= number

    def state(self, table: str):
        """What the newest commit says about ``table``, or None."""
        return (self.last() or {"tables": {}})["tables"].get(table)

    def add(self, batch_id: int, positions: Positions, tables: dict) -> None:
        """Commit a batch: from now on ``tables`` are in force and ``positions`` are covered."""
        last = self.last() or {"covered": {}, "tables": {}}
        covered = {topic: dict(known) for topic, known in last["covered"].items()}
        for (topic, partition), (_, end) in positions.items():
            own = covered.setdefault(topic, {})
            own[str(partition)] = max(end, own.get(str(partition), 0))
        commit = {"number": batch_id, "covered": covered, "tables": last["tables"] | tables}
        fs.write_text(self.spark, f"{self.path}/{batch_id - SEED:019d}.json", json.dumps(commit))
        self._last = commit

    def not_covered(self, records: DataFrame, positions: Positions) -> DataFrame:
        """``records`` without those below the covered positions.

        A stream that starts anew from saved offsets reads again what was stored
        after the last save. ``positions`` tells whether there is any such record;
        if not, ``records`` is returned as it is.
        """
        covered = (self.last() or {"covered": {}})["covered"]
        ends = [(topic, partition, covered[topic][str(partition)]) for (topic, partition), (first, _) in positions.items()
                if first < covered.get(topic, {}).get(str(partition), 0)]
        if not ends:
            return records
        # one row per queue partition, so it can be broadcast
        known = F.broadcast(self.spark.createDataFrame(ends, "_topic string, _partition int, _end long"))
        joined = records.join(known, (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition")),
                              "left")
        return joined.where(F.col("_end").isNull() | (F.col("offset") >= F.col("_end"))).select(*records.columns)


class DayTable:
    """A table with one folder per day, of which a batch replaces only the days it touches."""

    def __init__(self, log: CommitLog, root: str, name: str, schema: T.StructType, day: str = "date"):
        self.log, self.spark = log, log.spark
        self.name, self.schema, self.day = name, schema, day
        self.path = f"{root.rstrip('/')}/{name}"
        self.columns = [f.name for f in schema.fields]

    def write(self, batch_id: int, rows: DataFrame) -> dict:
        """Write the full rows of some days and return the table's state for the commit."""
        folder = f"{self.path}/batch={batch_id}"
        # Ranges of day and row: a task takes several small days, and a large day is shared out.
        writers = min(MOST_WRITERS, self.spark.sparkContext.defaultParallelism)
        (rows.select(*self.columns).repartitionByRange(writers, self.day, self.columns[0]).write.mode("overwrite")
         .partitionBy(self.day).parquet(folder))
        return (self.log.state(self.name) or {}) | {name: batch_id for name in fs.child_dirs(self.spark, folder)}

    def read(self, days: list[str | None] | None = None) -> DataFrame:
        """The rows in force, of all days or of those given; other folders are not even listed."""
        days_known = self.log.state(self.name) or {}
        if days is not None:
            wanted = {f"{self.day}={_NO_DAY if d is None else d}" for d in days}
            days_known = {name: batch for name, batch in days_known.items() if name in wanted}
        if not days_known:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/batch={batch}/{name}" for name, batch in days_known.items()]
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths).select(*self.columns)


class LayeredTable:
    """A keyed table in layers: the newest layer that has a key holds its row.

    A batch writes the rows of its own keys, so the bytes written follow the keys
    touched and not the table. To keep the layers few, a new layer takes in those
    below it that are not larger; each row is thus rewritten a number of times
    that grows with the logarithm of the table only.
    """

    def __init__(self, log: CommitLog, root: str, name: str, schema: T.StructType, key: tuple[str, ...] = ("id",)):
        self.log, self.spark = log, log.spark
        self.name, self.schema, self.key = name, schema, list(key)
        self.path = f"{root.rstrip('/')}/{name}"
        self.columns = [f.name for f in schema.fields]

    def _layers(self) -> list[list[int]]:
        """Batch and rows of each layer, the oldest first."""
        return self.log.state(self.name) or []

    def _layer(self, batch: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={batch}")

    def _newest(self, layers: list[DataFrame]) -> DataFrame:
        """One row per key, from the last of ``layers`` that has it."""
        if not layers:
            return self.spark.createDataFrame([], self.schema)
        if len(layers) == 1:
            return layers[0]
        rest = [c for c in self.columns if c not in self.key]
        rows = reduce(DataFrame.unionByName, [layer.withColumn("_layer", F.lit(at)) for at, layer in enumerate(layers)])
        newest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*rest), "_layer").alias("_row"))
        return newest.select(*[F.col(c) if c in self.key else F.col(f"_row.{c}").alias(c) for c in self.columns])

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """The rows in force, of all keys or of those in ``keys``, which may repeat."""
        layers = [self._layer(batch) for batch, _ in self._layers()]
        if keys is not None:
            layers = [layer.join(keys.select(*self.key), self.key, "left_semi") for layer in layers]
        return self._newest(layers)

    def write(self, batch_id: int, rows: DataFrame) -> list[list[int]]:
        """Write rows with distinct keys as the top layer and return the table's state for the commit."""
        layers = list(self._layers())
        rows = rows.select(*self.columns).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            size = rows.count()
            taken, total = [], size
            while layers and layers[-1][1] <= total:
                taken.insert(0, layers.pop())
                total += taken[0][1]
            if not size:
                return self._layers()
            merged = self._newest([*[self._layer(batch) for batch, _ in taken], rows])
            merged.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        finally:
            rows.unpersist()
        return [*layers, [batch_id, self._layer(batch_id).count() if taken else size]]
