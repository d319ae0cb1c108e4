"""An append-only changelog table fed by ``foreachBatch``.

Stateful streaming aggregations in update mode emit, per micro-batch, the
new value of every key that changed.  The changelog appends each batch under
``batch=<id>/attempt=<uuid>`` and commits it with a marker named after the
batch id, so a batch replayed after a failure (Spark replays the same
offsets under the same id) is written at most once: a committed id is
skipped, and an uncommitted attempt is never read.  Readers take, per key,
the row of the latest committed batch.

A table with keys is compacted: after every ``compact_every`` batches the
current row of each key is written as a snapshot beside the batches.  The
current state is then read from the last snapshot and the batches since, not
from all batches ever written.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import _hadoop_fs, path_exists, read_text_file, write_text_file


class ChangelogTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str] | None = None, compact_every: int = 20):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.compact_every = compact_every

    def _marker(self, batch_id: int) -> str:
        return f"{self.path}/_commits/{batch_id:020d}"

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        if path_exists(self.spark, self._marker(batch_id)):
            return
        attempt = "a" + uuid.uuid4().hex[:12]
        df.write.mode("errorifexists").parquet(f"{self.path}/batch={batch_id}/attempt={attempt}")
        write_text_file(self.spark, self._marker(batch_id), attempt)
        if self.keys and batch_id - self.snapshot()[0] >= self.compact_every:
            self._compact(batch_id)

    def _marked(self, folder: str, after: int = -1) -> list[tuple[int, str]]:
        """(batch id, text) of the markers in ``folder`` of batches later than ``after``, oldest first."""
        if not path_exists(self.spark, folder):
            return []
        fs, jpath = _hadoop_fs(self.spark, folder)
        names = sorted(st.getPath().getName() for st in fs.listStatus(jpath))
        return [(int(n), read_text_file(self.spark, f"{folder}/{n}").strip()) for n in names if n.isdigit() and int(n) > after]

    def committed(self, after: int = -1) -> list[tuple[int, str]]:
        return self._marked(f"{self.path}/_commits", after)

    def snapshot(self) -> tuple[int, str | None]:
        """The last batch that a snapshot holds, and the snapshot's folder; (-1, None) without one."""
        return max(self._marked(f"{self.path}-snapshots/_commits"), default=(-1, None))

    def _compact(self, batch_id: int) -> None:
        folder = f"{self.path}-snapshots/{batch_id:020d}-{uuid.uuid4().hex[:12]}"
        self._current().write.parquet(folder)
        write_text_file(self.spark, f"{self.path}-snapshots/_commits/{batch_id:020d}", folder)

    def read(self, schema: str | None = None) -> DataFrame:
        """All committed rows, with their ``batch`` id."""
        commits = self.committed()
        if not commits:
            if schema is None:
                raise ValueError(f"no committed batches under {self.path}")
            return self.spark.createDataFrame([], schema)
        # one row per committed batch: bounded by the number of micro-batches
        keep = self.spark.createDataFrame(commits, "batch long, attempt string")
        rows = self.spark.read.option("basePath", self.path).parquet(self.path)
        rows = rows.withColumn("batch", F.col("batch").cast("long")).withColumn("attempt", F.col("attempt").cast("string"))
        return rows.join(F.broadcast(keep), ["batch", "attempt"]).drop("attempt")

    def batch(self, batch_id: int, schema: str) -> DataFrame:
        """The rows of one batch; none if it is not committed."""
        if batch_id < 0 or not path_exists(self.spark, self._marker(batch_id)):
            return self.spark.createDataFrame([], schema)
        attempt = read_text_file(self.spark, self._marker(batch_id)).strip()
        return self.spark.read.schema(schema).parquet(f"{self.path}/batch={batch_id}/attempt={attempt}")

    def _current(self) -> DataFrame:
        """Per key, the row of the latest committed batch (each batch holds a key once), with its ``batch`` id."""
        held, folder = self.snapshot()
        since = self.committed(held)
        parts = [self.spark.read.parquet(folder)] if folder else []
        if since:
            paths = [f"{self.path}/batch={batch}/attempt={attempt}" for batch, attempt in since]
            rows = self.spark.read.option("basePath", self.path).parquet(*paths)
            parts.append(rows.withColumn("batch", F.col("batch").cast("long")).drop("attempt"))
        if not parts:
            raise ValueError(f"no committed batches under {self.path}")
        last = F.max("batch").over(Window.partitionBy(*self.keys))
        return reduce(DataFrame.unionByName, parts).withColumn("_last", last).filter("batch = _last").drop("_last")

    def latest(self) -> DataFrame:
        """The current row of each key."""
        return self._current().drop("batch")
