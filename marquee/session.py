"""Session helpers and the stage store.

Multi-step jobs (splits, model fits, sweeps) cut their lineage by writing each
stage as Parquet under the shared folder that ``spark.checkpoint.dir`` names.
A stage is keyed by the job, a fingerprint of its input files and its
parameters, so a job that stops part way resumes from the stages it already
wrote, and a job rerun on the same inputs reuses them.

Stages are committed by writing a marker file after the Parquet write
succeeds.  A failed attempt leaves an uncommitted folder that is never read
and never deleted (the library only ever removes what it made in the same
run, and it does not need to remove anything).
"""

from __future__ import annotations

import hashlib
import importlib.resources
import json
import tempfile
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

_WORK_SUBDIR = "marquee-stages"


def build_session(app_name: str = "marquee", master: str | None = None,
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings these jobs are written for.

    Adaptive execution re-plans joins at run time (small effect tables become
    broadcasts once their real size is known, skewed partitions of popular
    movies are split) and coalesces small shuffle partitions.  Streams keep their
    state in RocksDB and save only what a batch changed.
    ``checkpoint_dir`` (``spark.checkpoint.dir``) is where multi-step jobs
    write their stages; it is fixed when the session starts.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for written stages: ``spark.checkpoint.dir``.

    The setting is read, never changed (it is fixed when the session
    starts).  Without it, the folder the context checkpoints to is used.  On a
    cluster one of the two is required, because a machine-local folder is not
    visible to other executors and does not survive their loss; in local mode
    a temporary folder is made once per application and used as the
    checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running marquee jobs")
        root = _LOCAL_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="marquee-work-"))
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, jpath = _hadoop_fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically: to a unique name, then rename."""
    fs, jpath = _hadoop_fs(spark, path)
    tmp = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, jpath) and not fs.exists(jpath):
        raise OSError(f"could not commit {path}")


def input_fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash of the files under ``paths``: names, sizes and modification times."""
    parts = []
    for p in sorted(paths):
        fs, jpath = _hadoop_fs(spark, p)
        if not fs.exists(jpath):
            parts.append(f"{p}:missing")
            continue
        it = fs.listFiles(jpath, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


_CODE_FINGERPRINT: list[str] = []


def code_fingerprint() -> str:
    """Hash of this package's source, in a folder or a zip, so stages written by other code are never reused."""
    if not _CODE_FINGERPRINT:
        digest = hashlib.sha1()

        def add(folder, prefix: str) -> None:
            for entry in sorted(folder.iterdir(), key=lambda e: e.name):
                if entry.is_dir():
                    add(entry, f"{prefix}{entry.name}/")
                elif entry.name.endswith(".py"):
                    digest.update(f"{prefix}{entry.name}".encode())
                    digest.update(entry.read_bytes())

        add(importlib.resources.files("marquee"), "")
        _CODE_FINGERPRINT.append(digest.hexdigest()[:16])
    return _CODE_FINGERPRINT[0]


class StageStore:
    """Committed Parquet stages of one job run, reusable after a restart."""

    def __init__(self, spark: SparkSession, job: str, inputs: Iterable[str] = (), params: dict | None = None,
                 root: str | None = None):
        self.spark = spark
        key = json.dumps({"inputs": input_fingerprint(spark, list(inputs)), "params": params or {},
                          "code": code_fingerprint()}, sort_keys=True, default=str)
        digest = hashlib.sha1(key.encode()).hexdigest()[:16]
        self.base = f"{root or work_root(spark)}/{_WORK_SUBDIR}/{job}-{digest}"

    def path_of(self, name: str) -> str | None:
        marker = f"{self.base}/{name}/_COMMITTED"
        if path_exists(self.spark, marker):
            return f"{self.base}/{name}/{read_text_file(self.spark, marker).strip()}"
        return None

    def has(self, name: str) -> bool:
        return self.path_of(name) is not None

    def parquet(self, name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
        """Read stage ``name`` if committed, else build, write and commit it."""
        done = self.path_of(name)
        if done is None:
            attempt = f"attempt-{uuid.uuid4().hex[:12]}"
            path = f"{self.base}/{name}/{attempt}"
            writer = build().write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
            write_text_file(self.spark, f"{self.base}/{name}/_COMMITTED", attempt)
            done = path
        return self.spark.read.parquet(done)

    def clustered(self, name: str, key: str, buckets: int, build: Callable[[], DataFrame]) -> DataFrame:
        """A stage bucketed by ``key``, as an external table: what groups or orders its rows by that key moves none.

        ``build`` gives the rows, already hashed by ``key`` into ``buckets`` partitions, so that each bucket is one file.
        The key is stored under a name of its own, as only a renamed column keeps its buckets through a union.
        """
        stored = f"{key}_bucketed"
        table = lambda path: f"marquee_{hashlib.sha1(path.encode()).hexdigest()[:20]}"
        done = self.path_of(name)
        if done is None:
            attempt = f"attempt-{uuid.uuid4().hex[:12]}"
            done = f"{self.base}/{name}/{attempt}"
            build().withColumnRenamed(key, stored).write.format("parquet").bucketBy(buckets, stored).option("path", done).saveAsTable(table(done))
            write_text_file(self.spark, f"{self.base}/{name}/_COMMITTED", attempt)
        elif not self.spark.catalog.tableExists(table(done)):  # written by an earlier session
            columns = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in self.spark.read.parquet(done).schema)
            self.spark.sql(f"CREATE TABLE {table(done)} ({columns}) USING parquet CLUSTERED BY (`{stored}`) INTO {buckets} BUCKETS "
                           f"LOCATION '{done}'")
        return self.spark.table(table(done)).withColumnRenamed(stored, key)

    def value(self, name: str, compute: Callable[[], object]) -> object:
        """A small JSON value (a mean, a chosen lambda) kept beside the stages."""
        marker = f"{self.base}/{name}.json"
        if path_exists(self.spark, marker):
            return json.loads(read_text_file(self.spark, marker))
        value = compute()
        write_text_file(self.spark, marker, json.dumps(value))
        return value
