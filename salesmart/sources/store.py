"""Versioned table storage on plain parquet.

Two layouts, both append-only so a reader never sees a half-written table and
no job ever writes over the version it reads:

* ``SnapshotTable``: every write is a complete new version ``v=<n>``.  The
  current table is the highest version whose write committed (``_SUCCESS``).
  A rerun therefore replaces the table without duplicating rows.
* ``BatchPartitionedTable``: every batch writes only the partitions it
  touched, into ``b=<n>/layer=<base or changes>/<col>=<value>``.  The current
  table takes, per partition value, the newest committed base and the changes
  committed after it, merged by key when read.  So a few corrections don't
  rewrite a large partition.  The newest committed batch number doubles as the
  resume point of a stopped run.
  Replaced copies stay on disk, so read such a table through ``read``, not
  by its folder.

Listing uses the Hadoop FileSystem of the path, so the same code works on
local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def _committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


def _numbered(names: list[str], prefix: str) -> list[int]:
    out = []
    for n in names:
        if n.startswith(prefix) and n[len(prefix):].isdigit():
            out.append(int(n[len(prefix):]))
    return sorted(out)


def committed_runs(spark: SparkSession, folder: str) -> dict[int, str]:
    """Folders of numbered writes that finished, by number."""
    out = {}
    for name in sorted(list_dirs(spark, folder)):
        number = name[2:].split("-")[0]
        if name.startswith("b=") and number.isdigit() and _committed(spark, f"{folder}/{name}"):
            out[int(number)] = f"{folder}/{name}"
    return out


def write_run(df: DataFrame, folder: str, number: int) -> None:
    """Write ``df`` once under a number.

    Does nothing if a write with that number finished; what a killed attempt
    left behind stays unread, and the next attempt takes a new folder.
    """
    spark = df.sparkSession
    if number in committed_runs(spark, folder):
        return
    df.write.mode("errorifexists").parquet(f"{folder}/b={number:06d}-{uuid.uuid4().hex[:8]}")


class SnapshotTable:
    """A table whose every write is a full new version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        nums = _numbered(list_dirs(self.spark, self.path), "v=")
        return [n for n in nums if _committed(self.spark, self._vpath(n))]

    def _vpath(self, n: int) -> str:
        return f"{self.path}/v={n:06d}"

    def current_path(self) -> str | None:
        vs = self.versions()
        return self._vpath(vs[-1]) if vs else None

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version and return its folder."""
        all_nums = _numbered(list_dirs(self.spark, self.path), "v=")
        target = self._vpath((all_nums[-1] + 1) if all_nums else 1)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        cur = self.current_path()
        if cur is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(cur)


class BatchPartitionedTable:
    """A table partitioned by one column whose batches rewrite or change touched partitions.

    Partitions may only be changed in a table that has ``merge``, which leaves
    the rows that count of a partition's base and its changes.

    Its folders may lie within those of a coarser column that follows from it,
    such as months within fiscal years; batches still rewrite the finer ones.
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str, within: str | None = None,
                 merge: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.col = partition_col
        self.within = within
        self.merge = merge
        self._sources: dict[str, list[str]] | None = None  # a base, then its changes
        self._bytes: dict[str, int] = {}
        self._done: list[int] | None = None

    def _bpath(self, n: int) -> str:
        return f"{self.path}/b={n:06d}"

    def _scan(self) -> None:
        """List the committed batches once; later writes keep the map current."""
        sources: dict[str, list[str]] = {}
        done: list[tuple[int, str]] = [
            (n, self._bpath(n)) for n in _numbered(list_dirs(self.spark, self.path), "b=")
            if _committed(self.spark, self._bpath(n))
        ]
        for retry in sorted(d for d in list_dirs(self.spark, self.path) if d.startswith("retry")):
            for n in _numbered(list_dirs(self.spark, f"{self.path}/{retry}"), "b="):
                p = f"{self.path}/{retry}/b={n:06d}"
                if _committed(self.spark, p):
                    done.append((n, p))
        for _, bpath in sorted(done):
            self._add_partitions(sources, bpath)
        self._sources = sources
        self._done = sorted({n for n, _ in done})

    def _add_partitions(self, sources: dict[str, list[str]], bpath: str, changes: bool = False) -> None:
        for part in list_dirs(self.spark, bpath):
            if part.startswith(f"{self.col}="):
                value = part.split("=", 1)[1]
                sources[value] = [*(sources.get(value, []) if changes else []), f"{bpath}/{part}"]
            elif part.startswith("layer=") or self.within and part.startswith(f"{self.within}="):
                self._add_partitions(sources, f"{bpath}/{part}", changes or part == "layer=changes")

    def committed_batches(self) -> list[int]:
        if self._done is None:
            self._scan()
        return list(self._done)

    def last_batch(self) -> int | None:
        done = self.committed_batches()
        return done[-1] if done else None

    def holds(self, values: list) -> bool:
        """Whether any of the partition values is stored."""
        if self._sources is None:
            self._scan()
        return any(str(v) in self._sources for v in values)

    def _size(self, path: str) -> int:
        if path not in self._bytes:
            fs, jpath = _fs(self.spark, path)
            self._bytes[path] = fs.getContentSummary(jpath).getLength()
        return self._bytes[path]

    def outgrown(self, values: list) -> list:
        """Those of the stored partitions whose changes take more room than their base."""
        layers = {v: [self._size(p) for p in self._sources[str(v)]] for v in values}
        return [v for v, (base, *changes) in layers.items() if sum(changes) > base]

    def write_batch(self, df: DataFrame, batch: int, together: bool = False, changed: list = ()) -> None:
        """Commit the partitions in ``df`` as batch ``batch``.

        ``together`` says that each partition's rows lie in few tasks already.
        Of the ``changed`` partitions, ``df`` holds only new versions of rows
        and new rows; of all others it holds every row.

        A batch folder left without ``_SUCCESS`` by a failed attempt is never
        read; retrying the same batch number writes a fresh attempt folder.
        """
        if self._done is None:
            self._scan()
        if batch in self._done:
            return
        target = self._bpath(batch)
        attempt = 0
        while exists(self.spark, target):
            attempt += 1
            target = f"{self.path}/retry{attempt}/b={batch:06d}"
        # each partition's rows come together first, or every task would write a file for every partition
        df = df if together else df.hint("rebalance", self.col)
        layer = F.when(F.col(self.col).isin(list(changed)), "changes").otherwise("base") if changed else F.lit("base")
        df.withColumn("layer", layer).write.mode("errorifexists").partitionBy(*filter(None, ["layer", self.within, self.col])).parquet(target)
        self._add_partitions(self._sources, target)
        self._done = sorted(self._done + [batch])

    def read(self, schema: T.StructType, values: list | None = None) -> DataFrame:
        """Current table (or only the given partition values).

        Partitions without changes are read as they are, all others are merged.
        """
        if self._sources is None:
            self._scan()
        wanted = None if values is None else {str(v) for v in values}
        layers = [p for v, p in sorted(self._sources.items()) if wanted is None or v in wanted]
        whole, changed = [p[0] for p in layers if len(p) == 1], [x for p in layers if len(p) > 1 for x in p]
        if not layers:
            return self.spark.createDataFrame([], schema)
        if not changed:
            return self._load(schema, whole)
        merged = self.merge(self._load(schema, changed)).select(*schema.names)
        return self._load(schema, whole).unionByName(merged) if whole else merged

    def _load(self, schema: T.StructType, paths: list[str]) -> DataFrame:
        """Rows of partition folders, which may lie in different batches; their partition values are taken from the files' paths."""
        data_schema = T.StructType([f for f in schema.fields if f.name != self.col])
        raw = self.spark.read.schema(data_schema).parquet(*paths)
        value = {c: F.regexp_extract(F.col("_metadata.file_path"), f"/{c}=([^/]+)/", 1) for c in (self.col, self.within) if c}
        out = raw.withColumn(self.col, value[self.col].cast(schema[self.col].dataType))
        if self.within:  # batches written without the coarser folders hold its column themselves
            out = out.withColumn(self.within, F.coalesce(value[self.within].try_cast(schema[self.within].dataType), self.within))
        return out.select(*[f.name for f in schema.fields])
