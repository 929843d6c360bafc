"""Stored warehouse tables on plain Parquet, replaced one whole version at a time.

Each write goes to a new ``version=<n>`` folder under the table; Spark's job
commit marks a finished write with ``_SUCCESS``. Readers take the highest
committed version, so a failed or interrupted write leaves the previous
version current and a retry simply writes the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import run_dir

# Keys are hashes in hexadecimal, which Spark's default codec stores at full length and this one at half.
COMPRESSION = "zstd"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps neither recompute it nor carry its plan."""
    path = run_dir(df.sparkSession, "steps")
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Named tables under one root folder, each a sequence of full versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def versions(self, name: str) -> list[int]:
        """Committed versions of a table, ascending."""
        fs, path = self._fs(f"{self.root}/{name}")
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            leaf = status.getPath().getName()
            if leaf.startswith("version=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(leaf.split("=", 1)[1]))
        return sorted(out)

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/version={version:08d}"

    def write(self, name: str, df: DataFrame, sort_key: str | None = None, version: int | None = None) -> DataFrame:
        """Write ``df`` as a full version of ``name`` and return it read back.

        By default the version is the next one; an explicit ``version`` (for
        example a streaming micro-batch id) makes a retried write replace
        exactly what its first attempt wrote. With ``sort_key`` rows are
        clustered by that key within files, which keeps Parquet min/max
        statistics tight for key lookups.
        """
        done = self.versions(name)
        target = self.path(name, version if version is not None else ((done[-1] + 1) if done else 1))
        out = df.sortWithinPartitions(sort_key) if sort_key else df
        out.write.mode("overwrite").parquet(target, compression=COMPRESSION)
        return self.spark.read.parquet(target)

    def read(self, name: str, before: int | None = None) -> DataFrame | None:
        """The current version of ``name`` (or the newest below ``before``); None when there is none."""
        done = [v for v in self.versions(name) if before is None or v < before]
        return self.spark.read.parquet(self.path(name, done[-1])) if done else None


class BucketedTable:
    """A table cut into buckets by a hash of its key, so that a write replaces only the buckets it touches.

    Every write is a version that holds its own buckets. A small table beside them says which version each bucket is read
    from; it is written last, so an unfinished write changes nothing, and a repeated one replaces itself.
    """

    def __init__(self, store: TableStore, name: str, key: str, buckets: int = 64):
        self.store, self.name, self.key, self.buckets = store, name, key, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that the keys of ``rows`` fall in."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def _places(self, before: int | None) -> dict[int, int]:
        places = self.store.read(f"{self.name}_buckets", before)
        return {r["bucket"]: r["version"] for r in places.collect()} if places is not None else {}

    def read(self, before: int | None = None, only: list[int] | None = None) -> DataFrame | None:
        """The table, or only some of its buckets, as of the newest write (below version ``before``); none if there are no rows."""
        places = self._places(before)
        paths = [f"{self.store.path(self.name, v)}/bucket={b}" for b, v in sorted(places.items()) if only is None or b in only]
        return self.store.spark.read.parquet(*paths) if paths else None

    def write(self, rows: DataFrame, touched: list[int], version: int) -> None:
        """Replace the ``touched`` buckets by ``rows``, which must hold all of their rows."""
        path = self.store.path(self.name, version)
        tasks = min(len(touched), int(self.store.spark.conf.get("spark.sql.shuffle.partitions"))) or 1
        rows.withColumn("bucket", self.bucket()).repartition(tasks, "bucket").write.partitionBy("bucket").mode("overwrite").parquet(
            path, compression=COMPRESSION)
        fs, folder = self.store._fs(path)
        filled = {int(n.split("=")[1]) for n in (f.getPath().getName() for f in fs.listStatus(folder)) if n.startswith("bucket=")}
        places = {b: v for b, v in self._places(version).items() if b not in touched} | dict.fromkeys(filled, version)
        listed = self.store.spark.createDataFrame(sorted(places.items()), "bucket int, version long")
        self.store.write(f"{self.name}_buckets", listed.coalesce(1), version=version)
