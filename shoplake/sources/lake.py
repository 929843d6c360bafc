"""The Parquet lake of extract batches.

A batch is the set of row images one extract run landed for one entity. Its
14-digit UTC stamp ``yyyyMMddHHmmss`` sits in the file path, either as
``<ENTITY>/<ENTITY>_<stamp>.parquet`` or as ``<entity>/batch=<stamp>/...``.
The stamp orders versions; it is read from the path, never from row content.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.columns import utc_time

# Either layout: "_<stamp>.parquet" or "batch=<stamp>/". Digits come first, so that most of a path is passed over quickly.
STAMP_PATTERN = r"(?i)([0-9]{14})(?<=(?:batch=|_)[0-9]{14})(?:/|\.parquet)"
# Footers read at a time when the schemas of batches are looked up.
FOOTER_READERS = 16


def files_by_schema(spark: SparkSession, path: str) -> list[tuple[T.StructType, list[str]]]:
    """The Parquet files under ``path``, grouped by the schema they were written with.

    Only footers are read, several at a time and without a Spark job for each file; Spark then looks up the types of one
    file of each group.
    """
    context = spark.sparkContext
    conf, jvm = context._jsc.hadoopConfiguration(), context._jvm
    address, location = jvm.java.net.URI, jvm.org.apache.hadoop.fs.Path
    stored_file, open_file = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath, jvm.org.apache.parquet.hadoop.ParquetFileReader.open
    listed = spark.read.schema("id long").option("recursiveFileLookup", True).parquet(path).inputFiles()

    def stored_types(file: str) -> str:
        footer = open_file(stored_file(location(address(file)), conf))
        try:
            return footer.getFileMetaData().getSchema().toString()
        finally:
            footer.close()

    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        for file, types in zip(listed, pool.map(stored_types, listed), strict=True):
            groups.setdefault(types, []).append(unquote(file))  # files are listed as addresses but read by path
    return [(spark.read.parquet(files[0]).schema, files) for files in groups.values()]


def read_lake(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Every row of every batch file under ``path``, columns matched by name.

    Batches may differ: an id column without NULLs lands as whole numbers and
    one with NULLs as doubles, and a source may gain or lose columns. Files
    are read with their own schema, in groups that share one. Columns
    named in ``schema`` are cast to the type declared there, and all columns
    that any file holds are kept, NULL where a file lacks them. Rows carry their lineage: a stored
    ``source_file`` value when the row has one, else the physical file path.
    """
    declared = T.StructType.fromDDL(schema) if schema else T.StructType()
    parts = []
    for stored, files in files_by_schema(spark, path):
        df = spark.read.schema(stored).parquet(*files)
        origin = F.col("_metadata.file_path")
        if "source_file" in df.columns:
            origin = F.coalesce("source_file", origin)
        types = {f.name: f.dataType for f in declared if f.name in df.columns}
        df = df.withColumn("source_file", origin)
        parts.append(df.select(*[F.col(c).cast(types[c]) if c in types and types[c] != df.schema[c].dataType else F.col(c)
                                 for c in df.columns]))
    if not parts:
        return spark.createDataFrame([], declared)
    # Declared columns come first and exist even when no file holds them.
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in declared if f.name not in out.columns]
    known = [f.name for f in declared if f.name in out.columns]
    return out.select(*known, *missing, *[c for c in out.columns if c not in known])


def batch_stamp(path) -> Column:
    """The 14-digit batch stamp of a lake file path; a path without one raises."""
    p = F.col(path) if isinstance(path, str) else path
    stamp = F.regexp_extract(p, STAMP_PATTERN, 1)
    return F.when(stamp != "", stamp).otherwise(
        F.raise_error(F.concat(F.lit("lake path has no 14-digit batch stamp: "), F.coalesce(p, F.lit("NULL"))))
    )


def with_lineage(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Add ``dwh_file_path`` and the batch time fields cut from it."""
    out = df.withColumn("dwh_file_path", F.col(path_col))
    return with_batch_time(out.withColumn("dwh_batch_datetime_str", batch_stamp("dwh_file_path")))


def with_batch_time(df: DataFrame) -> DataFrame:
    """Expand ``dwh_batch_datetime_str`` into a UTC time and a date."""
    ts = F.to_timestamp_ntz(F.col("dwh_batch_datetime_str"), F.lit("yyyyMMddHHmmss"))
    return df.withColumn("dwh_batch_datetime", ts).withColumn("dwh_batch_date", F.to_date(ts))


def read_lake_batches(df: DataFrame) -> DataFrame:
    """The raw layer: every stored row with lineage, source columns unchanged."""
    cols = [c for c in df.columns if c != "source_file"]
    return with_lineage(df).select(*cols, "dwh_file_path", "dwh_batch_datetime_str", "dwh_batch_datetime", "dwh_batch_date")


def latest_images(lake: DataFrame, id_col: str = "id", columns: list[str] | None = None) -> DataFrame:
    """The current image of every id in a lake table, with ``columns`` (default: all).

    The greatest batch time wins, then the greatest ``updated_date`` (NULL
    lowest). Done as a grouped ``max_by`` so a hot id is combined map-side
    rather than sorted in one task. Naming the needed columns keeps wide
    ones (descriptions) out of the scan and the shuffle: the aggregate's
    struct would otherwise pin every column.
    """
    cols = list(dict.fromkeys([id_col, *(columns or lake.columns)]))
    ranked = lake.withColumn("_stamp", batch_stamp("source_file")).withColumn("_upd", utc_time("updated_date"))
    best = ranked.groupBy(id_col).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("_stamp", "_upd")).alias("_img")
    )
    return best.select("_img.*")
