"""Remove personal data from batches that have already landed.

Only the batches that hold a row to erase are rewritten, each in its own folder.
Their new rows are stored aside first. If a run is interrupted while it replaces
batches, the next one finds them there and finishes the work.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.store import TableStore

PERSONAL_COLUMNS = ("username", "email", "first_name", "last_name", "phone_number", "last_login")


def blank(rows: DataFrame, deleted: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``columns`` emptied where ``key`` is among the ids ``deleted`` (erased_user); all else as it is."""
    marked = rows.join(deleted, F.col(key) == F.col("erased_user"), "left")
    return marked.select(*(F.when(F.col("erased_user").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns))


def erase_batches(store: TableStore, folder: str, deleted: DataFrame, columns: tuple[str, ...]) -> None:
    """Empty ``columns`` of the ``deleted`` ids in all batches (``batch=<stamp>``) under ``folder``; no folder is no work.

    ``store`` keeps the new rows of the batches until they are in place.
    """
    spark = store.spark

    def finish(pending: DataFrame) -> None:
        pending.hint("rebalance", "batch").write.partitionBy("batch").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)
        store.write("pending", pending.limit(0))

    left = store.read("pending")
    if left is not None and not left.isEmpty():
        finish(left)
    try:
        lake = spark.read.option("mergeSchema", True).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return
    columns = tuple(c for c in columns if c in lake.columns)
    known = F.coalesce(*(F.col(c).cast("string") for c in columns)).isNotNull()
    touched = lake.where(known).join(deleted, F.col("id") == F.col("erased_user"), "left_semi").select("batch").distinct()
    pending = store.write("pending", blank(lake.join(touched, "batch", "left_semi"), deleted, "id", columns))
    if not pending.isEmpty():
        finish(pending)
