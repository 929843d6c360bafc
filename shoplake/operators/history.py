"""Version history and slowly changing dimensions.

``historize`` keeps one row per (id, batch): every landed version, changed or
not, keyed by a surrogate of id and batch stamp and flagged when it is the
newest. ``scd2`` turns a history into validity intervals ``[from, to)``.
Both are one ``Window`` over ``id``: one shuffle by id and one sort, and the
rows of one id are bounded by the number of batches, so a hot id stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import END_OF_TIME, START_OF_TIME, ntz_literal, stamp_text, surrogate_key

HISTORY_FIELDS = ("dwh_sk", "dwh_delta_date", "dwh_is_latest")
VALIDITY_FIELDS = ("dwh_effective_from", "dwh_effective_to")


def followed_columns() -> dict[str, Column]:
    """Columns of a history that follow from its other columns, and how.

    A third of a narrow history is keys, which hardly compress. Steps that move whole rows leave these columns out and
    work them out again afterwards.
    """
    return {
        "dwh_sk": surrogate_key("id", stamp_text("dwh_batch_datetime")), "dwh_delta_date": F.col("dwh_batch_datetime"),
        "dwh_batch_date": F.to_date("dwh_batch_datetime"), "generated_date": F.to_date("generated_datetime"),
    }


def historize(typed: DataFrame, id_col: str = "id") -> DataFrame:
    """Every version of every id, keyed by (id, batch stamp) and flagged latest.

    Per (id, batch) one image survives: the greatest ``updated_date`` (NULL
    lowest); identical repeats collapse. Versions are ordered by batch time
    only, whatever order the batches landed in.
    """
    w = Window.partitionBy(id_col).orderBy(F.desc("dwh_batch_datetime"), F.desc_nulls_last("updated_date"))
    cols = [c for c in typed.columns if c != "dwh_batch_datetime_str"]
    ranked = typed.select(
        *typed.columns,
        F.lag("dwh_batch_datetime").over(w).alias("_prev_batch"),
        F.row_number().over(w).alias("_rn"),
    )
    kept = ranked.where(F.col("_prev_batch").isNull() | (F.col("_prev_batch") != F.col("dwh_batch_datetime")))
    return kept.select(
        *cols,
        surrogate_key(id_col, "dwh_batch_datetime_str").alias("dwh_sk"),
        F.col("dwh_batch_datetime").alias("dwh_delta_date"),
        F.when(F.col("_rn") == 1, 1).otherwise(0).alias("dwh_is_latest"),
    )


def scd1(history: DataFrame) -> DataFrame:
    """Current state only: the rows flagged latest."""
    return history.where(F.col("dwh_is_latest") == 1)


def scd2(history: DataFrame, id_col: str = "id", delta_col: str = "dwh_delta_date") -> DataFrame:
    """Validity interval ``[dwh_effective_from, dwh_effective_to)`` of each version.

    The first version of an id is valid from 0001-01-01, the latest until
    3000-01-01, so an id's intervals cover all time with no gap or overlap.
    ``dwh_is_latest`` is re-derived so it is 1 exactly on the open interval.
    """
    w = Window.partitionBy(id_col).orderBy(F.col(delta_col))
    nxt = F.lead(delta_col).over(w)
    first = F.row_number().over(w) == 1
    cols = [c for c in history.columns if c != "dwh_is_latest"]
    out = history.select(
        *cols,
        F.when(nxt.isNull(), 1).otherwise(0).alias("dwh_is_latest"),
        F.when(first, ntz_literal(START_OF_TIME)).otherwise(F.col(delta_col)).alias("dwh_effective_from"),
        F.coalesce(nxt, ntz_literal(END_OF_TIME)).alias("dwh_effective_to"),
    )
    order = [c for c in history.columns] + ["dwh_effective_from", "dwh_effective_to"]
    return out.select(*order)


def dedupe(df: DataFrame, keys: list[str], delta_col: str) -> DataFrame:
    """One row per key: the newest ``delta_col``, ties broken by the remaining columns.

    A grouped ``max_by`` over the ordering (delta, then every other column),
    so the survivor is deterministic and a hot key is reduced map-side.
    """
    rest = [c for c in df.columns if c not in keys and c != delta_col]
    order = F.struct(F.col(delta_col), *[F.col(c).cast("string") for c in rest])
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*df.columns), order).alias("_row"))
    return best.select("_row.*")


def newest_image(typed: DataFrame, id_col: str = "id") -> DataFrame:
    """One image per id: greatest batch time, then greatest ``updated_date``.

    A grouped ``max_by`` rather than a window, so a hot id is reduced
    map-side before the shuffle.
    """
    cols = typed.columns
    best = typed.groupBy(id_col).agg(
        F.max_by(F.struct(*cols), F.struct("dwh_batch_datetime", "updated_date")).alias("_img")
    )
    return best.select("_img.*")


def after_high_water(df: DataFrame, target: DataFrame, delta_col: str = "dwh_batch_datetime",
                     target_col: str = "dwh_delta_date") -> DataFrame:
    """Rows strictly newer than the target's greatest ``target_col``.

    An empty target counts as 0001-01-01. The mark is a scalar subquery, so
    nothing is collected to the driver.
    """
    mark = target.agg(F.coalesce(F.max(target_col), ntz_literal(START_OF_TIME))).scalar()
    return df.where(F.col(delta_col) > mark)
