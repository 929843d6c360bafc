"""Extract runs: changed rows land as a stamped batch and the watermark moves only after success.

All rows here are made up for the tests.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplake.sources.api import flatten_pages
from shoplake.sources.extract import extract_changed, extract_created, extract_page, ingest_incremental, page_size, read_watermark


def shop(spark, rows):
    return spark.createDataFrame(rows, "id long, total_price double, updated_date string, created_date string")


def test_bound_is_inclusive_and_times_are_utc_text(spark):
    df = shop(spark, [(1, 1.0, "2024-01-01T10:00:00+02:00", None), (2, 2.0, "2024-01-01T07:59:59.5Z", None)])
    got = extract_changed(df, "purchases", "2024-01-01T08:00:00").collect()
    assert [(r.id, r.updated_date) for r in got] == [(1, "2024-01-01T08:00:00Z")]
    assert [r.updated_date for r in extract_changed(df, "purchases", "not a time").collect()] == [
        "2024-01-01T07:59:59.500000Z", "2024-01-01T08:00:00Z"]


def test_created_rows_need_exactly_one_bound(spark):
    df = shop(spark, [(2, 1.0, "2024-05-01T00:00:00Z", "2024-01-01T00:00:00Z"), (1, 1.0, None, "2024-01-01T01:00:00+01:00"),
                      (3, 1.0, "2024-05-01T00:00:00Z", None), (4, 1.0, "2024-05-01T00:00:00Z", "2023-12-31T23:59:59Z")])
    assert [(r.position, r.id) for r in extract_created(df, "purchases", "2024-01-01").orderBy("position").collect()] == [(1, 1), (2, 2)]
    assert extract_created(df, "purchases", "no time", "2024-05-01").count() == 3
    for bounds in [(None, None), ("2024-01-01", "2024-01-01"), ("no time", None)]:
        with pytest.raises(ValueError):
            extract_created(df, "purchases", *bounds)


def test_runs_land_batches_and_move_the_watermark(spark):
    base = tempfile.mkdtemp(prefix="shoplake-extract-")
    lake, state = os.path.join(base, "lake"), os.path.join(base, "state")
    t1, t2 = dt.datetime(2024, 2, 1, 6, 0, 0), dt.datetime(2024, 2, 2, 6, 0, 0)
    df = shop(spark, [(1, 1.0, "2024-01-31T12:00:00Z", None)])
    ingest_incremental(spark, df, lake, state, "purchases", t1)
    assert os.path.isdir(os.path.join(lake, "purchases", "batch=20240201060000"))
    assert read_watermark(spark, state, "purchases") == "2024-02-01T06:00:00Z"
    # Nothing changed since t1: no batch, but the watermark still moves.
    ingest_incremental(spark, df, lake, state, "purchases", t2)
    assert not os.path.exists(os.path.join(lake, "purchases", "batch=20240202060000"))
    assert read_watermark(spark, state, "purchases") == "2024-02-02T06:00:00Z"
    # A failing run leaves the watermark where it was.
    bad = df.withColumn("updated_date", F.lit("2024-03-01T00:00:00Z")).withColumn(
        "total_price", F.raise_error(F.lit("shop unavailable")))
    with pytest.raises(Exception):
        ingest_incremental(spark, bad, lake, state, "purchases", dt.datetime(2024, 3, 2, 6, 0, 0))
    assert read_watermark(spark, state, "purchases") == "2024-02-02T06:00:00Z"


def test_paging_rules(spark):
    rows = shop(spark, [(i, 1.0, f"2024-01-01T00:00:{i:02d}Z", None) for i in range(1, 8)])
    assert page_size(500) == 100 and page_size(0) == 50 and page_size("x") == 50
    last = extract_page(rows, page=9, size=3).collect()
    assert [r.id for r in last] == [7] and last[0].total_count == 7 and last[0].position == 1
    assert [r.id for r in extract_page(rows, page="abc", size=3).collect()] == [1, 2, 3]
    assert extract_page(rows.limit(0), page=1).count() == 0


def test_a_failed_page_voids_its_run(spark):
    from pyspark.sql import types as T

    row = T.StructType([T.StructField("id", T.LongType()), T.StructField("total_price", T.DoubleType())])
    good = '{"success": true, "error": null, "data": {"count": 2, "next": null, "previous": null, ' \
           '"results": [{"id": 1, "total_price": 2.5}, {"id": 2}]}}'
    bad = '{"success": false, "error": "boom", "data": null}'
    cut = '{"success": true, "data": {"results": [{"id": 3'
    responses = spark.createDataFrame([
        (1, "purchases", "20240101060000", 1, 200, good), (1, "purchases", "20240101060000", 1, 200, good),
        (2, "purchases", "20240102060000", 1, 200, good), (3, "purchases", "20240102060000", 2, 200, bad),
        (4, "purchases", "20240103060000", 1, 200, good), (5, "purchases", "20240103060000", 2, 200, cut),
        (6, "purchases", "20240104060000", 1, 500, good),
        (7, "purchases", "20240105060000", 1, 200, good + " <html>"), (8, "purchases", "20240106060000", 1, 200, good + good),
    ], "response_id long, entity string, run_stamp string, page int, status_code int, body string")
    got = sorted((r.run_stamp, r.id, r.total_price) for r in flatten_pages(responses, "purchases", row).collect())
    assert got == [("20240101060000", 1, 2.5), ("20240101060000", 2, None)]


def test_an_unreadable_watermark_table_fails_the_run(spark, tmp_path):
    from shoplake.sources.extract import current_watermarks

    assert current_watermarks(spark, str(tmp_path / "none")).count() == 0
    (tmp_path / "state").mkdir()
    (tmp_path / "state" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        current_watermarks(spark, str(tmp_path / "state")).collect()


def test_streamed_rows_take_their_batch_from_the_file_path(spark, tmp_path):
    from shoplake.streaming.lake_streams import lake_stream

    rows = spark.createDataFrame([(1, "a")], "id long, title string")
    rows.write.parquet(str(tmp_path / "lake" / "batch=20240101060000"))
    query = (lake_stream(spark, str(tmp_path / "lake"), rows.schema).writeStream.format("memory").queryName("landed")
             .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert "batch=20240101060000" in spark.table("landed").first()["source_file"]


def test_a_batch_is_computed_once(spark, tmp_path):
    from shoplake.sources.extract import land_batch

    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(i):
        computed.add(1)
        return i

    rows = spark.range(0, 40, 1, 4).select(counted("id").alias("id"))
    assert land_batch(rows, str(tmp_path), "users", dt.datetime(2024, 2, 1, 6))
    assert computed.value == 40
    assert not land_batch(spark.range(0), str(tmp_path), "users", dt.datetime(2024, 2, 2, 6))
    assert [p.name for p in (tmp_path / "users").glob("batch=*")] == ["batch=20240201060000"]
