"""Batches that differ in columns and column types are read as one table. The rows are made up for the test."""

from pyspark.sql import functions as F

from shoplake.sources.lake import read_lake


def test_drifting_batches_lose_nothing(spark, tmp_path):
    lake = str(tmp_path / "products")
    whole = spark.sql("select 1L as id, 7L as category, 'a' as title union all select 9007199254740993L, 8L, 'b'")
    with_null = spark.sql("select 2L as id, 7.0D as category, 'c' as title union all select 3L, null, 'd'")
    wider = spark.sql("select 4L as id, 9 as category, true as is_featured")
    for stamp, rows in (("20240101060000", whole), ("20240102060000", with_null), ("20250103060000", wider)):
        rows.write.parquet(f"{lake}/batch={stamp}")
    got = read_lake(spark, lake, "id long, title string, category double, stock int, source_file string")
    assert got.columns == ["id", "title", "category", "source_file", "stock", "is_featured"]
    rows = {r.id: (r.title, r.category, r.is_featured, r.stock) for r in got.collect()}
    assert rows == {1: ("a", 7.0, None, None), 9007199254740993: ("b", 8.0, None, None), 2: ("c", 7.0, None, None),
                    3: ("d", None, None, None), 4: (None, 9.0, True, None)}
    stamps = got.select(F.regexp_extract("source_file", "batch=([0-9]+)", 1).alias("s")).distinct().count()
    assert stamps == 3


def test_paths_with_spaces_and_signs(spark, tmp_path):
    for name, rows in (("my lake", ["select 1L as id", "select 2L as id"]), ("50% & more", ["select 1L as id", "select 2.0D as id"])):
        for day, row in enumerate(rows, 1):
            spark.sql(row).write.parquet(f"{tmp_path}/{name}/batch=2024010{day}060000")
        assert sorted(r.id for r in read_lake(spark, f"{tmp_path}/{name}", "id long").collect()) == [1, 2]


def test_an_empty_folder_has_no_rows(spark, tmp_path):
    assert read_lake(spark, str(tmp_path), "id long, title string").count() == 0


def test_many_drifting_files_are_planned_quickly(spark, tmp_path):
    import time

    rows = spark.range(600).select("id", F.format_string("%014d", F.col("id") + 20240101000000).alias("batch"))
    rows.where("id % 2 = 0").repartition(1).write.partitionBy("batch").parquet(f"{tmp_path}/a")
    rows.where("id % 2 = 1").withColumn("id", F.col("id").cast("double")).repartition(1).write.partitionBy("batch").parquet(f"{tmp_path}/b")
    start = time.perf_counter()
    lake = read_lake(spark, str(tmp_path), "id long")
    took = time.perf_counter() - start
    assert took < 10
    assert lake.select("id").distinct().count() == 600
