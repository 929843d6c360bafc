"""Private columns never land, and a failed error check stops a build before the marts. All rows are made up for the tests."""

import pytest

from shoplake.operators.quality import QualityError
from shoplake.plans.build import build_warehouse
from shoplake.plans.warehouse import Warehouse
from shoplake.sources.extract import extract_changed
from shoplake.sources.store import TableStore
from shoplake.sources.tables import LAKE_ENTITIES


def test_private_columns_are_not_extracted(spark):
    users = spark.sql("select 1L as id, 'secret' as password, array(1) as groups, 'ann' as username, '2024-01-01T00:00:00Z' as updated_date")
    assert extract_changed(users, "users").columns == ["id", "username", "updated_date"]
    assert "slug" not in extract_changed(spark.sql("select 1L as id, 'a-b' as slug, '2024-01-01' as updated_date"), "categories").columns


def test_a_failed_check_stops_the_build_before_the_marts(spark, sf0001, tmp_path):
    whole = Warehouse(spark, sf0001)
    lakes = {e: whole.lake(e) for e in LAKE_ENTITIES}
    lakes["purchases"] = lakes["purchases"].selectExpr("* except (id)", "case when id % 50 = 0 then null else id end as id")
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(QualityError):
        build_warehouse(spark, Warehouse(spark, lakes=lakes), store, f"{tmp_path}/model")
    assert store.versions("quality_report") and store.versions("purchase_history") and not store.versions("daily_sales")
