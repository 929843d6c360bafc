"""The warehouse as lazily composed layers over the lake.

raw -> typed -> history -> SCD1 / SCD2 (with product-category integration)
-> point-in-time purchase fact, product summary, daily and monthly sales.
Each layer is a DataFrame built once per ``Warehouse`` and left lazy, so
Catalyst prunes columns and pushes filters through all of them down to the
Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.conform import CONFORMERS
from shoplake.operators.facts import products_summary, purchase_data
from shoplake.operators.history import followed_columns, historize, scd1, scd2
from shoplake.operators.integrate import integrate_history
from shoplake.operators.sales import daily_sales, monthly_sales
from shoplake.sources.lake import read_lake, read_lake_batches
from shoplake.sources.tables import LAKE_ENTITIES, LAKE_SCHEMAS, table_path


class Warehouse:
    """All warehouse layers over the lake tables ``lake_<entity>`` under ``root``.

    ``lakes`` may override the lake DataFrame of any entity (for example a
    subset of batches or a streamed directory).
    """

    def __init__(self, spark: SparkSession, root: str | None = None, lakes: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._lakes = dict(lakes or {})
        self._cache: dict[tuple[str, str], DataFrame] = {}

    def use(self, layer: str, df: DataFrame, entity: str | None = None) -> None:
        """Serve a layer from ``df`` (for example a stored table) instead of building it."""
        if entity is not None:
            self._cache[(layer, entity)] = df
        else:
            self.__dict__[layer] = df

    def lake(self, entity: str) -> DataFrame:
        if entity not in self._lakes:
            if self.root is None:
                raise ValueError(f"no lake given for {entity}")
            self._lakes[entity] = read_lake(self.spark, table_path(self.root, f"lake_{entity}"),
                                            LAKE_SCHEMAS[entity])
        return self._lakes[entity]

    def _memo(self, layer: str, entity: str, build) -> DataFrame:
        key = (layer, entity)
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def raw(self, entity: str) -> DataFrame:
        return self._memo("raw", entity, lambda: read_lake_batches(self.lake(entity)))

    def typed(self, entity: str) -> DataFrame:
        return self._memo("typed", entity, lambda: CONFORMERS[entity](self.raw(entity)))

    def history(self, entity: str) -> DataFrame:
        return self._memo("history", entity, lambda: historize(self.typed(entity)))

    @cached_property
    def scd1_reviews(self) -> DataFrame:
        return scd1(self.history("reviews"))

    @cached_property
    def scd2_users(self) -> DataFrame:
        return scd2(self.history("users"))

    @cached_property
    def scd2_categories(self) -> DataFrame:
        return scd2(self.history("categories"))

    @cached_property
    def integrated_products(self) -> DataFrame:
        return integrate_history(self.history("products"), self.history("categories"), fk="category_id")

    @cached_property
    def scd2_products(self) -> DataFrame:
        return scd2(self.integrated_products)

    def _purchase_data(self, latest_only: bool) -> DataFrame:
        items, followed = self.history("purchase_items"), followed_columns()
        moved = items.drop(*followed)
        fact = purchase_data(moved, self.history("purchases"), self.scd2_products, self.scd2_categories,
                             latest_only=latest_only, times=self.typed("purchase_items"))
        return fact.select(*[followed[c].alias(c) if c in followed else c for c in items.columns], *fact.columns[len(moved.columns):])

    @cached_property
    def purchase_data(self) -> DataFrame:
        return self._purchase_data(latest_only=False)

    @cached_property
    def purchase_data_latest(self) -> DataFrame:
        return self._purchase_data(latest_only=True)

    @cached_property
    def products_summary(self) -> DataFrame:
        return products_summary(self.scd2_products)

    @cached_property
    def daily_sales(self) -> DataFrame:
        return daily_sales(self.history("purchases"))

    @cached_property
    def category_daily_sales(self) -> DataFrame:
        from shoplake.operators.sales import category_daily_sales

        return category_daily_sales(self.purchase_data_latest, self.history("purchases"))

    @cached_property
    def monthly_sales(self) -> DataFrame:
        return monthly_sales(self.history("purchases"))

    def stored_tables(self) -> dict[str, DataFrame]:
        """The fifteen tables a full build stores, in build order."""
        tables = {HISTORY_TABLES[e]: self.history(e) for e in LAKE_ENTITIES}
        tables.update({
            "scd1_reviews": self.scd1_reviews,
            "scd2_users": self.scd2_users,
            "scd2_categories": self.scd2_categories,
            "integrated_products": self.integrated_products,
            "scd2_products": self.scd2_products,
            "purchase_data": self.purchase_data,
            "products_summary": self.products_summary,
            "daily_sales": self.daily_sales,
            "monthly_sales": self.monthly_sales,
        })
        return tables


HISTORY_TABLES = {
    "users": "user_history",
    "categories": "category_history",
    "products": "product_history",
    "purchases": "purchase_history",
    "purchase_items": "purchase_item_history",
    "reviews": "review_history",
}
