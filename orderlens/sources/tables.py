"""Typed, lazy access to the marketplace tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens import model


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, no footer merge).

    The declared schema also prunes: columns outside it are never read.
    """
    return spark.read.schema(model.SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """The nine raw tables under one folder, each read lazily on first use.

    Any attribute can be replaced by a DataFrame of the same schema, which is
    how tests and incremental jobs feed other inputs to the same plans.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.data_dir is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    @property
    def orders(self) -> DataFrame:
        return self.get(model.ORDERS)

    @property
    def buyers(self) -> DataFrame:
        return self.get(model.BUYERS)

    @property
    def lines(self) -> DataFrame:
        return self.get(model.LINES)

    @property
    def payments(self) -> DataFrame:
        return self.get(model.PAYMENTS)

    @property
    def reviews(self) -> DataFrame:
        return self.get(model.REVIEWS)

    @property
    def products(self) -> DataFrame:
        return self.get(model.PRODUCTS)

    @property
    def sellers(self) -> DataFrame:
        return self.get(model.SELLERS)

    @property
    def categories(self) -> DataFrame:
        return self.get(model.CATEGORIES)

    @property
    def geolocation(self) -> DataFrame:
        return self.get(model.GEOLOCATION)

    @property
    def status_log(self) -> DataFrame:
        return self.get(model.STATUS_LOG)
