"""Access to a directory of input tables."""

from string import Formatter

from pyspark.sql import DataFrame, SparkSession


class Dataset:
    """Read-only Parquet tables stored as ``<table>.parquet`` and loaded with ``data[name]``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL with ``{name}`` placeholders for tables, without registering views."""
        table_names = {name for _, name, _, _ in Formatter().parse(query) if name}
        return self.spark.sql(query, **{name: self[name] for name in table_names})
