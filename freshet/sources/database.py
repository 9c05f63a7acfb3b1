"""Read from relational databases over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `options`, such as `user` and `password`, are passed to Spark.

    Column names are quoted with ANSI double quotes.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def query(self, spark: SparkSession, sql: str, **options: object) -> DataFrame:
        """Push a query down to the database and return its result."""
        jdbc_options = {
            "url": self.url,
            "dbtable": f"({sql}) result",
            **self.options,
            **options,
        }
        return spark.read.format("jdbc").options(**jdbc_options).load()

    def snapshot(
        self,
        spark: SparkSession,
        sql: str,
        partition_column: str,
        connections: int = 16,
    ) -> DataFrame:
        """Read a large query result in parallel, using ranges of the integer `partition_column`."""
        bounds_query = f'SELECT MIN("{partition_column}") AS low, MAX("{partition_column}") AS high FROM ({sql}) extent'
        lower_bound, upper_bound = self.query(spark, bounds_query).first()
        return self.query(
            spark,
            sql,
            partitionColumn=partition_column,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=connections,
            fetchsize=10_000,
        )
