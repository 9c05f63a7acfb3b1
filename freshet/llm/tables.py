"""Helpers for reading corpus tables from an input folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from freshet.filesystem import escape_glob
from freshet.session import prepare_session


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or folder `<name>.parquet` with the library's session settings applied."""
    path = f"{escape_glob(str(folder).rstrip('/'))}/{name}.parquet"
    return prepare_session(spark).read.parquet(path)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file-backed table only if it has too few files and splits to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= num_cores:
        return df
    num_splits = df.select(spark_partition_id()).distinct().count()
    return df.repartition(num_cores) if num_splits < num_cores else df
