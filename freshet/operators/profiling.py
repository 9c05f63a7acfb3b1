"""Column-level statistics for data profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_format, inline, lit, struct
from pyspark.sql.types import DataType, StructField, TimestampNTZType, TimestampType

from freshet.functions.json import quoted

PROFILE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def profile_table(df: DataFrame) -> DataFrame:
    """Compute row count, null count, min and max for each column of a flat table in one scan."""

    def profile_column(field: StructField) -> Column:
        column = col(quoted(field.name))
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
            _cast_to_string(F.min(column), field.dataType).alias("min_value"),
            _cast_to_string(F.max(column), field.dataType).alias("max_value"),
        )

    column_stats = array(*(profile_column(field) for field in df.schema))
    return df.agg(column_stats.alias("columns")).select(inline("columns"))


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return date_format(value, PROFILE_TIME_FORMAT)
    return value.cast("string")
