"""Spark settings that make small test inputs use the query plans of large datasets."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from ordermart.session import applied


def large_data_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable AQE partition coalescing and automatic broadcasts, so groups span many partitions and joins shuffle."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return applied(spark, settings)
