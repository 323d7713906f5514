"""Raw input tables, each stored in the data directory as a file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from ordermart import schemas
from ordermart.session import configure_session
from ordermart.sources.parquet import read_table

INPUT_SCHEMAS = {
    "bronze_orders": schemas.BRONZE,
    "bronze_archive": schemas.BRONZE_ARCHIVE,
    "order_messages": schemas.MESSAGE,
    "seller_loads": schemas.SELLER_LOADS,
    "product_loads": schemas.PRODUCT_LOADS,
    "seller_daily_loads": schemas.SELLER_DAILY_LOADS,
    "sql_requests": schemas.SQL_REQUESTS,
    "model_replies": schemas.MODEL_REPLIES,
    "contract_drafts": schemas.CONTRACT_DRAFTS,
}


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Apply the required session settings and read a raw table with its declared schema."""
    return read_table(
        configure_session(spark),
        input_path(data_dir, table_name),
        INPUT_SCHEMAS[table_name],
    )
