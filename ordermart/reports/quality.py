"""Data quality reports for raw data: column profiles, ingest lag and topic shard skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.contract import payloads
from ordermart.functions import times
from ordermart.layers import silver
from ordermart.operators import quantiles
from ordermart.operators.keyed import union_by_name

LATE_AFTER_SECONDS = 24 * 60 * 60


def column_profile(df: DataFrame) -> DataFrame:
    """Count the nulls and distinct values in every column in a single scan.

    String columns also report their empty count, maximum length and mode; numeric columns report min and max.
    """
    is_text_by_column = {
        field.name: field.dataType == schemas.TEXT for field in df.schema
    }
    stack_args = ", ".join(
        (
            f"'{name}', {name}, double(NULL)"
            if is_text
            else f"'{name}', string(NULL), double({name})"
        )
        for name, is_text in is_text_by_column.items()
    )
    value_counts = (
        df.selectExpr(
            f"stack({len(is_text_by_column)}, {stack_args}) AS (column_name, text, number)"
        )
        .groupBy("column_name", "text", "number")
        .agg(F.expr("count(*) AS occurrences"))
    )
    # Add a placeholder row per column so that every column is profiled even when the table is empty.
    placeholder_values = ", ".join(
        f"('{name}', {is_text})" for name, is_text in is_text_by_column.items()
    )
    placeholders = df.sparkSession.sql(
        f"VALUES {placeholder_values} AS declared(column_name, is_text)"
    )
    mode_expr = (
        "min(struct(-occurrences AS rarity, text)) FILTER (WHERE text IS NOT NULL)"
    )
    return (
        union_by_name([value_counts, placeholders])
        .groupBy("column_name")
        .agg(
            F.expr(
                "coalesce(sum(occurrences) FILTER (WHERE text IS NULL AND number IS NULL), 0) AS null_rows"
            ),
            F.expr("count(text) + count(number) AS distinct_values"),
            F.expr(
                "if(any(is_text), coalesce(sum(occurrences) FILTER (WHERE text = ''), 0), NULL) AS empty_rows"
            ),
            F.expr("max(length(text)) AS max_length"),
            F.expr(f"({mode_expr}).text AS top_value"),
            F.expr(f"-({mode_expr}).rarity AS top_rows"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
        )
    )


def ingest_lag(bronze: DataFrame) -> DataFrame:
    """Summarise the lag from event time to ingestion time per ingest date, to reveal outages and clock skew."""
    timestamps = bronze.select(
        times.parse_timestamp("event_ts").alias("sent"),
        times.parse_timestamp("ingested_at").alias("arrived"),
    )
    lags = timestamps.withColumns(
        {
            "ingest_date": F.to_date("arrived"),
            "lag": times.seconds_between("sent", "arrived"),
        }
    )
    return (
        quantiles.cumulative_counts(lags, ["ingest_date"], "lag")
        .groupBy("ingest_date")
        .agg(
            F.expr("sum(occurrences) AS bronze_rows"),
            F.expr("sum(if(value IS NULL, occurrences, 0)) AS untimed_rows"),
            F.expr("sum(if(value < 0, occurrences, 0)) AS early_rows"),
            F.expr(
                f"sum(if(value > {LATE_AFTER_SECONDS}, occurrences, 0)) AS late_rows"
            ),
            quantiles.percentile(50).alias("p50_lag"),
            quantiles.percentile(99).alias("p99_lag"),
            F.expr("max(value) AS max_lag"),
        )
    )


def shard_skew(messages: DataFrame) -> DataFrame:
    """Measure skew across the topic's shards and count messages whose key differs from the payload's seller ID."""
    key_stats = (
        payloads.decode(payloads.parse(messages))
        .groupBy("shard", "msg_key")
        .agg(
            F.expr("count(*) AS sent"),
            F.expr("sum(coalesce(octet_length(payload), 0)) AS bytes"),
            F.expr("count_if(reason IS NULL AND msg_key <> seller_id) AS mismatched"),
        )
    )
    shard_stats = key_stats.groupBy("shard").agg(
        F.expr("sum(sent) AS messages"),
        F.expr("sum(bytes) AS payload_bytes"),
        F.expr("sum(if(msg_key IS NULL, sent, 0)) AS null_keys"),
        F.expr("count(msg_key) AS distinct_keys"),
        F.expr(
            "min_by(msg_key, struct(-sent, msg_key)) FILTER (WHERE msg_key IS NOT NULL) AS top_key"
        ),
        F.expr("max(if(msg_key IS NULL, 0, sent)) AS top_key_messages"),
        F.expr("sum(mismatched) AS mismatched_keys"),
    )
    share = F.col("messages") / messages.selectExpr("count(*)").scalar()
    return shard_stats.select(
        "shard", "messages", share.alias("share"), *shard_stats.columns[2:]
    )


def folder_arrivals(partitioned_bronze: DataFrame) -> DataFrame:
    """Count daily arrivals per Bronze date partition, to show when each is complete and which need replaying.

    `complete_share` is the fraction of the partition's rows that had arrived by the end of `ingest_date`.
    """
    arrivals = partitioned_bronze.groupBy(
        "date", F.to_date(times.parse_timestamp("ingested_at")).alias("ingest_date")
    ).agg(F.expr("count(*) AS bronze_rows"))
    cumulative_rows_expr = (
        "sum(bronze_rows) OVER (PARTITION BY date ORDER BY ingest_date NULLS LAST)"
    )
    return arrivals.selectExpr(
        "date",
        "ingest_date",
        "datediff(ingest_date, date) AS days_late",
        "bronze_rows",
        f"{cumulative_rows_expr} / sum(bronze_rows) OVER (PARTITION BY date) AS complete_share",
    )


def imputed_defaults(bronze: DataFrame) -> DataFrame:
    """Count the Silver orders in which a missing value was imputed with a default, per seller and field.

    Reads Bronze because imputed values, such as a quantity of 1, are indistinguishable from source values in Silver.
    """
    null_counts = (
        silver.get_latest_versions(bronze)
        .groupBy("seller_id")
        .agg(
            F.expr("count(*) AS orders"),
            *(
                F.expr(f"count_if({name} IS NULL) AS {name}")
                for name in silver.DEFAULTS
            ),
        )
    )
    unpivoted = null_counts.unpivot(
        ["seller_id", "orders"], list(silver.DEFAULTS), "field_name", "defaulted"
    )
    return unpivoted.filter("defaulted > 0").selectExpr(
        "seller_id", "field_name", "defaulted", "orders", "defaulted / orders AS share"
    )
