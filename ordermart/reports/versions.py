"""Reports that require the full version history of each order and therefore read from Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions import money, times
from ordermart.functions.json_values import sql_literals
from ordermart.layers import silver
from ordermart.operators import quantiles
from ordermart.operators.ordered import add_window_columns
from ordermart.session import checkpoint

_VERSION_COLUMNS = ", ".join(silver.VERSION_ORDER)


def with_event_time(bronze: DataFrame) -> DataFrame:
    """Drop rows with a null `order_id` and parse `event_ts` into `event_time` (null if unparseable)."""
    return bronze.filter("order_id IS NOT NULL").withColumn(
        "event_time", times.parse_timestamp("event_ts")
    )


def lifecycle(bronze: DataFrame) -> DataFrame:
    """Return each order's earliest timestamp per status and the furthest stage it has reached."""
    stages = [status.lower() for status in schemas.STATUSES]
    stage_times = (
        with_event_time(bronze)
        .groupBy("order_id")
        .agg(
            *(
                F.expr(
                    f"min(event_time) FILTER (WHERE status = '{stage.upper()}') {stage}_at"
                )
                for stage in stages
            )
        )
    )
    stage_cases = " ".join(
        f"WHEN {stage}_at IS NOT NULL THEN '{stage}'" for stage in reversed(stages)
    )
    return stage_times.withColumns(
        {
            "seconds_to_confirm": times.seconds_between("created_at", "confirmed_at"),
            "seconds_to_deliver": times.seconds_between("created_at", "delivered_at"),
            "stage": F.expr(f"CASE {stage_cases} ELSE 'unknown' END"),
        }
    )


def status_transitions(bronze: DataFrame) -> DataFrame:
    """Compute the frequency and median duration of each status transition."""
    status_rank_sql = (
        f"array_position(array({sql_literals(*schemas.STATUSES)}), to_status)"
    )
    events = (
        with_event_time(bronze)
        .selectExpr(
            "order_id",
            "event_time",
            f"coalesce(status, {silver.DEFAULTS['status']!r}) AS to_status",
        )
        .filter("event_time IS NOT NULL")
        .distinct()
        .withColumn(
            "place",
            F.expr(
                f"coalesce(nullif({status_rank_sql}, 0), {len(schemas.STATUSES) + 1})"
            ),
        )
    )
    lag_sql = "struct(to_status AS from_status, event_time AS left_at)"
    lagged = add_window_columns(
        events,
        ["order_id"],
        ["event_time", "place", "to_status"],
        previous={"earlier": lag_sql},
    )
    transitions = checkpoint(
        lagged.filter("earlier IS NOT NULL").select(
            "order_id",
            "earlier.from_status",
            "to_status",
            times.seconds_between("earlier.left_at", "event_time").alias("seconds"),
        )
    )

    keys = ["from_status", "to_status"]
    counts = transitions.groupBy(*keys).agg(
        F.expr("count(*) AS moves"), F.expr("count(DISTINCT order_id) AS orders")
    )
    durations = quantiles.cumulative_counts(transitions, keys, "seconds")
    medians = durations.groupBy(*keys).agg(quantiles.median().alias("median_seconds"))
    share_sql = "moves / sum(moves) OVER (PARTITION BY from_status) AS share"
    return counts.join(medians, keys).selectExpr(
        *counts.columns, share_sql, "median_seconds"
    )


def latest_by_instant(bronze: DataFrame) -> DataFrame:
    """Return each order's latest version by parsed timestamp, flagging where string ordering picks another time."""
    return (
        with_event_time(bronze)
        .groupBy("order_id")
        .agg(
            F.expr(f"max(struct(event_time, {_VERSION_COLUMNS})) AS winner"),
            F.expr("max(event_ts) AS text_event_ts"),
            F.expr("count(*) AS deliveries"),
        )
        .selectExpr(
            "order_id",
            *(
                f"winner.{name}"
                for name in (
                    "event_ts",
                    "event_time",
                    "status",
                    "seller_id",
                    "total_amount",
                )
            ),
            "text_event_ts",
            "text_event_ts IS DISTINCT FROM winner.event_ts AS differs",
            "deliveries",
        )
    )


def flagged_orders(bronze: DataFrame) -> DataFrame:
    """Return orders excluded from Gold by a BAD latest version, with the DQ reason and the last GOOD version."""
    version = f"struct({_VERSION_COLUMNS}, defect)"
    return (
        with_event_time(bronze)
        .withColumn("defect", F.expr(silver.dq_reason_sql("event_time")))
        .groupBy("order_id")
        .agg(
            F.expr(f"max({version}) AS winner"),
            F.expr(f"max({version}) FILTER (WHERE defect IS NULL) AS good"),
        )
        .filter("winner.defect IS NOT NULL")
        .selectExpr(
            "order_id",
            *(
                f"winner.{name}"
                for name in ("defect", "seller_id", "total_amount", "event_ts")
            ),
            *(
                f"good.{name} AS good_{name}"
                for name in ("seller_id", "total_amount", "event_ts")
            ),
        )
    )


def restatement(bronze: DataFrame) -> DataFrame:
    """Compare each day's order count and GMV as of the end of that day with the current values.

    To avoid rebuilding a snapshot per day, each order is reduced to one row per ingestion date,
    holding its latest version so far. A version counts toward the initial report if it was current
    at the end of its own order date. The order's last version counts toward the final report.
    """
    daily_latest = (
        bronze.filter("order_id IS NOT NULL")
        .groupBy(
            "order_id", F.to_date(times.parse_timestamp("ingested_at")).alias("since")
        )
        .agg(F.expr(f"max(struct({_VERSION_COLUMNS})) AS best"))
    )
    ingestion_window = "PARTITION BY order_id ORDER BY since NULLS LAST"
    version_history = daily_latest.selectExpr(
        "order_id",
        "since",
        f"max(best) OVER ({ingestion_window}) AS winner",
        f"lead(since) OVER ({ingestion_window}) AS until",
        f"lead(false, 1, true) OVER ({ingestion_window}) AS is_final",
    )
    reported_amounts = (
        silver.clean(
            version_history.select("*", "winner.*"), "since", "until", "is_final"
        )
        .filter(f"{silver.IS_GOOD} AND order_date IS NOT NULL")
        .selectExpr(
            "*",
            "(since <= order_date AND (until IS NULL OR order_date < until)) IS TRUE AS is_first",
        )
        .groupBy("order_id", "order_date")
        .agg(
            F.expr("max(total_amount) FILTER (WHERE is_first) AS first_amount"),
            F.expr("max(total_amount) FILTER (WHERE is_final) AS final_amount"),
        )
        .filter("first_amount IS NOT NULL OR final_amount IS NOT NULL")
    )
    return reported_amounts.groupBy("order_date").agg(
        F.expr("count(first_amount) AS first_orders"),
        F.expr("count(final_amount) AS final_orders"),
        F.expr("count_if(first_amount IS NULL) AS orders_added"),
        F.expr("count_if(final_amount IS NULL) AS orders_removed"),
        money.total("coalesce(first_amount, 0)").alias("first_gmv"),
        money.total("coalesce(final_amount, 0)").alias("final_gmv"),
    )


def reconciliation(bronze: DataFrame) -> DataFrame:
    """Reconcile Bronze row counts and amounts by outcome: loaded into the fact table, or the exclusion reason.

    Per-order totals and the delivery count of the latest version are enough to distinguish
    redelivered from superseded rows, which avoids joining rows back to that version.
    """
    events = bronze.groupBy(*schemas.EVENT.names).agg(
        F.expr("max(ingested_at) ingested_at"), F.expr("count(*) copies")
    )
    orders = (
        events.groupBy("order_id")
        .agg(
            F.expr(f"max(struct({_VERSION_COLUMNS}, copies)) AS winner"),
            F.expr("sum(copies) AS all_rows"),
            *(
                F.sum(component).alias(name)
                for name, component in money.parts("total_amount", "copies").items()
            ),
        )
        .select("*", "winner.*")
        .withColumn("event_time", times.parse_timestamp("event_ts"))
    )
    # Each outcome covers all or none of the order's rows, plus or minus some deliveries of its latest version.
    outcomes_sql = f"""inline(if(
        order_id IS NULL,
        array(('no_order_id' AS fate, true AS takes_all, 0L AS winners)),
        array(
            (coalesce({silver.dq_reason_sql("event_time")}, 'fact') AS fate, false AS takes_all, 1L AS winners),
            ('redelivered' AS fate, false AS takes_all, copies - 1 AS winners),
            ('superseded' AS fate, true AS takes_all, -copies AS winners)
        )))"""
    amounts = {
        name: F.expr(f"if(takes_all, {name}, 0)") + adjustment
        for name, adjustment in money.parts("total_amount", "winners").items()
    }
    return (
        orders.selectExpr("*", outcomes_sql)
        .withColumns(
            {"fate_rows": F.expr("if(takes_all, all_rows, 0) + winners"), **amounts}
        )
        .filter("fate_rows > 0")
        .groupBy("fate")
        .agg(
            F.expr("sum(fate_rows) AS bronze_rows"),
            F.expr("count(order_id) AS orders"),
            money.amount_from_components(2, "sum({})").alias("amount"),
        )
    )
