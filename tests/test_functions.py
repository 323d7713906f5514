from datetime import date, datetime
from math import inf, nan

from pyspark.sql import functions as F

from ordermart.functions import json_values, money, times
from tests.comparing import assert_same_rows, collect_tuples
from tests.made_up import create_df_from_tuples


def evaluate(spark, column_type: str, inputs, expression) -> dict:
    return dict(
        collect_tuples(
            create_df_from_tuples(
                spark, f"x {column_type}", [(value,) for value in inputs]
            ).select("x", expression)
        )
    )


def aggregate_by_key(spark, rows, agg_func) -> list[tuple]:
    return collect_tuples(
        create_df_from_tuples(spark, "k string, x double", rows)
        .groupBy("k")
        .agg(agg_func("x"))
    )


def test_parse_timestamp_accepts_only_iso_8601(spark):
    valid_cases = {
        "2026-03-01": datetime(2026, 3, 1),
        "2026-03-01T05:55": datetime(2026, 3, 1, 5, 55),
        "2026-03-01T05:55Z": datetime(2026, 3, 1, 5, 55),
        "2026-03-01 05:55:03.5": datetime(2026, 3, 1, 5, 55, 3, 500000),
        "2026-03-01T05:55:03.123456789Z": datetime(2026, 3, 1, 5, 55, 3, 123456),
        "2026-03-01T02:00:00+05:30": datetime(2026, 2, 28, 20, 30),
        "2026-03-01T02:00:00+0530": datetime(2026, 2, 28, 20, 30),
        "2026-03-01T22:00:00-04": datetime(2026, 3, 2, 2),
    }
    invalid_inputs = [
        None,
        "",
        "2026",
        "2026-03",
        "10:30",
        "now",
        "1773736800123",
        "2026-3-1",
        "2026-02-30",
        "0000-01-01",
    ]
    invalid_inputs += [
        "2026-03-01T24:00:00",
        "2026-03-01T05:55:03 UTC",
        " 2026-03-01",
        "2026-03-01\n",
        "٢٠٢٦-03-01",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, "string", expected, times.parse_timestamp("x")) == expected


def test_parse_date_prefix_ignores_trailing_text(spark):
    expected = {
        "2026-03-01T23:00:00-04:00": date(2026, 3, 1),
        "2024-02-29junk": date(2024, 2, 29),
    }
    expected |= dict.fromkeys([None, "", "2026-02-29", "2026-3-1 10", "1773736800123"])
    assert evaluate(spark, "string", expected, times.parse_date_prefix("x")) == expected


def test_is_date_time_is_strict(spark):
    valid_inputs = [
        "2026-03-01T05:55:03",
        "1970-01-01T00:00:00.1234567890Z",
        "2026-03-01T23:59:59-23:59",
    ]
    invalid_inputs = [
        "",
        "2026-03-01",
        "2026-03-01 05:55:03",
        "2026-03-01t05:55:03",
        "2026-02-30T05:55:03",
    ]
    invalid_inputs += [
        "2026-03-01T05:55:60",
        "2026-03-01T05:55:03.",
        "2026-03-01T05:55:03+0530",
        "2026-03-01T05:55:03\n",
    ]
    expected = dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False)
    assert (
        evaluate(spark, "string", expected, F.expr(times.is_date_time("x"))) == expected
    )


def test_total_is_exact_and_rounds_half_away_from_zero(spark):
    rows = [
        ("up", 1.005),
        ("down", -1.005),
        *[("tenths", 0.1)] * 3,
        ("tenths", -0.3),
        ("unknown", None),
    ]
    assert dict(aggregate_by_key(spark, rows, money.total)) == {
        "up": 1.01,
        "down": -1.01,
        "tenths": 0.0,
        "unknown": None,
    }


def test_total_and_mean_include_amounts_outside_decimal_range(spark):
    amounts = {
        "large": [2.0, 1e22],
        "cancels": [1e30, 0.03, -1e30],
        "infinite": [2.0, -inf],
        "nan": [2.0, nan, 1e30],
    }
    rows = [(key, amount) for key in amounts for amount in amounts[key]]
    assert_same_rows(
        aggregate_by_key(spark, rows, money.total),
        list(zip(amounts, [1e22, 0.03, -inf, nan])),
    )
    assert_same_rows(
        aggregate_by_key(spark, rows, money.mean),
        list(zip(amounts, [5e21, 0.01, -inf, nan])),
    )


def test_component_sums_support_retracting_any_amount(spark):
    rows = [
        (str(amount), *amount_and_sign)
        for amount in (0.1, 1e22, inf, -inf, nan)
        for amount_and_sign in ((amount, 1), (amount, -1))
    ]
    signed_df = create_df_from_tuples(
        spark,
        "k string, x double, sign int",
        rows + [(key, 2.5, 1) for key, *_ in rows[::2]],
    )
    totals_df = (
        signed_df.withColumns(money.parts("x", "sign"))
        .groupBy("k")
        .agg(money.amount_from_components(2, "sum({})"))
    )
    assert [total for _, total in collect_tuples(totals_df)] == [2.5] * 5


def test_mean_avoids_double_rounding(spark):
    expected = {0.014999: 0.0, 0.015: 0.01, -0.015: -0.01, 3e20: 1e20}
    rows = [
        (str(amount), value) for amount in expected for value in (amount, 0.0, 0.0)
    ] + [("unknown", None)]
    assert dict(aggregate_by_key(spark, rows, money.mean)) == {
        str(key): expected[key] for key in expected
    } | {"unknown": None}


def test_sql_literals_round_trip(spark):
    values = ["it's", "back\\slash\\", "${spark.app.name}", "line\nbreak", "50%_", ""]
    assert (
        spark.sql(f"SELECT array({json_values.sql_literals(*values)})").first()[0]
        == values
    )
