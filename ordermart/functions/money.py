"""Exact arithmetic on monetary amounts stored as doubles. Arguments are column names or SQL expressions.

Floating-point sums depend on summation order, which is non-deterministic on a cluster. Amounts are
therefore summed as decimals with six decimal places. Values outside the decimal range (magnitudes of 1e22
or more, infinities and NaN) are summed separately as doubles, so that they still affect the result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart import schemas

# Components of an amount that support both addition and retraction. Infinity minus infinity is not 0, so
# infinities are tracked as counts, with NaN counted as one infinity of each sign.
GMV_COMPONENTS = {
    "gmv_exact": schemas.EXACT_SUM,
    "gmv_huge": schemas.DOUBLE,
    "gmv_up": schemas.LONG,
    "gmv_down": schemas.LONG,
}

_INFINITY = "double('infinity')"


def exact(amount: str) -> Column:
    """Cast the amount to decimal(28, 6), or to null if it is out of range (see `excess`)."""
    return F.expr(f"try_cast({amount} AS decimal(28, 6))")


def excess(amount: str) -> Column:
    """Return the amount as a double if it is out of range for `exact`, otherwise 0."""
    return F.expr(f"if(abs(double({amount})) < 1e22, 0, double({amount}))")


def exact_sum(amount: str) -> Column:
    """Sum the `exact` amounts as a decimal. Add `excess_sum` to include out-of-range amounts."""
    return F.coalesce(F.sum(exact(amount)), F.lit(0))


def excess_sum(amount: str) -> Column:
    return F.sum(excess(amount))


def total(amount: str, places: int = 2) -> Column:
    """Sum a double column, rounding half away from zero. The result is null if all amounts are null."""
    return F.round(exact_sum(amount), places).cast("double") + excess_sum(amount)


def mean(amount: str) -> Column:
    """Return the mean of a double column, rounded to two decimal places.

    Decimal division would round the quotient to six places first, which could cause a double-rounding error.
    Subtracting the remainder beforehand makes the division exact.
    """
    exact_total = exact_sum(amount)
    count = F.nullif(F.expr(f"count({amount})"), F.lit(0))
    numerator = F.abs(exact_total).cast("decimal(34, 6)") * 200 + count
    cents = (numerator - numerator % (2 * count)) / (2 * count)
    return (F.when(exact_total < 0, -cents).otherwise(cents) / 100).cast(
        "double"
    ) + excess_sum(amount) / count


def parts(amount: str, weight: str = "1") -> dict[str, Column]:
    """Split an amount into the `GMV_COMPONENTS` columns, each multiplied by `weight`. Null is treated as 0."""
    components = (
        exact(amount),
        F.when(F.expr(f"abs({amount}) < {_INFINITY}"), excess(amount)),
        F.expr(f"bigint({amount} >= {_INFINITY})"),
        F.expr(f"bigint(-({amount}) >= {_INFINITY})"),
    )
    return {
        name: F.coalesce(value, F.lit(0)) * F.expr(weight)
        for name, value in zip(GMV_COMPONENTS, components)
    }


def excess_from_components(template: str = "{}") -> str:
    """Return SQL for the out-of-range part of summed `GMV_COMPONENTS`. `template` formats a component name as SQL."""
    _, overflow, pos_inf_count, neg_inf_count = map(template.format, GMV_COMPONENTS)
    return f"({overflow} + if({pos_inf_count} > 0, {_INFINITY}, 0) - if({neg_inf_count} > 0, {_INFINITY}, 0))"


def amount_from_components(places: int, template: str = "{}") -> Column:
    """Reconstruct the total amount from summed `GMV_COMPONENTS`."""
    return F.expr(
        f"double(round({template.format('gmv_exact')}, {places})) + {excess_from_components(template)}"
    )
