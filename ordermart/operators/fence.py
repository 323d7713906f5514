"""An optimisation barrier that prevents expensive columns from being evaluated more than once per row."""

from pyspark.sql import DataFrame


def block_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, preventing filters on `columns` from being pushed below the step that computes them.

    Spark pushes a filter below a projection by inlining the column's expression once per reference.
    It cannot push one below a generator, so the columns are passed through a single-row `inline`.
    """
    columns_sql = ", ".join(columns)
    return df.selectExpr(
        f"* EXCEPT ({columns_sql})", f"inline(array(struct({columns_sql})))"
    )
