"""Pearson's chi-square test of independence on long-format contingency tables, one per group.

A table has a few rows, such as the two periods, and any number of columns, such as communities.
Each table column is stored as one record, so a wide table is distributed across the cluster.
Duplicate cells are summed and missing cells count as 0. Cells with a null key, label or count
are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasewake.functions.dates import PERIODS
from releasewake.functions.distributions import chi_square_upper_tail
from releasewake.operators.joins import lookup

YATES_CORRECTION = 0.5


def expected_frequencies(
    cells: DataFrame,
    row: str,
    column: str,
    observed: str,
    keys: Sequence[str] = (),
    row_labels: Sequence[str | int] = PERIODS,
) -> DataFrame:
    """Return every cell of each contingency table with its ``expected`` count under independence.

    Args:
        row, column, observed: The columns holding a cell's row label, column label and count.
        keys: The grouping columns that identify a table.
        row_labels: The values of ``row`` to use. Each table includes only the labels for which it
            has at least one cell.
    """
    group_keys = [*keys] or ["_table"]
    count_cols = {label: f"_count{i}" for i, label in enumerate(row_labels)}
    column_totals = (
        cells.dropna(subset=[*keys, column, observed])
        .filter(F.col(row).isin(list(row_labels)))
        .withColumn("_table", F.lit(0))
        .groupBy(*group_keys, column)
        .agg(
            F.sum(observed).alias("_column_total"),
            *(
                F.sum(F.when(F.col(row) == label, F.col(observed))).alias(name)
                for label, name in count_cols.items()
            ),
        )
    )
    margins = column_totals.groupBy(*group_keys).agg(
        F.sum(F.col("_column_total").cast("double")).alias("_grand_total"),
        *(
            F.sum(F.col(name).cast("double")).alias(f"{name}_total")
            for name in count_cols.values()
        ),
    )
    cell_structs = (
        F.struct(
            F.lit(label).alias(row),
            F.coalesce(name, F.lit(0)).alias(observed),
            F.col(f"{name}_total").alias("_row_total"),
        )
        for label, name in count_cols.items()
    )
    expected = F.try_divide(
        F.col("_row_total") * F.col("_column_total"), "_grand_total"
    )
    return (
        lookup(column_totals, margins, group_keys)
        .select(
            *keys,
            column,
            "_column_total",
            "_grand_total",
            F.inline(F.array(*cell_structs)),
        )
        .filter(F.col("_row_total").isNotNull())
        .select(*keys, column, row, observed, expected.alias("expected"))
    )


def chi_square_test(
    cells: DataFrame,
    row: str,
    column: str,
    observed: str,
    keys: Sequence[str] = (),
    row_labels: Sequence[str | int] = PERIODS,
) -> DataFrame:
    """Run a chi-square test on each table, with Yates' correction at one degree of freedom.

    Takes the same arguments as `expected_frequencies`. Returns the keys and ``n_observed,
    n_columns, dof, statistic, p_value``. The last two are null if a cell is negative or a marginal
    total is zero.
    """
    frequencies = expected_frequencies(cells, row, column, observed, keys, row_labels)
    expected, dof = F.col("expected"), F.col("dof")

    def pearson_statistic(correction: float) -> Column:
        deviation = F.greatest(
            F.abs(F.col(observed) - expected) - correction, F.lit(0.0)
        )
        return F.sum(F.try_divide(deviation * deviation, expected))

    table_stats = frequencies.groupBy(*keys).agg(
        F.try_sum(observed).alias("n_observed"),
        F.count("*").alias("n_cells"),
        sum(F.max((F.col(row) == label).cast("long")) for label in row_labels).alias(
            "n_rows"
        ),
        F.every((F.col(observed) >= 0) & (F.coalesce(expected, F.lit(0)) > 0)).alias(
            "valid"
        ),
        pearson_statistic(0.0).alias("plain"),
        pearson_statistic(YATES_CORRECTION).alias("corrected"),
    )
    statistic = (
        F.when(dof == 0, 0.0)
        .when(dof == 1, F.col("corrected"))
        .otherwise(F.col("plain"))
    )
    p_value = F.when(dof == 0, 1.0).otherwise(chi_square_upper_tail(statistic, dof))
    return (
        table_stats.withColumn("n_columns", F.expr("n_cells div n_rows"))
        .withColumn("dof", (F.col("n_rows") - 1) * (F.col("n_columns") - 1))
        .select(
            *keys,
            "n_observed",
            "n_columns",
            "dof",
            F.when(F.col("valid"), statistic).alias("statistic"),
            F.when(F.col("valid"), p_value).alias("p_value"),
        )
    )
