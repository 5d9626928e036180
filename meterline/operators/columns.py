"""Column, schema and partition pruning helpers for DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

# ``monotonically_increasing_id`` stores the row index within a task in its low 33 bits.
MAX_ROWS_PER_TASK = 1 << 33
MAX_LISTED_PARTITIONS = 5_000


def row_index_in_task() -> Column:
    """Return the zero-based index of the current row within its task."""
    return monotonically_increasing_id() % MAX_ROWS_PER_TASK


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions in downstream filters.

    Predicate pushdown inlines projected expressions into the filter, which would parse a line once per
    condition. A single-row generator blocks that pushdown while staying in the same whole-stage codegen
    stage. Filters on the other columns are still pushed down to the scan.
    """
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), inline(array(computed))
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, matching by name and filling missing columns with null."""
    sources = {name: f"`{name}`" for name in df.columns}
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    return df.selectExpr(
        [
            f"CAST({sources.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in dtypes.items()
        ]
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).select().limit(0), schema)


def list_partition_values(
    df: DataFrame, partition_col: Column
) -> list[str | None] | None:
    """Return the distinct ``partition_col`` values as strings, or None if there are too many for useful pruning."""
    rows = (
        df.select(partition_col.cast("string"))
        .distinct()
        .limit(MAX_LISTED_PARTITIONS + 1)
        .collect()
    )
    return [value for (value,) in rows] if len(rows) <= MAX_LISTED_PARTITIONS else None


def partition_pruning_filter(df: DataFrame, partition_col: str) -> Column:
    """Build a predicate that prunes partitions absent from ``df``. It is only an optimization and may match all rows."""
    values = list_partition_values(df, col(partition_col))
    if values is None:
        return lit(True)
    predicate = (
        col(partition_col)
        .cast("string")
        .isin([value for value in values if value is not None])
    )
    return predicate | isnull(partition_col) if None in values else predicate
