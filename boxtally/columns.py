"""Helpers for schemas declared as a mapping from column name to SQL type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Columns = Mapping[str, str]


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select only the declared columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *[f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items()]
    )


def validate_schema(
    source: str, actual_schema: StructType, expected_columns: Columns
) -> None:
    """Raise ``SchemaError`` listing every missing column and type mismatch. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        (
            f"{name} is {actual_types[name]}, expected {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in expected_columns.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
