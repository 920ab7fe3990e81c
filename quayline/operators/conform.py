"""Conform DataFrames to a declared schema: column order, types, defaults and VARCHAR lengths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, length, raise_error, when
from pyspark.sql.types import DataType, StringType, StructField, StructType, VarcharType


def column_with_default(name: str, data_type: DataType, default: str) -> StructField:
    """Declare a column that uses the SQL expression ``default`` when it is missing from the input."""
    return StructField(name, data_type, metadata={"default": default})


def to_storage_schema(schema: StructType) -> StructType:
    """Return the physical file schema, with VARCHAR converted to STRING and defaults removed."""
    return StructType(
        [StructField(field.name, _storage_type(field)) for field in schema]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns by name. Values over a VARCHAR limit fail at execution time."""
    input_columns = {name.lower() for name in df.columns}
    return df.select(
        *[_conform_column(field, input_columns).alias(field.name) for field in schema]
    )


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _storage_type(field: StructField) -> DataType:
    return StringType() if isinstance(field.dataType, VarcharType) else field.dataType


def _conform_column(field: StructField, input_columns: set[str]) -> Column:
    source_expr = quoted(field.name)
    if field.name.lower() not in input_columns:
        source_expr = field.metadata.get("default", source_expr)
    value = expr(source_expr).cast(_storage_type(field))
    if not isinstance(field.dataType, VarcharType):
        return value
    max_length = field.dataType.length
    length_error = raise_error(f"{field.name} is longer than {max_length} characters")
    return when(length(value) > max_length, length_error).otherwise(value)
