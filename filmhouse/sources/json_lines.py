"""Read and write portable JSON Lines with plain numbers, ISO 8601 dates and explicit nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from filmhouse.functions.sql import literal, quote_identifier


def make_json_safe(df: DataFrame) -> DataFrame:
    """Convert decimals to doubles, and dates and timestamps to ISO 8601 strings, including in nested types."""
    return df.selectExpr(
        *(
            f"{_json_safe_expr(quote_identifier(f.name), f.dataType)} AS {quote_identifier(f.name)}"
            for f in df.schema
        )
    )


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines to a new directory, keeping null fields, and read the result back."""
    json_safe_df = make_json_safe(df)
    json_safe_df.write.json(path, ignoreNullFields=False)
    return read_json_lines(df.sparkSession, path, json_safe_df.schema)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with an explicit schema, failing on records that do not match it."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def _json_safe_expr(expr: str, data_type: DataType) -> str:
    """Return SQL that converts ``expr`` to a JSON-safe type, or ``expr`` itself if no conversion is needed."""
    match data_type:
        case DecimalType():
            return f"double({expr})"
        case DateType():
            return f"string({expr})"
        case TimestampNTZType():
            return _iso_timestamp(expr, "")
        case TimestampType():
            return _iso_timestamp(expr, "xxx")
        case ArrayType() if (
            item_expr := _json_safe_expr("item", data_type.elementType)
        ) != "item":
            return f"transform({expr}, item -> {item_expr})"
        case MapType() if (
            item_expr := _json_safe_expr("item", data_type.valueType)
        ) != "item":
            return f"transform_values({expr}, (key, item) -> {item_expr})"
        case StructType() if any(
            _json_safe_expr("item", field.dataType) != "item" for field in data_type
        ):
            fields = (
                f"{literal(f.name)}, {_json_safe_expr(f'{expr}.{quote_identifier(f.name)}', f.dataType)}"
                for f in data_type
            )
            return f"if({expr} IS NULL, NULL, named_struct({', '.join(fields)}))"
    return expr


def _iso_timestamp(expr: str, offset_pattern: str) -> str:
    """Return SQL that formats a timestamp as ISO 8601 with six fractional digits, omitted for whole seconds."""
    pattern = literal(f"yyyy-MM-dd'T'HH:mm:ss.SSSSSS{offset_pattern}")
    return f"replace(date_format({expr}, {pattern}), '.000000', '')"
