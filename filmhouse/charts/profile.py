"""Profile the columns of a query result and suggest chart kinds for them."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from filmhouse.charts.distributions import MIN_DISTINCT_FOR_HISTOGRAM
from filmhouse.functions.parsing import (
    NUMBER,
    finite_or_null,
    matches,
    to_date,
    to_number,
    to_partial_date,
)
from filmhouse.functions.sketches import approx_distinct, count_distinct_low_cardinality
from filmhouse.functions.sql import exprs, literal, quote_identifier
from filmhouse.operators.reshape import literal_table, stack_expr

# String columns with these names are treated as dates.
DATE_NAMES = ("release_date", "date", "created_at", "updated_at")

MAX_CATEGORY_VALUES = 50
MIN_NUMERIC_PERCENT = 90


def infer_role_from_field(field: StructField) -> str | None:
    """Return ``id``, ``date`` or ``numeric`` based on the field's name and type, or None if undetermined."""
    if field.name == "id" or field.name.endswith("_id"):
        return "id"
    if isinstance(field.dataType, NumericType):
        return "numeric"
    if field.name in DATE_NAMES or isinstance(
        field.dataType, DateType | TimestampType | TimestampNTZType
    ):
        return "date"
    return None


def is_mostly_numeric(n_numeric: str, n_values: str) -> str:
    """Return the SQL predicate for treating a string column as numeric."""
    return (
        f"({n_numeric} > 0 AND {n_numeric} * 100 >= {n_values} * {MIN_NUMERIC_PERCENT})"
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in all floating-point columns."""
    return df.selectExpr(
        *(
            (
                f"{finite_or_null(quote_identifier(name))} AS {quote_identifier(name)}"
                if data_type in ("float", "double")
                else quote_identifier(name)
            )
            for name, data_type in df.dtypes
        )
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return exact counts and a ``column_role`` for each column of an all-string DataFrame.

    The role is ``id``, ``date``, ``numeric``, ``category`` or ``text``. Values are trimmed of spaces,
    and empty strings count as missing. Each distinct value is parsed only once.
    """
    unpivot_expr = stack_expr(
        {name: f"nullif(trim({quote_identifier(name)}), '')" for name in df.columns},
        "column_name",
        "value",
    )
    counts_df = (
        df.selectExpr(unpivot_expr)
        .groupBy("column_name", "value")
        .agg(*exprs("count(*) AS n"))
        .groupBy("column_name")
        .agg(
            *exprs(
                "sum(n) FILTER (WHERE value IS NULL) AS n_missing",
                "sum(n) FILTER (WHERE value IS NOT NULL) AS n_values",
                "count(value) AS n_distinct",
                f"sum(n) FILTER (WHERE {matches('value', NUMBER)}) AS n_numbers",
                f"sum(n) FILTER (WHERE {to_date('value')} IS NOT NULL) AS n_dates",
            )
        )
    )
    schema_roles = [(field.name, infer_role_from_field(field)) for field in df.schema]
    roles_df = literal_table(
        df.sparkSession, schema_roles, "column_name string, declared string"
    )
    return (
        roles_df.join(counts_df, "column_name", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (declared, n_values)",
            f"""CASE WHEN declared IS NOT NULL THEN declared
                     WHEN {is_mostly_numeric("n_numbers", "n_values")} THEN 'numeric'
                     WHEN n_distinct <= {MAX_CATEGORY_VALUES} THEN 'category'
                     ELSE 'text' END AS column_role""",
        )
    )


def coerce_text_columns(
    df: DataFrame, numbers: Collection[str], dates: Collection[str] = DATE_NAMES
) -> DataFrame:
    """Leniently parse the given string columns as doubles or dates. Unparseable values become null."""

    def build_coercion_expr(name: str) -> str:
        parser = (
            to_number if name in numbers else to_partial_date if name in dates else None
        )
        return (
            f"{parser(f'trim({quote_identifier(name)})')} AS {quote_identifier(name)}"
            if parser
            else quote_identifier(name)
        )

    return df.selectExpr(*map(build_coercion_expr, df.columns))


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return ``approx_distinct`` and exact ``n_rows`` and ``n_nulls`` per ``column_name``, in one pass."""
    quoted_names = [quote_identifier(name) for name in df.columns]
    stats_df = nullify_non_finite(df).selectExpr(
        *(
            f"struct(count(*) AS n_rows, count(*) - count({name}) AS n_nulls, "
            f"{approx_distinct(name)} AS approx_distinct) AS {name}"
            for name in quoted_names
        )
    )
    unpivot_expr = stack_expr(
        dict(zip(df.columns, quoted_names, strict=True)), "column_name", "figures"
    )
    return stats_df.selectExpr(unpivot_expr).selectExpr("column_name", "figures.*")


def suggest_chart_kinds(df: DataFrame) -> DataFrame:
    """Suggest a ``chart_kind`` for every column and column pair of a typed DataFrame, in one pass.

    ``chart_columns`` lists the columns, and ``n_rows`` counts the rows where all of them are non-null.
    """
    fields = {field.name: field for field in df.schema}
    column_sets: list[Sequence[str]] = [
        *combinations(fields, 1),
        *combinations(fields, 2),
    ]

    def build_chart_kind_expr(field: StructField) -> str:
        role = infer_role_from_field(field)
        n_distinct = count_distinct_low_cardinality(quote_identifier(field.name))
        if role == "numeric":
            return (
                f"if({n_distinct} >= {MIN_DISTINCT_FOR_HISTOGRAM}, 'histogram', 'box')"
            )
        if role is None:
            return f"if({n_distinct} <= {MAX_CATEGORY_VALUES}, 'comparison', 'none')"
        return "'trend'" if role == "date" else "'none'"

    non_null_conditions = (
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in cols)
        for cols in column_sets
    )
    stats_df = nullify_non_finite(df).selectExpr(
        f"map({', '.join(f'{literal(name)}, {build_chart_kind_expr(field)}' for name, field in fields.items())}) AS kind_alone",
        f"array({', '.join(f'count_if({condition})' for condition in non_null_conditions)}) AS counts",
    )
    column_sets_sql = ", ".join(
        f"array({', '.join(map(literal, cols))})" for cols in column_sets
    )
    return (
        stats_df.selectExpr(
            "*", f"posexplode(array({column_sets_sql})) AS (number, names)"
        )
        .selectExpr(
            "names",
            "counts[number] AS n_rows",
            "transform(names, name -> kind_alone[name]) AS alone",
        )
        .selectExpr(
            "array_join(names, ',') AS chart_columns",
            "n_rows",
            """CASE WHEN n_rows = 0 OR array_contains(alone, 'none') THEN 'none'
                    WHEN array_contains(alone, 'trend') THEN 'trend'
                    WHEN size(alone) = 1 THEN alone[0]
                    WHEN alone = array('comparison', 'comparison') THEN 'composition'
                    WHEN array_contains(alone, 'comparison') THEN 'ranking'
                    ELSE 'relationship' END AS chart_kind""",
        )
    )
