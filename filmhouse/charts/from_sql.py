"""Build chart data from a user-supplied SQL query and a goal."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from filmhouse.catalog.sql import Refused, SqlGateway, UnanswerableQueryError
from filmhouse.catalog.store import Catalog
from filmhouse.charts.auto import (
    build_auto_charts,
    charts_to_dataframe,
    build_placeholder_chart,
)
from filmhouse.workspace import new_scratch_path, write_parquet


class SqlCharts:
    """Builds charts from the results of read-only catalogue queries."""

    def __init__(self, catalog: Catalog) -> None:
        self._spark = catalog.spark
        self._gateway = SqlGateway(catalog)

    def draw(self, sql_text: str | None, goal: str) -> DataFrame:
        """Return the points of up to two charts in the ``charts_to_dataframe`` format.

        If no chart can be built, return one placeholder row with the reason in ``title``. Its ``kind`` is
        ``failed`` if the query is rejected or fails, ``empty`` if there are no rows, or ``none`` if no chart applies.
        """
        try:
            result_df = self._gateway.query(sql_text)
            if not (charts := build_auto_charts(result_df, goal)):
                return (
                    self._no_chart("empty", "The query gives no rows.")
                    if result_df.isEmpty()
                    else self._no_chart()
                )
            path = new_scratch_path(self._spark, "charts")
            points_df = write_parquet(charts_to_dataframe(charts), path)
        except (
            Refused,
            UnanswerableQueryError,
            PySparkException,
            Py4JJavaError,
        ) as error:
            return self._no_chart("failed", str(error).strip().partition("\n")[0])
        if points_df.isEmpty():
            return self._no_chart(
                "empty", "No row has all the values that the chart needs."
            )
        return self._spark.read.schema(points_df.schema).parquet(path)

    def _no_chart(self, *placeholder_args: str) -> DataFrame:
        return charts_to_dataframe(
            [build_placeholder_chart(self._spark, *placeholder_args)]
        )
