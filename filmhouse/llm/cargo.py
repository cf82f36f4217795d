"""Pass the caller's columns through an operator under temporary aliases to avoid column name collisions."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from filmhouse.functions.sql import quote_identifier


class PassthroughColumns:
    """Temporary aliases for the columns of ``rows``, excluding those that the operator ``replaces``."""

    def __init__(self, rows: DataFrame, replaces: Collection[str] = ()) -> None:
        self._aliases = {
            name: f"cargo{i}"
            for i, name in enumerate(rows.columns)
            if name.lower() not in replaces
        }

    def loaded(self) -> list[str]:
        """Return select expressions that rename the columns to their temporary aliases."""
        return [
            f"{quote_identifier(name)} AS {alias}"
            for name, alias in self._aliases.items()
        ]

    def unloaded(self, overrides: Mapping[str, str] | None = None) -> list[str]:
        """Return select expressions that restore the original names, applying any expressions in ``overrides``."""
        return [
            f"{expr} AS {quote_identifier(name)}"
            for name, expr in (self._aliases | dict(overrides or {})).items()
        ]
