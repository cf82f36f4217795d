"""Parse an English or Spanish goal into a chart kind, columns, sort direction and bar limit."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from filmhouse.catalog.schema import METRIC_KEYWORDS
from filmhouse.charts.categories import MAX_CATEGORIES

# Keyword patterns per chart kind, in priority order. The first match the result's columns support is used,
# so the generic comparison keywords come last, and a total becomes a KPI only if no breakdown applies.
CHART_KIND_PATTERNS = {
    "trend": r"trend|over time|(?:by|per) (?:day|month|year)|evoluci[oó]n|del tiempo|por (?:d[ií]a|mes|año)|mes a mes",
    "ranking": r"top\b|bottom|rank|most\b|least|highest|lowest|best\b|worst|m[aá]s\b|menos|mejor|peor",
    "relationship": r"relation|correla|versus|vs\b|against|relaci[oó]n|frente a",
    "distribution": r"distribu|spread|variab|histogram|reparto de",
    "composition": r"share|percent|proportion|breakdown|composition|porcentaje|proporci[oó]n|cuota|desglose",
    "comparison": r"compar|by\b|per\b|each\b|por\b",
}
STATISTIC_PATTERNS = {
    "mean": r"average\b|mean\b|medi[ao]\b|promedio",
    "min": r"minimum|m[ií]nim[ao]",
    "max": r"maximum|m[aá]xim[ao]",
    "count": r"how many|number of|count\b|cu[aá]nt[ao]s|n[uú]mero de",
    "sum": r"total|suma?\b",
}
ASCENDING_PATTERN = r"bottom|least|lowest|worst|fewest|menos|peor"
PLAIN_HISTOGRAM_PATTERN = r"distribu|histogram"

# Synonym groups. A column whose name contains one word in a group matches any word in that group.
SYNONYMS = (
    *(frozenset(keywords) for keywords in METRIC_KEYWORDS.values()),
    frozenset({"genre", "género", "genero"}),
    frozenset({"gender", "sexo"}),
    frozenset({"year", "año"}),
    frozenset({"age", "edad"}),
    frozenset({"success", "éxito"}),
    frozenset({"actor", "intérprete"}),
    frozenset({"title", "movie", "film", "título", "película", "cinta"}),
)
# Column name tokens that describe the aggregation rather than the underlying data.
_STOP_WORDS = frozenset(
    {"", "n", "of", "per", "avg", "average", "mean", "sum", "total", "min", "max"}
)
_LIMIT_PATTERN = re.compile(r"(?:\A|\b(?:top|bottom|first|the|las|los) )([0-9]{1,6})\b")


@dataclass(frozen=True)
class Goal:
    """A free-text description of what to chart, such as a user's question."""

    text: str

    def asks_for(self, pattern: str) -> bool:
        return re.search(rf"\b(?:{pattern})", self.text.lower()) is not None

    @property
    def kinds(self) -> list[str]:
        """The chart kinds that match the goal, in priority order."""
        return [
            kind
            for kind, pattern in CHART_KIND_PATTERNS.items()
            if self.asks_for(pattern)
        ] + ["kpi"] * bool(self.statistic)

    @property
    def statistic(self) -> str | None:
        return next(
            (
                name
                for name, pattern in STATISTIC_PATTERNS.items()
                if self.asks_for(pattern)
            ),
            None,
        )

    @property
    def direction(self) -> str:
        return "ASC" if self.asks_for(ASCENDING_PATTERN) else "DESC"

    @property
    def n_bars(self) -> int:
        limit_match = _LIMIT_PATTERN.search(self.text.lower().strip(" ¿"))
        return int(limit_match[1]) if limit_match else MAX_CATEGORIES

    def named(self, column_names: Mapping[str, str]) -> list[str]:
        """Return the keys of the columns the goal mentions, in order of mention, preferring full-name matches."""
        best_matches: dict[int, tuple[bool, str]] = {}
        for key, name in column_names.items():
            tokens = set(re.split(r"[\W_]+", name.lower())) - _STOP_WORDS
            full_match_pos = self._place([name.lower(), name.lower().replace("_", " ")])
            token_match_pos = self._place(
                tokens.union(*(synonyms for synonyms in SYNONYMS if synonyms & tokens))
            )
            pos = full_match_pos if token_match_pos is None else token_match_pos
            if pos is not None and (
                pos not in best_matches
                or (full_match_pos is not None and not best_matches[pos][0])
            ):
                best_matches[pos] = (full_match_pos is not None, key)
        return [best_matches[pos][1] for pos in sorted(best_matches)]

    def rules_out(self, column_name: str) -> bool:
        """Return whether the column is a film metric and the goal mentions only other metrics."""
        mentioned_metrics = [
            metric
            for metric, keywords in METRIC_KEYWORDS.items()
            if self._place([metric, *keywords]) is not None
        ]
        return (
            column_name in METRIC_KEYWORDS
            and bool(mentioned_metrics)
            and column_name not in mentioned_metrics
        )

    def _place(self, keywords: Iterable[str]) -> int | None:
        matches = (
            re.search(rf"\b{re.escape(keyword)}(?:e?s)?\b", self.text.lower())
            for keyword in keywords
        )
        return min((match.start() for match in matches if match), default=None)
