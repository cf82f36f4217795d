"""Genre reports. Rows are grouped by genre id, and names are then joined to the small aggregated result."""

from __future__ import annotations

from pyspark.sql import DataFrame

from filmhouse.catalog.films import FilmTables
from filmhouse.catalog.schema import POPULARITY
from filmhouse.functions.dates import decade
from filmhouse.functions.sketches import approx_distinct
from filmhouse.functions.sql import exprs
from filmhouse.operators.ranking import top_per_group


def compute_genre_statistics(films: FilmTables) -> DataFrame:
    """Return summary statistics for each genre with at least one movie."""
    movies = films.genre_movies(
        "budget",
        "revenue",
        "vote_average",
        f"{POPULARITY} AS score",
        "runtime",
        "success",
    )
    genre_stats = movies.groupBy("genre_id").agg(
        *exprs(
            "count(*) AS n_movies",
            "sum(budget) AS total_budget",
            "sum(revenue) AS total_revenue",
            "avg(double(vote_average)) AS mean_vote",
            "avg(score) AS mean_popularity",
            "min(runtime) AS min_runtime",
            "max(runtime) AS max_runtime",
            "avg(int(success)) AS success_rate",
        )
    )
    return films.by_genre_name(genre_stats)


def compute_genre_year_subtotals(films: FilmTables) -> DataFrame:
    """Return movie counts and revenue at each ``grain``: ``genre_year``, ``genre``, ``year`` and ``total``.

    Movies with no release date or genre are grouped under a null year or genre. The last two grains are
    aggregated without the genre join, because a single cube would double-count multi-genre movies.
    """
    movies = films.movies.selectExpr(
        "id AS movie_id", "year(release_date) AS release_year", "revenue"
    )

    def roll_up_years(
        df: DataFrame, yearly_grain: str, overall_grain: str
    ) -> DataFrame:
        yearly_totals = df.groupBy("genre", "release_year").agg(
            *exprs("count(*) AS n", "sum(revenue) AS revenue")
        )
        return yearly_totals.groupingSets(
            [["genre", "release_year"], ["genre"]], "genre", "release_year"
        ).agg(
            *exprs(
                f"if(grouping(release_year) = 0, '{yearly_grain}', '{overall_grain}') AS grain",
                "sum(n) AS n_movies",
                "sum(revenue) AS total_revenue",
            )
        )

    per_genre = roll_up_years(
        movies.join(films.genre_links(), "movie_id", "left"), "genre_year", "genre"
    )
    all_genres = roll_up_years(
        movies.selectExpr("*", "string(NULL) AS genre"), "year", "total"
    )
    return per_genre.union(all_genres).selectExpr(
        "grain", "genre", "release_year", "n_movies", "total_revenue"
    )


def get_top_rated_by_year(films: FilmTables, limit: int = 3) -> DataFrame:
    """Return the top-rated movies per genre and release year, breaking ties by highest popularity."""
    rated = films.genre_movies(
        "title",
        "vote_average",
        "year(release_date) AS release_year",
        f"{POPULARITY} AS score",
    ).filter("vote_average IS NOT NULL AND release_year IS NOT NULL")
    top_rated = top_per_group(
        rated,
        ["genre_id", "release_year"],
        "vote_average DESC, score DESC NULLS LAST, movie_id",
        limit,
    )
    # The top N rows include every higher-rated movie, so their ranks match those over the full group.
    vote_window = (
        "OVER (PARTITION BY genre_id, release_year ORDER BY vote_average DESC)"
    )
    ranked = top_rated.selectExpr(
        "genre_id",
        "release_year",
        "place",
        "movie_id",
        "title",
        "vote_average",
        f"rank() {vote_window} AS vote_rank",
        f"dense_rank() {vote_window} AS dense_vote_rank",
    )
    return films.by_genre_name(ranked)


def compute_yoy_revenue(films: FilmTables) -> DataFrame:
    """Return each genre's yearly revenue, along with the previous and next years that have releases.

    ``growth`` is null unless the preceding calendar year had non-zero revenue.
    """
    year_window = "OVER (PARTITION BY genre_id ORDER BY release_year)"
    yearly_revenue = (
        films.genre_movies("year(release_date) AS release_year", "revenue")
        .filter("release_year IS NOT NULL")
        .groupBy("genre_id", "release_year")
        .agg(*exprs("coalesce(sum(revenue), 0) AS revenue"))
    )
    yoy_revenue = yearly_revenue.selectExpr(
        "*",
        f"lag(release_year) {year_window} AS previous_year",
        f"lag(revenue) {year_window} AS previous_revenue",
        f"lead(release_year) {year_window} AS next_year",
        """CASE WHEN previous_year = release_year - 1
                THEN try_divide(revenue - previous_revenue, previous_revenue) END AS growth""",
        f"first_value(revenue) {year_window} AS first_revenue",
    )
    return films.by_genre_name(yoy_revenue)


def count_actors_by_decade(films: FilmTables) -> DataFrame:
    """Return the exact credit count and approximate distinct actor count per genre and release decade."""
    counts = (
        films.per_genre(films.credits, f"{decade('release_date')} AS decade")
        .filter("decade IS NOT NULL")
        .groupBy("genre_id", "decade")
        .agg(
            *exprs(
                "count(*) AS n_credits",
                f"{approx_distinct('actor_id')} AS approx_actors",
            )
        )
    )
    return films.by_genre_name(counts)
