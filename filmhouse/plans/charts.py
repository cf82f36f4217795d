"""Chart data and column profiles for a data directory."""

from __future__ import annotations

import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from filmhouse.catalog.films import FilmTables
from filmhouse.catalog.schema import GENDERS, METRICS, MOVIES, TABLES
from filmhouse.catalog.store import Catalog
from filmhouse.charts import categories, distributions, profile, relationships
from filmhouse.charts.auto import (
    build_auto_charts,
    charts_to_dataframe,
    build_placeholder_chart,
)
from filmhouse.charts.figures import summarize_results
from filmhouse.charts.from_sql import SqlCharts
from filmhouse.charts.trends import MAX_DAILY_SPAN, compute_time_trend
from filmhouse.functions.sql import literal
from filmhouse.operators.joins import lookup_join
from filmhouse.operators.reshape import labelled_union
from filmhouse.plans import REPORTING_DATE
from filmhouse.sources.datasets import read_table
from filmhouse.workspace import run_concurrently

# Maps each chart goal in the predefined report to its SQL query.
CHART_REQUESTS = {
    "total revenue": "SELECT * FROM movies",
    "top 5 movies by revenue": "SELECT * FROM movies",
    "distribution of runtime": "SELECT * FROM movies",
    "budget over time": "SELECT * FROM movies",
    "releases per year": "SELECT year(release_date) AS release_year, count(*) AS releases FROM movies GROUP BY 1",
    "revenue por género": """
        SELECT m.budget, m.revenue, g.name
        FROM (SELECT DISTINCT movie_id, genre_id FROM movie_genres) link
        JOIN movies m ON m.id = link.movie_id JOIN genres g ON g.id = link.genre_id""",
    "distribution": "SELECT id FROM movies",
}


def result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each actor's movie revenue for use in a text answer."""
    films = FilmTables.in_folder(spark, data_dir)
    summaries = summarize_results(
        films.actors.selectExpr("id AS actor_id"),
        films.with_movie(films.credits, "title", "revenue"),
        keys=["actor_id"],
        value="revenue",
        label="title",
        order="revenue DESC NULLS LAST, movie_id",
    )
    return summaries.toDF(
        "actor_id",
        "n_rows",
        "answer_kind",
        "min_revenue",
        "max_revenue",
        "mean_revenue",
        "listed_titles",
    )


def release_trend(
    spark: SparkSession, data_dir: str, today: datetime.date = REPORTING_DATE
) -> DataFrame:
    """Compute time series of release counts and mean metrics for all time and for the last 90 days."""
    is_recent = f"day BETWEEN {literal(today - datetime.timedelta(days=MAX_DAILY_SPAN))} AND {literal(today)}"
    series_expr = f"if({is_recent}, array('all', 'recent'), array('all'))"
    trend = compute_time_trend(
        read_table(spark, data_dir, "movies"), "release_date", METRICS, series_expr
    )
    return trend.withColumnRenamed("n_rows", "n_movies")


def rank_actors_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom 20 actors by total and by mean movie revenue."""
    films = FilmTables.in_folder(spark, data_dir)
    credits = films.with_movie(films.credits, "revenue")
    rankings = categories.rank_categories(
        credits, "actor_id", "revenue", ["sum", "mean"], ["top", "bottom"]
    )
    return _with_actor_names(films, rankings).selectExpr(
        "statistic", "side", "place", "actor_id", "name", "amount"
    )


def compare_actors_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies by actor and genre for the 20 most credited actors and their top six genres."""
    films = FilmTables.in_folder(spark, data_dir)
    credits = lookup_join(
        films.credits, films.movie_genres, ["movie_id"], "left_semi"
    ).selectExpr("*", "1 AS amount")
    counts = categories.compare_categories(
        credits,
        "actor_id",
        "genre",
        split=lambda df: films.with_genre(films.per_genre(df)),
    )
    return _with_actor_names(films, counts).toDF(
        "actor_id", "name", "genre", "n_movies", "actor_place", "genre_place"
    )


def genre_gender_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gender's share of the credits in each genre."""
    films = FilmTables.in_folder(spark, data_dir)
    shares = categories.composition(
        films.per_genre(films.with_actor(films.credits, "gender")), "genre_id", "gender"
    )
    return films.by_genre_name(shares).toDF(
        "genre", "gender", "n_credits", "credit_share"
    )


def genre_gender_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct actor count and mean age for every genre, pivoted by gender."""
    films = FilmTables.in_folder(spark, data_dir)
    genre_actors = (
        films.per_genre(films.credits)
        .selectExpr("genre_id", "actor_id AS id")
        .distinct()
    )
    suffixes = {
        gender: gender.lower().replace(" ", "_").replace("-", "_") for gender in GENDERS
    }
    pivoted = categories.cross_table(
        genre_actors.join(films.actors, "id"),
        "genre_id",
        "gender",
        suffixes,
        {"n": "count(*)", "age": "avg(age)"},
    )
    all_genres = (
        films.genres.toDF("genre_id", "genre")
        .join(pivoted, "genre_id", "left")
        .drop("genre_id")
    )
    return all_genres.fillna(0, [f"n_{suffix}" for suffix in suffixes.values()])


def metric_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear regression and correlation for each pair of movie metrics."""
    regressions = relationships.fit_regression_lines(
        read_table(spark, data_dir, "movies"), METRICS
    )
    return regressions.withColumnRenamed("n_rows", "n_movies")


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample at most 1,000 movies for a scatter plot of budget against revenue."""
    return relationships.sample_points(
        read_table(spark, data_dir, "movies").select("id", "budget", "revenue")
    )


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for each movie metric."""
    bins = distributions.compute_histograms(
        read_table(spark, data_dir, "movies"), METRICS
    )
    return bins.withColumnRenamed("n_rows", "n_movies")


def box_summary_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of runtime for each genre."""
    films = FilmTables.in_folder(spark, data_dir)
    box_stats = distributions.compute_box_plot_stats(
        films.genre_movies("runtime"), "genre_id", "runtime"
    )
    return films.by_genre_name(box_stats).withColumnRenamed("n_rows", "n_movies")


def approx_metric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each metric by genre."""
    films = FilmTables.in_folder(spark, data_dir)
    movies = films.genre_movies(*METRICS)
    return films.by_genre_name(
        distributions.compute_approx_quartiles(movies, "genre_id", METRICS)
    )


def auto_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dashboard data from all movie columns, inferring the columns and chart types from each goal."""
    films = FilmTables.in_folder(spark, data_dir)
    by_genre = films.with_genre(films.genre_movies(*films.movies.columns))
    inputs = {
        "How many movies are there?": films.movies,
        "Popularity over time": films.movies,
        "Top genres by revenue": by_genre,
        "Movies by genre and success": by_genre,
        "Revenue against budget": films.movies,
        "Distribution of runtimes": films.movies,
        "Share of successes in each genre": by_genre,
    }
    results = run_concurrently(
        spark, *(partial(build_auto_charts, df, goal) for goal, df in inputs.items())
    )
    chart_dfs = {
        goal: charts_to_dataframe(charts or [build_placeholder_chart(spark)])
        for goal, charts in zip(inputs, results, strict=True)
    }
    return labelled_union("goal", **chart_dfs)


def chart_sql_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chart data for each entry in ``CHART_REQUESTS`` using only its SQL query and goal."""
    charts = SqlCharts(Catalog.copy_of(spark, data_dir))
    chart_dfs = run_concurrently(
        spark,
        *(partial(charts.draw, query, goal) for goal, query in CHART_REQUESTS.items()),
    )
    numbered_dfs = (
        points.selectExpr(
            f"{n} AS request_no",
            "chart_no",
            "point_no",
            "kind AS chart_kind",
            "label",
            "y AS amount",
        )
        for n, points in enumerate(chart_dfs, start=1)
    )
    return reduce(DataFrame.union, numbered_dfs)


def choose_chart_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a chart type for each movie column and each pair of columns."""
    return profile.suggest_chart_kinds(read_table(spark, data_dir, "movies"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the text columns of the staged movies as id, date, numeric, category or text."""
    return profile.profile_text_columns(
        read_table(spark, data_dir, "movie_staging").selectExpr(*MOVIES.columns)
    )


def coerce_result_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the staged metrics and release dates leniently, coercing unparseable values to null."""
    staged = read_table(spark, data_dir, "movie_staging").selectExpr(
        "row_id", *METRICS, "release_date"
    )
    return profile.coerce_text_columns(staged, numbers=METRICS)


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every catalog column."""
    estimates = {
        name: profile.estimate_cardinalities(read_table(spark, data_dir, name))
        for name in TABLES
    }
    return labelled_union("table_name", **estimates)


def _with_actor_names(films: FilmTables, chart_df: DataFrame) -> DataFrame:
    """Add actor names by broadcasting the small chart DataFrame, scanning the actors table once."""
    return films.actors.selectExpr("id AS actor_id", "name").join(
        chart_df.hint("broadcast"), "actor_id"
    )
