"""Co-star network analysis. Two actors are co-stars if they appear in the same movie."""

from __future__ import annotations

from pyspark.sql import DataFrame

from filmhouse.catalog.films import FilmTables
from filmhouse.functions.sql import exprs
from filmhouse.operators.graph import connected_components, bfs_distances
from filmhouse.operators.joins import lookup_join
from filmhouse.operators.overlap import find_overlapping_pairs, find_similar_sets
from filmhouse.operators.ranking import top_rows
from filmhouse.workspace import materialize


def find_frequent_costars(films: FilmTables) -> DataFrame:
    """Return actor pairs with at least two shared movies, and the first and last release dates of those movies."""
    credits = films.with_movie(films.credits, "release_date")
    pairs = find_overlapping_pairs(
        credits.selectExpr(
            "actor_id AS owner", "movie_id AS element", "release_date AS value"
        )
    )
    return pairs.toDF("actor_a", "actor_b", "n_movies", "first_release", "last_release")


def find_overlapping_casts(
    credits: DataFrame, min_shared: int = 3, min_overlap: float = 0.5
) -> DataFrame:
    """Return movie pairs with similar casts; ``overlap`` is the Jaccard similarity of their actor sets."""
    pairs = find_similar_sets(
        credits.selectExpr("movie_id AS owner", "actor_id AS element"),
        min_shared,
        min_overlap,
    )
    return pairs.toDF("movie_a", "movie_b", "n_shared", "overlap")


def compute_degrees_of_separation(
    films: FilmTables, start_id: int | None = None
) -> DataFrame:
    """Return each actor's shortest distance in ``hops`` from ``start_id`` (default: the most credited actor).

    ``via_actor_id`` is the lowest-id predecessor on a shortest path. Both columns are null for
    unreachable actors.
    """
    memberships = _get_memberships(films)
    if start_id is None:
        fallback = films.actors.selectExpr("min(id)", "0")
        start_node = top_rows(
            memberships.groupBy("node").count().union(fallback), "count DESC, node", 1
        )
    else:
        start_node = films.actors.filter(f"id = {start_id}").selectExpr("id AS node")
    distances = bfs_distances(memberships, start_node).toDF(
        "actor_id", "hops", "via_actor_id"
    )
    return films.actors.selectExpr("id AS actor_id").join(distances, "actor_id", "left")


def find_actor_components(films: FilmTables) -> DataFrame:
    """Return each actor's connected component in the co-star graph: its lowest actor id, size and movie count."""
    labels = connected_components(_get_memberships(films))
    # A movie's cast is all in one component, so assigning the movie to one actor counts it exactly once.
    movie_counts = (
        films.credits.groupBy("movie_id")
        .agg(*exprs("min(actor_id) AS node"))
        .groupBy("node")
        .count()
    )
    members = materialize(
        films.actors.selectExpr("id AS node")
        .join(labels, "node", "left")
        .join(movie_counts, "node", "left")
        .selectExpr(
            "node AS actor_id",
            "coalesce(component, node) AS group_id",
            "coalesce(count, 0) AS n_led",
        )
    )
    components = members.groupBy("group_id").agg(
        *exprs("count(*) AS group_size", "sum(n_led) AS group_movies")
    )
    return lookup_join(members, components, ["group_id"]).selectExpr(
        "actor_id", "group_id", "group_size", "group_movies"
    )


def _get_memberships(films: FilmTables) -> DataFrame:
    return films.credits.selectExpr("actor_id AS node", "movie_id AS group")
