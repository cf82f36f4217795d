"""Jobs that run several loads in dependency order."""

from __future__ import annotations

import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from filmhouse.catalog.constraints import find_foreign_key_violations
from filmhouse.catalog.store import Catalog
from filmhouse.enrichment.job import EnrichmentJob
from filmhouse.functions.sql import exprs
from filmhouse.ingest.actors import load_person_records
from filmhouse.ingest.credits import TYPED_KEYS, load_staged_credits
from filmhouse.ingest.load import LoadResult
from filmhouse.ingest.movies import load_staged_movies
from filmhouse.operators.joins import lookup_join
from filmhouse.workspace import materialize, run_concurrently


class RefreshResult(NamedTuple):
    """The results of the movie, actor and credit loads in a refresh."""

    movies: LoadResult
    actors: LoadResult
    credits: LoadResult


def refresh(
    catalog: Catalog,
    staged_movies: DataFrame,
    records: DataFrame,
    staged_credits: DataFrame,
    today: datetime.date,
) -> RefreshResult:
    """Load new movies and actors, then the credits that may reference them. Invalid rows do not fail the job."""
    movies_result, actors_result = run_concurrently(
        catalog.spark,
        lambda: load_staged_movies(catalog, staged_movies),
        lambda: load_person_records(catalog, records, today),
    )
    return RefreshResult(
        movies_result, actors_result, load_staged_credits(catalog, staged_credits)
    )


def backfill_actors(
    catalog: Catalog,
    staged_credits: DataFrame,
    enrichment: EnrichmentJob,
    today: datetime.date,
) -> DataFrame:
    """Fetch and insert the missing actors referenced by staged credits, then load the credits.

    Returns each missing ``actor_id`` with its reference count ``n_rows``, its ``credits_loaded``, and an
    ``outcome``: ``inserted``, the lookup's ``missing`` or ``error``, or the record's validation problem.
    """
    credit_keys = staged_credits.selectExpr(*TYPED_KEYS)
    missing_actors = materialize(
        find_foreign_key_violations(
            credit_keys, "actor_id", catalog.read("actors")
        ).toDF("actor_id", "n_rows")
    )
    enrichment.run(missing_actors)
    records = missing_actors.join(enrichment.records(), "actor_id")
    actors_result = load_person_records(
        catalog, records.filter("outcome = 'found'"), today
    )
    credits_result = load_staged_credits(catalog, staged_credits)
    return (
        records.join(
            actors_result.outcomes().selectExpr("id AS actor_id", "outcome AS loaded"),
            "actor_id",
            "left",
        )
        .join(credits_result.inserted.groupBy("actor_id").count(), "actor_id", "left")
        .selectExpr(
            "actor_id",
            "n_rows",
            "coalesce(count, 0) AS credits_loaded",
            "coalesce(loaded, outcome) AS outcome",
        )
    )


def summarize_cast_changes(catalog: Catalog, result: RefreshResult) -> DataFrame:
    """Return each movie's ``added`` flag, cast size before and after the refresh, and new actor count."""
    new_actors = result.actors.inserted.selectExpr("id AS actor_id", "true AS is_new")
    cast_counts = (
        lookup_join(catalog.read("movie_actors"), new_actors, ["actor_id"], "left")
        .groupBy(*exprs("movie_id AS id"))
        .agg(*exprs("count(*) AS cast_after", "count(is_new) AS new_actors"))
    )
    new_credit_counts = result.credits.inserted.groupBy(*exprs("movie_id AS id")).agg(
        *exprs("count(*) AS n_new")
    )
    return (
        catalog.read("movies")
        .join(result.movies.inserted.selectExpr("id", "true AS added"), "id", "left")
        .join(cast_counts, "id", "left")
        .join(new_credit_counts, "id", "left")
        .fillna(0, ["cast_after", "new_actors", "n_new"])
        .selectExpr(
            "id",
            "title",
            "added IS TRUE AS added",
            "cast_after - n_new AS cast_before",
            "cast_after",
            "new_actors",
        )
    )
