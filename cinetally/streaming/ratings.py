"""Incrementally maintain current ratings and top-rated movies from the rating feed."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.periods import decade_index
from cinetally.functions.predicates import ReleaseFilter, has_usable_rating
from cinetally.functions.text import display_title
from cinetally.operators.joins import broadcast_if_small
from cinetally.operators.ranking import first_per_group
from cinetally.operators.titles import explode_distinct_genres, with_rating
from cinetally.plans.questions import CLASSIC_RELEASES
from cinetally.storage.workspace import stage, stage_with_count
from cinetally.streaming.job import StreamJob
from cinetally.streaming.pruning import filter_by_keys
from cinetally.streaming.tables import (
    INITIAL_BATCH_ID,
    BatchTable,
    KeyedTable,
    get_or_create_snapshot,
)

RATING_SCHEMA = "tconst string, average_rating float, num_votes int, updated_at timestamp, update_id bigint"
RATED_MOVIE_SCHEMA = f"{RATING_SCHEMA}, title string, decade int, genres array<string>"
LEADER_SCHEMA = (
    "decade int, genre string, tconst string, title string, average_rating float"
)
GROUP_KEYS = ["decade", "genre"]


class CurrentRatings:
    """Maintain the latest rating per title, defaulting to the stored one (null ``updated_at``).

    Late updates are never dropped. Updates with out-of-range ratings are written to ``rejected``.
    """

    def __init__(self, job: StreamJob):
        self._job = job
        self._table = KeyedTable(
            job.folder("ratings"), RATING_SCHEMA, ["tconst"], _newest_first()
        )

    def start(self, updates: DataFrame, ratings: DataFrame) -> None:
        """Start consuming ``updates``. The first run seeds the table with the stored ``ratings``."""
        self._table.upsert(
            ratings.select("tconst", "average_rating", "num_votes"), INITIAL_BATCH_ID
        )
        self._job.append(updates.filter(~has_usable_rating()), "rejected")
        self._job.each_batch(_filter_valid_updates(updates), "ratings", self._upsert)

    def read(self) -> DataFrame:
        return self._table.read().drop("update_id")

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(_latest_per_title(batch_df), batch_id)


class BestMovies:
    """Maintain the top-rated movie per decade and genre, breaking ties by title, then by id.

    Normally only the movies updated in a micro-batch are ranked against the current leaders. If a
    leader's rating decreases, only its (decade, genre) group is fully re-ranked.
    """

    def __init__(
        self, job: StreamJob, release_filter: ReleaseFilter = CLASSIC_RELEASES
    ):
        self._job = job
        self._releases = release_filter
        self._leaders = BatchTable(job.folder("leaders"), LEADER_SCHEMA)
        self._standings = KeyedTable(
            job.folder("standings"), RATED_MOVIE_SCHEMA, ["tconst"], _newest_first()
        )

    def start(self, updates: DataFrame, titles: DataFrame, ratings: DataFrame) -> None:
        """Start consuming ``updates``. Titles and ratings are snapshotted on the first run."""
        eligible_movies = titles.filter(self._releases.condition()).select(
            "tconst",
            display_title(),
            decade_index(F.col("start_year")).alias("decade"),
            "genres",
        )
        movies = get_or_create_snapshot(eligible_movies, self._job.folder("movies"))
        initial_movies = self._standings.upsert(
            with_rating(movies, ratings), INITIAL_BATCH_ID
        )
        self._leaders.write(
            _best_per_decade_genre(explode_distinct_genres(initial_movies)),
            INITIAL_BATCH_ID,
        )
        self._job.each_batch(
            _filter_valid_updates(updates), "leaders", partial(self._rerank, movies)
        )

    def read(self) -> DataFrame:
        return self._leaders.read_last()

    def _rerank(self, movies: DataFrame, batch_df: DataFrame, batch_id: int) -> None:
        latest_updates = stage(_latest_per_title(batch_df))
        rated_movies = filter_by_keys(movies, latest_updates.select("tconst")).join(
            latest_updates, "tconst"
        )
        updated_movies = self._standings.upsert(rated_movies, batch_id)
        leaders = self.read()
        leader_updates = leaders.join(
            updated_movies.selectExpr("tconst", "average_rating AS new_rating"),
            "tconst",
        )
        stale_groups, stale_count = stage_with_count(
            leader_updates.filter("new_rating < average_rating").select(*GROUP_KEYS)
        )
        candidate_ids = updated_movies.select("tconst")
        if stale_count:
            movies_to_rerank = explode_distinct_genres(movies).join(
                broadcast_if_small(stale_groups, stale_count), GROUP_KEYS, "left_semi"
            )
            candidate_ids = candidate_ids.union(movies_to_rerank.select("tconst"))
            leaders = leaders.join(stale_groups, GROUP_KEYS, "left_anti")
        candidates = explode_distinct_genres(
            self._standings.read(among=candidate_ids)
        ).select(*leaders.columns)
        self._leaders.write(_best_per_decade_genre(leaders.union(candidates)), batch_id)


def _filter_valid_updates(updates: DataFrame) -> DataFrame:
    return updates.filter(has_usable_rating()).drop("published_at")


def _newest_first() -> list[Column]:
    return [F.desc("updated_at"), F.desc("update_id")]


def _latest_per_title(updates: DataFrame) -> DataFrame:
    return first_per_group(updates, ["tconst"], _newest_first())


def _best_per_decade_genre(candidates: DataFrame) -> DataFrame:
    order_by = [F.desc("average_rating"), "title", "tconst"]
    best_movies = first_per_group(candidates, GROUP_KEYS, order_by)
    return best_movies.select("decade", "genre", "tconst", "title", "average_rating")
