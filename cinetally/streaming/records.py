"""Streaming title ingestion and incremental catalogue queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.predicates import AcclaimThresholds, ReleaseFilter
from cinetally.functions.text import display_title
from cinetally.operators.ranking import get_latest_records
from cinetally.operators.unions import stack
from cinetally.plans import questions, steps
from cinetally.sources.lines import check_lines, invalid_lines, valid_records
from cinetally.sources.schemas import TITLES
from cinetally.storage.workspace import stage
from cinetally.streaming.job import StreamJob
from cinetally.streaming.pruning import filter_by_keys
from cinetally.streaming.tables import BatchTable, KeyedTable, get_or_create_snapshot

STATS_SCHEMA = "genre string, runtime_count bigint, avg_runtime float, min_runtime int, max_runtime int"
MOVIE_SCHEMA = "title_line_no bigint, tconst string, title string"
ACCLAIM_SCHEMA = "rating_line_no bigint, tconst string"
MATCH_SCHEMA = (
    "title_line_no bigint, rating_line_no bigint, tconst string, title string"
)


class CurrentTitles:
    """Keep the latest valid record per title by ``line_no``. Invalid lines go to ``quarantine``."""

    def __init__(self, job: StreamJob):
        self._job = job
        schema = TITLES.stored_schema.toDDL()
        self._titles = KeyedTable(
            job.folder("titles"), schema, ["tconst"], [F.desc("line_no")]
        )

    def start(self, lines: DataFrame) -> None:
        checked_lines = check_lines(lines, TITLES)
        self._job.append(invalid_lines(checked_lines, TITLES), "quarantine")
        self._job.each_batch(
            valid_records(checked_lines, TITLES), "titles", self._upsert
        )

    def read(self) -> DataFrame:
        return self._titles.read()

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self._titles.upsert(get_latest_records(batch_df, "tconst"), batch_id)


class GenreRuntimeStats:
    """Maintain runtime statistics per genre. State holds only a few aggregates per genre."""

    def __init__(self, job: StreamJob):
        self._job = job
        self._stats = BatchTable(job.folder("genre_stats"), STATS_SCHEMA)

    def start(self, titles: DataFrame) -> None:
        stats = steps.runtime_stats(steps.explode_genre_runtimes(titles), "genre")
        self._job.each_batch(stats, "genre_stats", self._replace, "complete")

    def read(self) -> DataFrame:
        return self._stats.read_last()

    def _replace(self, stats: DataFrame, batch_id: int) -> None:
        if self._stats.last_batch_id() < batch_id:
            self._stats.write(stats, batch_id)
        else:
            # A replayed batch must still be evaluated so that the aggregation commits its state.
            stats.write.format("noop").mode("append").save()


class AcclaimedMovies:
    """Join movies to acclaimed ratings, with no limit on the delay between the two sides.

    Eligible rows from each side are stored in a table, and each micro-batch is joined against the
    opposite side. Unlike a stream-stream join, which keeps all rows for a key in one state
    partition indefinitely, these joins can split a skewed key.
    """

    def __init__(
        self,
        job: StreamJob,
        release_filter: ReleaseFilter = questions.ACCLAIMED_RELEASES,
        thresholds: AcclaimThresholds = questions.ACCLAIM,
    ):
        self._job = job
        self._releases = release_filter
        self._acclaim = thresholds
        self._movies = BatchTable(job.folder("movies"), MOVIE_SCHEMA, ["tconst"])
        self._ratings = BatchTable(job.folder("ratings"), ACCLAIM_SCHEMA, ["tconst"])
        self._matches = BatchTable(job.folder("matches"), MATCH_SCHEMA, ["tconst"])

    def start(self, titles: DataFrame, ratings: DataFrame) -> None:
        movies = titles.filter(self._releases.condition()).select(
            F.col("line_no").alias("title_line_no"), "tconst", display_title()
        )
        acclaimed_ratings = ratings.filter(self._acclaim.condition()).select(
            F.col("line_no").alias("rating_line_no"), "tconst"
        )
        self._job.each_batch(stack([movies, acclaimed_ratings]), "matches", self._match)

    def read(self) -> DataFrame:
        return self._matches.read()

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        is_movie = F.col("title_line_no").isNotNull()
        new_movies = self._movies.write(batch_df.filter(is_movie), batch_id)
        new_ratings = self._ratings.write(batch_df.filter(~is_movie), batch_id)
        matching_ratings = filter_by_keys(
            self._ratings.read(), new_movies.select("tconst")
        )
        earlier_movies = filter_by_keys(
            self._movies.read(batch_id), new_ratings.select("tconst")
        )
        matches = new_movies.join(matching_ratings, "tconst").union(
            earlier_movies.join(new_ratings, "tconst")
        )
        self._matches.write(matches, batch_id)


class ProlificCrew:
    """Track the names credited on at least ``min_movies`` recent movies in the crew stream.

    Credits are deduplicated across batches, and only changed counts are written. The joins run
    within each micro-batch, where adaptive query execution can split a skewed person key.
    """

    def __init__(self, job: StreamJob, min_movies: int = questions.MIN_PROLIFIC_MOVIES):
        self._job = job
        self._min_movies = min_movies
        self._credits = BatchTable(
            job.folder("credits"), "tconst string, name string", ["tconst"]
        )
        self._counts = KeyedTable(
            job.folder("counts"), "name string, movie_count int", ["name"]
        )

    def start(self, crew: DataFrame, titles: DataFrame, people: DataFrame) -> None:
        """Start consuming ``crew``. Titles and people are snapshotted on the first run."""
        recent_ids = steps.distinct_release_ids(titles, questions.RECENT_RELEASES)
        movie_ids = get_or_create_snapshot(recent_ids, self._job.folder("movie_ids"))
        names = get_or_create_snapshot(
            steps.distinct_person_names(people), self._job.folder("names")
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            movie_crew = stage(
                steps.filter_crew_by_titles(
                    batch_df, filter_by_keys(movie_ids, batch_df.select("tconst"))
                )
            )
            crew_names = filter_by_keys(
                names, steps.explode_crew_credits(movie_crew).select("nconst")
            )
            self._add(
                steps.join_credit_names(movie_crew, crew_names),
                movie_crew.select("tconst"),
                batch_id,
            )

        self._job.each_batch(crew, "counts", process_batch)

    def read(self) -> DataFrame:
        return self._counts.read(F.col("movie_count") >= self._min_movies)

    def _add(self, credits: DataFrame, title_ids: DataFrame, batch_id: int) -> None:
        existing_credits = filter_by_keys(
            self._credits.read(before_batch=batch_id), title_ids
        )
        new_credits = (
            credits.select(*existing_credits.columns)
            .distinct()
            .join(existing_credits, existing_credits.columns, "left_anti")
        )
        increments = steps.count_movies_per_name(
            self._credits.write(new_credits, batch_id)
        )
        previous_counts = self._counts.read(among=increments.select("name"))
        total = F.sum("movie_count").cast("int").alias("movie_count")
        self._counts.upsert(
            increments.union(previous_counts).groupBy("name").agg(total), batch_id
        )
