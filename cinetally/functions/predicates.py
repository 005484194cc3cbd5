"""Shared predicates for movies, valid ratings, acclaimed titles and late-arriving updates."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinetally.functions.periods import DAY, seconds_between

MOVIE = "movie"

# Inclusive bounds of the rating scale.
LOWEST_RATING = 1
HIGHEST_RATING = 10

# Maximum allowed delay, in seconds, between an update's event time and its publication.
MAX_DELAY = DAY


def is_movie() -> Column:
    """Check that ``title_type`` is exactly ``movie``; ``tvMovie`` and ``Movie`` do not match."""
    return F.col("title_type") == MOVIE


def has_usable_rating() -> Column:
    """Check that ``average_rating`` is in range. NaN fails because Spark sorts it highest."""
    return F.col("average_rating").between(LOWEST_RATING, HIGHEST_RATING)


def publication_delay() -> Column:
    """Return the seconds between an update's event time and its publication to the feed."""
    return seconds_between("updated_at", "published_at")


def is_too_late() -> Column:
    """Check whether the update was published more than 24 hours after its event time."""
    return publication_delay() > MAX_DELAY


@dataclass(frozen=True)
class ReleaseFilter:
    """Filter for titles of one type released within an inclusive range of years."""

    first_year: int
    last_year: int
    title_type: str = MOVIE

    def condition(self) -> Column:
        """Return the filter predicate. Titles with a null type or year never match."""
        in_year_range = F.col("start_year").between(self.first_year, self.last_year)
        return (F.col("title_type") == self.title_type) & in_year_range


@dataclass(frozen=True)
class AcclaimThresholds:
    """Minimum rating and vote count for a title to qualify as acclaimed."""

    min_rating: float = 7.5
    min_votes: int = 500_000

    def condition(self) -> Column:
        """Return a predicate for rating records that meet both thresholds. NaN never matches."""
        rating = F.col("average_rating")
        # Ratings are 32-bit: a stored 7.1 is below the 64-bit 7.1, so cast the threshold to match.
        meets_min_rating = (rating >= F.lit(self.min_rating).cast("float")) & ~F.isnan(
            rating
        )
        return meets_min_rating & (F.col("num_votes") >= self.min_votes)
