"""Per-genre linear regression of movie ratings on year, runtime and vote count."""

from functools import reduce
from itertools import combinations_with_replacement
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.predicates import is_movie
from cinetally.operators.titles import explode_distinct_genres, with_rating

# Maps each coefficient name to the SQL expression for its predictor.
PREDICTORS = {
    "per_decade": "(double(start_year) - 2000) / 10",
    "per_hour": "runtime_minutes / 60",
    "per_log_votes": "log10(num_votes)",
}

# Predictors are treated as collinear if their correlation matrix has a determinant below this.
COLLINEARITY_TOLERANCE = 1e-12


def fit_rating_regression(
    titles: DataFrame, ratings: DataFrame, min_movies: int = 10
) -> DataFrame:
    """Fit ratings by ordinary least squares for each genre; the fit is null if it is not unique.

    One aggregation computes each genre's means and covariances, and the three normal equations are
    solved from those in closed form, so a genre's movies are never collected.
    """
    movies = with_rating(titles.filter(is_movie()), ratings).filter(
        "start_year IS NOT NULL AND runtime_minutes > 0 AND num_votes > 0"
    )
    variables = {**PREDICTORS, "rating": "double(average_rating)"}
    samples = movies.selectExpr(
        "genres", *[f"{sql} AS {name}" for name, sql in variables.items()]
    )
    moments = (
        explode_distinct_genres(samples)
        .groupBy("genre")
        .agg(
            F.count("*").alias("movie_count"),
            reduce(and_, [F.min(name) < F.max(name) for name in PREDICTORS]).alias(
                "all_vary"
            ),
            *[F.avg(name).alias(f"mean_{name}") for name in variables],
            *[
                F.covar_pop(x, y).alias(f"{x}_by_{y}")
                for x, y in combinations_with_replacement(sorted(variables), 2)
            ],
        )
    )
    fits = moments.filter(F.col("movie_count") >= min_movies).withColumns(
        _solve_coefficients()
    )

    intercept = F.col("mean_rating") - sum(
        F.col(x) * F.col(f"mean_{x}") for x in PREDICTORS
    )
    explained_variance = sum(F.col(x) * _covariance(x, "rating") for x in PREDICTORS)
    rmse = F.sqrt(F.abs(_covariance("rating", "rating") - explained_variance))
    return fits.select(
        "genre",
        "movie_count",
        intercept.alias("intercept"),
        *PREDICTORS,
        rmse.alias("rmse"),
    )


def _solve_coefficients() -> dict[str, Column]:
    """Solve for the coefficients by applying Cramer's rule to the covariance matrix."""
    determinant = _determinant(list(PREDICTORS))
    a, b, c = (_covariance(name, name) for name in PREDICTORS)
    is_full_rank = F.col("all_vary") & (
        determinant > COLLINEARITY_TOLERANCE * a * b * c
    )
    return {
        name: F.when(
            is_full_rank,
            _determinant(["rating" if x == name else x for x in PREDICTORS])
            / determinant,
        )
        for name in PREDICTORS
    }


def _determinant(columns: list[str]) -> Column:
    """Return the determinant of the covariance matrix between the predictors and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance(x, y) for y in columns] for x in PREDICTORS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _covariance(x: str, y: str) -> Column:
    return F.col("_by_".join(sorted([x, y])))
