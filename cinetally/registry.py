"""Registry of queries by name. Each query takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cinetally.analytics import queries as analytics
from cinetally.maintenance import queries as maintenance
from cinetally.models import queries as models
from cinetally.network import queries as network
from cinetally.plans import queries as plans
from cinetally.plans import step_queries
from cinetally.quality import queries as quality
from cinetally.sources import queries as sources
from cinetally.streaming import queries as streaming

_MODULES = (
    sources,
    plans,
    step_queries,
    maintenance,
    quality,
    analytics,
    network,
    models,
    streaming,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
