"""Built-in queries, each of which runs an end-to-end job on a directory of published tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterlake.marts import queries as marts
from meterlake.models import queries as models
from meterlake.plans import bronze_queries, promotion_queries, run_queries
from meterlake.profiling import queries as profiling
from meterlake.quality import queries as quality
from meterlake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    bronze_queries,
    promotion_queries,
    run_queries,
    marts,
    quality,
    profiling,
    models,
    streaming,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
