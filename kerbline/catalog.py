"""Registry of jobs and reports, built from the public functions of the `queries` modules."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from kerbline.plans.dashboard import queries as dashboard
from kerbline.plans.history import queries as history
from kerbline.plans.ingest import queries as ingest
from kerbline.plans.learning import queries as learning
from kerbline.plans.network import queries as network
from kerbline.plans.quality import queries as quality
from kerbline.plans.sketches import queries as sketches
from kerbline.plans.spatial import queries as spatial
from kerbline.plans.traffic import queries as traffic
from kerbline.plans.warehouse import queries as warehouse
from kerbline.streaming import queries as streaming

_QUERY_MODULES = (
    ingest,
    warehouse,
    dashboard,
    history,
    quality,
    traffic,
    spatial,
    network,
    sketches,
    learning,
    streaming,
)


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(*_QUERY_MODULES)
