"""Registry of all queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rollcall.queries import (
    analysis,
    graphs,
    history,
    jobs,
    lookups,
    models,
    monitors,
    patterns,
    review,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        review,
        jobs,
        analysis,
        history,
        graphs,
        patterns,
        monitors,
        models,
        lookups,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
