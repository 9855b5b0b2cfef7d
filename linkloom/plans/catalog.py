"""Registry of named queries, used to list them and run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from linkloom.plans import (
    crawl,
    estimates,
    files,
    links,
    reports,
    scoring,
    streams,
    structure,
    upkeep,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        files,
        crawl,
        links,
        scoring,
        reports,
        upkeep,
        structure,
        estimates,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
