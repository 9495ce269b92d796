"""Registry of all queries by name, used by the CLI."""

import inspect

from crawlrisk.queries import (
    catalog,
    crawl,
    features,
    metrics,
    models,
    pages,
    profiles,
    sampling,
    streams,
)

QUERIES = {
    name: function
    for module in (
        pages,
        crawl,
        catalog,
        sampling,
        features,
        models,
        metrics,
        profiles,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
