"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dishledger.queries import (
    data_quality,
    finance,
    layers,
    loyalty,
    marketplace,
    operations,
    predictions,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        layers,
        operations,
        data_quality,
        finance,
        marketplace,
        loyalty,
        streams,
        predictions,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
