"""Registry of all queries over a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyband.plans.audience import queries as audience
from tallyband.plans.counter import queries as counter
from tallyband.plans.heads import queries as heads
from tallyband.plans.images import queries as images
from tallyband.plans.ingest import queries as ingest
from tallyband.plans.sales import queries as sales
from tallyband.plans.sales import step_queries as sales_steps
from tallyband.plans.usage import queries as usage
from tallyband.plans.usage import step_queries as usage_steps

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        usage,
        usage_steps,
        audience,
        sales,
        sales_steps,
        counter,
        ingest,
        images,
        heads,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and function.__annotations__["return"] is DataFrame
}
