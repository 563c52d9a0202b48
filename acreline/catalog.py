"""Registry of all queries by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from acreline.jobs import queries as jobs
from acreline.models import queries as models
from acreline.plans.budget import queries as budget
from acreline.plans.land import queries as land
from acreline.plans.orders import queries as orders
from acreline.plans.ownership import queries as ownership
from acreline.plans.reviews import queries as reviews
from acreline.plans.staff import queries as staff
from acreline.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        jobs,
        budget,
        reviews,
        land,
        ownership,
        orders,
        staff,
        streaming,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
