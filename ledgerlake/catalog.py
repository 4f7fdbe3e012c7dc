"""Registry of the plans available to the CLI, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerlake.plans import (
    changes,
    enrichment,
    learning,
    loading,
    network,
    reports,
    risk,
    streams,
    summary,
)

Plan = Callable[..., DataFrame]

PLAN_REGISTRY: dict[str, Plan] = {
    name: plan
    for module in (
        summary,
        reports,
        loading,
        changes,
        enrichment,
        risk,
        streams,
        network,
        learning,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
