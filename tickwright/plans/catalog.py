"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickwright.plans import (
    alerting,
    audits,
    feeds,
    live,
    market,
    modelling,
    recovery,
    review,
    upkeep,
)

Plan = Callable[..., DataFrame]

PLANS: dict[str, Plan] = {
    name: plan
    for module in (
        alerting,
        live,
        recovery,
        feeds,
        upkeep,
        audits,
        review,
        market,
        modelling,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}


def get_plan_description(plan: Plan) -> str:
    """Return the first line of a plan's docstring."""
    return inspect.getdoc(plan).splitlines()[0]
