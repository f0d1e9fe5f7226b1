"""Registry of plans, keyed by name."""

import inspect

from kerbside.plans import (
    Plan,
    estimates,
    lake,
    metered,
    quality,
    ride_hail,
    steps,
    streams,
    warehouse,
)

_PLAN_MODULES = (
    lake,
    warehouse,
    metered,
    ride_hail,
    quality,
    streams,
    estimates,
    steps,
)

PLANS: dict[str, Plan] = {
    name: function
    for module in _PLAN_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
