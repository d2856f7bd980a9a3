"""The jobs that the command line can run, by name."""

import importlib
import pkgutil
from collections.abc import Callable

_JOBS: dict[str, Callable] = {}


def job(function: Callable) -> Callable:
    """Offer a function of a session, a folder and keyword options as a job."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Callable]:
    for name in ("panelwright.plans", "panelwright.streaming"):
        for module in pkgutil.walk_packages(
            importlib.import_module(name).__path__, f"{name}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
