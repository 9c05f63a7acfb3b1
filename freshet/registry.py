"""Finds the queries and jobs of all domains, under names such as `visits.most_visited_pages`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from freshet import plans


def queries() -> dict[str, Callable]:
    """Functions of a session and an input folder."""
    return _public_members("queries")


def jobs() -> dict[str, Callable]:
    """Streaming job classes, and functions that do a job's work in a single run."""
    return _public_members("jobs")


def get_summary(member: Callable) -> str:
    """The first line of a job's or query's description."""
    return inspect.getdoc(member).splitlines()[0]


def _public_members(part: str) -> dict[str, Callable]:
    members = {}
    for domain in pkgutil.iter_modules(plans.__path__):
        if domain.ispkg:
            module = importlib.import_module(f"{plans.__name__}.{domain.name}.{part}")
            for name, member in inspect.getmembers(module, callable):
                if member.__module__ == module.__name__ and not name.startswith("_"):
                    members[f"{domain.name}.{name}"] = member
    return members
