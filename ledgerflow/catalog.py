"""Discovery of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

DOMAINS = (
    "bank",
    "bills",
    "calls",
    "claims",
    "deposits",
    "host",
    "models",
    "orders",
    "payers",
    "quality",
    "receipts",
)
PACKAGES = (
    *(f"ledgerflow.plans.{domain}" for domain in DOMAINS),
    "ledgerflow.streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every `queries` module by name. Each takes a session and a data directory."""
    modules = (import_module(f"{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
