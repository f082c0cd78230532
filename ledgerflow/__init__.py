"""Finance reconciliation and outbound synchronisation as Spark jobs."""

import sys

from pyspark import cloudpickle

from ledgerflow.config import SAMPLE_SETTINGS, Settings
from ledgerflow.session import build_session
from ledgerflow.sources.ledger import Ledger
from ledgerflow.sources.tables import TableFolder, Tables

# Pickle the Python helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "SAMPLE_SETTINGS",
    "Ledger",
    "Settings",
    "TableFolder",
    "Tables",
    "build_session",
]
