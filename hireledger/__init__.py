"""Load, validate, back up and report on hiring records with Spark."""

from hireledger.runtime.session import build_session
from hireledger.sources.dataset import Dataset
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import DEPARTMENTS, HIRES, JOBS, TABLES

__all__ = [
    "DEPARTMENTS",
    "HIRES",
    "JOBS",
    "TABLES",
    "Dataset",
    "Warehouse",
    "build_session",
]
