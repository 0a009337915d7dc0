"""Load, clean, audit and analyse ratings of language-model output with PySpark."""

from scorewright.dataset import Dataset
from scorewright.operators.cleaning import clean
from scorewright.sources.store import Store
from scorewright.sources.tables import load_tables

__all__ = ["Dataset", "Store", "clean", "load_tables"]
__version__ = "0.1.0"
