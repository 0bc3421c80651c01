"""Serialization of the Python helpers that run on executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions with the tasks that use them, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
