"""Making the package's Python functions available to executors.

Python functions that run on executors (grouped-state functions) are pickled
by value, so a cluster whose executors do not have the package installed can
still run them.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
