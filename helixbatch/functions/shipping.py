"""Make Python helpers that run inside tasks importable-free on executors.

Functions of a module registered here are pickled by value, so executors run
them without having this package installed; only pandas, numpy and the
standard library are needed there.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
