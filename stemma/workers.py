"""Shipping library code to Python workers.

Modules whose functions run inside Python workers (``mapInArrow`` bodies,
pandas UDFs) register here, so those functions travel by value with the
task and the workers need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
