"""A campus data lake on PySpark: history, current state and per-service views of JSON documents."""

import sys

from pyspark import cloudpickle

from quadlake.session import build_session, configure

# Pickle the helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "configure"]
