"""Operators for preparing training text: filtering, deduplication, decontamination, tokens.

Each operator lives in a module of its own and takes DataFrames; `queries` applies them to a
folder of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
