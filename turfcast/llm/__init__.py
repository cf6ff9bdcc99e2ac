"""Text preprocessing for language-model training: filtering, deduplication, scoring, formatting and tokenisation.

Each operator has its own module and transforms DataFrames; ``jobs`` runs them on a data directory.
The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need NumPy and PyArrow but do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
