"""Operators that turn raw text into training data for language models.

Unless an operator documents otherwise, each input row is a separate document, even if it is a
duplicate or has a null ID; null text is treated as empty; extra columns are ignored regardless of
their names; and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
