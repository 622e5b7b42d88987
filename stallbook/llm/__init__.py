"""Operators that turn raw pages and documents into training data for language models.

Unless documented otherwise, an operator returns one row per input row, including duplicates, and
an empty DataFrame for empty input. Added columns overwrite input columns of the same name. All
other extra columns pass through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
