"""Operators that turn raw documents, pages and chats into training data."""

import sys

from pyspark import cloudpickle

# Executors need these modules without the package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
