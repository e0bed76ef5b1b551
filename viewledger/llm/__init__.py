"""LLM training data preparation: extraction, filtering, deduplication, mixing and formatting."""

from pyspark import cloudpickle

import viewledger

# Pickle the package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(viewledger)
