"""Corpus preparation for LLM training: filtering, deduplication, tokenization and packing.

This subpackage is standalone: nothing else in `outreach` imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
