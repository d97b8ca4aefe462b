"""Operators that turn raw text, web pages and chats into training data for language models.

Functions that run in Python workers are shipped by value, so workers need the third-party
packages but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
