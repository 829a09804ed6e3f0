"""The Spark session of all tests."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from table_checks import spark

__all__ = ["spark"]
