"""shelfline: retail pricing, replenishment and promotion jobs on Spark DataFrames.

Every job is a function from typed DataFrames (plus a business day and a
config) to a DataFrame.  Nothing reads the clock, collects data to the
driver or loops over days, stores or groups; Spark plans, partitions and
shuffles all of the work.
"""

from shelfline.config import Config, DEFAULT_CONFIG

__all__ = ["Config", "DEFAULT_CONFIG"]
