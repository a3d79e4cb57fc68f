"""tracksmith: charged-particle track reconstruction as Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame, keyed by
``event_id``, so that many collision events are processed in one plan and
Spark decides how to partition, shuffle and spill the work.
"""

__version__ = "0.1.0"
