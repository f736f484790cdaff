"""pluvio: rainfall analytics on Spark.

Cleans raw gauge readings, profiles them, answers rainfall questions, builds
features, trains and evaluates rainfall models and scores forecast requests.
Every operator takes and returns Spark DataFrames or Columns, so the work is
planned by Catalyst and runs distributed.
"""

__version__ = "0.1.0"
