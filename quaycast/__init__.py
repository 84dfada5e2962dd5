"""quaycast: delay forecasting and resource-allocation planning for port operations on Spark.

Every public function takes and returns lazy DataFrames (or writes them); row-level data never
passes through the Spark driver.
"""

__version__ = "0.1.0"
