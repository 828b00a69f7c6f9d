"""orderlens: validation, marts and analytics for marketplace order data on Apache Spark.

The library is a set of lazy DataFrame-in, DataFrame-out operators
(``orderlens.operators``), column expressions (``orderlens.functions``),
loaders (``orderlens.sources``), named jobs over the marketplace tables
(``orderlens.plans``) and Structured Streaming jobs (``orderlens.streaming``).
"""

__version__ = "0.1.0"
