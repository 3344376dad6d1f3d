"""ledgerlens: Spark-native analytics for Brazilian payment transactions.

Raw CSV statement files, ';'-delimited feed lines and typed ledger tables are
parsed and validated with built-in Spark expressions, folded into one
mergeable *master* aggregate (per month, institution, type and hour) and
turned into four dashboard reports: headline KPIs, monthly series,
institution ranking and hour-of-day distribution.  The same operators run on
batch DataFrames and on Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
