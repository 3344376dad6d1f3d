"""Schemas shared by the sources, operators and reports."""

from pyspark.sql import types as T

# Six positional text fields of one statement record or feed line.
RAW_FIELDS = ["txn_id", "amount_text", "date_text", "time_text", "institution", "txn_type"]

RAW_RECORD = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])

AMOUNT = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)

TRANSACTION = T.StructType([
    T.StructField("txn_id", T.StringType(), True),
    T.StructField("amount", AMOUNT, True),
    T.StructField("txn_date", T.DateType(), True),
    T.StructField("hour", T.IntegerType(), True),
    T.StructField("institution", T.StringType(), True),
    T.StructField("txn_type", T.StringType(), True),
])

MASTER_KEYS = ["month", "institution", "txn_type", "hour"]

MASTER = T.StructType([
    T.StructField("month", T.StringType(), True),
    T.StructField("institution", T.StringType(), True),
    T.StructField("txn_type", T.StringType(), True),
    T.StructField("hour", T.IntegerType(), True),
    T.StructField("total_amount", TOTAL, True),
    T.StructField("txn_count", T.LongType(), True),
    T.StructField("max_amount", AMOUNT, True),
    T.StructField("min_amount", AMOUNT, True),
])

KPI_REPORT = T.StructType([
    T.StructField("total_amount", T.DoubleType(), True),
    T.StructField("txn_count", T.LongType(), True),
    T.StructField("avg_amount", T.DoubleType(), True),
    T.StructField("max_amount", T.DoubleType(), True),
    T.StructField("min_amount", T.DoubleType(), True),
    T.StructField("peak_hour", T.IntegerType(), True),
    T.StructField("top_type", T.StringType(), True),
])

MONTH_REPORT = T.StructType([
    T.StructField("month", T.StringType(), True),
    T.StructField("total_amount", T.DoubleType(), True),
    T.StructField("txn_count", T.LongType(), True),
    T.StructField("avg_amount", T.DoubleType(), True),
])

INSTITUTION_REPORT = T.StructType([
    T.StructField("institution", T.StringType(), True),
    T.StructField("total_amount", T.DoubleType(), True),
])

HOUR_REPORT = T.StructType([
    T.StructField("hour", T.IntegerType(), True),
    T.StructField("txn_count", T.LongType(), True),
    T.StructField("total_amount", T.DoubleType(), True),
])

# Published report names, in publishing order, with their file schemas.
REPORTS = {
    "kpis": KPI_REPORT,
    "month": MONTH_REPORT,
    "institution": INSTITUTION_REPORT,
    "hour": HOUR_REPORT,
}
