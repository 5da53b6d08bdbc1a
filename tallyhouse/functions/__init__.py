"""Scalar Spark SQL expression builders. They take and return SQL strings, so they compose and need no SparkSession."""
