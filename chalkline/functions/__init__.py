"""Column expression builders that take and return Spark SQL strings.

Pass the results to `selectExpr`, `filter` or `expr`. A rule with dozens of branches then needs a
single JVM call, whereas building it from `Column` objects would take hundreds.
"""
