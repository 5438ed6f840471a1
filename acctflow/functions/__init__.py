"""Column expressions: tenant keys, dates and CRM wire formats.

All are built from ``pyspark.sql.functions`` so they run inside the JVM's
generated code; none of them is a Python UDF.
"""
