"""Column expressions: text cleaning, date parsing, feed decoding, scoring.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none calls back into Python per row.
"""
