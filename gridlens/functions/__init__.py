"""Spark SQL expression builders.

Each takes and returns SQL strings, so an expression of any size reaches the JVM in one call and can be used in
``where``, ``selectExpr`` or, via ``aliased_columns``, anywhere a Column is accepted.
"""
