"""Scalar and aggregate functions.

Each takes Spark SQL expression strings, usually column names, and returns an expression string. The same
definition therefore works in ``selectExpr``, ``where`` and ``CREATE FUNCTION``, and runs entirely in the JVM.
"""
