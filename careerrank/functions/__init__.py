"""Scalar expressions, all evaluated inside the JVM.

Each function takes and returns Spark SQL strings, for use in ``selectExpr``, ``where`` and ``expr``.
A projection therefore needs one JVM call per column, regardless of nesting depth.
"""
