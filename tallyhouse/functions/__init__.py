"""Scalar expressions, all evaluated in the JVM.

Unless stated otherwise they take and return Spark SQL strings, for use in ``selectExpr``, ``where`` and ``F.expr``.
"""
