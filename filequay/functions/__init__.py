"""Row-level expressions.

Every function here takes and returns Spark SQL strings, for ``selectExpr``, ``where`` and ``expr``.
With SQL strings, a projection over hundreds of columns needs only one JVM call. Everything
compiles to built-in expressions, so no rows are serialized to Python.
"""
