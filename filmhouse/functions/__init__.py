"""Row-level rules as Spark SQL expressions.

These functions take and return SQL expression strings, so the same rule works in ``selectExpr``,
``where``, a ``transform`` lambda or a SQL statement. All expressions are evaluated entirely in the JVM.
"""
