"""Scalar helpers that take and return Spark SQL expression strings.

The results can be passed to ``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``. Feature tables have hundreds
of expressions, and a string needs one JVM call per expression instead of one per operator.
"""
