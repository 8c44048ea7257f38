"""Scalar expression helpers.

Most helpers take and return Spark SQL expression strings, for use with ``selectExpr``, ``where`` and
``F.expr``. Expressions are generated per column for tables that may have thousands of columns, and a string
reaches the JVM in one Py4J call, whereas the ``Column`` API needs several per expression node.
"""
