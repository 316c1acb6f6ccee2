"""Scalar expression builders that take and return Spark SQL expression strings.

Feature tables are wide, and a SQL string sends a whole expression to the JVM in one call, whereas building it from
``Column`` objects takes several calls per operator.
"""
