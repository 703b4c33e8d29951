"""Row-level expression builders.

Except for ``long_geodesic``, each takes and returns Spark SQL expression strings, which work in
``selectExpr``, ``where``, ``F.expr`` and SQL statements, and run without Python UDFs.
"""
