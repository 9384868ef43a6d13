"""Row-level expressions.

All modules except `names` build Spark SQL strings, which work in `selectExpr`, `where`, `expr`
and hand-written SQL, and are evaluated in the JVM.
"""
