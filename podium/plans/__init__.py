"""Jobs that write data: full loads, appends, corrections, publishing staged rows, and exports.

Functions that take `(spark, source)` read their input tables from the `source` directory, write
to `target` (by default a new scratch directory), and return the output read back from storage.
"""
