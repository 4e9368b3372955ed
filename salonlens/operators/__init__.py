"""The reports, one module per business area.

Each function takes input DataFrames (and plain parameters) and returns a
lazy DataFrame; nothing is collected.  Modules also hold reference SQL for
DuckDB, used by the tests to check the reports independently.
"""
