"""End-to-end jobs. Each public job takes a session and the folder holding the
project's tables (plus its own parameters) and returns a DataFrame.

Modules also hold reference SQL (DuckDB dialect, tables registered as views
under their names) stating what a job returns, where that can be stated
exactly; tests compare the two.
"""
