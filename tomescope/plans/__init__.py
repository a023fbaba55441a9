"""Predefined queries: functions that take `(spark, data_dir)` and return a DataFrame.

Each query reads the input tables in `data_dir`. Queries that run a job use a temporary warehouse.
The `.sql` files next to each `queries` module are independent reference implementations for DuckDB.
"""
