"""The library's SQL interface: report views, case-insensitive views and scalar functions.

A DataFrame captures its file listing at creation time and cannot be persisted in a catalog, so a view that returns
current data on every read, for any reader, must be defined in SQL. These modules generate that SQL from the same
settings as the DataFrame plans, and tests verify that both return the same rows.
"""
