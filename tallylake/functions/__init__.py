"""Shared column expressions that define each business rule in one place.

They take column names and compile to built-in Spark expressions, so they run entirely in the JVM. None depends
on the session's time zone or ANSI setting.
"""
