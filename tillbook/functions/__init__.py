"""Spark SQL expression builders.

Builders take and return SQL strings, so the same logic works in both a top-level column and an array
lambda, and each expression is sent to the JVM in a single call.
"""
