"""Batch jobs.

A job is a function that takes a SparkSession and a source folder and returns a DataFrame. Jobs that
write tables also take a target folder, and time-dependent jobs take an ``as_of`` timestamp.
Most modules have a companion ``*_sql`` module with a reference implementation in plain DuckDB SQL,
which the tests compare the job output against.
"""
