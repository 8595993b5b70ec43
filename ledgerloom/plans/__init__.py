"""Batch jobs organized by domain.

Each domain's modules take and return DataFrames. Its ``queries`` module binds them to a directory
of source tables, and its ``sql`` directory contains the reference SQL used by the tests.
"""
