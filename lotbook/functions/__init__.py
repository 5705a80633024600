"""Scalar rules, written as functions that take and return Spark SQL expressions.

The rules use SQL strings rather than ``Column`` trees because the staging projections are
generated from a catalogue and have hundreds of nodes; a string needs only one JVM call per column.
All rules compile to built-in functions.
"""
