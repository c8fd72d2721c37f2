"""Payment reports built from the generic operators.

Each subpackage holds report functions taking ``(spark, source)`` (the folder
holding the replica tables) plus optional parameters, and, beside them, SQL
files stating the same results for an independent engine.
"""
