"""Helpers to avoid repeated evaluation of Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters."""
    return F.explode(F.array(expr))
