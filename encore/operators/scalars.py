"""Attaching one-row aggregates (totals, means, maxima) to every row of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of ``scalars``, a one-row aggregate, to every row of ``df``.

    A broadcast equi-join on a constant key: the one row is shipped to every task and
    ``df`` is never shuffled."""
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(scalars.withColumn("_one", F.lit(1))), "_one")
            .drop("_one"))
