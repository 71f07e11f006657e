"""Cutting the lineage of an intermediate result that several branches read.

A result table often reads one intermediate (the ad archive, an aggregated
series) from several places: the main plan, label lists and date spans
computed as scalar subqueries, completion joins.  Spark plans each scalar
subquery on its own, so without a cut each of them would re-read and
re-shuffle the raw pulls.  A reliable checkpoint writes the intermediate once
to the shared checkpoint folder (``spark.checkpoint.dir``); every branch then
reads those files, and a lost executor never forces the upstream shuffle to
run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adscope.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back from there.

    The write happens now.  With ``spark.cleaner.referenceTracking.cleanCheckpoints``
    on, Spark removes the files once the returned DataFrame is no longer used.
    """
    if df._jdf.queryExecution().analyzed().nodeName() == "LogicalRDD":
        # Already read from a checkpoint: nothing upstream to cut.
        return df
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
