"""Computing an intermediate result once when several branches of a plan read it.

Catalyst prunes columns per consumer, so two branches that read different columns
of the same aggregation plan it twice and neither exchange can be reused. When a
result that costs a pass over the fact feeds several branches, it is written once
and every branch reads the written copy.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once, eagerly, with its lineage cut.

    The rows are checkpointed into the session's shared checkpoint folder
    (``spark.checkpoint.dir``), where every executor and a restarted driver can
    read them. A session that names no such folder keeps them persisted in memory
    and on local disk instead; lost blocks are then recomputed from the lineage.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            context.setCheckpointDir(configured)
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    if not context.getCheckpointDir():
        persisted.count()
        return persisted
    # Writing a checkpoint recomputes its input; the persisted copy makes that a read.
    written = persisted.checkpoint(eager=True)
    persisted.unpersist()
    return written
