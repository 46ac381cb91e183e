"""Ids for rows that have none, so that they can be found again by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.session import reliable_checkpoint

ROW_ID = "__row_id"


def with_row_ids(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Adds ROW_ID: the row's id, or for each row without one a number above all ids.

    Rows without an id are checkpointed, so their numbers never change.  If there are
    any, ids must leave room above them; an overflow raises.
    """
    own = F.col(id_column).cast("bigint")
    unnamed = reliable_checkpoint(docs.where(own.isNull()).withColumn(ROW_ID, F.monotonically_increasing_id()))
    largest = docs.agg(F.max(own)).first()[0]
    above = F.lit(0 if largest is None else max(largest, -1)).cast("bigint") + 1
    numbered = unnamed.withColumn(ROW_ID, F.col(ROW_ID) + above)
    return docs.where(own.isNotNull()).withColumn(ROW_ID, own).union(numbered)
