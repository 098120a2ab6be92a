"""Write a job's accepted and rejected rows in a single pass and a single write."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyband.sources.parquet import overwrite_partitions, replace_partitions

STATUS = "row_status"
ACCEPTED, SET_ASIDE = "accepted", "set_aside"
REASON = "set_aside_for"


def write_by_row_status(rows: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` under ``row_status=accepted``, or under ``set_aside`` if they have a ``set_aside_for``.

    Returns both as stored. A rerun replaces both, so a job that was stopped can simply be started again.
    """
    with_status_df = rows.withColumn(
        STATUS, when(col(REASON).isNull(), ACCEPTED).otherwise(SET_ASIDE)
    )
    written_df = overwrite_partitions(
        with_status_df, path, STATUS, [ACCEPTED, SET_ASIDE], replace_partitions
    )
    accepted_df, rejected_df = (
        written_df.filter(col(STATUS) == status).drop(STATUS)
        for status in (ACCEPTED, SET_ASIDE)
    )
    return accepted_df.drop(REASON), rejected_df
