"""Skew-aware joins against lookup tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turfcast.session import MAX_BROADCAST_ROWS

BROADCAST_ROWS_SETTING = "spark.turfcast.lookupBroadcastRows"


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, weight_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialised ``lookup`` table whose ``weight_col`` holds each key's frequency.

    A table within the broadcast row limit is broadcast in full. Otherwise only the hot keys are broadcast:
    those with more than 1 / limit of the total weight, which always number fewer than the limit. The
    remaining keys are infrequent enough for a shuffle join.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS))
    )
    n_entries, total_weight = lookup.agg(F.count("*"), F.sum(weight_col)).first()
    if n_entries <= limit:
        return df.join(F.broadcast(lookup), join_key, how)
    is_hot_key = F.col(weight_col) > total_weight / limit
    hot_lookup = F.broadcast(lookup.filter(is_hot_key))
    cold_joined = df.join(hot_lookup, join_key, "left_anti").join(
        lookup.filter(~is_hot_key), join_key, how
    )
    return df.join(hot_lookup, join_key).unionByName(cold_joined)
