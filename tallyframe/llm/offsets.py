"""Global offsets in a token stream that is split across ordered shards."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tallyframe.literals import create_literal_df


def compute_shard_offsets(df: DataFrame) -> DataFrame:
    """Return each ``shard`` with ``shard_start``, the sum of ``n_tokens`` over all preceding shards.

    A shard is the output of one task, so the result is small enough to broadcast.
    """
    totals = sorted(df.groupBy("shard").agg(F.sum("n_tokens")).collect())
    starts = accumulate((total for _, total in totals), initial=0)
    offsets = [
        (shard, start) for (shard, _), start in zip(totals, starts, strict=False)
    ]
    return broadcast(
        create_literal_df(df.sparkSession, offsets, "shard int, shard_start bigint")
    )
