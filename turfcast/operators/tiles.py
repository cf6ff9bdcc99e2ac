"""Block partitioning that distributes pairwise computations within a race across tasks.

Runners are hashed into blocks by horse ID. A tile contains the runners of two blocks, which bounds the
work per tile regardless of race size. A typical race fits in one block and therefore one tile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target block size, well above the field size of any real race.
BLOCK_RUNNERS = 200

TILE_KEY = ["race_id", "low_block", "high_block"]


def replicate_to_tiles(
    runners: DataFrame, block_size: int = BLOCK_RUNNERS
) -> DataFrame:
    """Assign each runner a ``block`` and replicate it to every tile containing that block.

    ``runners`` must be deduplicated and have the field size in ``size``.

    Two runners in different blocks share exactly one tile. Two in the same block share all of that
    block's tiles, and should be paired only where ``low_block`` equals ``high_block``.
    """
    n_blocks = F.ceil(F.col("size") / block_size)
    return (
        runners.withColumn("block", F.pmod(F.xxhash64("horse_id"), n_blocks))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "_other"),
                "high_block": F.greatest("block", "_other"),
            }
        )
        .drop("_other")
    )
