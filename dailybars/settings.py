"""Session settings for running the jobs over very large inputs.

The jobs rely on adaptive execution: shuffle partitions are over-provisioned
from the input size and coalesced at run time to the advisory size, skewed
join partitions are split, and join sides measured below the broadcast
threshold are broadcast.  Scan splits are sized so a task's input fits
comfortably in executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int, split_mb: int = 256,
                   shuffle_mb: int = 256, broadcast_mb: int = 64) -> dict[str, str]:
    """Settings for a run reading about ``input_bytes`` on ``total_cores`` executor cores.

    Shuffle partitions start at one per ``split_mb`` of input (at least twice
    the cores); adaptive execution coalesces them to about ``shuffle_mb``
    each after partial aggregation has shrunk the data.
    """
    partitions = max(2 * total_cores, input_bytes // (split_mb * MB))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{shuffle_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": f"{broadcast_mb}m",
        "spark.sql.autoBroadcastJoinThreshold": f"{broadcast_mb}m",
        "spark.sql.files.maxPartitionBytes": f"{split_mb}m",
        "spark.sql.shuffle.partitions": str(int(partitions)),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set session-level SQL settings (they apply to jobs planned afterwards)."""
    for key, value in settings.items():
        spark.conf.set(key, value)
