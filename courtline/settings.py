"""Session settings sized for the data a deployment reads.

The jobs never change session configuration themselves; whoever builds the session can
start from these values. They size shuffles from the input volume instead of a fixed
partition count, keep adaptive execution on (runtime broadcast decisions, partition
coalescing, skew splitting), and cap what may be broadcast.
"""

from __future__ import annotations

MB = 1 << 20


def recommended_settings(input_bytes: int, total_cores: int,
                         target_partition_bytes: int = 128 * MB) -> dict[str, str]:
    """Spark settings for reading about `input_bytes` with `total_cores` task slots.

    Shuffle partitions start at roughly one per 128 MB of input, never fewer than two
    waves of tasks, so a partition fits an executor's memory; AQE then coalesces the
    ones that come out small and splits skewed ones (a URL refetched constantly, a
    league with a third of all rows) at joins.
    """
    by_size = -(-input_bytes // target_partition_bytes)
    partitions = max(2 * total_cores, by_size)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.parquet.enableVectorizedReader": "true",
    }
