"""A SparkSession configured for the quote jobs.

Settings that matter at scale are set here once: adaptive execution (runtime
coalescing of small shuffle partitions, splitting of skewed join partitions, and
broadcasts decided on measured sizes), shuffle partition count sized to the input,
and Parquet scan split size. Anything the caller passes wins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


TARGET_PARTITION_BYTES = 128 * 1024**2


def shuffle_partitions_for(input_bytes: int, minimum: int = 200) -> int:
    """Starting shuffle partition count for an input of ``input_bytes``.

    Adaptive execution merges small partitions after each shuffle but never splits a
    whole stage into more, so the starting count must cover the largest input: about
    one partition per 128 MiB read, so that a partition fits an executor task's memory.
    """
    return max(minimum, -(-input_bytes // TARGET_PARTITION_BYTES))


def build_session(app_name: str = "quotelake", master: str | None = None,
                  settings: Mapping[str, str] | None = None, input_bytes: int | None = None) -> SparkSession:
    """Get or create a session with the defaults above and the caller's ``settings``.

    With ``input_bytes`` (the size of the largest input table) the shuffle partition
    count is sized to it, unless ``settings`` gives one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = {"spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes))} if input_bytes else {}
    for key, value in {**DEFAULTS, **sized, **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
