"""Spark session settings the jobs are designed for.

On a cluster the session normally comes from the platform; these settings
are what it should carry. ``local_session`` builds such a session for
local runs and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on:
# - UTC session time zone and ANSI arithmetic (overflow fails, never wraps);
# - adaptive execution: runtime broadcast of sides measured small,
#   coalescing of small shuffle partitions and splitting of skewed join
#   partitions (hot players, hot levels);
# - runtime Bloom filters that shrink the play table before joins with
#   small first-place or restriction sets.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # the first-place side of the feed join grows with the level catalogue;
    # allow it to build the (size-capped) filter beyond the 10 MB default
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # commit only the changes of each micro-batch instead of a full snapshot
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "rankforge") -> SparkSession:
    """A local session with the recommended settings and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
