"""Session settings the jobs are designed for."""


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    """Spark settings for the jobs of this package.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and sizes the rebalanced store writes.  Arrow batches are capped
    by bytes so that a partition of large season archives never reaches a
    Python worker as one huge batch.  The RocksDB state store keeps the
    streaming searches' request ids off the JVM heap.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
