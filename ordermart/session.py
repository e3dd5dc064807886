"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# The order stream keeps the latest delivery of every event in state.  RocksDB
# holds it on local disk instead of the executor heap, in bounded memory
# however many partitions the state has.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# Settings every job assumes: UTC wall clock, ANSI casts (the jobs still use
# try_ functions so bad text becomes NULL), adaptive execution for join
# strategy, partition coalescing and skewed shuffles.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **STATE_STORE_CONF,
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ordermart",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Jobs interpret load and event times in UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
