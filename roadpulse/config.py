"""Default parameters of the monitoring rules.

Every rule takes these as keyword arguments; the defaults are the values the
live job and the nightly report have always used.
"""

# Speed below which a single reading raises a critical-congestion alert (km/h).
CRITICAL_SPEED_KMH = 10.0

# Daily alert count from which police intervention is recommended.
INTERVENTION_ALERTS = 5

# Congestion-index constants: free-flow speed (km/h),
# saturation count (vehicles) and volume weight (points).
FREE_FLOW_SPEED_KMH = 70
SATURATION_VEHICLES = 200
VOLUME_POINTS = 30

# Congestion levels and their inclusive lower bounds on the rounded index.
LEVEL_BOUNDS = (("CRITICAL", 75), ("HIGH", 50), ("MODERATE", 25))
LOWEST_LEVEL = "LOW"

# Live window geometry.
WINDOW_DURATION = "5 minutes"
WATERMARK_DELAY = "10 minutes"
LATENESS_ALLOWANCE_MINUTES = 10

# Stream cadences.
RAW_TRIGGER = "5 seconds"
WINDOW_TRIGGER = "30 seconds"
ALERT_TRIGGER = "5 seconds"

# Broker topic the sensors publish to.
READINGS_TOPIC = "road-sensor-readings"

# Export retention (days).
EXPORT_RETENTION_DAYS = 30

# Storage limits of the readings tables.
SENSOR_ID_MAX_CHARS = 20
JUNCTION_NAME_MAX_CHARS = 50


# Session settings the jobs are designed for.  Shuffle partitions should be
# sized to the largest shuffle (about 128-256 MB each); adaptive execution
# then coalesces small ones, splits skewed ones and picks join strategies
# from measured sizes.  Streaming state lives in RocksDB so windows and
# de-duplication state of many sensors stay off the JVM heap.
SPARK_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
