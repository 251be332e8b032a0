"""Recommended Spark settings for CAN data. They are opt-in and do not affect results."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # A frame or sample takes about ten bytes in Parquet, so Spark's default splits would hold over ten million rows.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    # Unlike the default INT96, this type has min/max statistics, which enables data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def create_tuned_session(spark: SparkSession) -> SparkSession:
    """Create a session on the same SparkContext, applying each recommended setting the application has not set."""
    session = spark.newSession()
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            session.conf.set(key, value)
    return session
