"""Reports on the product edit feed (``product_updates``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import read_table

# An edit counts as late when it arrives more than this many seconds after it
# was made.
LATE_AFTER_SECONDS = 3600


def update_lateness(spark: SparkSession, tables_dir: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC day of arrival: delivered messages, how many arrived more than
    ``late_after`` seconds after the edit was made, and the largest delay in
    whole seconds (rounded down).  Sizes the watermark and redelivery settings of the streams; a
    hash aggregate by day with partial aggregation."""
    updates = read_table(spark, tables_dir, "product_updates")
    delay = F.unix_micros("arrived_at") - F.unix_micros("modified_at")
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / 86_400_000_000).cast("int"))
    return (
        updates.select(day.alias("arrival_day"), delay.alias("delay"))
        .groupBy("arrival_day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("delay") > late_after * 1_000_000).alias("late_messages"),
            F.floor(F.max("delay") / 1_000_000).cast("bigint").alias("max_delay_seconds"),
        )
    )


UPDATE_LATENESS_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(arrived_at) / 86400000000) AS INTEGER) AS arrival_day,
       count(*)::BIGINT AS messages,
       (count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(modified_at) > {LATE_AFTER_SECONDS * 1_000_000}))::BIGINT
         AS late_messages,
       floor(max(epoch_us(arrived_at) - epoch_us(modified_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM product_updates
GROUP BY 1
"""
