"""Finalize each day's waitlist sign-up counts at the daily close."""

from pyspark.sql import DataFrame, functions as F

from boxtally.functions.clock import business_day_cutoff
from boxtally.metrics import us
from boxtally.operators.calendar import filter_by_business_days
from boxtally.operators.frames import stack
from boxtally.sinks.tables import BatchLog, VersionedTable
from boxtally.sources.shop import Shop
from boxtally.streaming.jobs import StreamJob, start

DAY = {"segment": "string", "business_day": "date"}
JOINER_COLUMNS = {**DAY, "email": "string", "closes_at": "timestamp_ntz"}
LATE_ROW_COLUMNS = {
    **JOINER_COLUMNS,
    "waitlist_id": "bigint",
    "created_at": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
}


def close_list_join_days(
    invitations: DataFrame, shop: Shop, job_dir: str, every: str | None = None
) -> StreamJob:
    """Append each business day's ``list_joins`` to ``result`` once, and route late arrivals to ``late_rows``.

    A day closes when the high-water mark of ``loaded_at`` (stored as ``clock``) reaches its cutoff. Until then,
    its sign-ups are buffered in ``open_days``. A row is late if it was loaded after its day's cutoff or if its
    file arrives after the day has closed, so every sign-up is either counted or recorded as late. A Spark
    watermark would silently drop rows in the second case.
    """
    result = BatchLog(shop.spark, f"{job_dir}/result", {**DAY, "list_joins": "bigint"})
    late_rows = BatchLog(shop.spark, f"{job_dir}/late_rows", LATE_ROW_COLUMNS)
    open_days = VersionedTable(
        shop.spark,
        f"{job_dir}/open_days",
        {**JOINER_COLUMNS, "clock": "timestamp_ntz"},
        keep=2,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # open_days is written last, so a replayed batch starts from the same state.
        if open_days.last_number() >= batch_id:
            return
        pending = open_days.read()
        signups = filter_by_business_days(
            us.list_joins(batch_df, shop.reopened().lookups), offsets=shop.offsets
        )
        signups = signups.withColumn(
            "closes_at", business_day_cutoff(F.col("business_day"), shop.offsets)
        )
        is_late = F.col("closes_at") <= F.greatest(
            "loaded_at", pending.agg(F.max("clock")).scalar()
        )
        late_rows.append(signups.filter(is_late), batch_id)

        high_water_mark = stack(
            [pending, batch_df.selectExpr("loaded_at AS clock")]
        ).agg(F.max("clock").alias("clock"))
        distinct_signups = (
            stack([pending, signups.filter(~is_late)])
            .select(*JOINER_COLUMNS)
            .distinct()
        )
        is_closed = F.col("closes_at") <= high_water_mark.scalar()
        result.append(
            distinct_signups.filter(is_closed)
            .groupBy(*DAY)
            .agg(F.count("*").alias("list_joins")),
            batch_id,
        )
        open_days.write(
            stack([distinct_signups.filter(~is_closed), high_water_mark]),
            version=batch_id,
        )

    return StreamJob(
        start(
            invitations.writeStream.foreachBatch(process_batch),
            f"{job_dir}/_checkpoint",
            every,
        ),
        result.read,
    )
