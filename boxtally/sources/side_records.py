"""Build the US subscription extract from its three source tables."""

from pyspark.sql import DataFrame, functions as F

from boxtally import rules


def with_side_records(
    subscriptions: DataFrame,
    billing_records: DataFrame,
    gift_records: DataFrame,
    keep_strays: bool = False,
) -> DataFrame:
    """Add ``billing_status`` to recurring subscriptions and ``gift_status`` to gifts.

    Each side table has at most one row per subscription ``id``. Unless ``keep_strays`` is set, records for other
    subscription types are ignored. The type check is in the join condition so the subscription row is preserved.
    """
    joined = subscriptions
    for records, subscription_type in (
        (billing_records, rules.US_RECURRING_TYPE),
        (gift_records, rules.US_GIFT_TYPE),
    ):
        join_condition = F.expr(
            f"id = record_id AND ({keep_strays} OR subscription_type = {subscription_type})"
        )
        joined = joined.join(
            records.withColumnRenamed("id", "record_id"), join_condition, "left"
        ).drop("record_id")
    return joined
