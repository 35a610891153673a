"""US metric definitions. A profile belongs to one segment and can have any number of subscriptions."""

from pyspark.sql import Column, DataFrame, functions as F

from boxtally import rules
from boxtally.functions.codes import code_in, decode
from boxtally.metrics.sales import is_paid_physical_item, is_successful_order
from boxtally.metrics.series import to_facts
from boxtally.operators.joins import forward_asof_join

NEW_SUB_METRICS = {rules.US_RECURRING_TYPE: "new_self", rules.US_GIFT_TYPE: "new_gift"}


def vertical_to_segment(vertical_col: str = "subscription_vertical_id") -> Column:
    """Map a vertical ID to its segment, or to null if the vertical has no dashboard."""
    return decode(vertical_col, rules.US_VERTICAL_SEGMENTS).alias("segment")


def with_join_keys(subscriptions: DataFrame) -> DataFrame:
    """Return subscriptions with the standard join keys: ``market``, ``subscription_id`` and ``profile_id``."""
    key_exprs = [
        "'us' AS market",
        "id AS subscription_id",
        "customer_subscription_profile_id AS profile_id",
    ]
    return subscriptions.selectExpr(
        *key_exprs, "* EXCEPT (id, customer_subscription_profile_id)"
    )


def with_segment(
    df: DataFrame, profiles: DataFrame, *profile_columns: str
) -> DataFrame:
    """Add ``segment`` by joining to profiles on ``profile_id``, dropping rows without a segment."""
    segmented_profiles = profiles.filter(
        code_in("subscription_vertical_id", rules.US_VERTICAL_SEGMENTS)
    )
    return df.join(
        segmented_profiles.select(
            F.col("id").alias("profile_id"), vertical_to_segment(), *profile_columns
        ),
        "profile_id",
    )


def with_owner_segment(
    df: DataFrame, subscriptions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add the ``segment`` of the profile that owns each ``subscription_id``, dropping rows without a segment."""
    owners = with_join_keys(subscriptions).select("subscription_id", "profile_id")
    return with_segment(df.join(owners, "subscription_id"), profiles)


def with_priority(df: DataFrame, lookups: DataFrame, how: str = "inner") -> DataFrame:
    """Join the minimum ``priority`` of each ranked ``subscription_type``. The struct makes nulls rank first."""
    priority_rows = lookups.filter("kind = 'type_priority'")
    priorities = priority_rows.groupBy("subscription_type").agg(
        F.expr("min(struct(priority)).priority AS priority")
    )
    # One row per subscription type, so it is safe to broadcast.
    return df.join(
        F.broadcast(priorities.withColumn("is_ranked", F.lit(True))),
        "subscription_type",
        how,
    )


def is_recurring() -> Column:
    """Return whether a subscription renews until it is cancelled."""
    return F.expr(f"subscription_type = {rules.US_RECURRING_TYPE}")


def is_gift() -> Column:
    """Return whether a subscription is a gift."""
    return F.expr(f"subscription_type = {rules.US_GIFT_TYPE}")


def is_billed() -> Column:
    """Return whether a subscription is recurring and has active billing."""
    return is_recurring() & F.expr(f"billing_status = {rules.US_LIVE_BILLING_STATUS}")


def is_running_gift() -> Column:
    """Return whether a subscription is a gift with a live gift status."""
    return is_gift() & code_in("gift_status", rules.US_LIVE_GIFT_STATUSES)


def is_other_type() -> Column:
    """Return whether a subscription is neither recurring nor a gift."""
    return ~code_in("subscription_type", NEW_SUB_METRICS)


def is_switched_on() -> Column:
    """Return whether ``status`` counts as enabled: anything but off for recurring and gift types, on for others."""
    is_not_off = F.expr(f"status IS DISTINCT FROM {rules.US_STATUS_OFF}")
    return F.when(is_other_type(), F.expr(f"status = {rules.US_STATUS_ON}")).otherwise(
        is_not_off
    )


def is_eligible() -> Column:
    """Return whether a subscription would be live if it were its profile's only subscription."""
    return (is_billed() | is_running_gift() | is_other_type()) & is_switched_on()


def _ranking_key() -> Column:
    return F.struct(
        "priority",
        "boxes_remaining",
        "subscription_id",
        "subscription_type",
        is_switched_on().alias("switched_on"),
        is_other_type().alias("other_type"),
    )


def ranks_by_pool() -> dict[str, Column]:
    """Return a subscription's ranking key for each of the three candidate pools, or null where it is not a member."""
    ranking_key = _ranking_key()
    return {
        "billed": F.when(is_billed(), ranking_key),
        "gift": F.when(is_running_gift(), ranking_key),
        "overall": ranking_key,
    }


def firsts() -> Column:
    """Build the candidate array from each pool's minimum ranking key. Candidates are live if ``switched_on``."""
    return F.expr("array(billed, gift, IF(overall.other_type, overall, NULL))").alias(
        "firsts"
    )


def select_live_per_profile(
    subscriptions: DataFrame, profiles: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Select each profile's live subscriptions under both the published rule and the one-per-profile rule.

    Subscriptions are ranked by type priority, boxes remaining and ID. The published rule ranks, then filters:
    ``firsts`` holds the top billed subscription, the top active gift, and the top overall if it is neither
    recurring nor a gift. Those that are ``switched_on`` are live. The one-per-profile rule filters, then ranks:
    ``best`` is the top ``eligible`` subscription. Ranking uses ``min``, so skewed profiles are partially
    aggregated before the shuffle.
    """
    eligible = is_eligible()
    per_profile = (
        with_priority(with_join_keys(subscriptions), lookups)
        .groupBy("profile_id")
        .agg(
            *(
                F.min(ranking_key).alias(pool)
                for pool, ranking_key in ranks_by_pool().items()
            ),
            F.min(F.when(eligible, _ranking_key())).alias("best"),
            F.count_if(eligible).alias("eligible"),
        )
    )
    verticals = profiles.selectExpr(
        "'us' AS market", "id AS profile_id", "subscription_vertical_id AS vertical_id"
    )
    return per_profile.join(verticals, "profile_id").select(
        "market",
        "profile_id",
        "vertical_id",
        vertical_to_segment("vertical_id"),
        firsts(),
        "best",
        "eligible",
    )


def live_roster(
    subscriptions: DataFrame, profiles: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return the subscriptions that the dashboards count as live, with their segment."""
    candidates = select_live_per_profile(subscriptions, profiles, lookups).filter(
        "segment IS NOT NULL"
    )
    live = candidates.selectExpr("*", "inline(firsts)").filter("switched_on")
    return live.select(
        "market", "segment", "profile_id", "subscription_id", "subscription_type"
    )


def new_sub_facts(subscriptions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build one fact per recurring or gift subscription that is still active."""
    active = with_join_keys(subscriptions).filter(
        F.expr("is_active = 1") & code_in("subscription_type", NEW_SUB_METRICS)
    )
    return to_facts(
        with_segment(active, profiles), decode("subscription_type", NEW_SUB_METRICS)
    )


def is_store_item() -> Column:
    """Return whether an order item is a paid, physical US item with a store ID."""
    return F.expr("market = 'us' AND store_id IS NOT NULL") & is_paid_physical_item()


def filter_store_items(items: DataFrame) -> DataFrame:
    """Return the US order items that determine an order's segment."""
    return items.filter(is_store_item())


def filter_successful_orders(orders: DataFrame) -> DataFrame:
    """Return successful US orders, keyed by ``order_id``."""
    successful_orders = orders.filter(F.expr("market = 'us'") & is_successful_order())
    return successful_orders.selectExpr(
        "market", "entity_id AS order_id", "customer_id", "created_at"
    )


def basket_segment() -> Column:
    """Aggregate an order's store items to its segment; null if any is from outside the women's and men's stores."""
    women_store_id = rules.US_WOMEN_STORE
    men_store_id = rules.US_MEN_STORE
    return F.expr(
        f"CASE WHEN every(store_id = {women_store_id}) THEN 'women' WHEN every(store_id = {men_store_id}) THEN 'men'"
        f" WHEN every(store_id IN ({women_store_id}, {men_store_id})) THEN 'mixed' END"
    )


def baskets(items: DataFrame) -> DataFrame:
    """Compute ``segment`` and ``revenue`` for orders whose store items all come from the women's or men's store."""
    agg_exprs = basket_segment().alias("segment"), F.sum("price").alias("revenue")
    return (
        filter_store_items(items)
        .groupBy("order_id")
        .agg(*agg_exprs)
        .filter("segment IS NOT NULL")
    )


def classify_orders(orders: DataFrame, order_baskets: DataFrame) -> DataFrame:
    """Join successful orders to their ``baskets`` to get the orders that the dashboards count."""
    return filter_successful_orders(orders).join(order_baskets, "order_id")


def filter_cancellations(actions: DataFrame) -> DataFrame:
    """Return US cancellations, excluding those with a null or ignored reason."""
    cancellations = actions.filter(
        f"market = 'us' AND cancellation_reason != {rules.US_IGNORED_CANCEL_REASON}"
    )
    return cancellations.select("market", "subscription_id", "created_at", "loaded_at")


def cancel_facts(
    actions: DataFrame, subscriptions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build facts for a distinct count of cancelled subscriptions."""
    cancellations = with_owner_segment(
        filter_cancellations(actions), subscriptions, profiles
    )
    return to_facts(cancellations, "cancels", subject="subscription_id")


def build_recurring_intervals(
    subscriptions: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return recurring subscriptions with a non-null ``started_at``, and their next cancellation as ``ended_at``."""
    recurring = with_join_keys(subscriptions).filter(
        is_recurring() & F.isnotnull("created_at")
    )
    starts = recurring.selectExpr(
        "subscription_id", "profile_id", "created_at AS started_at"
    )
    ends = filter_cancellations(actions).withColumnRenamed("created_at", "ended_at")
    return forward_asof_join(
        starts, ends, ["subscription_id"], since="started_at", at="ended_at"
    )


def sign_ups(invitations: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return all sign-ups to the tracked waitlists, with their ``segment`` and lower-cased ``email``."""
    is_tracked = code_in("waitlist_id", rules.US_TRACKED_WAITLISTS)
    waitlists = lookups.filter(F.expr("kind = 'waitlist'") & is_tracked).select(
        "waitlist_id", vertical_to_segment()
    )
    # At most one row per tracked waitlist and segment, so it is safe to broadcast.
    segments = F.broadcast(waitlists.filter("segment IS NOT NULL").distinct())
    columns = [
        "'us' AS market",
        "segment",
        "waitlist_id",
        "lower(email) AS email",
        "created_at",
        "loaded_at",
    ]
    return (
        invitations.filter(is_tracked)
        .join(segments, "waitlist_id")
        .selectExpr(*columns)
    )


def list_joins(invitations: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the ``sign_ups`` with a non-null email and timestamp, both required to count in a period."""
    return sign_ups(invitations, lookups).filter(
        "email IS NOT NULL AND created_at IS NOT NULL"
    )


def build_list_join_facts(invitations: DataFrame, lookups: DataFrame) -> DataFrame:
    """Build facts for a distinct count of waitlist email addresses."""
    return to_facts(list_joins(invitations, lookups), "list_joins", subject="email")
