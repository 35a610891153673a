"""Business rules shared by Spain and the UK. Their ids collide, so ``market`` is part of every key."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from boxtally import rules
from boxtally.functions.codes import code_in, decode, text_in, text_starts
from boxtally.metrics.series import to_facts
from boxtally.operators.joins import lookup_join
from boxtally.settings import DEFAULTS, Settings

# The id comes first because Spark sorts fastest when the leading key column has high cardinality.
SUBSCRIPTION_KEY = ["subscription_id", "market"]
PROFILE_KEY = ["profile_id", "market"]
ORDER_KEY = ["order_id", "market"]


class ConfigError(ValueError):
    """Raised when a market has conflicting settings."""


class BoxSkus(NamedTuple):
    """Lowercase SKUs of the box currently shipping and the next box to be debited, keyed by market."""

    current: Mapping[str, str]
    next: Mapping[str, str]


NO_BOX_SKUS = BoxSkus({}, {})


def filter_markets(
    df: DataFrame, markets: Collection[str] = rules.EU_MARKETS
) -> DataFrame:
    """Filter rows to the given ``markets``, ignoring any market other than Spain and the UK."""
    return df.filter(
        code_in("market", [market for market in markets if market in rules.EU_MARKETS])
    )


def get_box_configs(
    lookups: DataFrame, markets: Collection[str], settings: Settings
) -> DataFrame:
    """Return the config rows for each market's current and next box, with path and value lowercased."""
    paths = [
        decode("market", by_market)
        for by_market in (settings.current_sku_path, settings.next_sku_path)
    ]
    lowercase_columns = {
        name: F.lower(name) for name in ("config_path", "config_value")
    }
    configs = (
        filter_markets(lookups, markets)
        .filter("kind = 'config'")
        .withColumns(lowercase_columns)
    )
    return configs.filter(F.col("config_path").isin(*paths))


def read_box_skus(
    lookups: DataFrame,
    markets: Collection[str] = rules.EU_MARKETS,
    settings: Settings = DEFAULTS,
) -> BoxSkus:
    """Read each market's current and next box SKU; raise ``ConfigError`` on duplicate config rows."""
    configs = get_box_configs(lookups, markets, settings).select(
        "market", "config_path", "config_value"
    )
    sku_lookup = {}
    # Fetching one row more than the expected number of settings is enough to detect a duplicate.
    for market, path, sku in configs.take(2 * len(markets) + 1):
        if (market, path) in sku_lookup:
            raise ConfigError(f"market {market} has several config rows for {path}")
        sku_lookup[market, path] = sku

    def get_skus(paths: Mapping[str, str]) -> dict[str, str]:
        return {
            market: sku
            for (market, path), sku in sku_lookup.items()
            if path == paths[market]
        }

    return BoxSkus(
        get_skus(settings.current_sku_path), get_skus(settings.next_sku_path)
    )


def is_paid() -> Column:
    """Whether a box has any paid status."""
    return text_starts("payment_status", rules.EU_PAID_PREFIX)


def is_debited() -> Column:
    """Whether a box has a payment status that keeps a recurring subscription live."""
    return text_in("payment_status", *rules.EU_DEBITED_STATUSES)


def is_sent() -> Column:
    """Whether a box has shipped."""
    return text_in("shipping_status", *rules.EU_SENT_STATUSES)


def has_sku(skus: Mapping[str, str]) -> Column:
    """Whether a box has the SKU given for its market."""
    return F.lower("box_sku") == decode("market", skus)


def score_actions(actions: DataFrame) -> DataFrame:
    """Return billing profile actions with a ``score`` of -1 for suspensions and +1 for reactivations."""
    score = decode("lower(action_name)", rules.EU_ACTION_SCORES).alias("score")
    status_changes = filter_markets(actions).filter(
        text_in("action_name", *rules.EU_ACTION_SCORES)
    )
    return status_changes.select(*PROFILE_KEY, score, "created_at", "loaded_at")


def compute_profile_balances(actions: DataFrame) -> DataFrame:
    """Compute each billing profile's all-time ``net`` score. A negative score means the profile is suspended."""
    return score_actions(actions).groupBy(*PROFILE_KEY).agg(F.sum("score").alias("net"))


def build_box_cohorts(
    subscriptions: DataFrame, boxes: DataFrame, skus: BoxSkus
) -> DataFrame:
    """Return the subscriptions that qualify as live based on their boxes, with the matching rule as ``cohort``.

    All four rules share a single pass over the boxes. ``profile_id`` is set only for recurring subscriptions,
    the only kind for which a suspension overrides these rules.
    """
    flags = {"is_paid": is_paid(), "is_sent": is_sent(), "is_debited": is_debited()}
    box_counts = (
        boxes.withColumns(flags)
        .groupBy(*SUBSCRIPTION_KEY)
        .agg(
            F.bool_or(F.col("is_debited") & has_sku(skus.current)).alias("has_current"),
            F.bool_or(F.col("is_debited") & has_sku(skus.next)).alias("has_next"),
            F.expr("count_if(is_sent) AS sent"),
            F.expr("count_if(is_paid) AS paid"),
            F.expr("count_if(is_paid AND is_sent) AS paid_and_sent"),
        )
    )
    profile_id_sql = "IF(duration < 0, recurring_profile_id, NULL) AS profile_id"
    live_subs = assign_cohorts(
        filter_markets(subscriptions).join(box_counts, SUBSCRIPTION_KEY)
    )
    return live_subs.selectExpr(
        "market", "subscription_id", "duration", "cohort", "boxes", profile_id_sql
    )


def assign_cohorts(subs_with_counts: DataFrame) -> DataFrame:
    """Derive ``cohort`` and ``boxes`` from the box counts, dropping subscriptions that match no live cohort."""
    boxes_sql = (
        "CASE WHEN duration < 0 THEN 0 WHEN sent > 0 THEN paid_and_sent ELSE paid END"
    )
    cohort_sql = """
        CASE WHEN duration < 0 AND has_current THEN 'recurring_current'
             WHEN duration < 0 AND has_next THEN 'recurring_next'
             WHEN boxes > 0 AND boxes < duration THEN IF(sent > 0, 'fixed_in_progress', 'fixed_not_started')
        END"""
    return (
        subs_with_counts.withColumn("boxes", F.expr(boxes_sql))
        .withColumn("cohort", F.expr(cohort_sql))
        .filter("cohort IS NOT NULL")
    )


def get_live_subscriptions(
    subscriptions: DataFrame, boxes: DataFrame, actions: DataFrame, skus: BoxSkus
) -> DataFrame:
    """Return one row per live subscription, with its ``duration``, ``cohort`` and ``boxes`` count."""
    suspended_profiles = compute_profile_balances(actions).filter("net < 0")
    candidates = build_box_cohorts(subscriptions, boxes, skus)
    live_subs = lookup_join(
        candidates,
        suspended_profiles,
        PROFILE_KEY,
        "left_anti",
        spread_nulls_by="subscription_id",
    )
    return live_subs.drop("profile_id")


def count_order_gift_cards(giftcards: DataFrame) -> DataFrame:
    """Count each order's gift card rows with an id (``cards``) and with a null id (``blank_cards``)."""
    return giftcards.groupBy(*ORDER_KEY).agg(
        F.count("giftcard_id").alias("cards"),
        F.expr("count_if(giftcard_id IS NULL) AS blank_cards"),
    )


def classify_new_subs(subscriptions: DataFrame, card_counts: DataFrame) -> DataFrame:
    """Add ``new_self`` and ``new_gift`` weights to subscriptions, using the output of ``count_order_gift_cards``.

    A subscription counts once per gift card row on its order. Using weights avoids a join fan-out.
    """
    return lookup_join(
        filter_markets(subscriptions), card_counts, ORDER_KEY, "left"
    ).selectExpr(
        *subscriptions.columns,
        "coalesce(blank_cards, 1) AS new_self",
        "coalesce(cards, 0) AS new_gift",
    )


def build_new_sub_facts(subscriptions: DataFrame, card_counts: DataFrame) -> DataFrame:
    """Build the ``new_self`` and ``new_gift`` facts, using the output of ``count_order_gift_cards``."""
    per_metric = classify_new_subs(subscriptions, card_counts).selectExpr(
        "*",
        "explode(map('new_self', new_self, 'new_gift', new_gift)) AS (metric, weight)",
    )
    return to_facts(per_metric.filter("weight > 0"), F.col("metric"), F.col("weight"))


def is_product_item() -> Column:
    """Whether a Spanish or UK order item is neither a gift card nor the market's own subscription."""
    is_subscription = text_starts(
        "sku", decode("market", rules.EU_SUBSCRIPTION_SKU_PREFIXES)
    )
    return (
        code_in("market", rules.EU_MARKETS)
        & ~is_subscription
        & ~text_starts("sku", rules.EU_GIFT_CARD_SKU_PREFIX)
    )


def filter_product_items(items: DataFrame) -> DataFrame:
    """Filter order items to shop products."""
    return items.filter(is_product_item())


def get_product_order_keys(items: DataFrame) -> DataFrame:
    """Return the distinct keys of orders that contain a shop product."""
    return filter_product_items(items).select(*ORDER_KEY).distinct()


def is_valid_order() -> Column:
    """Whether an order is from Spain or the UK and has a valid status."""
    return code_in("market", rules.EU_MARKETS) & text_in(
        "status", *rules.EU_ORDER_STATUSES
    )


def filter_valid_orders(orders: DataFrame) -> DataFrame:
    """Return Spanish and UK orders with a valid status, keyed by ``order_id``."""
    return orders.filter(is_valid_order()).selectExpr(
        "market", "entity_id AS order_id", "customer_id", "created_at"
    )


def build_cancel_facts(actions: DataFrame) -> DataFrame:
    """Build the ``cancels`` facts, which count each profile with more suspensions than reactivations."""
    return to_facts(
        score_actions(actions), "cancels", weight=-F.col("score"), subject="profile_id"
    )
