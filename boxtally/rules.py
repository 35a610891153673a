"""The shop's business constants: markets, status codes, terms and targets.

String constants are lowercase because source values are lowercased before comparison.
Day offsets, French terms, config paths and targets are defaults that a settings file can override.
"""

from datetime import datetime

MARKETS = ("us", "es", "uk", "fr")
EU_MARKETS = ("es", "uk")

# Default reporting timestamp. Jobs never read the system clock, so runs are reproducible.
DEFAULT_AS_OF = datetime(2024, 1, 15, 12)

# The US business day starts this many hours after midnight in source time, ignoring DST. Other markets have no offset.
US_LAG_HOURS = 5
DAY_OFFSET_HOURS = {**dict.fromkeys(MARKETS, 0), "us": US_LAG_HOURS}
# A business day is closed this many minutes after it ends.
CLOSE_DELAY_MINUTES = 1

# US subscriptions: segment per profile vertical, type codes, and the statuses in which each type is live.
US_VERTICAL_SEGMENTS = {1: "women", 2: "men"}
US_RECURRING_TYPE = 3
US_GIFT_TYPE = 4
US_STATUS_OFF = 0
US_STATUS_ON = 1
US_LIVE_BILLING_STATUS = 1
US_LIVE_GIFT_STATUSES = (2, 5)
US_IGNORED_CANCEL_REASON = 209
US_TRACKED_WAITLISTS = (11, 16)

# Shop orders: statuses and product types that count as product sales, and the US stores that have a dashboard.
SOLD_ORDER_STATUSES = ("complete", "processing")
SOLD_PRODUCT_TYPES = ("simple", "configurable")
US_WOMEN_STORE = 1
US_MEN_STORE = 4

# Spain, the UK and France have a single segment.
EUROPEAN_SEGMENT = "women"

# Spain and the UK: order statuses, non-product SKU prefixes, box statuses and config paths.
EU_ORDER_STATUSES = ("processing", "pending", "complete", "closed")
EU_SUBSCRIPTION_SKU_PREFIXES = {"es": "es-jbx", "uk": "uk-jbx"}
EU_GIFT_CARD_SKU_PREFIX = "giftcard"
EU_PAID_PREFIX = "paid"
EU_DEBITED_STATUSES = ("paid_at", "paid_at_time_of_order")
EU_SENT_STATUSES = ("shipping", "shipped")
EU_CURRENT_SKU_PATH = "box/current_sku"
EU_NEXT_SKU_PATH = "box/next_debit_sku"
EU_ACTION_SCORES = {"suspend": -1, "reactivate": 1}

# France: order, order line and box statuses.
FR_VALID_ORDER_STATUSES = (1, 3)
FR_HOUSE_CUSTOMER = 1
FR_SUBSCRIPTION_LINE = "sub"
FR_PRODUCT_LINE = "prod"
FR_ACTIVE_FLAG = "yes"
FR_VOID_PAYMENT_STATUS = 7
FR_WAITING_STATUSES = (1, 2)
FR_SENT_STATUSES = (4, 5)
FR_BOX_CLOSED_FROM_STATUS = 3

# The French offers that count as new subscriptions, keyed by term. Negative terms denote recurring offers.
FR_GIFT_OFFERS = {1: "gift_1", 3: "gift_3", 6: "gift_6", 12: "gift_12"}
FR_SELF_OFFERS = {
    1: "self_1",
    3: "self_3",
    6: "self_6",
    12: "self_12",
    -1: "recurring_month",
    -12: "recurring_year",
}

# Dashboard targets: (market, segment, metric, period) -> target.
TARGETS = {
    ("us", "women", "live_subs", "current"): 295_000,
    ("us", "men", "live_subs", "current"): 18_200,
    ("es", "women", "live_subs", "current"): 10_000,
    ("uk", "women", "live_subs", "current"): 2_300,
    ("fr", "women", "live_subs", "current"): 26_000,
    ("es", "women", "orders", "this_month"): 245,
    ("uk", "women", "orders", "this_month"): 55,
}
