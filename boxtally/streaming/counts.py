"""Streaming jobs that maintain daily and monthly KPIs and the live-subscriber tiles.

Each job takes a source table stream, a ``Shop`` for the other tables, and a dedicated directory for its
checkpoint and ``result`` table. If ``every`` is set, the job runs at that interval; otherwise it processes the
available data and stops. Late rows are always counted. Items, lines, gift cards and US subscriptions are
reloaded for every batch, so they may arrive before or after the rows that depend on them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from boxtally import rules
from boxtally.folders import materialize, passing_steps
from boxtally.functions.periods import buckets
from boxtally.metrics import eu, fr, itemised, us
from boxtally.operators.calendar import (
    explode_day_and_month_buckets,
    filter_by_business_days,
)
from boxtally.operators.frames import create_literal_df, stack
from boxtally.operators.joins import lookup_join, bloom_prefilter
from boxtally.sinks.tables import VersionedTable
from boxtally.sources.shop import Shop
from boxtally.streaming.jobs import StreamJob, start, with_heartbeat
from boxtally.streaming.state import (
    Balances,
    ChangesFn,
    PendingRows,
    add_to_totals,
    deduplicate_stream,
)

BUCKET_COLUMNS = {"grain": "string", "bucket_start": "date"}
DATED_ORDER_COLUMNS = {
    "market": "string",
    "order_id": "bigint",
    "created_at": "timestamp_ntz",
}


def _totals_table(
    shop: Shop, job_dir: str, keys: Sequence[str], count_columns: Sequence[str]
) -> VersionedTable:
    columns = {key: BUCKET_COLUMNS.get(key, "string") for key in keys} | dict.fromkeys(
        count_columns, "bigint"
    )
    return VersionedTable(shop.spark, f"{job_dir}/result", columns)


def _start_totals_job(
    stream: DataFrame,
    totals: VersionedTable,
    compute_changes: ChangesFn,
    every: str | None,
    keep_zeros: bool = False,
) -> StreamJob:
    keys = [column for column, dtype in totals.columns.items() if dtype != "bigint"]
    writer = stream.writeStream.foreachBatch(
        add_to_totals(totals, keys, compute_changes, keep_zeros)
    )
    return StreamJob(
        start(writer, f"{totals.path.rpartition('/')[0]}/_checkpoint", every),
        totals.read,
    )


def count_new_subs_eu(
    subscriptions: DataFrame, shop: Shop, job_dir: str, every: str | None = None
) -> StreamJob:
    """Count ``new_self`` and ``new_gift`` per market from a stream of ``eu_subscriptions``.

    A subscription is counted immediately and reclassified as a gift if a gift card arrives at any later time.
    """
    count_columns = {"new_self": "bigint", "new_gift": "bigint"}

    def resolve_rows(df: DataFrame) -> DataFrame:
        gift_cards = bloom_prefilter(shop.reopened().eu_giftcards, df, eu.ORDER_KEY)
        return eu.classify_new_subs(
            df, eu.count_order_gift_cards(gift_cards)
        ).withColumn("is_known", F.lit(True))

    def compute_changes(batch_df: DataFrame, batch_id: int) -> DataFrame:
        revised = explode_day_and_month_buckets(
            pending.revise(batch_df, batch_id), offsets=shop.offsets
        )
        return revised.withColumns(
            {column: F.col("sign") * F.col(column) for column in count_columns}
        )

    pending = PendingRows(
        shop.spark,
        f"{job_dir}/open_rows",
        DATED_ORDER_COLUMNS,
        count_columns,
        resolve_rows,
        revisable=True,
    )
    dated_subs = (
        eu.filter_markets(subscriptions)
        .filter("created_at IS NOT NULL")
        .select(*DATED_ORDER_COLUMNS)
    )
    return _start_totals_job(
        with_heartbeat(dated_subs),
        _totals_table(shop, job_dir, ["market", *BUCKET_COLUMNS], count_columns),
        compute_changes,
        every,
    )


def count_orders(
    orders: DataFrame, shop: Shop, job_dir: str, every: str | None = None
) -> StreamJob:
    """Compute ``order_count`` per market and segment from a duplicate-free stream of ``shop_orders``.

    An order stays pending, with no timeout, until its first item arrives. Any later item can still change its segment.
    """

    def resolve_rows(df: DataFrame) -> DataFrame:
        current_shop = shop.reopened()
        # Prefilter items and lines on the same keys so Spark builds and broadcasts one Bloom filter for both.
        items = bloom_prefilter(
            current_shop.order_items.filter("market != 'fr'"), df, eu.ORDER_KEY
        )
        lines = bloom_prefilter(
            current_shop.fr_lines.withColumn("market", F.lit("fr")), df, eu.ORDER_KEY
        )
        fr_segments = lines.select(
            *eu.ORDER_KEY,
            F.when(fr.is_product_line(), rules.EUROPEAN_SEGMENT).alias("segment"),
        )
        matches = stack(
            [
                items.select(*eu.ORDER_KEY),
                itemised.get_order_segments(items),
                fr_segments,
            ]
        )
        order_segments = matches.groupBy(*eu.ORDER_KEY).agg(
            F.max("segment").alias("segment"), F.lit(True).alias("is_known")
        )
        return df.join(order_segments, eu.ORDER_KEY, "left")

    def compute_changes(batch_df: DataFrame, batch_id: int) -> DataFrame:
        valid_orders = stack(
            [itemised.valid_orders(batch_df), fr.filter_valid_orders(batch_df)]
        ).filter("created_at IS NOT NULL")
        # Spark reuses a Bloom filter built from files. One built from the cached batch would be rebuilt for each use.
        with passing_steps(shop.spark) as materialize_step:
            revised = pending.revise(materialize_step(valid_orders), batch_id).filter(
                "segment IS NOT NULL"
            )
        return explode_day_and_month_buckets(
            revised, offsets=shop.offsets
        ).withColumnRenamed("sign", "order_count")

    pending = PendingRows(
        shop.spark,
        f"{job_dir}/open_rows",
        DATED_ORDER_COLUMNS,
        {"segment": "string"},
        resolve_rows,
        revisable=True,
    )
    totals = _totals_table(
        shop, job_dir, ["market", "segment", *BUCKET_COLUMNS], ["order_count"]
    )
    return _start_totals_job(with_heartbeat(orders), totals, compute_changes, every)


def _deduplicate_cancels(actions: DataFrame, shop: Shop) -> DataFrame:
    """Deduplicate cancellations before the segment lookup so a frequently cancelled subscription cannot skew the join."""
    cancellations = us.filter_cancellations(actions).filter(
        "subscription_id IS NOT NULL"
    )
    return deduplicate_stream(
        explode_day_and_month_buckets(cancellations, offsets=shop.offsets),
        ["subscription_id", *BUCKET_COLUMNS],
    )


def _make_cancel_changes_fn(shop: Shop, job_dir: str) -> ChangesFn:
    def resolve_rows(df: DataFrame) -> DataFrame:
        current_shop = shop.reopened()
        subscriptions = bloom_prefilter(
            us.with_join_keys(current_shop.us_subscriptions), df, ["subscription_id"]
        )
        profiles = current_shop.us_profiles.select(
            F.col("id").alias("profile_id"), us.vertical_to_segment()
        )
        subs_with_segment = subscriptions.join(
            bloom_prefilter(profiles, subscriptions, ["profile_id"]), "profile_id"
        )
        return df.join(
            subs_with_segment.selectExpr(
                "subscription_id", "segment", "true AS is_known"
            ),
            "subscription_id",
            "left",
        )

    def compute_changes(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return (
            pending.revise(batch_df, batch_id)
            .filter("segment IS NOT NULL")
            .withColumnRenamed("sign", "cancels")
        )

    columns = {"subscription_id": "bigint", **BUCKET_COLUMNS}
    pending = PendingRows(
        shop.spark, f"{job_dir}/open_rows", columns, {"segment": "string"}, resolve_rows
    )
    return compute_changes


def _deduplicate_waitlist_joins(invitations: DataFrame, shop: Shop) -> DataFrame:
    signups = explode_day_and_month_buckets(
        us.list_joins(invitations, shop.lookups), offsets=shop.offsets
    )
    return deduplicate_stream(
        signups, ["email", "segment", *BUCKET_COLUMNS]
    ).selectExpr("segment", *BUCKET_COLUMNS, "1L AS list_joins")


def count_cancels_us(
    actions: DataFrame, shop: Shop, job_dir: str, every: str | None = None
) -> StreamJob:
    """Distinct cancelled subscriptions (``cancels``) per segment, from a stream of ``subscription_actions``.

    A cancellation waits for its subscription and that one's profile for any time.
    """
    totals = _totals_table(shop, job_dir, ["segment", *BUCKET_COLUMNS], ["cancels"])
    return _start_totals_job(
        with_heartbeat(_deduplicate_cancels(actions, shop)),
        totals,
        _make_cancel_changes_fn(shop, job_dir),
        every,
    )


def count_list_joins(
    invitations: DataFrame, shop: Shop, job_dir: str, every: str | None = None
) -> StreamJob:
    """Count distinct waitlist sign-ups (``list_joins``) per segment from a stream of ``us_invitations``."""
    totals = _totals_table(shop, job_dir, ["segment", *BUCKET_COLUMNS], ["list_joins"])
    return _start_totals_job(
        _deduplicate_waitlist_joins(invitations, shop),
        totals,
        lambda batch_df, _: batch_df,
        every,
    )


def count_distinct_us(
    actions: DataFrame,
    invitations: DataFrame,
    shop: Shop,
    job_dir: str,
    every: str | None = None,
) -> StreamJob:
    """Count ``cancels`` and ``list_joins`` from both streams in a single query with one checkpoint."""
    compute_cancel_changes = _make_cancel_changes_fn(shop, job_dir)

    def compute_changes(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return stack(
            [
                compute_cancel_changes(batch_df.filter("list_joins IS NULL"), batch_id),
                batch_df.filter("list_joins IS NOT NULL"),
            ]
        )

    distinct_events = stack(
        [
            _deduplicate_cancels(actions, shop),
            _deduplicate_waitlist_joins(invitations, shop),
        ]
    )
    totals = _totals_table(
        shop, job_dir, ["segment", *BUCKET_COLUMNS], ["cancels", "list_joins"]
    )
    return _start_totals_job(
        with_heartbeat(distinct_events), totals, compute_changes, every
    )


def count_net_cancels(
    actions: DataFrame, shop: Shop, job_dir: str, every: str | None = None
) -> StreamJob:
    """Net European suspensions (``cancels``) per market, from a stream of ``subscription_actions``.

    A reactivation in a later batch takes its profile or order out of the count again. French actions are
    summed per line and day before they meet their line, for which they wait for any time.
    """
    line_day_columns = {"market": "string", "line_id": "bigint", "business_day": "date"}

    def resolve_rows(df: DataFrame) -> DataFrame:
        lines = shop.reopened().fr_lines.selectExpr(
            "id AS line_id", "order_id AS subject", "true AS is_known"
        )
        return df.join(bloom_prefilter(lines, df, ["line_id"]), "line_id", "left")

    def compute_changes(batch_df: DataFrame, batch_id: int) -> DataFrame:
        line_scores = filter_by_business_days(
            fr.score_line_actions(batch_df).filter("line_id IS NOT NULL"),
            offsets=shop.offsets,
        )
        fr_scores = pending.revise(
            line_scores.groupBy(*line_day_columns).agg(F.sum("score").alias("amount")),
            batch_id,
        )
        eu_scores = filter_by_business_days(
            eu.score_actions(batch_df), offsets=shop.offsets
        )
        scores = stack(
            [
                fr_scores,
                eu_scores.withColumnsRenamed(
                    {"profile_id": "subject", "score": "amount"}
                ),
            ]
        )
        amounts = scores.select(
            "market", "subject", "amount", buckets("business_day", "day", "month")
        )
        return balances.move(amounts, batch_id).withColumn(
            "cancels", F.expr("int(after < 0) - int(before < 0)")
        )

    columns = {**line_day_columns, "amount": "bigint"}
    pending = PendingRows(
        shop.spark, f"{job_dir}/open_rows", columns, {"subject": "bigint"}, resolve_rows
    )
    balances = Balances(
        shop.spark,
        f"{job_dir}/balances",
        {"subject": "bigint", "market": "string", **BUCKET_COLUMNS},
    )
    totals = _totals_table(shop, job_dir, ["market", *BUCKET_COLUMNS], ["cancels"])
    return _start_totals_job(
        with_heartbeat(actions.drop("remark")),
        totals,
        compute_changes,
        every,
        keep_zeros=True,
    )


def count_live_subs_eu(
    actions: DataFrame, shop: Shop, job_dir: str, every: str | None = None
) -> StreamJob:
    """``live_subs`` and ``suspended_subs`` per market, from a stream of ``subscription_actions``.

    Every subscription that passes the box test opens as live. When a billing profile's balance crosses
    zero, its subscriptions change sides together. The totals build on those opening counts, so newer
    extracts of subscriptions or boxes need a new folder.
    """
    candidates = eu.build_box_cohorts(
        shop.eu_subscriptions,
        shop.eu_boxes,
        eu.read_box_skus(shop.lookups, settings=shop.settings),
    )
    subs_per_profile = materialize(candidates.groupBy(*eu.PROFILE_KEY).count())
    zero_counts = create_literal_df(
        shop.spark,
        {"market": "string", "count": "bigint"},
        [(m, 0) for m in rules.EU_MARKETS],
    )
    initial_totals = (
        stack([subs_per_profile, zero_counts])
        .groupBy("market")
        .agg(F.sum("count").alias("live_subs"), F.lit(0).alias("suspended_subs"))
    )
    totals = _totals_table(shop, job_dir, ["market"], ["live_subs", "suspended_subs"])
    if totals.last_number() < 0:
        totals.write(initial_totals, version=0)
    elif not initial_totals.exceptAll(
        totals.read().selectExpr("market", "live_subs + suspended_subs", "0")
    ).isEmpty():
        raise ValueError(
            f"the subscriptions have changed since the job in {job_dir} began; use a new folder"
        )

    def compute_changes(batch_df: DataFrame, batch_id: int) -> DataFrame:
        status_changes = balances.move(batch_df, batch_id).filter(
            "(before < 0) != (after < 0)"
        )
        suspended_delta = "IF(after < 0, count, -count)"
        return lookup_join(status_changes, subs_per_profile, eu.PROFILE_KEY).selectExpr(
            "market",
            f"-{suspended_delta} AS live_subs",
            f"{suspended_delta} AS suspended_subs",
        )

    balances = Balances(
        shop.spark, f"{job_dir}/balances", {"profile_id": "bigint", "market": "string"}
    )
    scores = eu.score_actions(actions).selectExpr(*eu.PROFILE_KEY, "score AS amount")
    return _start_totals_job(scores, totals, compute_changes, every, keep_zeros=True)
