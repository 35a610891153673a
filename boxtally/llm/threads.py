"""Reconstruct conversation threads in reply order from quoted text, and strip the quotes.

Quoted passages are hashed and joined to the first message in the conversation that contains them unquoted. A
message's parent is the message it quotes at the shallowest depth, falling back to the previous message. The
reply tree is then traversed depth-first, so that each reply follows its parent.
"""

import numpy as np
from pyspark.sql import DataFrame, functions as F

from boxtally.llm.arrays import build_list_array
from boxtally.llm.quotes import strip_quoted_lines, passages, parse_quote_levels
from boxtally.llm.steps import Batch, checkpoint, map_batches, sanitize_text
from boxtally.llm.trees import with_row_index, compute_preorder
from boxtally.operators.joins import lookup_join, bloom_prefilter

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
PARSED_SCHEMA = """conv_id bigint, turn bigint, role string, digest binary, text string,
    passages array<struct<depth: bigint, passage: bigint, length: bigint>>"""


def thread_messages(messages_df: DataFrame) -> DataFrame:
    """Put messages (``conv_id``, ``turn``, ``role``, ``text``) in reply order and strip their quotes.

    Returns these columns plus ``position`` (zero-based, within the conversation), ``replies_to`` (the parent's
    turn, null for the first message) and ``by_quote`` (whether the parent was inferred from a quote). If several
    messages are quoted at the same depth, the parent is the one with the most quoted text, with ties going to the
    later one. Quotes that match no earlier message are stripped without creating a link.

    Null texts are treated as empty, and texts are never truncated. Null turns sort first, and messages with
    the same turn are ordered by role and content digest. Identical rows are deduplicated. Rows with a null
    ``conv_id`` are dropped, other columns are ignored, and empty input returns an empty result.
    """
    cleaned_df = messages_df.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.col("role").cast("string"),
        sanitize_text("text").alias("text"),
    )
    # Use a digest as each message's join key so the texts are shuffled only once, at the end.
    hashed_df = cleaned_df.withColumn(
        "digest", F.unhex(F.sha2(F.to_json(F.struct("*")), 224))
    )
    parsed_df = checkpoint(map_batches(hashed_df, _parse_messages, PARSED_SCHEMA))
    sort_cols = ["conv_id", "turn", "role", "digest"]
    nodes_df = with_row_index(
        parsed_df.select(*sort_cols).distinct(), sort_cols, "node"
    )

    conv_stats_df = nodes_df.groupBy("conv_id").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    replies_df = checkpoint(
        lookup_join(nodes_df.select("conv_id", "node"), conv_stats_df, ["conv_id"])
        .join(_find_quoted_messages(parsed_df, nodes_df), "node", "left")
        .withColumn(
            "parent", F.expr("IF(node = first, NULL, coalesce(quoted, node - 1))")
        )
    )
    # Skip linear conversations: if every message replies to the previous one, they are already in reply order.
    branching_df = replies_df.filter("parent != node - 1").select("conv_id").distinct()
    positions_df = compute_preorder(
        checkpoint(lookup_join(replies_df, branching_df, ["conv_id"]))
    )

    parent_turns_df = nodes_df.selectExpr("node AS parent", "turn AS replies_to")
    threaded_df = lookup_join(
        replies_df, parent_turns_df, ["parent"], "left", spread_nulls_by="node"
    ).join(positions_df, "node", "left")
    threaded_df = threaded_df.drop("conv_id").join(
        nodes_df.select("node", "digest"), "node"
    )
    return (
        parsed_df.drop("passages")
        .dropDuplicates(["digest"])
        .join(threaded_df, "digest")
        .selectExpr(
            "conv_id",
            "coalesce(position, node - first) AS position",
            "turn",
            "role",
            "text",
            "replies_to",
            "quoted IS NOT NULL AS by_quote",
        )
    )


def render_chats(
    threaded_df: DataFrame, template: str = CHAT_TEMPLATE, part_messages: int = 256
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with the ordered ``messages`` and their chat-formatted ``text``.

    ``template`` is formatted with a role and a text; null roles are rendered as "unknown". Conversations are
    split into parts of at most ``part_messages`` messages to keep row sizes bounded.
    """
    message_struct = F.struct(
        "position", "turn", "role", "text", "replies_to", "by_quote"
    )
    grouped = threaded_df.groupBy(
        "conv_id", F.expr(f"position div {part_messages}").alias("part")
    )
    rendered = F.transform(
        "messages",
        lambda msg: F.format_string(
            template, F.coalesce(msg["role"], F.lit("unknown")), msg["text"]
        ),
    )
    chats_df = grouped.agg(
        F.sort_array(F.collect_list(message_struct)).alias("messages")
    )
    return chats_df.withColumn("text", F.array_join(rendered, ""))


def _parse_messages(batch: Batch) -> dict:
    messages = [parse_quote_levels(text) for text in batch["text"].to_pylist()]
    passage_records = [
        (row, *passage)
        for row, lines in enumerate(messages)
        for passage in passages(lines)
    ]
    rows, depths, hashes, lengths = np.array(passage_records, np.int64).reshape(-1, 4).T
    return {
        **{name: batch[name] for name in ("conv_id", "turn", "role", "digest")},
        "text": [strip_quoted_lines(lines) for lines in messages],
        "passages": build_list_array(
            rows, len(batch), {"depth": depths, "passage": hashes, "length": lengths}
        ),
    }


def _find_quoted_messages(parsed_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Return each ``node`` that quotes an earlier message, with its inferred parent as ``quoted``."""
    prefiltered_df = bloom_prefilter(
        parsed_df, parsed_df.filter("array_max(passages.depth) > 0"), ["conv_id"]
    )
    passages_df = prefiltered_df.join(
        nodes_df.select("digest", "node"), "digest"
    ).selectExpr("conv_id", "node", "inline(passages)")
    sources_df = (
        passages_df.filter("depth = 0")
        .groupBy("conv_id", "passage")
        .agg(F.min("node").alias("quoted"))
    )
    candidates_df = (
        lookup_join(passages_df.filter("depth > 0"), sources_df, ["conv_id", "passage"])
        .filter("quoted < node")
        .groupBy("node", "quoted", "depth")
        .agg(F.sum("length").alias("length"))
    )
    return candidates_df.groupBy("node").agg(
        F.expr("max_by(quoted, (-depth, length, quoted)) AS quoted")
    )
