"""Separate a message's original text from its quoted text, and hash the passages of both."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import xxhash

QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]{0,3}>)+")
ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|said|a écrit|schrieb\b[^:]{0,200}|escribió)\s?:\s*$"
)
SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?]) ")
CODE_FENCE = "```"


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return ``(quote depth, line)`` pairs with quote prefixes removed. Unquoted lines have depth 0.

    Lines inside unquoted code fences are never treated as quotes. Attribution lines that introduce
    a deeper quote, such as "Ana wrote:", are neither original nor quoted text and are dropped.
    """
    lines, in_code = [], False
    for line in text.replace("\r\n", "\n").split("\n"):
        prefix_match = None if in_code else QUOTE_PREFIX_PATTERN.match(line)
        in_code ^= (
            not prefix_match
            and line.lstrip().startswith(CODE_FENCE)
            and line.count(CODE_FENCE) == 1
        )
        lines.append(
            (prefix_match[0].count(">"), line[prefix_match.end() :])
            if prefix_match
            else (0, line)
        )

    content_lines, next_depth = [], 0
    for depth, line in reversed(lines):
        if not (next_depth > depth and ATTRIBUTION_PATTERN.search(line)):
            content_lines.append((depth, line))
        if line.strip():
            next_depth = depth
    return content_lines[::-1]


def strip_quoted_lines(lines: list[tuple[int, str]]) -> str:
    """Join the unquoted blocks, replacing each quote between them with one blank line."""
    blocks = (
        "\n".join(line for _, line in group)
        for depth, group in groupby(lines, itemgetter(0))
        if not depth
    )
    return "\n\n".join(block.rstrip().lstrip("\n") for block in blocks if block.strip())


def passages(lines: list[tuple[int, str]]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(depth, signed 64-bit hash, length)`` for the distinct lines and sentences at each quote depth.

    Case, Unicode form and whitespace are normalised. Sentences span line breaks, so they still
    match after an email client has rewrapped the quote.
    """
    unique_passages = set()
    for (depth, has_text), group in groupby(
        lines, lambda entry: (entry[0], bool(entry[1].strip()))
    ):
        if has_text:
            normalised = [
                " ".join(unicodedata.normalize("NFKC", line).casefold().split())
                for _, line in group
            ]
            unique_passages.update(
                (depth, passage)
                for passage in (
                    *normalised,
                    *SENTENCE_END_PATTERN.split(" ".join(normalised)),
                )
            )
    for depth, passage in unique_passages:
        yield depth, xxhash.xxh3_64_intdigest(passage.encode()) - (1 << 63), len(
            passage
        )
