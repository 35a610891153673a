"""Tests for message threading. All messages and names are synthetic."""

from collections import defaultdict

from boxtally.llm import trees
from boxtally.llm.quotes import strip_quoted_lines, parse_quote_levels
from boxtally.llm.threads import render_chats, thread_messages
from tests.compare import collect_sorted
from tests.llm.corpora import make_df, random_words

COLUMNS = "conv_id bigint, turn bigint, role string, text string"


def test_threads_messages_with_nested_rewrapped_and_unmatched_quotes(spark):
    texts = [
        "Shall we meet on Monday at the old mill? I can bring maps.",
        "Ana wrote:\n> SHALL we meet on  Monday\n> at the old mill?\n\nMonday suits me.",
        "> I can bring maps.\nPlease do.",
        "Ben wrote:\n> Ana wrote:\n>> Shall we meet on Monday at the old mill?\n> Monday suits me.\nMe too.",
        "> Nobody said this.\nAnd snacks?",
    ]
    rows = [(7, turn, "user", text) for turn, text in enumerate(texts)] + [
        (8, 0, "user", "> Monday suits me.\nHello")
    ]
    assert collect_sorted(
        thread_messages(make_df(spark, COLUMNS, rows)).drop("role")
    ) == [
        (7, 0, 0, texts[0], None, False),
        (7, 1, 1, "Monday suits me.", 0, True),
        (7, 2, 3, "Me too.", 1, True),
        (7, 3, 4, "And snacks?", 3, False),
        (7, 4, 2, "Please do.", 0, True),
        (8, 0, 0, "Hello", None, False),
    ]


def test_orders_deep_wide_and_random_trees_depth_first(spark, chance, monkeypatch):
    monkeypatch.setattr(trees, "SIBLING_BLOCK", 16)
    shapes = [(300, lambda turn: max(0, turn - 2)), (200, lambda turn: 0)]
    shapes += [(size, chance.randrange) for size in range(1, 20)]
    rows, expected = [], []
    for conv_id, (size, get_parent) in enumerate(shapes):
        texts, children = [
            " ".join(random_words(chance, 6)) for _ in range(size)
        ], defaultdict(list)
        rows.append((conv_id, 0, "user", texts[0]))
        for turn in range(1, size):
            children[parent := get_parent(turn)].append(turn)
            rows.append((conv_id, turn, "user", f"> {texts[parent]}\n{texts[turn]}"))
        stack = [(0, None)]
        for position in range(size):
            turn, parent = stack.pop()
            expected.append((conv_id, position, turn, texts[turn], parent))
            stack += [(child, turn) for child in reversed(children[turn])]
    threaded = thread_messages(make_df(spark, COLUMNS, rows))
    assert (
        collect_sorted(threaded, "conv_id", "position", "turn", "text", "replies_to")
        == expected
    )


def test_renders_chats_in_parts_and_handles_edge_case_rows(spark):
    long_text = "A sentence. " * 100_000
    rows = [
        (1, 2, "user", "Hi"),
        (1, 2, "user", "Hi"),
        (1, 2, "assistant", None),
        (1, None, None, "First"),
    ]
    rows += [(None, 0, "user", "Lost"), (2, 0, "user", long_text)]
    chats = render_chats(
        thread_messages(make_df(spark, COLUMNS, rows)), "%s: %s|", part_messages=2
    )
    assert collect_sorted(chats, "conv_id", "part", "text") == [
        (1, 0, "unknown: First|assistant: |"),
        (1, 1, "user: Hi|"),
        (2, 0, f"user: {long_text.strip()}|"),
    ]


def test_code_blocks_and_plain_text_are_not_stripped_as_quotes():
    text = "She wrote:\n```\n>>> 1 > 0\n```\nso 2 > 1"
    assert (
        strip_quoted_lines(parse_quote_levels(f"{text}\r\n > quoted\r\n\r\nBye"))
        == f"{text}\n\nBye"
    )


def test_handles_empty_input(spark):
    assert render_chats(thread_messages(make_df(spark, COLUMNS, []))).count() == 0
