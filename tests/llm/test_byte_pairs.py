import hashlib
import os
import struct

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from boxtally.llm import corpus
from boxtally.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, read_ranks
from boxtally.llm.pair_trees import PairForest, merge_pairs
from tests.compare import collect_sorted
from tests.llm.corpora import documents, make_df


def ranks_path(filename: str = corpus.RANKS_FILE) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{filename}"


def library_encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(path),
        special_tokens={},
    )


def merge_by_scanning(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([value]) for value in piece]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, index = min(pairs)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


@settings(database=None, deadline=None, max_examples=300)
@given(
    strategies.text("ab", min_size=1, max_size=40),
    strategies.lists(strategies.text("ab", min_size=2, max_size=5), unique=True),
)
def test_tree_merges_leftmost_lowest_rank_pair(piece, tokens):
    ranks = {token.encode(): rank for rank, token in enumerate([*tokens, "a", "b"])}
    assert merge_pairs(piece.encode(), ranks) == merge_by_scanning(
        piece.encode(), ranks
    )
    if suffixes := [
        piece[start:].encode()
        for start in range(len(piece))
        if piece[start:].encode() not in ranks
    ]:
        batched_ids = [
            memoryview(packed).cast("i").tolist()
            for packed in PairForest(ranks).merge(suffixes, 6)
        ]
        assert batched_ids == [merge_by_scanning(suffix, ranks) for suffix in suffixes]


@pytest.mark.parametrize("name", [corpus.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, chance, name):
    texts = [
        None,
        "",
        " ",
        "a",
        "a",
        "I'll pay 1234.5 €!\r\n\n  done  ",
        "<|endoftext|>",
        "日本語 🎁\x00\x1c\x85 x ",
    ]
    texts += [
        "a" * 20_001,
        "".join(chance.choices("etaoin", k=20_000)),
        "many words " * 100_000,
    ]
    texts += [
        "".join(chr(chance.randrange(0x500)) for _ in range(200)) for _ in range(30)
    ]
    codec = BytePairCodec(spark, ranks_path(name))
    reference_encoding = library_encoding(ranks_path(name))
    encoded = documents(spark, texts).withColumn("ids", codec.encode("text"))
    assert collect_sorted(encoded.select("doc_id", "ids", codec.decode("ids"))) == [
        (doc_id, reference_encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_decode_handles_null_ids_unknown_ids_and_empty_input(spark):
    codec = corpus.byte_pair_codec(spark)
    ids_df = make_df(
        spark,
        "row bigint, ids array<int>",
        enumerate([None, [], [64, None], [-1], [50_256], [64, 65]]),
    )
    assert [
        text for _, text in collect_sorted(ids_df.select("row", codec.decode("ids")))
    ] == [None, b"", None, None, None, b"ab"]
    assert (
        documents(spark, []).select(codec.decode(codec.encode("text"))).collect() == []
    )


def test_round_trip_report_matches_tiktoken(spark, data_dir):
    corpus_dir = data_dir / "sf0.001"
    reference_encoding = library_encoding(ranks_path())
    expected = []
    for doc in pq.read_table(corpus_dir / "documents.parquet").to_pylist():
        ids = reference_encoding.encode_ordinary(doc["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = [
            hashlib.sha256(data).hexdigest() for data in (packed, doc["text"].encode())
        ]
        expected.append((doc["doc_id"], len(ids), *digests))
    report = corpus.token_round_trip(spark, str(corpus_dir))
    assert collect_sorted(report) == sorted(expected)
    assert (
        report._jdf.queryExecution().executedPlan().toString().count("round_trip(") == 1
    )
