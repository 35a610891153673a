import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from boxtally.llm import corpus
from boxtally.llm.license_templates import MIT_GRANT, TEMPLATES, Template
from boxtally.llm.licenses import GAP, MATCH, MISMATCH, align, scan_licenses
from tests.compare import collect_sorted
from tests.llm.corpora import documents, make_df, random_words


def scan(spark, texts, *args):
    return [
        matches
        for _, matches in collect_sorted(scan_licenses(documents(spark, texts), *args))
    ]


@settings(database=None, deadline=None, max_examples=200)
@given(strategies.text("abc", max_size=12), strategies.text("abc", max_size=12))
def test_full_width_band_matches_unbanded_alignment(template, text):
    scores = {}
    for i, template_token in enumerate(template):
        for j, text_token in enumerate(text):
            diagonal = scores.get((i - 1, j - 1), 0) + (
                MATCH if template_token == text_token else MISMATCH
            )
            scores[i, j] = max(
                0,
                diagonal,
                scores.get((i - 1, j), 0) + GAP,
                scores.get((i, j - 1), 0) + GAP,
            )
    score, pairs = align(template, text, -12, 12)
    assert score == max(scores.values(), default=0)
    assert all(template[i] == text[j] for i, j in pairs) and MATCH * len(pairs) >= score


def test_each_template_matches_only_itself(spark, chance):
    texts = [
        " ".join(
            [*random_words(chance, 30), template.text.upper(), *random_words(chance, 3)]
        )
        for template in TEMPLATES
    ]
    actual = [
        [(match.template, match.coverage) for match in matches]
        for matches in scan(spark, texts)
    ]
    assert actual == [[(i, 1.0)] for i in range(len(TEMPLATES))]


def test_modified_license_has_partial_coverage_and_code_point_spans(spark):
    modified = MIT_GRANT.replace("free of charge, ", "").replace(
        "merge", "merge, and at will translate"
    )
    text = (
        "Déjà 🎁 © 2024\n"
        + modified.replace("\n", "\n * ").replace('"Software"', "“Software”")
        + " The end."
    )
    ((match,),) = scan(spark, [text])
    assert (match.license, match.coverage) == ("MIT", pytest.approx(84 / 87))
    assert (
        text[match.start : match.stop].startswith("Permission is")
        and text[match.stop :] == ". The end."
    )
    spans = [text[start:stop] for start, stop in match.spans]
    assert [(span.split()[0], span.split()[-1]) for span in spans] == [
        ("Permission", "granted"),
        ("to", "merge"),
        ("publish,", "Software"),
    ]


def test_detects_notices_with_inserted_words(spark):
    # The modified notices are synthetic test data.
    cases = [("All other rights are reserved", "All-Rights-Reserved")]
    short_notices = {
        "All rights reserved": "All-Rights-Reserved",
        "under the MIT License": "MIT",
        "under CC0 1.0": "CC0-1.0",
    }
    for notice, name in short_notices.items():
        words = notice.split()
        cases += [
            (" ".join([*words[:i], "other", *words[i:]]), name)
            for i in range(1, len(words))
        ]
    cases.append(
        (
            " ".join(
                word + " also" * (i % 3 == 2)
                for i, word in enumerate(MIT_GRANT.split())
            ),
            "MIT",
        )
    )
    actual = scan(spark, [text for text, _ in cases])
    assert [
        [(match.license, match.coverage) for match in matches] for matches in actual
    ] == [[(name, 1)] for _, name in cases]


def test_ignores_near_misses_and_finds_every_repeated_notice(spark, chance):
    negatives = [
        None,
        "",
        "rights",
        "Released under the Zlib License.",
        "under CC BY-NC 3.0",
        MIT_GRANT[:250],
    ]
    long_text = (
        " ".join(random_words(chance, 200_000))
        + " Released under the MIT License. "
        + "All rights reserved. " * 300
    )
    *negative_matches, long_text_matches = scan(spark, [*negatives, long_text])
    assert negative_matches == [[]] * len(negatives)
    assert [match.license for match in long_text_matches] == ["MIT"] + [
        "All-Rights-Reserved"
    ] * 300


def test_handles_custom_templates_ties_duplicate_rows_and_empty_input(spark):
    equivalent_templates = [
        Template("first", "for house use only"),
        Template("second", "For House use, only"),
    ]
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [(doc_id, "for house use only") for doc_id in (1, 1, None)],
    )
    assert (
        collect_sorted(
            scan_licenses(docs, equivalent_templates), "doc_id", "matches.license"
        )
        == [(1, ["first"])] * 2
    )
    assert scan(spark, []) == []
    with pytest.raises(ValueError, match="3 words or more"):
        scan_licenses(docs, [Template("short", "two words")])


def test_detects_licenses_in_sample_corpus(spark, data_dir):
    notices = {
        "All rights reserved": "All-Rights-Reserved",
        "under the Apache License, Version 2.0": "Apache-2.0",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the GNU General Public License, version 3": "GPL-3.0",
        "under the MIT License": "MIT",
    }
    docs = pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist()
    expected = [
        (
            doc["doc_id"],
            [name for notice, name in notices.items() if notice in doc["text"]],
        )
        for doc in docs
    ]
    assert collect_sorted(
        corpus.license_report(spark, data_dir / "sf0.01"), "doc_id", "licenses"
    ) == sorted(expected)
