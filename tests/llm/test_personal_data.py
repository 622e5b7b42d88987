"""Tests for PII seed spans against reference regexes, and for identifiers found by bootstrapping.

All addresses, numbers and identifiers in this module are synthetic.
"""

import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm.mentions import find_mentions, find_seed_spans
from stallbook.llm.personal_data import BootstrapConfig, find_personal_data
from stallbook.session import create_local_df
from tests.llm.corpus import create_texts_df, with_colliding_columns


def digits(value):
    return [int(character) for character in value if character in "0123456789"]


def passes_luhn(value):
    weighted = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(digits(value)))
    )
    return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
}
FRAGMENTS = [
    *"a@.+- ()1é😀\n",
    "0000",
    "256",
    "1.2",
    "x.org",
    "+1 555",
    "4111 1111 1111 1111",
]


def reference_seed_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=2_000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=6, max_size=30).map("".join))
def test_seed_spans_match_reference_regexes(text):
    assert list(find_seed_spans(text)) == reference_seed_spans(text)


@pytest.mark.parametrize("unit", ["a", "7", "7 ", "1.", "a@", "a.", "+1(", "(12"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    start = time.process_time()
    find_mentions(unit * 200_000 + "@")
    assert time.process_time() - start < 5


@pytest.fixture(scope="module")
def corpus():
    """Return texts where 'ring' precedes seeds and 'fax' is only learned from numbers 'ring' finds."""
    texts = [f"Please ring +1 555 010 {1000 + n} today." for n in range(20)]
    texts += [f"Please ring (555) 010-200{n} today." for n in range(6)]
    texts += [f"Our fax: (555) 010-200{n}" for n in range(6)]
    texts += ["Our fax: 555.010.3000", "(555) 010-2000 stands first"]
    texts += [f"Shipped on 2024-03-{10 + n} by sea." for n in range(12)]
    texts += [f"Shipped on 10.0.0.{n} by mistake." for n in range(3)]
    texts += ["Spam from me@example.org again."] * 50 + ["Spam from batch-77123 again."]
    return texts


def count_detected_identifiers(findings, texts):
    return Counter(
        texts[doc_id][span.start : span.end]
        for doc_id, spans in findings.spans.collect()
        for span in spans
        if span.kind == "identifier"
    )


def test_patterns_discover_unseen_identifiers_over_several_passes(spark, corpus):
    expected_first_pass = Counter(
        [f"(555) 010-200{n}" for n in range(6)] * 2 + ["(555) 010-2000"]
    )
    single_pass_findings = find_personal_data(
        create_texts_df(spark, corpus), BootstrapConfig(passes=1)
    )
    findings = find_personal_data(create_texts_df(spark, corpus))

    assert (
        count_detected_identifiers(single_pass_findings, corpus) == expected_first_pass
    )
    assert count_detected_identifiers(
        findings, corpus
    ) == expected_first_pass + Counter(["555.010.3000"])
    kind_by_pattern = {row.pattern: row.kind for row in findings.patterns.collect()}
    assert kind_by_pattern["ring _"] == kind_by_pattern["our fax: _"] == "phone"
    assert not {"on _", "from _"} & set(kind_by_pattern)


def test_pattern_confidence_aggregates_seeds_of_all_kinds(spark):
    texts = [f"Contact: user{n}@example.org" for n in range(5)]
    texts += [f"Contact: +1 555 010 {1000 + n}" for n in range(4)]
    texts += [f"Contact: 10.0.0.{n}" for n in range(4)]
    texts += ["Contact: @night_owl", "Lot batch-77123"]
    findings = find_personal_data(create_texts_df(spark, texts))

    assert count_detected_identifiers(findings, texts) == Counter(["@night_owl"])
    assert [row[:2] for row in findings.patterns.collect()] == [("contact: _", "email")]


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [(1, None), (2, ""), (3, "😀 10.0.0.1"), (3, "😀 10.0.0.1"), (3, "clean")]
    rows += [(None, "word " * 500_000 + "me@example.org")]
    docs = with_colliding_columns(
        create_local_df(spark, rows, "doc_id long, text string"), "spans"
    )
    result_rows = find_personal_data(docs).spans.collect()

    assert Counter(
        (doc_id, *map(tuple, spans)) for doc_id, spans in result_rows
    ) == Counter(
        [
            (1,),
            (2,),
            *[(3, ("ip", 2, 10))] * 2,
            (3,),
            (None, ("email", 2_500_000, 2_500_014)),
        ]
    )


def test_empty_input_returns_no_findings(spark):
    findings = find_personal_data(create_texts_df(spark, []))
    assert findings.spans.collect() == findings.patterns.collect() == []
