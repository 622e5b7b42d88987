"""Tests for recurring line removal, using hand-built documents and a pure-Python reference."""

import math
import random
from collections import Counter, defaultdict

from stallbook.llm.line_templates import TemplateTree, drop_recurring_lines
from stallbook.session import create_local_df
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    column_by_id,
    random_text,
    create_texts_df,
    with_colliding_columns,
)
from tests.support import bag


def reference_templates(lines):
    """Map each line to its template. Assumes the lines contain no digits."""
    leaves, templates = defaultdict(list), {}
    for tokens in map(str.split, set(lines)):
        leaves[len(tokens), *tokens[:2]].append(tokens)
    for (num_tokens, *_), members in leaves.items():
        min_constants = max(math.ceil(0.6 * num_tokens), 4)
        for tokens in members:
            token_counts = [
                sum(other[n] == token for other in members)
                for n, token in enumerate(tokens)
            ]
            support = (
                sorted(token_counts)[-min_constants]
                if min_constants <= num_tokens
                else 1
            )
            fields = [
                token if 2 * count > support else "<*>"
                for token, count in zip(tokens, token_counts)
            ]
            templates[" ".join(tokens)] = " ".join(fields)
    return templates


def test_drops_templated_lines_and_preserves_prose(spark):
    rng = random.Random(1)
    bodies = [
        f"It was {random_text(rng, 6)}\n\n  It was {random_text(rng, 1)}\r\n{n} {n}"
        for n in range(30)
    ]
    texts = [
        f"Page {n} of {n + 3}, updated 2024-01-{n}\n{body}\n"
        f"Posted by {random_text(rng, 1)} in the section on {rng.choice('abcdefghij')}\n"
        "All rights reserved."
        for n, body in enumerate(bodies)
    ]
    cleaned_df = drop_recurring_lines(create_texts_df(spark, texts))
    assert sorted(cleaned_df.collect()) == [
        (n, body, 3) for n, body in enumerate(bodies)
    ]


def test_templates_match_reference_implementation(spark):
    rng = random.Random(2)

    def generate_line():
        return " ".join(rng.choices("abcdef", [12, 4, 2, 1, 1, 1], k=rng.randint(1, 9)))

    documents = [[generate_line() for _ in range(6)] for _ in range(400)]
    templates = reference_templates(line for lines in documents for line in lines)
    doc_frequencies = Counter(
        template for lines in documents for template in set(map(templates.get, lines))
    )
    expected = [
        [line for line in lines if doc_frequencies[templates[line]] < 5]
        for lines in documents
    ]

    assert 200 < sum(map(len, expected)) < 2_000
    cleaned_df = drop_recurring_lines(
        create_texts_df(spark, map("\n".join, documents)).repartition(5)
    )
    assert column_by_id(cleaned_df, "text") == list(map("\n".join, expected))


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_text = "\n".join(random_text(random.Random(n), 8) for n in range(30_000))
    unchanged = [(1, None), (2, ""), (3, "\n \n"), (4, "again\n" * 50)]
    unchanged += [(n, "a whole copy\nof one text") for n in range(10, 20)]
    rows = [(5, "footer"), (5, "footer"), (5, "kept\nfooter")]
    rows += [(None, f"footer\n{long_text}\nfooter")]
    docs = create_local_df(spark, unchanged + rows, "doc_id long, text string")
    cleaned_df = drop_recurring_lines(
        with_colliding_columns(docs, "lines_dropped"), min_documents=3
    )

    assert bag(cleaned_df.select("doc_id", "text", "lines_dropped")) == Counter(
        [(*row, 0) for row in unchanged]
        + [(5, "", 1), (5, "", 1), (5, "kept", 1), (None, long_text, 2)]
    )
    assert_colliding_columns_preserved(cleaned_df)


def test_keep_first_preserves_lines_in_document_with_lowest_id(spark):
    rows = [(None, "a\nfooter"), (8, "b\nfooter"), (7, "c\nfooter\nfooter")]
    docs = create_local_df(spark, rows, "doc_id long, text string")
    assert bag(drop_recurring_lines(docs, min_documents=2, keep_first=True)) == Counter(
        [(None, "a", 1), (8, "b", 1), (7, "c\nfooter\nfooter", 0)]
    )


def test_frequency_threshold_is_two_for_long_lines_and_five_for_short_lines(spark):
    rng = random.Random(3)
    short_line = random_text(rng, 12)
    duplicate_text = random_text(rng, 60)
    passages = [random_text(rng, 13)] * 2 + [random_text(rng, 60)] * 2
    bodies = [f"{random_text(rng, 60)}\n{short_line}" for _ in passages]
    texts = [f"{passage}\n{body}" for passage, body in zip(passages, bodies)]
    docs = create_texts_df(spark, [*texts, duplicate_text, duplicate_text, texts[0]])

    assert column_by_id(drop_recurring_lines(docs), "text") == [
        *bodies,
        duplicate_text,
        duplicate_text,
        bodies[0],
    ]
    keep_first_texts = column_by_id(drop_recurring_lines(docs, keep_first=True), "text")
    assert keep_first_texts == [
        texts[0],
        bodies[1],
        texts[2],
        bodies[3],
        duplicate_text,
        duplicate_text,
        texts[0],
    ]


def test_long_line_matching_ignores_dates_but_not_content(spark):
    rng = random.Random(4)
    dated_line = random_text(rng, 60)
    edited_line = random_text(rng, 60)
    shared_row = "sum" + " 7" * 60
    bodies = [
        f"{edited_line} yes\ntotal{' 1' * 20}",
        f"{edited_line} no\ntotal{' 2' * 20}",
    ]
    texts = [
        f"{dated_line} 202{n}\n{shared_row}\n{body}" for n, body in enumerate(bodies)
    ]
    assert (
        column_by_id(drop_recurring_lines(create_texts_df(spark, texts)), "text")
        == bodies
    )


def test_leaves_are_keyed_by_token_count_and_leading_tokens():
    lines = b"got 1 x\ngot  22\ty\n\ngot 1 x y\nlost 1 x"
    line_numbers, leaves, tokens = zip(*TemplateTree().parse(lines))
    assert line_numbers == (0, 1, 3, 4) and tokens[1] == [b"got", b"<*>", b"y"]
    assert leaves[0] == leaves[1] and len(set(leaves)) == 3


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(create_texts_df(spark, [])).collect() == []
