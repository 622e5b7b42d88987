"""Tests for the corpus jobs on the sample tables, checked against pure-Python references."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet
import pytest

from stallbook.llm import jobs
from tests.llm.test_personal_data import reference_seed_spans
from tests.llm.test_simhash import plain_simhash


@pytest.fixture(scope="module")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.001")


def table(corpus_dir, table_name):
    """Return the table's rows keyed by ID (the first column)."""
    arrow_table = pyarrow.parquet.read_table(f"{corpus_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table.to_pylist()))


def pair_with_input_rows(result_df, corpus_dir, table_name):
    """Pair each result row with the input row that has the same ID."""
    rows = result_df.collect()
    input_by_id = table(corpus_dir, table_name)
    assert sorted(row[0] for row in rows) == sorted(input_by_id)
    return [(row, input_by_id[row[0]]) for row in rows]


def test_source_mix(spark, corpus_dir):
    pairs = pair_with_input_rows(
        jobs.source_mix(spark, corpus_dir), corpus_dir, "documents"
    )
    assert all(row.size == len(doc["text"].encode().split()) for row, doc in pairs)
    targets = {row.source: row.target for row, _ in pairs}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row, _ in pairs))
    for source, target in targets.items():
        source_rows = [row for row, _ in pairs if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= (max(r.size for r in source_rows) + 1) / 2
        )


def test_page_texts(spark, corpus_dir):
    for row, page in pair_with_input_rows(
        jobs.page_texts(spark, corpus_dir), corpus_dir, "pages"
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        assert (row.text, row.n_chars) == (
            "\n".join(filter(None, blocks)),
            len(row.text),
        )


def test_document_groups(spark, corpus_dir):
    pairs = pair_with_input_rows(
        jobs.document_groups(spark, corpus_dir), corpus_dir, "documents"
    )
    for row, doc in pairs:
        assert row.fingerprint == f"{plain_simhash(doc['text']) % 2**64:016x}"
    groups = {(doc["text"], row.component_id) for row, doc in pairs}
    assert len(groups) == len({text for text, _ in groups}) < len(pairs)


def test_sampled_pieces(spark, corpus_dir):
    for row, _ in pair_with_input_rows(
        jobs.sampled_pieces(spark, corpus_dir), corpus_dir, "documents"
    ):
        assert row.round_trip and row.n_pieces == len(row.piece_ids) > 0


def test_predicted_languages(spark, corpus_dir):
    pairs = pair_with_input_rows(
        jobs.predicted_languages(spark, corpus_dir), corpus_dir, "documents"
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row, _ in pairs
    )
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out])
        > 0.95
    )


def test_url_verdicts(spark, corpus_dir):
    for row, page in pair_with_input_rows(
        jobs.url_verdicts(spark, corpus_dir), corpus_dir, "pages"
    ):
        is_blocked = re.search(r"[/.](example\.org/(es/|en/1)|com/de/)", page["url"])
        assert row.verdict == ("block" if is_blocked else "allow")


def test_personal_data_report(spark, corpus_dir):
    for row, doc in pair_with_input_rows(
        jobs.personal_data_report(spark, corpus_dir), corpus_dir, "documents"
    ):
        seeds = reference_seed_spans(doc["text"])
        serialized_spans, kind_counts = ",".join(
            "%s:%d:%d" % span for span in seeds
        ), Counter(s[0] for s in seeds)
        assert row[1:5] == tuple(
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)


def test_vector_groups(spark, corpus_dir):
    pairs = pair_with_input_rows(
        jobs.vector_groups(spark, corpus_dir), corpus_dir, "embeddings"
    )
    matrix = np.array([vector["embedding"] for _, vector in pairs])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    assert [row.n_links for row, _ in pairs] == list(
        (matrix @ matrix.T >= 0.9).sum(axis=1) - 1
    )


def test_texts_without_boilerplate(spark, corpus_dir):
    pairs = pair_with_input_rows(
        jobs.texts_without_boilerplate(spark, corpus_dir), corpus_dir, "documents"
    )
    texts = {doc["text"] for _, doc in pairs}
    doc_frequencies = Counter(line for text in texts for line in set(text.split("\n")))
    remaining_lines = {line for row, _ in pairs for line in row.text.split("\n")}

    assert (
        max(doc_frequencies[line] for line in remaining_lines)
        < 5
        <= max(doc_frequencies.values())
    )
    assert (
        np.mean(
            [
                line in remaining_lines
                for line, count in doc_frequencies.items()
                if count == 1
            ]
        )
        > 0.99
    )
