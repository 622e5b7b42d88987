"""Test each pipeline stage on a synthetic corpus that exercises all of them."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from stallbook.llm.jobs import load_vocabulary
from stallbook.llm.pieces import with_decoded_text
from stallbook.scratch import materialize
from stallbook.session import create_local_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    assert_colliding_columns_preserved,
    random_text,
    with_colliding_columns,
)
from tests.support import bag

CLEAN_DOC_IDS = range(100, 220)
FOOTER = "\nAll rights reserved."


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    rows = []
    for doc_id in CLEAN_DOC_IDS:
        lang = list(SYLLABLES)[doc_id % 3]
        source = [*"aaaaaabbc", None][doc_id % 10]
        text = random_text(rng, 50, lang) + FOOTER * (lang == "en")
        rows.append((doc_id, text, lang if doc_id % 7 else None, source))
    rows += [
        rows[0],
        (300, *rows[1][1:]),
        (301, rows[4][1].replace(" ", "  "), "en", "b"),
    ]
    rows += [(1, None, "en", "a"), (2, "", None, None), (None, "12 34", "de", "b")]
    rows += [(302, FOOTER, "en", "a")]
    rows = [(*row, row[1] and len(row[1]) or 0) for row in rows]
    return with_colliding_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA),
        "lines_dropped",
        "copies",
        "score",
    )


@pytest.fixture(scope="module")
def results(spark, documents):
    stage_outputs, docs_df = {}, documents
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs_df = materialize(
            stage(spark, docs_df, "unused"), name
        )
    return stage_outputs


def ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_all_stages_except_last_preserve_schema(documents, results):
    for df in list(results.values())[:-1]:
        assert df.dtypes == documents.dtypes
    assert_colliding_columns_preserved(results["sentencepiece"])


def test_drops_documents_with_no_detected_language(results):
    assert ids(results["language_id"]) == Counter([*CLEAN_DOC_IDS, 100, 300, 301, 302])


def test_line_dedup_keeps_boilerplate_only_in_first_document(results):
    rows = results["line_dedup"].collect()
    assert [row.doc_id for row in rows if FOOTER in row.text] == [102]
    assert ids(results["language_id"]) - ids(results["line_dedup"]) == Counter([302])
    assert all(row.n_chars == len(row.text) for row in rows)


def test_near_dedup_keeps_one_document_per_group(results):
    assert ids(results["simhash_near_dedup"]) == Counter(CLEAN_DOC_IDS)


def test_deduplicates_shared_passage_and_still_removes_near_duplicates(spark):
    rng = random.Random(2)
    passage = random_text(rng, 60)
    other = random_text(rng, 60)
    original = "\n".join(
        [random_text(rng, 3), passage, *(random_text(rng, 400) for _ in range(8))]
    )
    texts = [original, original, f"{original}\nmore", f"{other}\n{passage}"]
    rows = [(doc_id, text, "en", "a", len(text)) for doc_id, text in enumerate(texts)]
    cleaned_df = corpus_pipeline.drop_boilerplate(
        spark, create_local_df(spark, rows, DOCUMENT_SCHEMA), "unused"
    )
    deduped_df = corpus_pipeline.drop_copies(spark, cleaned_df, "unused")
    assert bag(deduped_df.select("doc_id", "text")) == Counter(
        [(0, original), (3, other)]
    )


def test_source_mixing_downsamples_and_upsamples(results):
    before, after = (
        Counter(row.source for row in results[name].collect())
        for name in ("simhash_near_dedup", "source_mixing")
    )
    assert after["a"] < before["a"] / 2 and after["c"] == 3 * before["c"]
    assert after["b"] == pytest.approx(2 * after["a"], abs=2)
    assert after.total() == pytest.approx(before.total(), abs=2)


def test_token_ids_decode_to_mixed_documents(results):
    decoded_df = with_decoded_text(results["sentencepiece"], load_vocabulary())
    mixed_df = results["source_mixing"]
    assert bag(decoded_df.select("doc_id", "text")) == bag(
        mixed_df.select("doc_id", "text")
    )


def test_end_to_end_run_matches_stage_by_stage_output(
    spark, documents, results, tmp_path
):
    documents.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    actual_df = corpus_pipeline.run(spark, str(tmp_path))
    expected_df = results["sentencepiece"]
    assert sorted(actual_df.select("doc_id", "piece_ids").collect()) == sorted(
        expected_df.select("doc_id", "piece_ids").collect()
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    create_local_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
