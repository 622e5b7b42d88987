"""Tests for code lengths against a byte-by-byte PPM coder and predictions on held-out texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stallbook.llm.language import (
    encode_ngrams,
    filter_by_language,
    train_language_model,
    with_language,
)
from stallbook.llm.ppm import compute_code_lengths, build_context_trees
from stallbook.session import create_local_df
from tests.llm.corpus import (
    SYLLABLES,
    assert_colliding_columns_preserved,
    column_by_id,
    random_text,
    create_texts_df,
    with_colliding_columns,
)
from tests.support import physical_plan, collect_rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(random_text(rng, 60, lang), lang) for lang in SYLLABLES for _ in range(40)]
    rows += [(None, "nothing"), ("12 34", "digits"), ("unlabelled words", None)]
    return train_language_model(
        with_colliding_columns(create_local_df(spark, rows, LABELLED_SCHEMA))
    )


def ngrams_as_bytes(text, order):
    ngrams, _ = encode_ngrams(pa.array([text]), order)
    return [ngram.to_bytes(order + 1, "little") for ngram in ngrams.tolist()]


def reference_code_length(training_text, text, order):
    counts_by_context = defaultdict(Counter)
    for ngram in ngrams_as_bytes(training_text, order):
        for start in range(order + 1):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1
    bits = 0.0
    for ngram in ngrams_as_bytes(text, order):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[ngram[start:-1]] for start in range(order + 1))
        ):
            total = len(counts) + sum(
                n for byte, n in counts.items() if byte not in excluded
            )
            bits += math.log2(total / (counts[ngram[-1]] or len(counts)))
            if ngram[-1] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [1, 2, 4, 6])
def test_code_lengths_match_reference_coder(order):
    rng = random.Random(order)
    training_texts = [random_text(rng, 150, lang) for lang in SYLLABLES]
    texts = [random_text(rng, 30, lang) for lang in SYLLABLES] + [
        "",
        "zzz 日本語 the",
        "e",
    ]
    ngrams, offsets = encode_ngrams(pa.array(training_texts), order)
    languages = np.repeat(range(len(training_texts)), np.diff(offsets))
    trees = build_context_trees(languages, ngrams, np.ones(len(ngrams)), order)

    expected = [
        [
            reference_code_length(training_text, text, order)
            for training_text in training_texts
        ]
        for text in texts
    ]
    assert compute_code_lengths(
        trees, *encode_ngrams(pa.array(texts), order)
    ) == pytest.approx(np.array(expected))


def test_encodes_only_letters_and_word_boundaries():
    assert (
        bytes(ngram[-1] for ngram in ngrams_as_bytes("  ÉT,\n42 b", 3))
        == "ét b ".encode()
    )


def test_predicts_language_of_held_out_texts(spark, model):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 50
    texts = [
        random_text(rng, rng.randint(3, 40), lang).upper() + "!!" for lang in languages
    ]
    assert (
        column_by_id(with_language(create_texts_df(spark, texts), model), "lang_pred")
        == languages
    )


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(3)
    text = random_text(rng, 100_000, "de") + random_text(rng, 400_000, "fr")
    assert (
        with_language(create_texts_df(spark, [text]), model).first().lang_pred == "fr"
    )


def test_handles_edge_case_rows_and_column_collisions(spark, model):
    texts = [None, "", "12 !? 😀", "schei", "schei", "日本語"]
    docs = with_colliding_columns(create_texts_df(spark, texts), "score", "lang")
    rows = sorted(with_language(docs, model).collect())
    filtered_df = filter_by_language(docs.filter("doc_id < 5"), model, ["de"])

    assert model.languages == ("de", "en", "fr")
    assert [(row.lang_pred, row.score, row.bits_per_byte) for row in rows[:3]] == [
        ("und", 0, None)
    ] * 3
    assert all(
        row.lang_pred in model.languages and 0.3 < row.score <= 1 for row in rows[3:]
    )
    assert (
        column_by_id(filtered_df, "doc_id") == [3, 4]
        and filtered_df.first().score == "mine"
    )
    assert_colliding_columns_preserved(with_language(docs, model))
    assert physical_plan(filtered_df).count("predict_language(") == 1
    assert with_language(docs.limit(0), model).collect() == []


def test_filters_out_unknown_scripts_despite_high_score(spark, model):
    german_text = random_text(random.Random(5), 20, "de")
    texts = [
        "совсем другой язык " * 5,
        "日本語の文章" * 9,
        german_text,
        f"{german_text} 日本語 xq7zjy0",
    ]
    docs = create_texts_df(spark, texts)
    assert all(
        score > 0.9 for score in column_by_id(with_language(docs, model), "score")
    )
    assert column_by_id(filter_by_language(docs, model), "doc_id") == [2, 3]


def test_breaks_ties_by_language_sort_order(spark):
    tied_model = train_language_model(
        create_local_df(spark, [("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    )
    row = with_language(create_texts_df(spark, ["same"]), tied_model).first()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_model_size_respects_max_model_cells(spark):
    rows = [(random_text(random.Random(4), 5_000, lang), lang) for lang in SYLLABLES]
    pruned_model = train_language_model(
        create_local_df(spark, rows, LABELLED_SCHEMA), max_model_cells=300
    )
    assert all(
        len(keys) * 3 <= 300 for level in pruned_model.levels for keys, _ in level
    )


def test_model_with_many_languages_retains_all_ngrams(spark):
    # Synthetic languages of random letters, with about 60,000 n-grams in total.
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefghijklmnop", k=1_000)) for _ in range(61)] + [
        "zyx"
    ]
    rows = [(text, f"l{n:02}") for n, text in enumerate(texts)]
    large_model = train_language_model(create_local_df(spark, rows, LABELLED_SCHEMA))
    predictions = sorted(
        with_language(create_texts_df(spark, texts), large_model).collect()
    )

    assert [(row.text, row.lang_pred) for row in predictions] == rows
    assert [row.bits_per_byte for row in predictions] == pytest.approx(
        [
            reference_code_length(text, text, 4) / len(ngrams_as_bytes(text, 4))
            for text in texts
        ]
    )


@pytest.mark.parametrize("cells", [16, 40, 200])
def test_pruning_preserves_low_resource_languages_and_low_order_counts(spark, cells):
    rows = [(random_text(random.Random(7), 5_000), "en"), ("zyx xyz zzyy", "zz")]
    pruned_model = train_language_model(
        create_local_df(spark, rows, LABELLED_SCHEMA), max_model_cells=cells
    )
    assert pruned_model.languages == ("en", "zz")
    (known_bytes, bits), _ = pruned_model.levels[0]
    assert bits[1, known_bytes.get_loc(ord("z"))] == pytest.approx(
        math.log2((13 + 4) / 4)
    )
    assert (
        with_language(create_texts_df(spark, ["xyz zyx"]), pruned_model)
        .first()
        .lang_pred
        == "zz"
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = train_language_model(create_local_df(spark, [], LABELLED_SCHEMA))
    docs = create_texts_df(spark, ["words"])
    assert collect_rows(with_language(docs, empty_model)) == [
        (0, "words", "und", 0.0, None)
    ]
    assert filter_by_language(docs, empty_model).collect() == []
