"""Tests for subword sampling against exhaustive enumeration, and for lossless round trips."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm import piece_lattice
from stallbook.llm.jobs import PIECE_MODEL, load_vocabulary
from stallbook.llm.pieces import Vocabulary, with_decoded_text, with_piece_ids
from stallbook.session import create_local_df
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    column_by_id,
    random_text,
    create_texts_df,
    with_colliding_columns,
)
from tests.support import physical_plan

TOY_PIECES = {
    "▁": -2.0,
    "a": -1.5,
    "b": -2.5,
    "ab": -2.0,
    "▁a": -3.0,
    "ba": -1.0,
    "▁aba": -4.5,
}
TOY_VOCABULARY = Vocabulary.of(
    dict(enumerate(TOY_PIECES.items(), start=256)), range(256)
)
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "a\n\tb\r\n",
    "▁ mark▁",
    "<s> <0x41>",
    "ﬁ 😀 𓀀 日本語\0",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def encode(vocabulary, texts, alpha=0.5):
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63, len(texts))
    return vocabulary.encode(pa.array(texts, pa.string()), seeds, alpha)


def segmentations(text):
    if not text:
        yield ()
    for piece_id, piece in enumerate(TOY_PIECES, start=256):
        if text.startswith(piece):
            yield from ((piece_id, *rest) for rest in segmentations(text[len(piece) :]))


@pytest.mark.parametrize("alpha", [0, 0.5, 1, 50])
def test_sampled_segmentations_match_expected_distribution(alpha):
    scores = dict(enumerate(TOY_PIECES.values(), start=256))
    weights = {
        path: math.exp(alpha * sum(map(scores.get, path)))
        for path in segmentations("▁abab▁ba")
    }
    sample_counts = Counter(
        map(tuple, encode(TOY_VOCABULARY, ["abab ba"] * 40_000, alpha).to_pylist())
    )

    assert set(sample_counts) <= set(weights)
    for path, weight in weights.items():
        assert sample_counts[path] / 40_000 == pytest.approx(
            weight / sum(weights.values()), abs=0.008
        )


def test_long_word_sampling_matches_batched_sampling(monkeypatch):
    texts = [
        "".join(random.Random(size).choices("ab", k=size))
        for size in (63, 64, 65, 300, 900)
    ]
    unbatched_ids = encode(TOY_VOCABULARY, texts)
    monkeypatch.setattr(piece_lattice, "SHARED_STEPS", 1_000)
    assert encode(TOY_VOCABULARY, texts).equals(unbatched_ids)


def test_repeated_words_are_sampled_independently():
    (ids,) = encode(TOY_VOCABULARY, [" ".join(["aba"] * 2_000)], alpha=0).to_pylist()
    assert set(ids) == {piece_id for path in segmentations("▁aba") for piece_id in path}


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁ab\n")))
def test_arbitrary_text_round_trips(vocabulary, texts):
    assert vocabulary.decode(encode(vocabulary, texts)).to_pylist() == texts


def test_ids_are_compatible_with_sentencepiece_decoder(vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*EDGE_CASE_TEXTS, "The quick brown fox jumps over the lazy dog."]

    assert [
        processor.decode(ids) for ids in encode(vocabulary, texts).to_pylist()
    ] == texts
    assert len(encode(vocabulary, texts, alpha=100)[-1]) <= len(
        processor.encode(texts[-1])
    )


def test_sampling_depends_on_key_and_seed_but_not_on_partitioning(spark, vocabulary):
    docs = create_texts_df(spark, [random_text(random.Random(1), 80)] * 30)
    baseline, repartitioned, reseeded = (
        column_by_id(
            with_piece_ids(docs.repartition(num_partitions), vocabulary, seed=seed),
            "piece_ids",
        )
        for num_partitions, seed in [(1, 0), (7, 0), (1, 1)]
    )
    assert baseline == repartitioned
    assert len({tuple(ids) for ids in baseline + reseeded}) == 60


def test_handles_edge_case_rows_and_column_collisions(spark, vocabulary):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "a" * 200_000,
        random_text(random.Random(2), 700_000, "fr"),
    ]
    docs = with_colliding_columns(
        create_texts_df(spark, texts), "piece_ids", "n_pieces"
    )
    encoded_df = with_piece_ids(docs, vocabulary)
    rows = sorted(with_decoded_text(encoded_df, vocabulary, name="decoded").collect())

    assert [row.decoded for row in rows] == texts and all(
        row.round_trip for row in rows
    )
    assert [(row.piece_ids, row.n_pieces) for row in rows[:2]] == [(None, 0), ([], 0)]
    assert "Exchange" not in physical_plan(encoded_df)
    assert_colliding_columns_preserved(with_piece_ids(docs.limit(2), vocabulary))
    assert with_piece_ids(docs.limit(0), vocabulary).collect() == []


def test_duplicate_rows_with_null_keys_get_identical_ids(spark, vocabulary):
    docs = create_local_df(
        spark, [(None, "repeated sentence")] * 2, "doc_id long, text string"
    )
    first, second = with_piece_ids(docs, vocabulary).collect()
    assert first == second and first.round_trip


def test_decode_skips_invalid_ids_and_replaces_invalid_utf8():
    ids = pa.array(
        [[257, None, -1, 9_999, 258], [0xC3], [], None], pa.list_(pa.int32())
    )
    assert TOY_VOCABULARY.decode(ids).to_pylist() == ["ab", "\ufffd", "", None]
