"""SentencePiece encoding with subword sampling (Kudo, ACL 2018), and lossless decoding.

A segmentation is sampled from all that the vocabulary allows, with probability proportional to the
product of its piece probabilities raised to the power ``alpha``. Random numbers are hashes of the
row key and the text offset, so results are deterministic across partitionings and task retries.
Texts are not normalised, and out-of-vocabulary characters use byte fallback. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.batches import (
    make_arrow_udf,
    binary_array,
    flatten_bytes,
    slice_by_size,
    utf8_rows,
)
from stallbook.llm.columns import as_string, with_struct_fields
from stallbook.llm.piece_lattice import Lattice, PieceTables

SPACE_MARK = "▁"
MAX_PIECES = 2_000_000
"""Maximum vocabulary size, since the vocabulary is sent to every task."""


@dataclass(frozen=True)
class Vocabulary:
    """The byte sequence of each piece id, and the lookup tables for building lattices."""

    spellings: pa.Array
    tables: PieceTables

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        """Load a model file with byte fallback. The file is only needed on the driver.

        A unigram model's scores are log probabilities. A BPE model's scores are integer merge
        ranks, which are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        ]
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("lossless encoding needs a model with byte fallback")
        scores = np.array([model.get_score(n) for n in ids])
        if np.array_equal(scores, scores.round()):
            frequency = 1 / pd.Series(-scores).rank(method="first").to_numpy()
            scores = np.log(frequency / frequency.sum())
        pieces = {n: (model.id_to_piece(n), score) for n, score in zip(ids, scores)}
        return cls.of(pieces, byte_ids)

    @classmethod
    def of(
        cls, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ) -> Vocabulary:
        """Build a vocabulary from ``{id: (piece, log probability)}`` and the byte fallback ids."""
        size = max([*pieces, *byte_ids]) + 1
        ids = {
            piece.replace(SPACE_MARK, " ").encode(): n
            for n, (piece, _) in pieces.items()
        }
        if size > MAX_PIECES or any(
            b" " in piece_bytes.lstrip(b" ") for piece_bytes in ids
        ):
            raise ValueError(
                f"at most {MAX_PIECES} pieces, each within one word, are supported"
            )
        bytes_by_id = {n: piece_bytes for piece_bytes, n in ids.items()}
        bytes_by_id |= {n: bytes([byte]) for byte, n in enumerate(byte_ids)}
        byte_strings = [bytes_by_id.get(n, b"") for n in range(size)]

        edges: dict[int, int] = {}
        node_piece: dict[int, int] = {}
        suffix_links = np.full(size, -1)
        log_probability = np.full(
            size, min((score for _, score in pieces.values()), default=0.0)
        )
        for piece_bytes, n in ids.items():
            node = 0
            for byte in reversed(piece_bytes):
                node = edges.setdefault(256 * node + byte, len(edges) + 1)
            node_piece[node], log_probability[n] = n, pieces[n][1]
            suffixes = (piece_bytes[start:] for start in range(1, len(piece_bytes)))
            suffix_links[n] = next(
                (ids[suffix] for suffix in suffixes if suffix in ids), -1
            )
        tables = PieceTables(
            edges=pd.Index(list(edges), dtype=np.int64),
            node_piece=np.array(
                [node_piece.get(node, -1) for node in range(len(edges) + 1)]
            ),
            byte_piece=np.array(byte_ids),
            shorter=suffix_links,
            length=np.array([len(piece_bytes) for piece_bytes in byte_strings]),
            log_probability=log_probability,
        )
        return cls(pa.array(byte_strings, pa.large_binary()), tables)

    def encode(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.Array:
        """Sample a list of piece ids for each text. Repeated words share one lattice."""
        prefixed = [b" " + text if text else b"" for text in utf8_rows(texts)]
        data, offsets = flatten_bytes(pa.array(prefixed, pa.large_binary()))
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        streams = np.repeat(
            seeds - offsets[:-1], np.diff(np.searchsorted(boundaries, offsets))
        )

        ids_by_end = np.full(len(data), -1, np.int32)
        for batch in slice_by_size(np.diff(boundaries), 1 << 22):
            word_offsets = boundaries[batch.start : batch.stop + 1]
            words = binary_array(data, word_offsets).dictionary_encode()
            lattice = Lattice(self.tables, alpha, *flatten_bytes(words.dictionary))
            word_ids = words.indices.to_numpy()
            lattice.sample(
                word_ids, word_offsets[1:], streams[batch].view(np.uint64), ids_by_end
            )
        ends = np.flatnonzero(ids_by_end >= 0)
        list_offsets = np.searchsorted(ends, offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, ids_by_end[ends], mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten()
        is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.spellings)))
        data, offsets = flatten_bytes(
            self.spellings.take(pc.if_else(is_known, ids, None))
        )
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        joined = binary_array(
            data, offsets[np.append(0, np.cumsum(counts))]
        ).to_pylist()
        texts = [text.removeprefix(b" ").decode(errors="replace") for text in joined]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)


def with_piece_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.5,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``round_trip`` (whether decoding restores the text).

    An ``alpha`` of 0 samples segmentations uniformly; a large value favours the most likely one.
    Use a new ``seed`` for each epoch. Rows with the same key and text get the same ids, even if
    the key is null. An empty text has no pieces. A null text has null ids and 0 pieces, and
    decodes back to null. Texts and words are never truncated.
    """
    if alpha < 0:
        raise ValueError("alpha can't be negative")

    def sample_pieces(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts, seeds.to_numpy(), alpha)
        counts = pc.list_value_length(ids).fill_null(0).cast(pa.int64())
        is_lossless = pc.equal(vocabulary.decode(ids), texts).fill_null(True)
        names = ["piece_ids", "n_pieces", "round_trip"]
        return pa.StructArray.from_arrays([ids, counts, is_lossless], names)

    encode = make_arrow_udf(
        sample_pieces, "piece_ids array<int>, n_pieces long, round_trip boolean"
    )
    return with_struct_fields(
        docs, encode(as_string(text_col), F.xxhash64(F.lit(seed), *key_cols))
    )


def with_decoded_text(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "piece_ids",
    name: str = "text",
) -> DataFrame:
    """Decode ``ids_col`` into the text column ``name``. A null list decodes to null.

    Control, null and out-of-vocabulary ids are skipped. Invalid UTF-8, which the encoder never
    produces, is replaced with U+FFFD.
    """
    decode = make_arrow_udf(vocabulary.decode, "string")
    return df.withColumn(name, decode(F.col(ids_col).cast("array<int>")))
