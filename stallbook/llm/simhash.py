"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and an anchor points join.

Each text is scanned once and hashed to 64 bits. Fingerprints are deduplicated before the search, so
any number of exact duplicates costs one fingerprint, and all later steps shuffle narrow rows.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import aliased_exprs
from stallbook.llm.batches import make_arrow_udf, utf8_rows
from stallbook.llm.columns import (
    document_key,
    split_by_candidate_keys,
    unused_column_name,
    as_string,
)
from stallbook.llm.covering import HammingCode, find_hamming_pairs
from stallbook.llm.groups import with_group_representative
from stallbook.operators.joins import lookup
from stallbook.scratch import materialize, temporary_workspace

HASH_SEED = 42
SHINGLES_PER_BATCH = 65_535
"""Batch size for counting set bits, limited to the maximum value of a 16-bit counter."""


def simhash(text_col: str = "text", shingle_words: int = 3) -> Column:
    """Return the text's SimHash fingerprint as a signed 64-bit integer.

    ASCII letters are lower-cased, and words are split on ASCII whitespace. A bit is set if it is
    set in the XXH64 hash of more than half of the shingles, including duplicates. A text shorter
    than ``shingle_words`` is treated as one shingle. Null and blank texts have the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_simhashes(texts: pa.Array) -> pa.Array:
        bits = [
            _majority_bits(text.lower().split(), shingle_words)
            for text in utf8_rows(texts)
        ]
        return pa.array(np.packbits(np.array(bits, bool)).view(np.int64))

    return make_arrow_udf(compute_simhashes, "long")(as_string(text_col))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    code: HammingCode | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are connected components of fingerprints within Hamming distance ``max_distance``; the
    search is exact. Null and blank texts have the fingerprint 0 and are matched like any other.
    Duplicate rows are preserved, rows that share an id are each grouped by their own text, and
    ``component_id`` is null only if all ids in the group are null. Other columns are ignored.
    ``code`` only affects performance, and by default is sized to the distinct fingerprint count.
    """
    members = docs.select(
        F.col(id_col).alias("member"), simhash(text_col, shingle_words).alias("node")
    )
    return _with_representatives(members, max_distance, code).select(
        F.col("member").alias(id_col),
        F.col("node").alias("fingerprint"),
        F.col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    code: HammingCode | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties, such as between duplicate rows, are
    broken by a hash of the row content. Texts already known to be retained are not shuffled.
    """
    key_col = unused_column_name(docs, "member")
    rank_col = unused_column_name(docs, "turn")
    doc_key = document_key(id_col, text_col)
    members = docs.select(
        doc_key.alias("member"), simhash(text_col, shingle_words).alias("node")
    )
    duplicate_keys = (
        _with_representatives(members, max_distance, code)
        .groupBy("member")
        .agg(*aliased_exprs(follows="bool_or(member <> leader)", copies="count(*)"))
        .filter("follows OR copies > 1")
    )
    duplicate_keys = materialize(duplicate_keys, "contested-documents")
    keys_to_drop = duplicate_keys.filter("follows").select(
        F.col("member").alias(key_col)
    )
    candidate_docs, retained_docs = split_by_candidate_keys(
        docs, doc_key, duplicate_keys.select("member")
    )

    # Match the stored key type exactly, so the join needs no cast and reuses the window's shuffle.
    doc_key = doc_key.cast(duplicate_keys.schema["member"].dataType)
    non_text_fields = F.struct("*").dropFields(f"`{text_col}`")
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    return (
        candidate_docs.select(
            "*",
            doc_key.alias(key_col),
            F.xxhash64(F.to_json(non_text_fields)).alias(rank_col),
        )
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .join(keys_to_drop, key_col, "left_anti")
        .drop(key_col, rank_col)
        .union(retained_docs)
    )


def _with_representatives(
    members: DataFrame, max_distance: int, code: HammingCode | None
) -> DataFrame:
    """Add ``leader``, the smallest ``member`` in the group of each row's fingerprint (``node``)."""
    members = materialize(members, "simhashes")
    with temporary_workspace(members.sparkSession) as workspace:
        nodes = members.groupBy("node").agg(
            *aliased_exprs(first="min(member)", copies="count(*)")
        )
        nodes = workspace.store(nodes, "distinct-simhashes")
        code = code or HammingCode.sized_for(nodes.count())
        edges = find_hamming_pairs(
            nodes.selectExpr("node AS fingerprint"), max_distance, code
        )
        duplicate_nodes = with_group_representative(workspace, nodes, edges).filter(
            "copies > 1 OR leader IS DISTINCT FROM first"
        )
        representatives = materialize(
            duplicate_nodes.select("node", "leader"), "simhash-groups"
        )
    return lookup(members, representatives, "node", how="left").withColumn(
        "leader", F.coalesce("leader", "member")
    )


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    starts = range(min(shingle_words, len(words)))
    shingles = map(b" ".join, zip(*(islice(words, start, None) for start in starts)))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    num_shingles = len(words) - len(starts) + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, num_shingles, SHINGLES_PER_BATCH):
        batch = np.fromiter(islice(hashes, SHINGLES_PER_BATCH), np.uint64)
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return 2 * bit_counts > num_shingles
