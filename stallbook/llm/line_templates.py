"""Template-based boilerplate line removal with a fixed-depth parse tree (He et al., ICWS 2017).

Tokens containing a digit are masked as ``<*>``. Each line is routed to a leaf by its token count
and leading tokens. Lines in a leaf are aligned token by token, and positions where they differ
become variable fields. Lines whose template recurs across documents are dropped, as are duplicate
passages: long lines that appear with the same words in two texts.

A log parser updates a leaf's templates one line at a time. Here they are inferred by aggregating
over the leaf's distinct lines, so the result is order-independent and no leaf must fit in one task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import aliased_exprs
from stallbook.llm.batches import make_arrow_udf, utf8_rows
from stallbook.llm.columns import (
    document_key,
    split_by_candidate_keys,
    unused_column_name,
    as_string,
)
from stallbook.operators import sieves
from stallbook.operators.joins import lookup
from stallbook.scratch import Workspace, materialize, temporary_workspace

WILDCARD = b"<*>"
BLOOM_FILTER_BITS = 1 << 26
"""Fixed size (8 MB) of the Bloom filter that skips most lines in rare leaves before any shuffle."""

_DIGIT = re.compile(rb"[0-9]")
_KEY = pa.struct({"key": pa.int64(), "is_passage": pa.bool_()})
_LINE = pa.struct(
    {
        "number": pa.int32(),
        "leaf": pa.int64(),
        "passage": pa.int64(),
        "masked": pa.binary(),
    }
)


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings for routing lines to leaves and inferring their templates.

    The tree branches on token count, then on each of the first ``leading_tokens`` tokens. Lines in
    a template must match on at least a ``min_similarity`` fraction of their tokens, and on at least
    ``min_constants`` tokens, since short sentences often share a prefix by chance. A line with at
    least ``passage_tokens`` tokens is a passage, which is too long to be repeated by chance.
    """

    leading_tokens: int = 2
    min_similarity: float = 0.6
    min_constants: int = 4
    passage_tokens: int = 13

    def parse(self, text: bytes) -> Iterator[tuple[int, int, list[bytes]]]:
        """Yield the line number, leaf hash and masked tokens of each non-blank line.

        A line in which every token contains a digit is treated as data and left unmasked.
        """
        for line_number, line in enumerate(text.split(b"\n")):
            if tokens := line.split():
                if len(line.translate(None, b"0123456789")) < len(line):
                    masked = [
                        WILDCARD if _DIGIT.search(token) else token for token in tokens
                    ]
                    tokens = masked if masked.count(WILDCARD) < len(masked) else tokens
                prefix = b" ".join(tokens[: self.leading_tokens])
                yield line_number, xxhash.xxh64_intdigest(
                    prefix, len(tokens)
                ) >> 1, tokens

    def parse_passages(
        self, text: bytes
    ) -> Iterator[tuple[int, int, int | None, list[bytes]]]:
        """Like ``parse``, but also yield a passage hash (None for short lines) after the leaf.

        The hash ignores numbers only if the line is long enough to be a passage without them, so
        table rows stay distinct.
        """
        lines = text.split(b"\n")
        for line_number, leaf, tokens in self.parse(text):
            passage_hash = None
            if len(tokens) >= self.passage_tokens:
                is_prose = len(tokens) - tokens.count(WILDCARD) >= self.passage_tokens
                words = tokens if is_prose else lines[line_number].split()
                passage_hash = xxhash.xxh64_intdigest(b" ".join(words)) >> 1
            yield line_number, leaf, passage_hash, tokens


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    keep_first: bool = False,
    tree: TemplateTree = TemplateTree(),
    id_col: str = "doc_id",
    text_col: str = "text",
    count_as: str = "lines_dropped",
    group_copies: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Remove lines whose template occurs in at least ``min_documents`` distinct texts.

    Passages are removed once they occur in two distinct texts. The higher threshold applies to
    lines that could match by chance: short lines and partial matches.

    ``text_col`` is overwritten, and ``count_as`` holds the number of lines removed. With
    ``keep_first``, the document with the smallest id (nulls last) keeps a template's lines, so a
    widely copied passage isn't lost entirely. Its duplicates keep them too, and so remain
    duplicates. This covers exact duplicates and those found by ``group_copies``, a function such
    as ``near_duplicate_groups``.

    Lines are split on line feeds, and retained lines are unchanged. Blank lines are always kept. A
    text with every line removed becomes empty, and null stays null. Repeats within a text,
    duplicate texts and duplicate rows count once. Rows that share an id are each evaluated on
    their own text.
    """
    key_col = unused_column_name(docs, "doc")
    line_numbers_col = unused_column_name(docs, "numbers")
    doc_key = document_key(id_col, text_col)
    texts = docs.select(doc_key.alias("doc"), as_string(text_col).alias("text"))
    min_count = F.when(F.col("is_passage"), 2).otherwise(min_documents)
    with temporary_workspace(docs.sparkSession) as workspace:
        lines = _lines_with_templates(workspace, texts, tree, min_count)
        lines = _with_duplicate_group_digest(
            lines, texts, group_copies if keep_first else None
        )
        recurring_templates = (
            lines.groupBy("template", "is_passage", "doc.digest")
            .agg(*aliased_exprs(first="min(struct(doc, original))"))
            .groupBy("template", "is_passage")
            .agg(*aliased_exprs(first="min(first).original", texts="count(*)"))
            .filter(F.col("texts") >= min_count)
        )
        lines_to_drop = lookup(
            lines, recurring_templates.select("template", "first"), "template"
        )
        if keep_first:
            lines_to_drop = lines_to_drop.filter("original <> first")
        lines_to_drop = (
            lines_to_drop.groupBy("doc")
            .agg(F.collect_set("number"))
            .toDF(key_col, line_numbers_col)
        )
        lines_to_drop = materialize(lines_to_drop, "recurring-lines")
    # Shuffle only the texts that may have lines to drop, and use a hash join to avoid sorting them.
    candidate_docs, unaffected_docs = split_by_candidate_keys(
        docs, doc_key, lines_to_drop.select(key_col)
    )
    annotated_docs = lookup(
        candidate_docs.withColumn(key_col, doc_key),
        lines_to_drop.hint("shuffle_hash"),
        key_col,
        how="left",
    )
    annotated_docs = annotated_docs.drop(key_col).union(
        unaffected_docs.withColumn(line_numbers_col, F.lit(None))
    )
    output_columns = {
        text_col: _remove_lines(as_string(text_col), F.col(line_numbers_col)),
        count_as: F.coalesce(F.array_size(line_numbers_col), F.lit(0)).cast("long"),
    }
    return annotated_docs.withColumns(output_columns).drop(line_numbers_col)


def _with_duplicate_group_digest(
    lines: DataFrame, texts: DataFrame, group_copies: Callable[..., DataFrame] | None
) -> DataFrame:
    """Add ``original``, a digest shared by all duplicates of the line's document."""
    if group_copies is None:
        return lines.withColumn("original", F.col("doc.digest"))
    duplicates = (
        group_copies(texts, id_col="doc")
        .selectExpr("doc.digest AS digest", "component_id.digest AS original")
        .filter("digest <> original")
        .distinct()
    )
    lines = lookup(
        lines.withColumn("digest", F.col("doc.digest")),
        duplicates,
        "digest",
        how="left",
    )
    return lines.withColumn("original", F.coalesce("original", "digest")).drop("digest")


def _lines_with_templates(
    workspace: Workspace, texts: DataFrame, tree: TemplateTree, min_count: Column
) -> DataFrame:
    """Return ``doc``, ``number`` and ``template`` for lines with a frequent leaf or passage.

    Each passage gets a second row, flagged ``is_passage``, with its own hash as the template.
    """

    def extract_keys(texts: pa.Array) -> pa.Array:
        keys_per_text = [
            {
                key
                for _, leaf, passage_hash, _ in tree.parse_passages(text)
                for key in ((leaf, False), (passage_hash, True))
            }
            for text in utf8_rows(texts)
        ]
        return pa.array(
            [list(keys - {(None, True)}) for keys in keys_per_text], pa.list_(_KEY)
        )

    extract_keys_udf = make_arrow_udf(
        extract_keys, "array<struct<key long, is_passage boolean>>"
    )
    key_counts = (
        texts.select(F.inline(extract_keys_udf("text")))
        .groupBy("key", "is_passage")
        .count()
    )
    frequent_keys = workspace.store(
        key_counts.filter(F.col("count") >= min_count).drop("count"), "busy-keys"
    )
    frequent_leaves = frequent_keys.filter("NOT is_passage").selectExpr("key AS leaf")

    lines = _prefilter_lines(
        texts, tree, _build_bloom_filter(frequent_keys)
    ).withColumn("line", F.xxhash64("masked"))
    lines = workspace.store(lines, "lines")
    distinct_lines = lines.select("leaf", "line", "masked").distinct()
    distinct_lines = workspace.store(
        lookup(distinct_lines, frequent_leaves, "leaf", how="left_semi"),
        "distinct-lines",
    )
    templates = _infer_templates(workspace, distinct_lines, tree)
    templated_lines = lookup(lines.drop("masked"), templates, "line", how="left")
    stack_expr = "stack(2, coalesce(template, line), FALSE, passage, TRUE) AS (template, is_passage)"
    return workspace.store(
        templated_lines.selectExpr("doc", "number", stack_expr).filter(
            "template IS NOT NULL"
        ),
        "templates",
    )


def _build_bloom_filter(keys: DataFrame) -> bytes:
    """Set one bit per leaf or passage. Collisions cause false positives, never false negatives."""
    words = (
        keys.groupBy(F.expr(f"key % {BLOOM_FILTER_BITS} DIV 64").alias("word"))
        .agg(*aliased_exprs(bits="bit_or(shiftleft(1L, INT(key % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(BLOOM_FILTER_BITS // 64, "<i8")
    bitset[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitset.tobytes()


def _prefilter_lines(
    texts: DataFrame, tree: TemplateTree, bloom_filter: bytes
) -> DataFrame:
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def filter_lines(texts: pa.Array) -> pa.Array:
        bitset = broadcast_filter.value

        def might_contain(key: int | None) -> bool:
            return (
                key is not None
                and bitset[key % BLOOM_FILTER_BITS // 8] >> key % 8 & 1 == 1
            )

        lines = [
            [
                (line_number, leaf, passage_hash, b" ".join(tokens))
                for line_number, leaf, passage_hash, tokens in tree.parse_passages(text)
                if might_contain(leaf) or might_contain(passage_hash)
            ]
            for text in utf8_rows(texts)
        ]
        return pa.array(lines, pa.list_(_LINE))

    filter_lines_udf = make_arrow_udf(
        filter_lines,
        "array<struct<number int, leaf long, passage long, masked binary>>",
    )
    return texts.select("doc", F.inline(filter_lines_udf("text")))


def _infer_templates(
    workspace: Workspace, distinct_lines: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return the ``template`` of each ``line`` that is similar enough to others in its leaf.

    A token's support (``votes``) is the number of lines in the leaf with that token at the same
    position. A line's ``quorum`` is the lowest support among its top ``required`` tokens. Tokens
    with at most half that support are variable fields, and the rest identify the template.
    """
    tokens = F.split(F.col("masked").cast("string"), " ")
    min_matches = F.greatest(
        F.ceil(F.size("tokens") * tree.min_similarity), F.lit(tree.min_constants)
    )
    token_hashes = (
        distinct_lines.select("leaf", "line", tokens.alias("tokens"))
        .select(
            "leaf",
            "line",
            min_matches.cast("int").alias("required"),
            F.posexplode("tokens"),
        )
        .selectExpr("line", "required", "xxhash64(leaf, pos, col) AS cell")
    )
    token_support = (
        token_hashes.groupBy("cell")
        .agg(*aliased_exprs(votes="count(*)"))
        .filter("votes > 1")
    )
    token_support = workspace.store(token_support, "votes")
    constants_expr = "transform(filter(cells, c -> 2 * c.votes > quorum), c -> c.cell)"
    return (
        lookup(
            sieves.prefilter_by_keys(token_hashes, token_support, "cell"),
            token_support,
            "cell",
        )
        .groupBy("line", "required")
        .agg(
            *aliased_exprs(cells="sort_array(collect_list(struct(votes, cell)), FALSE)")
        )
        .filter("size(cells) >= required")
        .withColumn("quorum", F.expr("get(cells, required - 1).votes"))
        .selectExpr("line", f"xxhash64(sort_array({constants_expr})) AS template")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indexes = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indexes, lambda index: lines[index]), "\n"
        )

    # Bind the split to a lambda argument so it is evaluated once, not once per retained line.
    return F.when(line_numbers.isNull(), text).otherwise(
        F.transform(F.array(F.split(text, "\n")), join_remaining)[0]
    )
