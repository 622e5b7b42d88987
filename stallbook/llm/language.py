"""Language identification: predict the language whose PPM model compresses a text best.

Spark counts byte n-grams in a bounded sample of labelled texts. The context trees built from those
counts are broadcast, so each text is scored in full without a shuffle. Case, digits and ASCII
punctuation carry little signal, so texts are lower-cased and each run of non-letter ASCII
characters is encoded as a single space.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import aliased_exprs
from stallbook.llm.batches import (
    make_arrow_udf,
    flatten_bytes,
    estimate_row_bytes,
    slice_by_size,
    trailing_windows,
)
from stallbook.llm.columns import as_string, with_struct_fields
from stallbook.llm.ppm import Level, compute_code_lengths, build_context_trees
from stallbook.session import create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
LANGUAGES_PER_TREE = 4
"""A tree has one cell per n-gram and language, so capping its languages keeps growth linear."""
PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"

_SPACE, _BEFORE_TEXT = 32, 255
_BYTE_NORMALIZATION = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the sorted languages, their prior costs in bits, and their context trees."""

    languages: tuple[str, ...]
    prior_bits: np.ndarray
    trees: list[list[Level]]

    @property
    def levels(self) -> list[Level]:
        """The levels of all trees, as a flat list."""
        return [level for tree in self.trees for level in tree]


def train_language_model(
    labelled_df: DataFrame,
    order: int = 4,
    docs_per_language: int = 2_000,
    max_model_cells: int | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model with contexts of up to ``order`` bytes, using only the text and label columns.

    About ``docs_per_language`` documents per language are sampled by text hash and deduplicated.
    Rows with a null label or no letters are ignored. Every n-gram in the sample is kept, so each
    language is trained independently of the others.

    To limit memory use, set ``max_model_cells``, an upper bound on n-grams times languages. Each
    language then gets an equal quota for its most frequent n-grams of any length. All n-grams are
    counted before pruning.
    """
    if not 1 <= order <= 6:
        raise ValueError("contexts are 1 to 6 bytes long")
    labelled_df = labelled_df.select(
        as_string(lang_col).alias("lang"), as_string(text_col).alias("text")
    )
    labelled_df = labelled_df.filter("lang IS NOT NULL")
    label_counts = sorted(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} different labels")
    if max_model_cells is not None and max_model_cells < len(label_counts) ** 2:
        raise ValueError(
            f"max_model_cells leaves no gram for each of {len(label_counts)} languages"
        )
    sample_rates = [
        (lang, lang_id, docs_per_language / count)
        for lang_id, (lang, count) in enumerate(label_counts)
    ]
    sample_rates = create_local_df(
        labelled_df.sparkSession,
        sample_rates,
        "lang string, language long, rate double",
    )
    sample_df = (
        labelled_df.join(F.broadcast(sample_rates), "lang")
        .filter(r"shiftrightunsigned(xxhash64(text), 11) < rate * 9007199254740992D")
        .filter(F.col("text").rlike(r"\p{L}"))
        .select("language", "text")
        .distinct()
    )
    ngram_counts = _count_ngrams(sample_df, order)
    if max_model_cells is not None:
        ngram_counts = _keep_top_ngrams(
            ngram_counts, order, max_model_cells // max(len(label_counts), 1) ** 2
        )
    ngram_counts = ngram_counts.toArrow()
    if not len(ngram_counts):
        return LanguageModel((), np.zeros(0), [])
    trained_ids, lang_indexes = np.unique(
        ngram_counts["language"].to_numpy(), return_inverse=True
    )
    labels, doc_counts = zip(
        *(label_counts[lang_id] for lang_id in trained_ids.tolist())
    )
    prior_bits = np.log2(sum(doc_counts) / np.array(doc_counts))
    tree_ids, local_indexes = np.divmod(lang_indexes, LANGUAGES_PER_TREE)
    trees = []
    for tree_id in range(tree_ids.max() + 1):
        mask = tree_ids == tree_id
        _, ngrams, frequencies, *lengths = (
            column.to_numpy() for column in ngram_counts.filter(mask).columns
        )
        trees.append(
            build_context_trees(
                local_indexes[mask], ngrams, frequencies, order, *lengths
            )
        )
    return LanguageModel(labels, prior_bits, trees)


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability as ``score``, and its coding cost as ``bits_per_byte``.

    The prediction uses the full text and no other column. Ties go to the first language in code
    point order. Null texts and texts without letters get ``und``, 0 and null, as do all texts if
    the model is empty.
    """
    return with_struct_fields(
        docs, _prediction_column(docs.sparkSession, model, text_col)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    max_bits_per_byte: float = 16.0,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with at least ``min_score``, unchanged.

    ``languages`` defaults to all trained languages. Rows predicted as ``und`` are always dropped.
    Scores are relative to the trained languages, so text in an unknown script can still score
    highly. Such text is dropped for exceeding ``max_bits_per_byte``, which defaults to twice the
    uncompressed size.
    """
    languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    prediction = _prediction_column(docs.sparkSession, model, text_col)
    is_confident = (prediction.score >= min_score) & (
        prediction.bits_per_byte <= max_bits_per_byte
    )
    return docs.filter(prediction.lang_pred.isin(sorted(languages)) & is_confident)


def encode_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-grams (each normalized byte plus ``order`` preceding bytes) and per-text offsets."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary())
    prefix = bytes([_BEFORE_TEXT] * order + [_SPACE])
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(prefix, lowercased, b" ", b"")
    )
    data = _BYTE_NORMALIZATION[data]
    is_space = data == _SPACE
    data, offsets = _drop_masked(is_space & np.roll(is_space, 1), data, offsets)
    is_padding = data == _BEFORE_TEXT
    ngrams = trailing_windows(data, order + 1).view(np.int64)
    return _drop_masked(is_padding | np.roll(is_padding, 1), ngrams, offsets)


def _drop_masked(
    drop_mask: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return values[~drop_mask], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


def _count_ngrams(sample_df: DataFrame, order: int) -> DataFrame:
    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for row_slice in slice_by_size(estimate_row_bytes(texts)):
                    ngrams, counts = np.unique(
                        encode_ngrams(texts[row_slice], order)[0], return_counts=True
                    )
                    languages = pa.repeat(language, len(ngrams))
                    yield pa.record_batch(
                        {"language": languages, "gram": ngrams, "seen": counts}
                    )

    return (
        sample_df.mapInArrow(count_batch_ngrams, "language long, gram long, seen long")
        .groupBy("language", "gram")
        .agg(*aliased_exprs(seen="sum(seen)"))
    )


def _keep_top_ngrams(ngram_counts: DataFrame, order: int, top_k: int) -> DataFrame:
    """Return the ``top_k`` most frequent n-grams per language, with their context ``length``.

    An n-gram's shorter suffixes are at least as frequent, so they are always kept along with it.
    """
    unused_bits = f"8 * ({order} - length)"
    frequency_window = Window.partitionBy("language").orderBy(
        F.desc("seen"), "length", "gram"
    )
    return (
        ngram_counts.withColumn("length", F.expr(f"explode(sequence(0, {order}))"))
        .withColumn(
            "gram", F.expr(f"shiftleft(shiftright(gram, {unused_bits}), {unused_bits})")
        )
        .groupBy("language", "gram", "length")
        .agg(*aliased_exprs(seen="sum(seen)"))
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= top_k)
        .select("language", "gram", "seen", "length")
    )


def _prediction_column(
    spark: SparkSession, model: LanguageModel, text_col: str
) -> Column:
    if not model.languages:
        undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None))
        return undetermined.cast(f"struct<{PREDICTION_SCHEMA}>")
    broadcast_trees = spark.sparkContext.broadcast(model.trees)
    labels = model.languages
    prior_bits = model.prior_bits
    order = len(model.trees[0]) - 1

    def predict_language(texts: pa.Array) -> pa.Array:
        ngrams, offsets = encode_ngrams(texts, order)
        text_bits = np.hstack(
            [
                compute_code_lengths(tree, ngrams, offsets)
                for tree in broadcast_trees.value
            ]
        )
        total_bits = text_bits + prior_bits
        best = total_bits.argmin(axis=1)
        score = 1 / np.exp2(total_bits.min(axis=1, keepdims=True) - total_bits).sum(
            axis=1
        )
        bits_per_byte = text_bits[np.arange(len(best)), best] / np.maximum(
            np.diff(offsets), 1
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        fields = {
            "lang_pred": pc.if_else(
                has_letter, pa.array(labels).take(best), UNDETERMINED
            ),
            "score": pc.if_else(has_letter, score, 0.0),
            "bits_per_byte": pc.if_else(has_letter, bits_per_byte, None),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return make_arrow_udf(predict_language, PREDICTION_SCHEMA)(as_string(text_col))
