"""Jobs that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.embeddings import find_near_duplicate_vectors
from stallbook.llm.language import train_language_model, with_language
from stallbook.llm.line_templates import drop_recurring_lines
from stallbook.llm.main_text import with_main_text
from stallbook.llm.mentions import SEED_KINDS
from stallbook.llm.mixing import assign_cyclic_weights, plan_mix, word_count
from stallbook.llm.personal_data import DISCOVERED_KIND, find_personal_data
from stallbook.llm.pieces import Vocabulary, with_piece_ids
from stallbook.llm.simhash import near_duplicate_groups
from stallbook.llm.url_rules import with_url_verdict
from stallbook.scratch import materialize
from stallbook.session import prepare_session

SOURCE_WEIGHTS = (1, 2, 3)
"""Weights assigned round-robin to the sources, sorted by name."""
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")
PIECE_MODEL = "piece_bpe_32k.model"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def start_job(spark: SparkSession) -> None:
    """Prepare the session and set a small Arrow batch size limit, unless one is already configured.

    The JVM and the Python worker hold several copies of each batch, all in off-heap memory.
    """
    prepare_session(spark)
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "4m")


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Prepare the session and read a Parquet table from the corpus directory."""
    start_job(spark)
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized weighted source mix."""
    docs = read_table(spark, corpus_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    mix = plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), F.col("size"))
    return mix.with_copies(sizes).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = with_main_text(read_table(spark, corpus_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "BIGINT(length(text)) AS n_chars")


def document_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, corpus_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def sampled_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document with subword sampling and flag whether it round-trips to the text."""
    docs = read_table(spark, corpus_dir, "documents")
    encoded = with_piece_ids(docs, load_vocabulary(tokenizer_dir))
    return encoded.select("doc_id", "piece_ids", "n_pieces", "round_trip")


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    is_held_out = F.expr("crc32(STRING(doc_id)) % 4 <=> 2")
    docs = read_table(spark, corpus_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    verdicts = with_url_verdict(
        read_table(spark, corpus_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def personal_data_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's validated PII counts and digest, plus all spans serialized as text."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    seed_spans = F.filter("spans", lambda span: span.kind != DISCOVERED_KIND)
    return find_personal_data(read_table(spark, corpus_dir, "documents")).spans.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in SEED_KINDS),
        F.sha2(serialize_spans(seed_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def vector_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's match count and near-duplicate group at a cosine threshold of 0.9."""
    return find_near_duplicate_vectors(read_table(spark, corpus_dir, "embeddings"))


def texts_without_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines whose template recurs across the corpus from each document."""
    cleaned = drop_recurring_lines(read_table(spark, corpus_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "text", "BIGINT(length(text)) AS n_chars", "lines_dropped"
    )
