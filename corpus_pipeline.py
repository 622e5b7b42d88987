"""Corpus preprocessing pipeline: language ID, cleaning, deduplication, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.columns import unused_column_name
from stallbook.llm.jobs import SOURCE_WEIGHTS, load_vocabulary, read_table, start_job
from stallbook.llm.language import filter_by_language, train_language_model
from stallbook.llm.line_templates import drop_recurring_lines
from stallbook.llm.mixing import assign_cyclic_weights, plan_mix, word_count
from stallbook.llm.pieces import with_piece_ids
from stallbook.llm.simhash import drop_near_duplicates, near_duplicate_groups
from stallbook.scratch import materialize, temporary_workspace

NEAR_DEDUP_PARAMS = {"shingle_words": 3, "max_distance": 2}


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with over 50% probability of being in one of the corpus's labelled languages.

    Drops texts that are null, contain no letters or use an unknown script. Unlabelled documents can
    pass the filter, but a corpus with no labels has no training data, so every document is dropped.
    """
    start_job(spark)
    return filter_by_language(docs, train_language_model(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but their first document, and drop documents left blank.

    Exact and near duplicates of the first document also keep the lines. Otherwise they would no
    longer match it, and the near-deduplication stage would miss them.
    """
    start_job(spark)
    dropped_count_col = unused_column_name(docs, "lines_dropped")
    group_duplicates = partial(near_duplicate_groups, **NEAR_DEDUP_PARAMS)
    return (
        drop_recurring_lines(
            docs,
            keep_first=True,
            count_as=dropped_count_col,
            group_copies=group_duplicates,
        )
        .filter((F.col(dropped_count_col) == 0) | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .drop(dropped_count_col)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    start_job(spark)
    return drop_near_duplicates(docs, **NEAR_DEDUP_PARAMS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its weighted share of all words.

    A document that is sampled multiple times appears as that many identical rows.
    """
    start_job(spark)
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), word_count()
    ).take(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with a sampled list of piece ids. Identical rows get identical ids."""
    start_job(spark)
    return with_piece_ids(docs, load_vocabulary()).drop("text")


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing intermediate results to Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *initial_stages, (penultimate_name, penultimate_stage), (_, final_stage) = STAGES
    with temporary_workspace(spark) as workspace:
        for stage_name, stage in initial_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), stage_name)
        docs = materialize(penultimate_stage(spark, docs, sf_dir), penultimate_name)
    return final_stage(spark, docs, sf_dir)
