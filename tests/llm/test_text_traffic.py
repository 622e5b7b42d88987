"""Test the shuffle volume of the text cleaning steps on synthetic documents."""

from stallbook.llm.line_templates import drop_recurring_lines
from stallbook.llm.simhash import drop_near_duplicates
from tests.support import (
    NO_BROADCASTS,
    bag,
    long_text_sql,
    settings,
    track_shuffle_bytes,
)

DOCUMENTS, WORDS = 200, 16
TEXT_BYTES = DOCUMENTS * WORDS * 1_024


def distinct_documents(spark):
    word_ids_expr = f"sequence(doc_id * {WORDS} + 1, (doc_id + 1) * {WORDS})"
    text_expr = f"array_join(transform({word_ids_expr}, id -> {long_text_sql()}), ' ')"
    doc_ids_df = spark.range(DOCUMENTS).toDF("doc_id")
    return doc_ids_df.selectExpr(
        "doc_id", f"{text_expr} AS text", "1 AS key_hash", "2 AS `odd. name`"
    )


def test_texts_without_recurring_lines_are_not_shuffled(spark):
    originals_df = distinct_documents(spark)
    add_footer_expr = "if(doc_id < 10, text || '\\nall rights reserved', text) AS text"
    docs_df = originals_df.selectExpr(
        "doc_id", add_footer_expr, "* EXCEPT (doc_id, text)"
    )
    with settings(spark, NO_BROADCASTS), track_shuffle_bytes(spark) as shuffle_bytes:
        cleaned_rows = bag(drop_recurring_lines(docs_df))

    assert cleaned_rows == bag(originals_df.selectExpr("*", "BIGINT(doc_id < 10)"))
    assert sum(shuffle_bytes) < TEXT_BYTES / 2


def test_texts_without_duplicates_are_not_shuffled(spark):
    originals_df = distinct_documents(spark)
    duplicates_df = originals_df.filter("doc_id < 5").selectExpr(
        "doc_id + 1000", "* EXCEPT (doc_id)"
    )
    docs_df = originals_df.union(duplicates_df).union(
        originals_df.filter("doc_id IN (4, 7)")
    )
    with settings(spark, NO_BROADCASTS), track_shuffle_bytes(spark) as shuffle_bytes:
        deduped_rows = bag(drop_near_duplicates(docs_df))

    assert deduped_rows == bag(originals_df)
    assert sum(shuffle_bytes) < TEXT_BYTES / 2
