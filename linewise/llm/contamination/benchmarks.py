"""Detect training documents that overlap with benchmark items."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.columns import unique_column_name
from linewise.llm.contamination.index import PositionalIndex, tokenise_words
from linewise.llm.contamination.search import search
from linewise.llm.joins import prepare_join_side
from linewise.runtime.scratch import materialize_with_cleanup

_DOCUMENT_KEY = ["segment", "row"]


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark n-grams cover at least ``min_hit_percent`` of its words (minimum one).

    An n-gram is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A
    match may have up to ``slop`` other words inserted between the n-gram's words.
    """

    window_words: int = 13
    min_hit_percent: int = 5
    slop: int = 0


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Run ``find_contamination_in_index`` on a temporary index of ``documents``, then delete the index."""
    return materialize_with_cleanup(
        documents.sparkSession,
        lambda: find_contamination_in_index(
            PositionalIndex.build(documents), benchmark, rule
        ),
    )


def find_contamination_in_index(
    index: PositionalIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Report contamination for each indexed row against a benchmark with ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, the matched ``item_ids`` as sorted strings, and
    the matched ``spans`` as word offsets. Null texts have no words. Rows with duplicate or null ids are evaluated
    independently. Items that share an id count as one; items with a null id count towards hits but are not listed.
    """
    matches_df = search(
        index, _benchmark_ngrams(benchmark, rule.window_words), rule.slop
    )
    start = F.col("start")
    end = F.col("end")
    prev_max_end = F.col("reach")
    preceding_window = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy(start, end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = prev_max_end.isNull() | (start > prev_max_end)
    hits_df = (
        matches_df.withColumn("reach", F.max(end).over(preceding_window))
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.sum(F.greatest(end - F.greatest(start, prev_max_end), F.lit(0))).alias(
                "n_hit"
            ),
            F.sort_array(F.collect_set("phrase_id")).alias("item_ids"),
            F.sort_array(F.collect_list(F.when(is_new_span, start))).alias("start"),
            F.sort_array(
                F.array_append(
                    F.collect_list(F.when(is_new_span, prev_max_end)), F.max(end)
                )
            ).alias("end"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        index.documents()
        .join(hits_df, _DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            (
                (n_hit > 0) & (100 * n_hit >= rule.min_hit_percent * F.col("n_words"))
            ).alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce(F.arrays_zip("start", "end"), F.array()).alias("spans"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop contaminated rows, preserving all columns. Rows that share an id are distinguished by their text."""
    row_hash = F.xxhash64("doc_id", "text")
    key_name = unique_column_name(documents, "identity")
    report_df = find_contamination(
        documents.select(row_hash.alias("doc_id"), "text"), benchmark, rule
    )
    contaminated_df = prepare_join_side(
        report_df.filter("contaminated")
        .select(F.col("doc_id").alias(key_name))
        .distinct()
    )
    return documents.join(contaminated_df, row_hash == F.col(key_name), "left_anti")


def _benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    items_df = benchmark.select(
        F.col("item_id").alias("phrase_id"), tokenise_words("text").alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    return items_df.withColumn(
        "words",
        F.explode(
            F.transform(starts, lambda start: F.slice("words", start, ngram_size))
        ),
    )
