"""Jobs that run the corpus operators on a data directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source) and, for the jobs that use them,
``pages.parquet`` (page_id, url, html), ``labels.parquet`` (doc_id, quality) and ``benchmark.parquet``
(item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.contamination.benchmarks import find_contamination
from linewise.llm.duplicates.groups import near_duplicate_groups
from linewise.llm.extraction.consensus import with_main_text
from linewise.llm.language.identifier import fit_language_model
from linewise.llm.licences.scanner import with_licences
from linewise.llm.mixing.budgets import Level
from linewise.llm.mixing.selection import MixtureConfig, mix_documents
from linewise.llm.quality.discriminant import QualityModel, fit_quality_model
from linewise.llm.repetition import with_repetition
from linewise.llm.sampling import is_held_out
from linewise.llm.secrets.scanner import (
    KINDS,
    CRF_KIND,
    format_spans,
    fit_secret_tagger,
    with_secrets,
)
from linewise.llm.sharding import with_shard, write_shards
from linewise.runtime.scratch import new_scratch_path

# Dropping a good document is worse than keeping a bad one, so the threshold is below 0.5.
MIN_QUALITY_SCORE = 0.3

# Example mixture for sources src0 to src19. Unlisted sources fall into a separate, low-weight domain.
_DOMAIN_SOURCES = {
    "web": range(10),
    "news": range(10, 14),
    "books": range(14, 17),
    "science": range(17, 20),
}
MIXTURE_TREE = (
    Level(
        "domain",
        "source",
        {"web": 0.4, "news": 0.15, "books": 0.25, "science": 0.2},
        default_weight=0.05,
        groups={
            f"src{index}": domain
            for domain, indices in _DOMAIN_SOURCES.items()
            for index in indices
        },
    ),
    Level(
        "language",
        "lang",
        {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15},
        default_weight=0.05,
    ),
    Level("source", "source", size_power=0.5),
)
MIXTURE = MixtureConfig(MIXTURE_TREE, corpus_share=1.0, max_epochs=2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return pages.select(
        "page_id", "url", "text", n_chars, "content_path", "by_consensus"
    )


def shard_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to shards of bounded size, and return the rows as stored."""
    sharded = with_shard(read_corpus_table(spark, data_dir))
    return write_shards(sharded, output_dir or new_scratch_path(spark, "shards"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def judge_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document, and flag those that pass the repetition filter."""
    return with_repetition(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).transform(_order_repetition_columns)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credential spans in each document, with a digest of those matched by the fixed patterns."""
    documents = read_corpus_table(spark, data_dir)
    counts = {
        kind: F.size(_filter_secrets_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in KINDS
    }
    crf_count = counts.pop(CRF_KIND)
    return with_secrets(
        documents, fit_secret_tagger(documents), whole_matches=True
    ).select(
        "doc_id",
        *counts.values(),
        F.sha2(format_spans(_filter_secrets_by_kind(*counts)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        crf_count,
        "n_tagged",
    )


def train_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality classifier on the labelled documents, excluding the held-out set."""
    return fit_quality_model(
        documents.filter(~is_held_out()), read_corpus_table(spark, data_dir, "labels")
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    documents = read_corpus_table(spark, data_dir)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored = documents.withColumn(
        "score", train_quality_model(spark, documents, data_dir).score()
    )
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the documents that are not held out."""
    documents = read_corpus_table(spark, data_dir)
    predictions = fit_language_model(documents.filter(~is_held_out())).with_language(
        documents
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and digest of the matched items."""
    report = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("long")
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    item_columns = [n_items.alias("n_items"), digest.alias("items_sha256")]
    return report.select("doc_id", "n_words", "n_hit", *item_columns, "contaminated")


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, matched sentence ids and most restrictive licence category."""
    return with_licences(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.size("licences").cast("long").alias("n_licences"),
        F.array_join("licences", ",").alias("licences"),
        "licence_category",
        F.array_join("licence_sentences.id", ",").alias("sentence_ids"),
    )


def mix_sources(
    spark: SparkSession, data_dir: str, recipe: MixtureConfig = MIXTURE
) -> DataFrame:
    """Build a training mixture from the weights in ``recipe``, with one row per selected document and epoch."""
    mixture = mix_documents(read_corpus_table(spark, data_dir), recipe)
    return mixture.withColumn("mix_path", F.array_join("mix_path", "/"))


def _order_repetition_columns(measured: DataFrame) -> DataFrame:
    base_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return measured.select(
        *base_columns, *[name for name in measured.columns if name.startswith("dup_")]
    )


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))
