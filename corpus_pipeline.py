"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the
labels and the benchmark. Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from linewise.llm.columns import write_and_reload
from linewise.llm.contamination.benchmarks import drop_contaminated
from linewise.llm.duplicates.groups import drop_near_duplicates
from linewise.llm.jobs import (
    MIN_QUALITY_SCORE,
    MIXTURE_TREE,
    read_corpus_table,
    train_quality_model,
)
from linewise.llm.mixing.selection import MixtureConfig, select_mixture
from linewise.llm.sharding import repartition_by_shard, with_shard
from linewise.runtime.scratch import new_scratch_path
from linewise.runtime.session import build_session

# Cap at one epoch so that mixing does not reintroduce duplicates after deduplication.
RECIPE = MixtureConfig(MIXTURE_TREE, corpus_share=0.8, max_epochs=1)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. All are kept if there are no usable labels."""
    return docs.filter(
        train_quality_model(spark, docs, sf_dir).score() >= MIN_QUALITY_SCORE
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample by the ``RECIPE`` weights, dropping texts with no words. Null languages and sources get a small share."""
    return select_mixture(docs, RECIPE)


def shard_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a shard and repartition by shard. Null texts do not count towards shard size."""
    return repartition_by_shard(with_shard(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_corpus),
    ("sharding", shard_corpus),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the written shards.

    Each stage writes a new Parquet table under ``output_dir``; the last writes one file per shard.
    Extra columns pass through all stages, and empty input produces an empty result.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_and_reload(
            stage(spark, docs, sf_dir),
            f"{output_dir}/{name}",
            "shard_id" if stage is shard_corpus else None,
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
