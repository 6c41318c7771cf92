"""Sample documents to fill each leaf's token budget, treating each epoch as a seeded shuffle of the leaf.

Full epochs need no ordering. For the final partial epoch, the sampling threshold is found from histograms
of the sample hashes' leading bits, so even large leaves are never sorted. Selection is then a row-level filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.columns import unique_column_name
from linewise.llm.joins import with_lookup
from linewise.llm.mixing.budgets import Level, allocate_leaf_budgets
from linewise.runtime import limits
from linewise.runtime.scratch import (
    materialize,
    materialize_measured,
    materialize_with_cleanup,
)

SAMPLE_HASH_BITS = 62
HISTOGRAM_BITS = 8


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture hierarchy and token budget: ``total_tokens`` if set, else ``corpus_share`` of the corpus's tokens."""

    levels: Sequence[Level]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs <= 0
            or self.corpus_share < 0
            or (self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "A recipe needs a level, a positive max_epochs and a budget that is not negative"
            )


def word_count(text_col: str = "text") -> Column:
    """Count the words in a column, splitting on ASCII whitespace."""
    return F.regexp_count(F.col(text_col).cast("string"), F.lit(r"\S+"))


def mix_documents(
    documents: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return the mixture, with one row per selected document and zero-based ``epoch``.

    Also adds ``n_tokens`` (word count by default), the leaf's ``mix_path`` and ``leaf_budget``, and
    ``draw``, the sample hash that orders an epoch. Each leaf selects documents in that order until it
    reaches its budget, overshooting by less than one document. Rows with the same ``doc_id`` and ``text``
    share a hash and are selected or dropped together. Rows without tokens, such as null texts, are never
    selected, and null level values map to the ``unknown`` node. The result is independent of partitioning.
    """
    temp_col = unique_column_name(documents, "visit")
    new_columns = {
        field: F.col(temp_col)[field]
        for field in ("mix_path", "n_tokens", "leaf_budget", "epoch", "draw")
    }
    return (
        _explode_epochs(documents, temp_col, config, _token_count(tokens))
        .withColumns(new_columns)
        .drop(temp_col)
    )


def select_mixture(
    documents: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return the same rows as ``mix_documents``, with only the input columns."""
    temp_col = unique_column_name(documents, "visit")
    return _explode_epochs(documents, temp_col, config, _token_count(tokens)).drop(
        temp_col
    )


def mixture_plan(
    documents: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return each leaf's ``path``, ``rows``, ``tokens``, ``budget``, ``whole_epochs`` and sampling threshold ``cut``.

    The final partial epoch selects sample hashes up to ``cut``, which is -1 if the full epochs meet the budget.
    """

    def build_plan() -> DataFrame:
        doc_stats = documents.select(
            _leaf_path(config), _document_hash(), _token_count(tokens)
        ).toDF("path", "identity", "tokens")
        doc_stats, corpus_tokens = materialize_measured(doc_stats, F.sum("tokens"))
        budget = (
            int((corpus_tokens or 0) * config.corpus_share)
            if config.total_tokens is None
            else config.total_tokens
        )
        leaves = materialize(
            doc_stats.groupBy("path").agg(
                F.count("*").alias("rows"), F.sum("tokens").alias("tokens")
            )
        )
        leaves = allocate_leaf_budgets(leaves, config.levels, budget, config.max_epochs)
        leaves = leaves.withColumns(
            {"key": _key(F.col("path")), "whole_epochs": F.expr("budget div tokens")}
        )
        leaves = materialize(leaves)
        return leaves.join(
            _find_sampling_thresholds(doc_stats, leaves, config), "key", "left"
        ).fillna({"cut": -1})

    return materialize_with_cleanup(documents.sparkSession, build_plan)


def _explode_epochs(
    documents: DataFrame, temp_col: str, config: MixtureConfig, tokens: Column
) -> DataFrame:
    plan = mixture_plan(documents, config, tokens).select(
        "key", "rows", "budget", "whole_epochs", "cut"
    )
    documents = with_lookup(
        documents, temp_col, _key(_leaf_path(config)), plan, scatter=_document_hash()
    )
    leaf = F.col(temp_col)
    num_epochs = leaf["whole_epochs"] + (
        _sample_hash(config, leaf["whole_epochs"], _document_hash()) <= leaf["cut"]
    ).cast("long")

    def build_epoch_array(n_tokens: Column) -> Column:
        def build_epoch_struct(epoch: Column) -> Column:
            fields = [
                _leaf_path(config).alias("mix_path"),
                n_tokens.alias("n_tokens"),
                leaf["budget"].alias("leaf_budget"),
            ]
            return F.struct(
                *fields,
                epoch.alias("epoch"),
                _sample_hash(config, epoch, _document_hash()).alias("draw"),
            )

        return F.when(
            n_tokens > 0,
            F.transform(F.sequence(F.lit(0), num_epochs - 1), build_epoch_struct),
        )

    # Wrap the token count in a single-element array so it is evaluated only once per row.
    return documents.filter(num_epochs > 0).withColumn(
        temp_col, F.explode(F.transform(F.array(tokens), build_epoch_array)[0])
    )


def _find_sampling_thresholds(
    doc_stats: DataFrame, leaves: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Find each leaf's ``cut`` by radix selection. ``needed`` is the budget left to fill within the hash prefix."""
    remaining_budget = (F.col("budget") % F.col("tokens")).alias("needed")
    thresholds = leaves.select(
        "key", "rows", "whole_epochs", remaining_budget, F.lit(0).alias("cut")
    ).filter("needed > 0")
    resolved_bits, prefix_bits = 0, HISTOGRAM_BITS
    while resolved_bits < SAMPLE_HASH_BITS:
        joined = with_lookup(
            doc_stats,
            "leaf",
            _key(F.col("path")),
            thresholds,
            scatter=F.col("identity"),
        )
        sample_hash = _sample_hash(
            config, F.col("leaf.whole_epochs"), F.col("identity")
        )
        histogram = (
            joined.filter(
                F.shiftright(sample_hash, SAMPLE_HASH_BITS - resolved_bits)
                == F.col("leaf.cut")
            )
            .groupBy(
                "leaf.key",
                "leaf.whole_epochs",
                "leaf.needed",
                F.shiftright(sample_hash, SAMPLE_HASH_BITS - prefix_bits).alias("cut"),
            )
            .agg(F.count("*").alias("rows"), F.sum("tokens").alias("tokens"))
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("key").orderBy("cut")
        ) - F.col("tokens")
        cutoff_buckets = histogram.withColumn(
            "needed", F.col("needed") - preceding_tokens
        ).filter("needed between 1 and tokens")
        thresholds, max_rows = materialize_measured(
            cutoff_buckets.drop("tokens"), F.max("rows")
        )
        within_limit = (max_rows or 0) <= limits.MAX_GROUP_ROWS.of(
            doc_stats.sparkSession
        )
        resolved_bits = prefix_bits
        prefix_bits = (
            SAMPLE_HASH_BITS
            if within_limit
            else min(SAMPLE_HASH_BITS, prefix_bits + HISTOGRAM_BITS)
        )
    return thresholds.select("key", "cut")


def _token_count(tokens: Column | None) -> Column:
    return F.greatest(
        (word_count() if tokens is None else tokens).cast("long"), F.lit(0)
    )


def _leaf_path(config: MixtureConfig) -> Column:
    return F.array(*[level.node() for level in config.levels])


def _key(path: Column) -> Column:
    return F.xxhash64(path)


def _document_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _sample_hash(config: MixtureConfig, epoch: Column, doc_hash: Column) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), epoch.cast("long"), doc_hash),
        64 - SAMPLE_HASH_BITS,
    )
