"""End-to-end tests for the corpus pipeline on synthetic documents and edge-case rows."""

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    generate_low_quality_text,
    generate_prose,
    write_corpus,
)

CLEAN, JUNK = range(200), range(200, 260)
COPY, NEAR_COPY, QUOTING = 300, 301, 302
BENCHMARK_ITEM = generate_prose("item", 40)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {doc_id: generate_prose(doc_id, 40 + doc_id) for doc_id in CLEAN} | {
        doc_id: generate_low_quality_text(doc_id) for doc_id in JUNK
    }
    texts |= {
        COPY: texts[100],
        NEAR_COPY: texts[101] + " Ed.",
        QUOTING: f"{generate_prose(QUOTING)} {BENCHMARK_ITEM}",
    }
    rows = [
        (doc_id, text, ("en", "de", None)[doc_id % 3], f"src{doc_id % 22}")
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[0],
        (None, generate_prose("nameless")),
        *enumerate(EDGE_CASE_TEXTS, 400),
    ]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in [*CLEAN, *JUNK][::2]]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, BENCHMARK_ITEM)]
    )

    shards_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        [row.doc_id for row in df.collect()] for df in stage_dfs
    )
    assert all(df.columns == SCHEMAS["documents"].names for df in stage_dfs)
    assert set(filtered_ids) & set(texts) == set(texts) - set(JUNK)
    assert set(deduplicated_ids) == set(filtered_ids) - {COPY, NEAR_COPY} and len(
        deduplicated_ids
    ) == len(set(deduplicated_ids))
    assert set(decontaminated_ids) == set(deduplicated_ids) - {QUOTING}
    assert (
        set(mixed_ids) < set(decontaminated_ids)
        and len(mixed_ids) == len(set(mixed_ids)) > len(decontaminated_ids) / 2
    )
    assert {row.doc_id for row in shards_df.filter("shard_id > 0").collect()} == set(
        mixed_ids
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    shards_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert shards_df.collect() == [] and "shard_id" in shards_df.columns
