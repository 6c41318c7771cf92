"""Tests for exporting per-agency feeds."""

from pyspark.sql import functions as F

from linewise.functions.text import col_by_name, array_to_csv, columns_to_csv
from linewise.plans.exports import export_agency_feeds
from linewise.sources.named_files import write_named_files
from linewise.sources.store import Store
from tests.support.compare import assert_same_rows
from tests.support.inputs import override_spark_conf, write_tables


def test_listing_output_files_does_not_launch_one_task_per_agency(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"routes": [(f"r{i}", f"a{i}") for i in range(50)]}
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "export")
    try:
        row_counts = export_agency_feeds(spark, data_dir, str(tmp_path / "out"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("export")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        < 50
    )
    assert row_counts.agg(F.count("*"), F.sum("row_count")).first() == (350, 50)


def test_columns_to_csv_matches_array_to_csv(spark):
    rows = [
        (text, 1, 0.5)
        for text in ("plain", "", " a ", 'a"b', "a,b", "a\rb", "a\nb", "é")
    ] + [(None, None, None)]
    df = spark.createDataFrame(rows, "`a.b` string, count int, share double")
    for dtypes in (df.dtypes, df.dtypes[:1]):
        fields = F.array(*[col_by_name(name).cast("string") for name, _ in dtypes])
        assert_same_rows(
            df.select(columns_to_csv(dtypes).alias("line")),
            df.select(array_to_csv(fields).alias("line")),
        )


def test_only_first_chunk_requires_file_name(spark, tmp_path):
    rows = [
        (["d", "a"], "1", "a"),
        *[([], text, None) for text in "234"],
        (["d", "b"], "5", "b"),
        ([], "6", None),
    ]
    chunks = spark.createDataFrame(
        rows, "names array<string>, text string, note string"
    ).coalesce(1)
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}
    ):
        manifest = write_named_files(
            chunks, Store(spark, str(tmp_path)), "files"
        ).collect()
    assert {
        row.note: (tmp_path / "files" / row.path).read_text() for row in manifest
    } == {"a": "1234", "b": "56"}
