"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, input_file_name
from loamflow.jobs import corrections, ingest
from loamflow.operators.enrichment import assign_count_batches, enrich_batches
from loamflow.operators.joins import join_skewed
from loamflow.operators.messages import decode_messages, produce_messages
from loamflow.operators.requests import answer_requests
from loamflow.plans.dataset import Dataset
from tests.support import timestamp_at


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


@pytest.fixture
def wide_shuffles(capsys, settings):
    """Disable automatic broadcast joins and return a function that counts shuffles containing any given column."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )

    def count_shuffles(df, *columns: str) -> int:
        df.explain("formatted")
        exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
        return sum(
            any(f"{name}#" in exchange for name in columns) for exchange in exchanges
        )

    return count_shuffles


def test_ingest_shuffles_full_rows_once_for_windows_and_partitioned_write(
    spark, small_folder, wide_shuffles, tmp_path
):
    messages_df = Dataset(spark, small_folder).messages()
    with ingest.enriched(messages_df) as enriched_df:
        assert wide_shuffles(enriched_df, "site_name") == 1
    dated_df = ingest.load_messages(messages_df, str(tmp_path)).filter(
        "startswith(local_time, string(date))"
    )
    files_df = dated_df.select("date", input_file_name()).distinct()
    assert files_df.count() == dated_df.select("date").distinct().count()


def test_count_batches_are_assigned_and_enriched_in_one_shuffle(
    spark, small_folder, wide_shuffles
):
    batches_df = assign_count_batches(
        spark.read.parquet(f"{small_folder}/sensor_messages.parquet")
    )
    assert (
        wide_shuffles(
            enrich_batches(decode_messages(batches_df)), "payload", "site_name"
        )
        == 1
    )


def test_corrections_and_request_lookups_prune_columns_before_shuffling(
    spark, small_folder, wide_shuffles, tmp_path
):
    dataset = Dataset(spark, small_folder)
    table = ingest.load_messages(dataset.messages(), str(tmp_path))
    assert (
        wide_shuffles(corrections.compute_boundary_corrections(table), "latitude") == 0
    )
    assert wide_shuffles(answer_requests(dataset.requests(), table), "latitude") == 1
    staged_files = corrections.repair_batch_boundaries(
        spark, str(tmp_path)
    ).inputFiles()
    assert spark.read.parquet(*staged_files).isEmpty()


def test_producer_broadcasts_weather_without_shuffle(spark, small_folder, final_plan):
    dataset = Dataset(spark, small_folder)
    plan = final_plan(produce_messages(dataset.readings(), dataset.responses()))
    assert (
        "BroadcastHashJoin" in plan
        and "ShuffleQueryStage" not in plan
        and "Python" not in plan
    )


def test_filters_on_parsed_fields_do_not_reparse_json(spark, small_folder, final_plan):
    readings_df = (
        Dataset(spark, small_folder)
        .feed_readings()
        .filter("unit = '%VWC' AND site_id IS NOT NULL")
    )
    assert final_plan(readings_df).count("from_json(") == 1


def test_skew_join_splits_hot_key_when_aggregate_is_too_large_to_broadcast(
    spark, final_plan, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "if(id % 20 > 0, 0, id) AS key", "id"
    )
    joined_df = join_skewed(
        skewed_df, skewed_df.groupBy("key").agg(F.max("id").alias("top")), ["key"]
    )
    assert "skew=true" in final_plan(
        joined_df.groupBy("key").agg(expr("sum(top - id)"))
    )
