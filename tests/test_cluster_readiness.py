"""Tests for behavior the jobs rely on at scale: scan pruning, minimal shuffles, skew joins and shared scratch space."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from cohortflow import Studio, session
from cohortflow.config import LtvConfig
from cohortflow.operators import merge
from cohortflow.operators.campaigns import rename_campaigns
from cohortflow.operators.ordered import with_running_totals
from cohortflow.plans import app_events, lifetime_value, steps
from tests.support import days_ago, get_scanned_partitions, get_physical_plan


@pytest.fixture
def small_cluster(spark):
    """Return a session with automatic broadcast joins disabled and a 10 KB skewed-partition threshold."""
    test_session = spark.newSession()
    test_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    test_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    test_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    test_session.conf.set("spark.sql.shuffle.partitions", 64)
    return test_session


def make_skewed_campaign_df(spark):
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS campaign", "md5(string(id)) AS note"
    )


def test_cohort_revenue_needs_one_shuffle_and_no_join(spark, sample_dir):
    plan = get_physical_plan(lifetime_value.observed_horizons(spark, sample_dir))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "Join" not in plan
    assert (
        plan.count("GreaterThanOrEqual(install_date,2016-10-01)")
        == plan.count("EqualTo(source,Paid)")
        == 2
    )


def test_purchase_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(app_events.filter_valid_purchases(spark, sample_dir))
    assert "In(event_name, [Purchase Made,PurchaseMade])" in plan
    assert "campaign" not in re.search("ReadSchema: .*", plan).group()


def test_young_cohorts_push_down_date_filter_and_mature_cohorts_skip_benchmark_join(
    spark, sample_dir
):
    young_cohorts_plan = get_physical_plan(
        steps.project_young_cohorts(spark, sample_dir)
    )
    assert young_cohorts_plan.count("GreaterThan(install_date,2016-12-31)") == 2
    assert "Join" not in get_physical_plan(
        steps.project_mature_cohorts(spark, sample_dir)
    )


def test_table_scan_prunes_partitions_outside_date_window(spark, sample_dir):
    assert get_scanned_partitions(steps.scan_table(spark, sample_dir)) <= {
        str(days_ago(age)) for age in range(8)
    }


@pytest.mark.parametrize(
    "query", [app_events.cohort_blended_revenue, app_events.player_value_ledger]
)
def test_events_are_scanned_once(spark, sample_dir, query):
    assert get_physical_plan(query(spark, sample_dir)).count("app_events.parquet") == 1


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with session.ScratchDir(spark, "numbers") as scratch:
        file = Path(scratch.table(spark.range(1)).inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.parents[1].exists() and file.parents[2].exists()


def test_payload_body_is_parsed_once(spark, sample_dir):
    plan = get_physical_plan(steps.union_revenue_channels(spark, sample_dir))
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert "EqualTo(feed,revenue)" in plan


def test_rename_campaigns_uses_skew_join_when_aliases_cannot_be_broadcast(
    small_cluster,
):
    aliases_df = small_cluster.range(3000).selectExpr(
        "id AS alias_id",
        "if(id = 0, 'hot', string(id)) AS raw_name",
        "nullif(string(id % 2), '0') AS platform",
        "nullif(string(id % 5), '0') AS network",
        "'new' AS canonical_name",
    )
    summary_df = rename_campaigns(
        make_skewed_campaign_df(small_cluster), aliases_df
    ).agg(count_if(col("campaign") == "hot"), F.max("note"))
    assert summary_df.collect()[0][0] == 0
    assert "skew=true" in get_physical_plan(summary_df)


def test_upsert_uses_skew_join_for_hot_key_in_target_table(small_cluster):
    updates_df = small_cluster.range(1000).selectExpr(
        "if(id < 500, 'hot', string(-id)) AS campaign",
        "'revised' AS note",
        "id AS arrival",
    )
    latest_df = merge.deduplicate_arrivals(updates_df, ["campaign"], ["note"])
    merged_df = merge.upsert_measures(
        make_skewed_campaign_df(small_cluster), latest_df, ["campaign"], ["note"]
    )
    counts_df = merged_df.agg(count("*"), count_if(col("note") == "revised"))
    assert counts_df.collect() == [(90_500, 30_500)]
    assert "skew=true" in get_physical_plan(counts_df)


def test_running_totals_survive_executor_cache_loss(spark):
    ranked_df = with_running_totals(
        make_skewed_campaign_df(spark), ["campaign"], ["note"], {"position": lit(1)}
    )
    for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    assert ranked_df.agg(F.max("position")).collect() == [(30_000,)]


def test_scratch_data_is_written_to_session_checkpoint_dir(spark, tmp_path):
    test_session = spark.newSession()
    test_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    test_session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (file,) = session.materialize(
        test_session.range(0, 3, numPartitions=1), "numbers"
    ).inputFiles()
    assert str(tmp_path) in file


def test_invalid_studio_config_is_rejected_before_any_job_runs(tmp_path):
    invalid_config_path = tmp_path / "studio.toml"
    invalid_config_path.write_text(
        Path(session.__file__).with_name("studio.toml").read_text()
        + "\n[ltv]\nmature_days = 30\n"
    )
    with pytest.raises(TypeError, match="mature_days"):
        Studio.load(invalid_config_path)
    with pytest.raises(ValueError, match="benchmark_length"):
        LtvConfig(horizons=(7, 365))
