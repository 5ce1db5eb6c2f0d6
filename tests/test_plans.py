"""Physical plans stay inside the JVM and avoid pairwise blow-ups."""

import contextlib
import io
import re

import pytest

from haulwise.plans import queries


def plan_of(df):
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_dimension_joins_broadcast(spark, data_dir):
    plan = plan_of(queries.cost_per_km_view(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = queries.on_time_view(spark, f"{data_dir}/sf0.001")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,delivered)" in plan
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("volume_m3" not in line for line in read_schemas)


def test_broadcast_only_within_the_row_bound(spark):
    from haulwise.functions.joins import BROADCAST_ROW_LIMIT, broadcast_within

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        hinted = big.join(broadcast_within(small, 10), "k")
        unhinted = big.join(broadcast_within(small, BROADCAST_ROW_LIMIT + 1), "k")
        assert "BroadcastHashJoin" in plan_of(hinted)
        assert "BroadcastHashJoin" not in plan_of(unhinted)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_single_checks_read_only_what_they_need(spark, data_dir):
    negative = plan_of(queries.dq_negative_cost(spark, f"{data_dir}/sf0.001"))
    assert "hashpartitioning" not in negative
    missing = plan_of(queries.dq_missing_cost(spark, f"{data_dir}/sf0.001"))
    assert "delays.parquet" not in missing and "costs.parquet" in missing


def test_ids_shuffle_only_the_counts_of_partitions(spark, data_dir):
    plan = plan_of(queries.assign_load_ids(spark, f"{data_dir}/sf0.001"))
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning", plan)
    assert [re.sub(r"#\d+L?", "", columns) for columns in shuffled] == ["_part, count"]


def test_clean_audit_starts_from_stored_tables(spark, data_dir):
    plan = plan_of(queries.audit_clean_quality(spark, f"{data_dir}/sf0.001"))
    assert "sf0.001" not in plan and "audit_clean_quality" in plan
