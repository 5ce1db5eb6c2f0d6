import datetime as dt

from haulwise.model import load_model
from haulwise.plans import layers as L
from haulwise.sources import io, schemas


def test_snapshot_refresh_registers_nine_objects(spark, data_dir, tmp_path):
    base = str(tmp_path / "snapshot")
    L.refresh_snapshot(spark, load_model(spark, f"{data_dir}/sf0.001"), base)
    objects = L.open_snapshot(spark, base)
    assert set(objects) == set(schemas.TABLES) | set(L.VIEW_OBJECTS)
    assert spark.sql("SELECT count(*) FROM vw_kpi_summary").first()[0] == 1


def test_defaults_fill_only_omitted_columns(spark):
    df = spark.createDataFrame([(1, "x", None)], "carrier_id bigint, carrier_name string, "
                                                 "carrier_type string")
    as_of = dt.datetime(2024, 5, 1)
    row = io.apply_defaults(df, "carriers", as_of).first()
    assert row["is_active"] is True and row["created_at"] == as_of
    assert row["carrier_type"] is None


def test_assign_ids_is_consecutive_in_order(spark):
    df = spark.range(0, 1000).selectExpr("id * 7 % 1000 AS k")
    out = io.assign_ids(df, "new_id", ["k"], start=1, partitions=4).collect()
    assert sorted((r["k"], r["new_id"]) for r in out) == [(k, k + 1) for k in range(1000)]
