"""Typed loads from other file formats keep every row and value."""

from oracle import rows_of

from haulwise.model import load_model
from haulwise.sources import io, schemas


def test_csv_and_json_loads_match_parquet(spark, data_dir, tmp_path):
    m = load_model(spark, f"{data_dir}/sf0.001")
    for name in ("carriers", "shipments", "costs"):
        df = m.tables()[name]
        csv_path, json_path = str(tmp_path / f"{name}_csv"), str(tmp_path / f"{name}_json")
        df.write.options(**io.CSV_OPTIONS).csv(csv_path)
        df.write.options(**io.JSON_OPTIONS).json(json_path)
        for fmt, path in (("csv", csv_path), ("json", json_path)):
            back = io.load_table(spark, name, path, fmt)
            assert back.dtypes == df.dtypes, (name, fmt)
            assert rows_of(back.collect()) == rows_of(df.collect()), (name, fmt)


def test_stale_total_in_a_feed_is_ignored(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    costs = load_model(spark, f"{data_dir}/sf0.001").costs
    path = str(tmp_path / "costs")
    costs.withColumn("total_cost", F.lit(0).cast("decimal(10,2)")).write.parquet(path)
    back = io.load_table(spark, "costs", path)
    assert back.columns == [c for c, _, _ in schemas.table_columns("costs")]
