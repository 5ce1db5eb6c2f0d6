"""Jobs that build stored layers: raw, constrained, clean, report snapshot and dashboard.

Each job writes a new committed version below its base folder (see
:mod:`haulwise.sources.layers`) and returns a small DataFrame read back from
what it stored. By default the base folder lies in the cluster's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from haulwise.model import Model, load_model
from haulwise.operators import cleansing as C
from haulwise.operators import reports as R
from haulwise.operators import views as V
from haulwise.operators.constraints import count_outcomes, judge_model
from haulwise.operators.forecast import forecast_ets
from haulwise.operators.incremental import MonthlyFigures
from haulwise.sources import layers
from haulwise.sources.io import LOAD_TIME_COLUMN, new_run_dir, register_views, shared_dir
from haulwise.sources.schemas import TABLES

VIEW_OBJECTS = ("vw_cost_per_km", "vw_on_time_rate", "vw_monthly_trends", "vw_kpi_summary")


def _base(spark: SparkSession, name: str, base: str | None) -> str:
    return base or f"{shared_dir(spark)}/haulwise/{name}"


def _stored_model(spark: SparkSession, version: str) -> Model:
    return layers.read_model(spark, version)


def ingest_raw(spark: SparkSession, root: str, base: str | None = None,
               fmt: str = "parquet") -> str:
    """Load the five raw tables with their declared schemas and store them.

    No row is rejected or repaired; costs gain ``total_cost``. Returns the
    committed version folder.
    """
    m = load_model(spark, root, fmt)
    objects = dict(m.tables())
    objects["costs"] = C.with_total_cost(m.costs)
    return layers.write_objects(spark, _base(spark, "raw", base), objects, described=TABLES)


def ingest_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the typed raw layer; one row per table with the rows written."""
    version = ingest_raw(spark, root)
    return layers.manifest(spark, version).withColumnRenamed("object_name", "table_name")


def write_clean(spark: SparkSession, raw: Model, base: str | None = None) -> str:
    """Cleanse ``raw`` and store the five clean tables as a new version."""
    clean = C.cleanse(raw)
    objects = dict(clean.tables())
    objects["costs"] = C.with_total_cost(clean.costs)
    return layers.write_objects(spark, _base(spark, "clean", base), objects, described=TABLES)


def stored_clean_model(spark: SparkSession, raw: Model, base: str | None = None) -> Model:
    """Cleanse ``raw``, store the clean layer, and return it read back."""
    return _stored_model(spark, write_clean(spark, raw, base))


def cleanse_model(spark: SparkSession, root: str) -> DataFrame:
    """Repair the raw tables in their fixed order, store the clean layer, and
    report what remains (read back from the stored tables)."""
    version = write_clean(spark, load_model(spark, root))
    return C.cleansing_summary(_stored_model(spark, version))


def refresh_snapshot(spark: SparkSession, raw: Model, base: str | None = None) -> str:
    """Full refresh: cleanse, store the clean tables, derive the four views
    from the stored clean tables, and commit all nine objects as one version.

    The views read the clean tables just stored in the same version, so the
    cleansing runs once and every view plan starts from Parquet scans.
    """
    path = layers.new_version(_base(spark, "snapshot", base))
    clean = C.cleanse(raw)
    tables = dict(clean.tables())
    tables["costs"] = C.with_total_cost(clean.costs)
    counts = layers.write_all(path, tables, described=TABLES)
    stored = _stored_model(spark, path)
    views = {
        "vw_cost_per_km": V.cost_per_km(stored),
        "vw_on_time_rate": V.on_time(stored),
        "vw_monthly_trends": V.monthly_trends(stored),
        "vw_kpi_summary": V.kpi_summary(stored),
    }
    counts.update(layers.write_all(path, views))
    return layers.commit(spark, path, counts)


def open_snapshot(spark: SparkSession, base: str | None = None,
                  version: str | None = None) -> dict[str, DataFrame]:
    """A committed snapshot's nine objects, registered by name: ``version``
    when given, else the newest committed one below ``base``."""
    version = version or layers.latest_version(spark, _base(spark, "snapshot", base))
    if version is None:
        raise FileNotFoundError("no committed report snapshot yet")
    objects = {t: layers.read_object(spark, version, t) for t in TABLES + VIEW_OBJECTS}
    model = Model(**{t: objects[t].drop("total_cost") if t == "costs" else objects[t]
                     for t in TABLES})
    register_views(model, {v: objects[v] for v in VIEW_OBJECTS})
    return objects


def import_snapshot(spark: SparkSession, source: str | Model, base: str | None = None,
                    jdbc_properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Full import or refresh of the nine reporting objects.

    ``source`` is a folder of raw table files, a ``jdbc:`` URL (read with
    :func:`haulwise.sources.io.load_model_jdbc` and ``jdbc_properties``), or a
    :class:`Model`. Returns the committed objects, registered by name.
    """
    if isinstance(source, Model):
        raw = source
    elif source.startswith("jdbc:"):
        from haulwise.sources.io import load_model_jdbc

        raw = load_model_jdbc(spark, source, jdbc_properties or {})
    else:
        raw = load_model(spark, source)
    return open_snapshot(spark, version=refresh_snapshot(spark, raw, base))


def refresh_report_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the reporting snapshot; one row per stored object."""
    version = refresh_snapshot(spark, load_model(spark, root))
    open_snapshot(spark, version=version)
    return layers.manifest(spark, version).select(
        "object_name", F.col("row_count").cast("bigint"))


def load_constrained(spark: SparkSession, raw: Model, base: str | None = None) -> tuple[str, DataFrame]:
    """Store the rows that satisfy all declared constraints, costs with their total, and
    those that don't, with reason and number of copies, as TABLE_rejected.

    Returns the new version, which takes the place of earlier ones, and the counts of
    :func:`haulwise.operators.constraints.count_outcomes`.
    """
    judged = judge_model(raw)
    objects = {}
    for name, df in judged.items():
        objects[name] = df.where("outcome = 'loaded'").drop("copies", "outcome", "reason")
        objects[f"{name}_rejected"] = df.where("outcome <> 'loaded'")
    objects["costs"] = C.with_total_cost(objects["costs"])
    return layers.write_objects(spark, _base(spark, "constrained", base), objects, described=TABLES), count_outcomes(judged)


def load_with_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Load what the declared constraints allow and set the rest aside; one row per table."""
    return load_constrained(spark, load_model(spark, root))[1]


SNAPSHOT_DATES = tuple(dt.date(year, 1, 1) for year in (2023, 2024, 2025, 2026))
KEPT_VERSIONS = 2


def loaded_before(m: Model, date: dt.date) -> Model:
    """The model as it stood on ``date``: the rows loaded earlier."""
    return Model(**{name: df.where(F.col(LOAD_TIME_COLUMN[name]) < F.lit(date)) for name, df in m.tables().items()})


def first_copies(df: DataFrame, key: str, loaded: str) -> DataFrame:
    """Each key once, as the copy loaded first. Those loaded before any date are then
    each key known by that date once."""
    rest = [c for c in df.columns if c not in (key, loaded)]
    first = F.min(F.struct(F.col(loaded).isNull().alias("_unknown"), loaded, *rest)).alias("_first")
    return df.groupBy(key).agg(first).select(*[key if c == key else f"_first.{c}" for c in df.columns])


def keep_versions(spark: SparkSession, raw: Model, dates: Sequence[dt.date], newest: int, base: str | None = None) -> layers.VersionSeries:
    """Store the clean tables as they stood on each date, then remove all but the newest versions.

    Copies of shipments are dropped once for all dates, as that takes longer than the repairs."""
    series = layers.VersionSeries(spark, base or new_run_dir(spark, "versions"))
    with series.at_hand("shipments", first_copies(raw.shipments, "shipment_id", LOAD_TIME_COLUMN["shipments"])) as shipments:
        for date in dates:
            clean = C.cleanse(loaded_before(raw.with_tables(shipments=shipments), date), shipments_once=True)
            series.write(date, clean.tables() | {"costs": C.with_total_cost(clean.costs)}, described=TABLES)
    series.retain(newest)
    return series


def retain_snapshot_versions(spark: SparkSession, root: str) -> DataFrame:
    """Four yearly versions of the clean tables, of which the newest two are kept."""
    kept = keep_versions(spark, load_model(spark, root), SNAPSHOT_DATES, KEPT_VERSIONS).contents()
    return kept.withColumnRenamed("object_name", "table_name")


SECOND_LOAD = dt.datetime(2025, 7, 1)


def load_in_two_parts(figures: MonthlyFigures, m: Model, split: dt.datetime) -> DataFrame:
    """Load what arrived before ``split``, then the rest; returns what the rest changed."""
    facts = {name: (df, F.coalesce(F.col(LOAD_TIME_COLUMN[name]) < F.lit(split), F.lit(False)))
             for name, df in m.tables().items() if name in ("shipments", "costs", "delays")}
    figures.load(**{name: df.where(early) for name, (df, early) in facts.items()})
    return figures.load(**{name: df.where(~early) for name, (df, early) in facts.items()})


def incremental_monthly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Monthly carrier figures that the second half of 2025's arrivals changed, before and after."""
    figures = MonthlyFigures(spark, new_run_dir(spark, "monthly_figures"))
    return load_in_two_parts(figures, load_model(spark, root), SECOND_LOAD)


# The report's visuals, and the column that names each one's rows.
VISUALS = {
    R.cost_overview: None, R.cost_by_carrier: "carrier_name", R.monthly_cost_trend: "month",
    R.delivery_overview: None, R.on_time_by_carrier: "carrier_name", R.delay_breakdown: "delay_reason", R.delay_share: "delay_reason",
}


def as_figures(visual: str, df: DataFrame, label: str | None) -> DataFrame:
    """One row (visual, label, measure, value) for every number of a visual's table."""
    numbers = [f.name for f in df.schema if isinstance(f.dataType, NumericType) and f.name != "carrier_id"]
    figures = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numbers])
    name = F.col(label).cast("string") if label else F.lit(None).cast("string")
    return df.select(F.lit(visual).alias("visual"), name.alias("label"), F.inline(figures))


def publish(spark: SparkSession, root: str, base: str | None = None) -> str:
    """Build both report pages: store the raw layer, the clean layer made from it, and
    then, as one version, each visual's table and the cost trend's forecast, computed
    from the stored clean layer. Returns that version."""
    raw = _stored_model(spark, ingest_raw(spark, root, base and f"{base}/raw"))
    clean = stored_clean_model(spark, raw, base and f"{base}/clean")
    objects = {visual.__name__: visual(clean) for visual in VISUALS}
    trend = objects["monthly_cost_trend"].withColumnRenamed("total_cost", "value")
    objects["monthly_cost_forecast"] = forecast_ets(trend, [], 6)
    return layers.write_objects(spark, _base(spark, "dashboard", base and f"{base}/dashboard"), objects)


def publish_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Every figure of both report pages, from the raw tables on."""
    version = publish(spark, root)
    return reduce(DataFrame.unionByName, [
        as_figures(visual.__name__, layers.read_object(spark, version, visual.__name__), label) for visual, label in VISUALS.items()])
