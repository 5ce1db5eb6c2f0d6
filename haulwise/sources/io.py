"""Reading, writing and registering the freight tables.

* :func:`load_table` is a typed bulk load (Parquet, CSV, JSON or ORC) with the
  declared schema; no row is rejected.
* :func:`apply_defaults` fills columns a feed omits, as the declared schema's
  defaults would.
* :func:`assign_ids` numbers rows consecutively in load order without pulling
  them through one task.
* :func:`load_model_jdbc` imports the five tables from a relational database
  with partitioned reads.
* :func:`shared_dir` resolves where jobs write: the cluster's shared
  ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulwise.model import Model
from haulwise.sources import schemas

# Defaults the declared schema supplies for omitted columns. The load time
# columns take the ``as_of`` literal of the load.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "carriers": {"is_active": True},
    "routes": {"route_type": "international"},
    "shipments": {"cargo_type": "general", "status": "in_transit"},
    "costs": {"toll_cost": 0, "other_cost": 0, "currency": "EUR"},
    "delays": {"delay_cost": 0},
}
# CSV feeds: a header line, padding kept (names may be padded on purpose),
# load times to the microsecond.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
JSON_OPTIONS = {"timestampNTZFormat": CSV_OPTIONS["timestampNTZFormat"]}
LOAD_TIME_COLUMN = {
    "carriers": "created_at", "routes": "created_at", "shipments": "created_at",
    "costs": "recorded_at", "delays": "reported_at",
}


def load_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
               defaults_as_of: dt.datetime | None = None) -> DataFrame:
    """Read one raw table with its declared schema, keeping every row.

    With ``defaults_as_of``, the time of the load, columns that the source lacks take
    the schema's defaults instead of NULL; which it has is read from the source.

    The schema is given to the reader, so no file footers are read to infer
    it. Only the declared columns are returned: a partition column added by
    a stored layer or a stale ``total_cost`` in a feed is ignored.
    """
    reader = spark.read.format(fmt).schema(schemas.schema(name))
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    elif fmt == "json":
        reader = reader.options(**JSON_OPTIONS)
    df = reader.load(path)
    if defaults_as_of is not None:
        options = CSV_OPTIONS if fmt == "csv" else {}
        found = set(spark.read.format(fmt).options(**options).load(path).columns)
        df = apply_defaults(df.select(*[c for c in df.columns if c in found]), name, defaults_as_of)
    return df.select(*[
        F.col(c).cast(t).alias(c) for c, t, _ in schemas.table_columns(name)
    ])


def apply_defaults(df: DataFrame, name: str, as_of: dt.datetime) -> DataFrame:
    """Add the columns a feed left out, with the schema's defaults.

    Only omitted columns are filled; a NULL sent explicitly stays NULL.
    Columns without a default become NULL.
    """
    present = set(df.columns)
    defaults = dict(COLUMN_DEFAULTS[name])
    defaults[LOAD_TIME_COLUMN[name]] = as_of
    cols = []
    for col, typ, _ in schemas.table_columns(name):
        if col in present:
            cols.append(F.col(col).cast(typ).alias(col))
        else:
            cols.append(F.lit(defaults.get(col)).cast(typ).alias(col))
    return df.select(*cols)


def complete_records(df: DataFrame, defaults: dict[str, Column], sent: str = "columns_sent",
                     always: tuple[str, ...] = ()) -> DataFrame:
    """Apply defaults record by record, where each names the columns it supplies.

    ``sent`` holds those names, compared ignoring case; null, unknown and repeated
    ones have no effect. A supplied column keeps its value, also NULL; any other takes
    its default, or NULL, whatever its cell holds. Columns in ``always`` are supplied
    by every record. ``sent`` itself is kept.
    """
    names = F.transform(F.coalesce(F.col(sent), F.array().cast("array<string>")), lambda n: F.lower(n))
    kept = {*always, sent}
    return df.withColumns({
        c: F.when(F.array_contains(names, c.lower()), F.col(c)).otherwise(
            defaults.get(c, F.lit(None)).cast(df.schema[c].dataType))
        for c in df.columns if c not in kept})


def assign_ids(df: DataFrame, id_col: str, order_by: list[str], start: int = 1,
               partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order.

    Rows are range-partitioned on the order, sorted, marked with their place in
    the partition and stored once with a reliable checkpoint in the shared
    folder: the range boundaries come from sampling, so counts and numbers must
    come from the same stored rows. Each place is then shifted by the row count
    of all earlier partitions; only those counts (one row per partition, a bound
    fixed by ``partitions``) are broadcast. ``order_by`` should be unique for a
    deterministic result.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The generated ids hold the partition above bit 33 and the place below it.
    ranged = checkpoint(df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
                        .withColumn("_at", F.monotonically_increasing_id()))
    placed = ranged.withColumns({"_part": F.shiftright("_at", 33),
                                 "_place": F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))})
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.col("_offset") + F.col("_place") + F.lit(start)).cast("bigint")
    ).drop("_at", "_part", "_place", "_offset")


def checkpoint(df: DataFrame) -> DataFrame:
    """Store ``df`` with a reliable checkpoint below the shared folder and
    return it with its lineage cut (survives lost executors)."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(df.sparkSession)}/haulwise/checkpoints")
    return df.checkpoint(eager=True)


def with_descriptions(df: DataFrame, name: str) -> DataFrame:
    """Attach the declared column descriptions as field metadata."""
    desc = {c: d for c, _, d in schemas.table_columns(name)}
    if name == "costs":
        desc["total_cost"] = schemas.TOTAL_COST_DESCRIPTION
    return df.select(*[
        F.col(c).alias(c, metadata={"comment": desc[c]}) if c in desc else F.col(c)
        for c in df.columns
    ])


def register_views(m: Model, views: dict[str, DataFrame] | None = None) -> None:
    """Make the tables and any views queryable by name with ``spark.sql``.

    Safe to repeat: each call replaces the earlier registration.
    """
    for name, df in m.tables().items():
        df.createOrReplaceTempView(name)
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)


def load_model_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
                    partitions: int = 8, tables: dict[str, str] | None = None) -> Model:
    """Import the five tables from a database over JDBC.

    Each table is read in ``partitions`` parallel slices of its key range, so
    no single connection carries a large table. ``tables`` maps our names to
    database table names when they differ.
    """
    tables = tables or {}
    out = {}
    for name in schemas.TABLES:
        db_table = tables.get(name, name)
        key = schemas.key_column(name)
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {db_table}) b",
            properties=properties,
        ).first()
        lo, hi = (bounds[0], bounds[1]) if bounds and bounds[0] is not None else (0, 0)
        df = spark.read.jdbc(
            url, db_table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
            numPartitions=partitions, properties=properties,
        )
        df = df.toDF(*[c.lower() for c in df.columns])
        out[name] = df.select(*[
            F.col(c).cast(t).alias(c) for c, t, _ in schemas.table_columns(name)
        ])
    return Model(**out)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and streaming progress below it, so every
    executor sees them and a lost executor loses nothing.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{shared_dir(spark)}/haulwise/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
