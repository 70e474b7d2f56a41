"""Typed scan of the studio's tables.

``load_tables`` returns a ``Tables`` bundle of lazily read DataFrames. Reading is pure metadata until an action
runs, and Catalyst prunes every scan to the columns and row groups a query needs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repsheet.sources.schemas import CATALOG_TABLES, RAW_SCHEMAS

# Largest catalog that joins may ship to every executor; above it they fall back to a shuffle join.
BROADCAST_MAX_ROWS = 1_000_000


@dataclass
class Tables:
    """The studio's tables as DataFrames, plus memoised size checks for catalog broadcasts."""

    members: DataFrame
    coaches: DataFrame
    staff: DataFrame
    products: DataFrame
    product_versions: DataFrame
    packs: DataFrame
    pack_items: DataFrame
    pack_versions: DataFrame
    charges: DataFrame
    payments: DataFrame
    trainings: DataFrame
    calendar_rows: DataFrame
    _row_counts: dict = field(default_factory=dict, repr=False, compare=False)

    @property
    def spark(self) -> SparkSession:
        return self.members.sparkSession

    def names(self) -> list[str]:
        return [f.name for f in fields(self) if not f.name.startswith("_")]

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.names()}

    def with_tables(self, **changed: DataFrame) -> "Tables":
        """A new bundle with some tables replaced (write operators return these)."""
        return replace(self, _row_counts={}, **changed)

    def is_small(self, name: str) -> bool:
        """Whether catalog table ``name`` may be sent to every executor. Its rows are counted once per bundle."""
        if name not in CATALOG_TABLES:
            raise ValueError(f"{name} is not a catalog table")
        if name not in self._row_counts:
            self._row_counts[name] = getattr(self, name).count()
        return self._row_counts[name] <= BROADCAST_MAX_ROWS

    def small(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """Catalog table ``name`` (or ``df`` derived from it and no larger) marked for broadcast if it is small.

        A catalog that outgrew ``BROADCAST_MAX_ROWS`` joins by shuffle.
        """
        target = getattr(self, name) if df is None else df
        return F.broadcast(target) if self.is_small(name) else target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system that the session reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def table_path(spark: SparkSession, location: str, name: str) -> str:
    """Path of one table below ``location``: ``<location>/<name>.parquet``, or the folder ``<name>`` that jobs write."""
    single, folder = os.path.join(location, f"{name}.parquet"), os.path.join(location, name)
    return folder if not path_exists(spark, single) and path_exists(spark, folder) else single


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(spark, location, name))


def load_tables(spark: SparkSession, location: str) -> Tables:
    """Read all twelve tables below ``location`` with their explicit schemas."""
    return Tables(**{name: read_table(spark, location, name) for name in RAW_SCHEMAS})


def tables_from(frames: dict[str, DataFrame], spark: SparkSession) -> Tables:
    """Build a bundle from DataFrames; missing tables are empty with the right schema."""
    full = {}
    for name, schema in RAW_SCHEMAS.items():
        df = frames.get(name)
        if df is None:
            df = spark.createDataFrame([], schema)
        else:
            df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        full[name] = df
    return Tables(**full)


def table_from_rows(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of table ``name`` from dicts; absent columns are NULL, values are cast to the schema."""
    from decimal import Decimal

    schema = RAW_SCHEMAS[name]
    money_cols = {f.name for f in schema.fields if f.dataType.typeName() == "decimal"}
    data = []
    for row in rows:
        values = []
        for f in schema.fields:
            v = row.get(f.name)
            if f.name in money_cols and v is not None and not isinstance(v, Decimal):
                v = Decimal(str(v))
            values.append(v)
        data.append(tuple(values))
    return spark.createDataFrame(data, schema)


def tables_from_rows(spark: SparkSession, rows: dict[str, list[dict]]) -> Tables:
    """A bundle from dicts per table; tables not given are empty."""
    return tables_from({name: table_from_rows(spark, name, r) for name, r in rows.items()}, spark)
