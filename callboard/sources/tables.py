"""Table declarations and readers.

A table is declared once (name, file name, columns and types, expected row
count, columns that must not be null and columns that must not repeat) and is
read with that schema: never by inference.  Declarations come either from the
built-in defaults below or from a ``table_specs`` table holding one row per
dataset.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared type names used by table specs and the Spark type each maps to.
TYPE_NAMES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
}

NUMERIC_TYPE_NAMES = ("bigint", "int", "double")
INTEGER_TYPE_NAMES = ("bigint", "int")


@dataclass(frozen=True)
class TableSpec:
    """The declaration of one loaded table."""

    dataset: str
    file_name: str
    column_names: tuple[str, ...]
    column_types: tuple[str, ...]
    expected_rows: int | None = None
    not_null_columns: tuple[str, ...] = ()
    distinct_columns: tuple[str, ...] = ()
    description: str = ""
    read_options: dict = field(default_factory=lambda: {"header": "true"})

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(n, TYPE_NAMES[t], True)
                for n, t in zip(self.column_names, self.column_types)
            ]
        )

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{n}` {t}" for n, t in zip(self.column_names, self.column_types))

    def numeric_columns(self) -> list[str]:
        return [n for n, t in zip(self.column_names, self.column_types) if t in NUMERIC_TYPE_NAMES]


# The three tables of the sales team, as the loader declares them by default.
STAFF = TableSpec(
    dataset="staff",
    file_name="dataset_two.csv",
    column_names=("id", "name", "address", "sales_amount"),
    column_types=("bigint", "string", "string", "double"),
    expected_rows=1000,
    not_null_columns=("id",),
    distinct_columns=("id",),
    description="Employees: name, postal address and sales amount.",
)
CALL_AREAS = TableSpec(
    dataset="call_areas",
    file_name="dataset_one.csv",
    column_names=("id", "area", "calls_made", "calls_successful"),
    column_types=("bigint", "string", "int", "int"),
    expected_rows=1000,
    not_null_columns=("id",),
    distinct_columns=("id",),
    description="Department of each employee with calls made and calls that ended in a sale.",
)
DEALS = TableSpec(
    dataset="deals",
    file_name="dataset_three.csv",
    column_names=(
        "id",
        "caller_id",
        "company",
        "recipient",
        "age",
        "country",
        "product_sold",
        "quantity",
    ),
    column_types=("bigint", "bigint", "string", "string", "int", "string", "string", "int"),
    expected_rows=10000,
    not_null_columns=("id",),
    distinct_columns=("id",),
    description="Deals: called company and its country, recipient, product and units sold.",
)
DEFAULT_SPECS = {s.dataset: s for s in (STAFF, CALL_AREAS, DEALS)}


def spec_from_row(row) -> TableSpec:
    """Build a declaration from one ``table_specs`` row."""
    return TableSpec(
        dataset=row["dataset"],
        file_name=row["file_name"],
        column_names=tuple(row["column_names"]),
        column_types=tuple(row["column_types"]),
        expected_rows=row["expected_rows"],
        not_null_columns=tuple(row["not_null_columns"] or ()),
        distinct_columns=tuple(row["distinct_columns"] or ()),
        description=row["description"] or "",
    )


def specs_from_table(table_specs: DataFrame) -> dict[str, TableSpec]:
    """Declarations from a ``table_specs`` DataFrame.

    The table holds one small row per dataset (metadata, not data), so it is
    collected to the driver to build column expressions.
    """
    return {r["dataset"]: spec_from_row(r) for r in table_specs.collect()}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the Parquet tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def staff(self) -> DataFrame:
        return self["staff"]

    @property
    def call_areas(self) -> DataFrame:
        return self["call_areas"]

    @property
    def deals(self) -> DataFrame:
        return self["deals"]

    @property
    def csv_landing(self) -> DataFrame:
        return self["csv_landing"]

    @property
    def table_specs(self) -> DataFrame:
        return self["table_specs"]

    def specs(self) -> dict[str, TableSpec]:
        return specs_from_table(self.table_specs)


def read_declared_csv(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Read a CSV file or folder with the declared schema.

    Fields bind by position; the header line is skipped and its names are not
    used.  An unparsable field becomes null and its row is kept.  A missing
    path raises at once.
    """
    options = dict(spec.read_options)
    options.setdefault("header", "true")
    options.setdefault("mode", "PERMISSIVE")
    options.setdefault("enforceSchema", "true")
    options.setdefault("escape", '"')  # a quote within a quoted field is doubled
    return spark.read.options(**options).schema(spec.schema).csv(path)


def resolve_table_paths(
    base: str, specs: dict[str, TableSpec], overrides: dict[str, str] | None = None
) -> dict[str, str]:
    """Path of each declared table: ``<base>/<file_name>`` unless overridden.

    An override replaces folder and file name for its own table only.
    """
    overrides = overrides or {}
    unknown = set(overrides) - set(specs)
    if unknown:
        raise KeyError(f"path override for undeclared tables: {sorted(unknown)}")
    return {
        name: overrides.get(name) or f"{base.rstrip('/')}/{spec.file_name}"
        for name, spec in specs.items()
    }


def load_declared_tables(
    spark: SparkSession,
    base: str,
    specs: dict[str, TableSpec] | None = None,
    overrides: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Declare one lazy CSV scan per table; no rows are read here."""
    specs = specs or DEFAULT_SPECS
    paths = resolve_table_paths(base, specs, overrides)
    return {name: read_declared_csv(spark, specs[name], paths[name]) for name in specs}


def loaded_table_counts(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """One row per declared table: dataset, rows read, declared columns."""
    parts = [
        tables[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "rows", F.lit(len(spec.column_names)).alias("columns")
        )
        for name, spec in specs.items()
    ]
    return reduce(DataFrame.unionByName, parts)
