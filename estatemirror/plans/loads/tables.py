"""Create the tables and load rows from sources other than the API."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemirror.functions.columns import map_lookup
from estatemirror.model.entities import ALL_TABLES, LINKS
from estatemirror.operators.constraints import violations, drop_duplicate_rows
from estatemirror.operators.frames import run_concurrently, union_all
from estatemirror.operators.upsert import LINEAGE_COLUMNS
from estatemirror.sources.dataset import Dataset
from estatemirror.storage.replica import Replica
from estatemirror.storage.scratch import new_scratch_path

DESCRIPTION_SCHEMA = (
    "table_name string, column_name string, ordinal int, data_type string, max_length int, "
    "required boolean, parent_table string, row_count bigint"
)


def create_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Create the four tables in ``output_dir``, load the deduplicated stored rows, and describe the result.

    Table creation is idempotent, since a deployment repeats it on every startup. It runs again after
    the load, so the returned row counts show that no data was lost.
    """
    replica = Replica(spark, output_dir or new_scratch_path(spark, "replica"))
    replica.create_tables()
    replica.replace(_deduplicate_tables(Dataset(spark, data_dir).tables()))
    reopened_replica = Replica(spark, replica.store.root)
    reopened_replica.create_tables()
    return describe_tables(reopened_replica)


def describe_tables(replica: Replica) -> DataFrame:
    """Return each column's type and constraints from the persisted schema, with its table's row count."""

    def describe_table(name: str) -> list[dict]:
        row_count = replica.count(name)
        return [
            {
                "table_name": name,
                "column_name": field.name,
                "ordinal": ordinal,
                "data_type": field.dataType.simpleString(),
                "max_length": field.metadata.get("max_length"),
                "required": field.metadata.get("required", False),
                "parent_table": field.metadata.get("parent_table"),
                "row_count": row_count,
            }
            for ordinal, field in enumerate(
                replica.store.read(name).drop(*LINEAGE_COLUMNS).schema, start=1
            )
        ]

    columns = [
        column
        for table in run_concurrently(describe_table, replica.specs)
        for column in table
    ]
    return replica.spark.createDataFrame(
        pa.Table.from_pylist(columns), DESCRIPTION_SCHEMA
    )


def write_validated(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Copy each stored table to a replica in ``output_dir`` only if it satisfies its constraints.

    Validation covers id uniqueness, required columns and maximum lengths. A rejected or empty table
    leaves its existing copy unchanged. Constraint violations are published as ``violations``.
    Returns the validation result for each table.
    """
    tables = Dataset(spark, data_dir).tables()
    replica = Replica(spark, output_dir or new_scratch_path(spark, "replica"))
    replica.store.publish(
        {
            "violations": union_all(
                violations(tables[spec.name], spec) for spec in ALL_TABLES
            )
        }
    )
    violations_by_table = dict(
        replica.store.read("violations", "table_name string")
        .groupBy("table_name")
        .count()
        .collect()
    )
    replica.replace(
        {
            name: df
            for name, df in tables.items()
            if name not in violations_by_table and not df.isEmpty()
        }
    )
    row_counts = union_all(
        replica.read(name).selectExpr(
            f"'{name}' AS table_name", "count(*) AS rows_after"
        )
        for name in tables
    )
    violation_count = F.coalesce(
        map_lookup(F.col("table_name"), violations_by_table), F.lit(0)
    ).cast("bigint")
    return row_counts.select(
        "table_name",
        violation_count.alias("violations"),
        (violation_count == 0).alias("accepted"),
        "rows_after",
    )


def _deduplicate_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    def deduplicate(name: str) -> DataFrame:
        # The links table never had a primary key, so duplicates are expected and the id count check is skipped.
        return (
            tables[name].distinct()
            if name == LINKS.name
            else drop_duplicate_rows(tables[name])
        )

    return dict(zip(tables, run_concurrently(deduplicate, tables)))
