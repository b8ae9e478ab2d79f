"""Refresh insert-only columns without truncating the tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemirror.model.entities import SYNCED_TABLES
from estatemirror.model.spec import PRIMARY_KEY, TableSpec
from estatemirror.operators.conform import typed_column_exprs, get_valid_records
from estatemirror.operators.constraints import unpivot_foreign_keys, unresolved
from estatemirror.operators.frames import run_concurrently
from estatemirror.plans.loads.overview import overview
from estatemirror.sources.dataset import Dataset
from estatemirror.storage.scratch import materialize


def repair_stored_rows(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update every loaded column of accounts, buildings and units from the latest valid source record.

    No rows are inserted or deleted, so ownership links keep their parents, which a reset cannot guarantee.
    The three tables are updated atomically in a replica in ``output_dir``. Returns every row after the
    repair, with its ``changed_columns`` count and its ``outcome``:

    * ``unseen``: no valid source record has its id;
    * ``ahead``: it was modified after its latest source record;
    * ``current``: it already matches that record;
    * ``blocked``: the record would set a foreign key that references a missing row;
    * ``repaired``: it was overwritten with the record's values, including nulls. Only these rows change.
    """
    dataset = Dataset(spark, data_dir)
    replica = dataset.working_copy(output_dir, SYNCED_TABLES)
    pages = dataset["api_pages"]
    stored_tables = {name: replica.read(name, lineage=True) for name in replica.specs}
    outcome_dfs = run_concurrently(
        lambda spec: materialize(_compute_repair_outcomes(spec, stored_tables, pages)),
        SYNCED_TABLES,
    )
    outcomes_by_table = dict(zip(replica.specs, outcome_dfs))
    replica.replace(
        {
            name: _apply_repairs(spec, stored_tables[name], outcomes_by_table[name])
            for name, spec in replica.specs.items()
        }
    )

    outcome = F.expr("coalesce(outcome, 'unseen') AS outcome")
    changed_count = F.expr("IF(outcome = 'repaired', differing, 0)")
    tables = {
        name: replica.read(name).join(outcomes_by_table[name], PRIMARY_KEY, "left")
        for name in replica.specs
    }
    return overview(tables, outcome, changed_count.alias("changed_columns")).select(
        "table_name",
        PRIMARY_KEY,
        "outcome",
        "changed_columns",
        "name",
        "last_modified_date",
        "parent_key",
        "amount",
    )


def _compute_repair_outcomes(
    spec: TableSpec, stored_tables: Mapping[str, DataFrame], pages: DataFrame
) -> DataFrame:
    """Return the ``outcome`` of each stored row that has a source record, plus that ``source`` if they differ."""
    column_names = [column.name for column in spec.loaded]
    foreign_keys = [key for key in spec.foreign_keys if key.source]
    records = get_valid_records(pages, [spec]).selectExpr(
        "page_id", "position", *typed_column_exprs(spec, column_names)
    )
    latest_record = F.max_by(
        F.struct(*column_names), F.struct("last_modified_date", "page_id", "position")
    )
    diff_flags_sql = ", ".join(f"NOT source.{name} <=> {name}" for name in column_names)
    joined = stored_tables[spec.name].join(
        records.groupBy(PRIMARY_KEY).agg(latest_record.alias("source")), PRIMARY_KEY
    )
    with_diff_count = joined.withColumn(
        "differing", F.expr(f"size(array_remove(array({diff_flags_sql}), false))")
    )
    diffs = materialize(
        with_diff_count.selectExpr(
            PRIMARY_KEY,
            "differing",
            "last_modified_date > source.last_modified_date AS ahead",
            "IF(differing > 0, source, NULL) AS source",
            *[
                f"nullif(source.{key.name}, {key.name}) AS {key.name}"
                for key in foreign_keys
            ],
        )
    )
    parents = {key.parent: stored_tables[key.parent] for key in foreign_keys}
    blocked = unresolved(
        unpivot_foreign_keys(diffs, foreign_keys, PRIMARY_KEY), parents
    ).selectExpr(PRIMARY_KEY, "true AS blocked")
    outcome_sql = """CASE
        WHEN ahead THEN 'ahead'
        WHEN differing = 0 THEN 'current'
        WHEN blocked THEN 'blocked'
        ELSE 'repaired'
    END AS outcome"""
    return diffs.join(blocked.distinct(), PRIMARY_KEY, "left").selectExpr(
        PRIMARY_KEY, outcome_sql, "differing", "source"
    )


def _apply_repairs(
    spec: TableSpec, stored_df: DataFrame, outcomes: DataFrame
) -> DataFrame:
    updates = outcomes.where("outcome = 'repaired'").select(PRIMARY_KEY, "source")
    update_exprs = {
        name: F.expr(f"nvl2(source, source.{name}, {name})")
        for name in (column.name for column in spec.loaded)
    }
    return (
        stored_df.join(updates, PRIMARY_KEY, "left")
        .withColumns(update_exprs)
        .drop("source")
    )
