"""Delete jobs that enforce foreign key constraints.

Each job operates on a replica of the stored tables in ``output_dir`` (a new scratch directory by
default) and updates all affected tables in one commit.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemirror.functions.columns import is_true
from estatemirror.model.entities import ACCOUNTS, LINKS, OBJEKTS, UNITS
from estatemirror.operators.deletes import (
    find_blocking_references,
    cascade,
    apply_deletes,
)
from estatemirror.operators.frames import union_all
from estatemirror.operators.joins import skew_safe_join, join_parent
from estatemirror.sources.dataset import Dataset
from estatemirror.sources.records import explode_records
from estatemirror.storage.replica import Replica
from estatemirror.storage.scratch import materialize, materialize_with_counts

logger = logging.getLogger(__name__)


def delete_cascade(
    spark: SparkSession,
    data_dir: str,
    *,
    where: str = "verwaltungsstatus__c = 'ended'",
    output_dir: str | None = None,
) -> DataFrame:
    """Delete the buildings matching ``where``, their units, and every ownership link to either.

    Returns each deleted id with its ``cause``: ``chosen``, ``building`` or ``unit``.
    """
    replica = Dataset(spark, data_dir).working_copy(output_dir, [OBJEKTS, UNITS, LINKS])
    tables = _tables(replica)
    ids_to_delete = cascade(tables, {"objekts": tables["objekts"].where(where)})
    replica.replace(apply_deletes(tables, ids_to_delete))
    cause_sql = "CASE via WHEN 'objekts' THEN 'building' WHEN 'units' THEN 'unit' ELSE 'chosen' END AS cause"
    return union_all(
        ids.selectExpr(f"'{name}' AS table_name", "id", cause_sql)
        for name, ids in ids_to_delete.items()
    )


def delete_blockers(
    spark: SparkSession,
    data_dir: str,
    *,
    where: str = "account_source = 'Import'",
    output_dir: str | None = None,
) -> DataFrame:
    """Delete the accounts matching ``where``, unless a remaining row references any of them.

    Returns the rows and columns that block the delete. The delete is applied only if there are none.
    """
    replica = Dataset(spark, data_dir).working_copy(
        output_dir, [ACCOUNTS, OBJEKTS, LINKS]
    )
    tables = _tables(replica)
    delete_condition = is_true(F.expr(where))
    remaining = {"accounts": tables["accounts"].where(~delete_condition)}
    blocking_refs = find_blocking_references(
        tables | remaining, "accounts", tables["accounts"].where(delete_condition)
    ).distinct()
    blocking_refs, counts = materialize_with_counts(blocking_refs, rows=F.lit(True))
    if counts["rows"]:
        logger.warning(
            "No account was deleted: %d keys still point to the chosen ones",
            counts["rows"],
        )
    else:
        replica.replace(remaining)
    return blocking_refs.withColumnRenamed("parent_key", "account_id")


def reset_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Truncate units, buildings and accounts in that order, and return row counts before and after.

    Deletes cascade from units and buildings to their links. A link with neither is kept, and if it
    references an account, accounts are not truncated; ``blocking_rows`` counts such links.
    """
    replica = Dataset(spark, data_dir).working_copy(output_dir)
    tables_before = _tables(replica)
    links = tables_before[LINKS.name]
    for foreign_key in (fk for fk in LINKS.foreign_keys if fk.cascade):
        links = join_parent(
            links, foreign_key.name, tables_before[foreign_key.parent], "anti"
        )
    replica.replace(
        {
            "units": tables_before["units"].limit(0),
            "objekts": tables_before["objekts"].limit(0),
            LINKS.name: links,
        }
    )

    blocking_count = find_blocking_references(
        {LINKS.name: replica.read(LINKS.name)}, "accounts", tables_before["accounts"]
    ).count()
    if blocking_count:
        logger.warning(
            "The accounts were not emptied: %d ownership links still point to them",
            blocking_count,
        )
    else:
        replica.replace({"accounts": tables_before["accounts"].limit(0)})

    def get_row_counts(name: str) -> DataFrame:
        before_and_after = (
            tables_before[name]
            .selectExpr("true AS old")
            .union(replica.read(name).selectExpr("false"))
        )
        return before_and_after.selectExpr(
            f"'{name}' AS table_name",
            "count_if(old) AS rows_before",
            "count_if(NOT old) AS rows_after",
            f"{blocking_count if name == 'accounts' else 0}L AS blocking_rows",
        )

    return union_all(map(get_row_counts, tables_before))


def propagate_source_deletes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Delete stored rows whose latest landed record is a tombstone. The sync itself never deletes them.

    Returns each such id as ``deleted`` and its dependent rows as ``cascaded``. An account is kept and
    reported as ``blocked`` if a remaining building or link, or any other stored account, references it.
    """
    dataset = Dataset(spark, data_dir)
    replica = dataset.working_copy(output_dir)
    tables = _tables(replica)
    tombstones = materialize(
        explode_records(dataset["api_pages"], fields=())
        .groupBy("table_name", F.col("source_id").alias("id"))
        .agg(F.expr("max_by(deleted, struct(page_id, position)) AS deleted"))
        .where("deleted")
    )
    tombstoned_ids = {
        name: join_parent(
            df.select("id"), "id", tombstones.where(F.col("table_name") == name), "semi"
        )
        for name, df in tables.items()
    }
    tombstoned_accounts = materialize(tombstoned_ids.pop("accounts"))
    ids_to_delete = cascade(tables, tombstoned_ids)
    blocking_refs = find_blocking_references(
        apply_deletes(tables, ids_to_delete), "accounts", tombstoned_accounts
    )
    blocking_refs = blocking_refs.selectExpr(
        "parent_key AS id", "'blocked' AS outcome"
    ).distinct()
    account_outcomes = materialize(
        skew_safe_join(tombstoned_accounts, blocking_refs, "id").fillna(
            "deleted", "outcome"
        )
    )
    replica.replace(
        apply_deletes(
            tables,
            ids_to_delete | {"accounts": account_outcomes.where("outcome = 'deleted'")},
        )
    )

    outcome_sql = "IF(via IS NULL, 'deleted', 'cascaded') AS outcome"
    outcomes = {
        name: ids.selectExpr("id", outcome_sql) for name, ids in ids_to_delete.items()
    } | {"accounts": account_outcomes}
    return union_all(
        ids.selectExpr(f"'{name}' AS table_name", "id", "outcome")
        for name, ids in outcomes.items()
    )


def _tables(replica: Replica) -> dict[str, DataFrame]:
    return {name: replica.read(name, lineage=True) for name in replica.specs}
