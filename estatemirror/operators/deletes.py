"""Relational delete semantics: cascade along cascading foreign keys, restrict on all others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatemirror.model.entities import ALL_TABLES
from estatemirror.model.spec import PRIMARY_KEY, TableSpec
from estatemirror.operators.constraints import unpivot_foreign_keys
from estatemirror.operators.frames import union_all
from estatemirror.operators.joins import skew_safe_join, join_parent
from estatemirror.storage.scratch import materialize


def cascade(
    tables: Mapping[str, DataFrame],
    requested_deletes: Mapping[str, DataFrame],
    specs: Sequence[TableSpec] = ALL_TABLES,
) -> dict[str, DataFrame]:
    """Return, per table, every ``id`` to delete for ``requested_deletes``, including cascaded deletes.

    ``via`` is null for a directly requested row. Otherwise it is the parent table the delete cascaded
    from, the first in ``specs`` if there are several. ``specs`` must list parents before their children.
    """
    table_ranks = {spec.name: index for index, spec in enumerate(specs)}
    ids_to_delete: dict[str, DataFrame] = {}
    for spec in (spec for spec in specs if spec.name in tables):
        delete_dfs = [
            join_parent(
                tables[spec.name], fk.name, ids_to_delete[fk.parent], "semi"
            ).selectExpr(PRIMARY_KEY, f"{table_ranks[fk.parent]} AS rank")
            for fk in spec.foreign_keys
            if fk.cascade and fk.parent in ids_to_delete
        ]
        if spec.name in requested_deletes:
            delete_dfs.append(
                requested_deletes[spec.name].selectExpr(PRIMARY_KEY, "-1 AS rank")
            )
        if delete_dfs:
            via_table = F.get(F.lit(list(table_ranks)), F.min("rank"))
            ids_to_delete[spec.name] = materialize(
                union_all(delete_dfs).groupBy(PRIMARY_KEY).agg(via_table.alias("via"))
            )
    return ids_to_delete


def apply_deletes(
    tables: Mapping[str, DataFrame], ids_to_delete: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the tables with all rows matching ``ids_to_delete`` removed, including duplicates."""
    return {
        name: (
            skew_safe_join(
                df, ids_to_delete[name].select(PRIMARY_KEY), PRIMARY_KEY, "anti"
            )
            if name in ids_to_delete
            else df
        )
        for name, df in tables.items()
    }


def find_blocking_references(
    tables: Mapping[str, DataFrame],
    parent_table: str,
    delete_ids_df: DataFrame,
    specs: Sequence[TableSpec] = ALL_TABLES,
) -> DataFrame:
    """Find the non-cascading foreign key references that block deleting ``delete_ids_df`` from ``parent_table``.

    Returns ``table_name``, ``id``, ``column_name`` and ``parent_key``, without deduplicating the
    referencing rows. A self-reference does not block a row's own deletion.
    """
    references_df = union_all(
        unpivot_foreign_keys(
            tables[spec.name],
            restricting_fks,
            f"'{spec.name}' AS table_name",
            PRIMARY_KEY,
        )
        for spec in specs
        if spec.name in tables
        and (
            restricting_fks := [
                fk
                for fk in spec.foreign_keys
                if fk.parent == parent_table and not fk.cascade
            ]
        )
    )
    non_self_references_df = references_df.where(
        f"table_name != parent_table OR {PRIMARY_KEY} != parent_key"
    ).drop("parent_table")
    return join_parent(non_self_references_df, "parent_key", delete_ids_df, "semi")
