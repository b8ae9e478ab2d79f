"""Partial upsert: a new id inserts a full row, an existing id overwrites only the updatable columns.

Applying records sequentially leaves each row with the frozen columns of its first record and the
updatable columns of its last. This can be computed as an aggregation, so processing order is irrelevant.
Lineage columns track those two records, which makes the merge idempotent and allows changes to be
merged in any order and batching.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatemirror.model.spec import PRIMARY_KEY, TableSpec
from estatemirror.operators.joins import prefilter_by_batch_keys, skew_safe_join

# A stamp is the sequence key that orders records. ``epoch`` orders whole loads, and records within a
# load are in arrival order. ``run_id`` never affects the order; it is included for lookups only.
STAMP_TYPE = "struct<epoch: bigint, page_id: bigint, position: int, run_id: bigint>"

# The stamps of a row's first and last record. They are null for rows not loaded from any record.
LINEAGE_COLUMNS = ("first_stamp", "last_stamp")
LINEAGE_DDL = ", ".join(f"{name} {STAMP_TYPE}" for name in LINEAGE_COLUMNS)


def stamp(epoch: Column | int = 0) -> Column:
    """Build the ``stamp`` sequence key column for landed records."""
    return F.struct(
        F.lit(epoch).cast("bigint").alias("epoch"), "page_id", "position", "run_id"
    ).alias("stamp")


def deduplicate_changes(
    changes_df: DataFrame, spec: TableSpec, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate stamped, typed records to one row per id, with ``record_count`` and lineage columns.

    Records are partially aggregated map-side, so a heavily duplicated id is shuffled once per task.
    """
    return (
        changes_df.groupBy(*within, PRIMARY_KEY)
        .agg(
            F.count("*").alias("record_count"),
            F.expr(
                f"min_by(struct({', '.join([*spec.frozen, 'stamp AS first_stamp'])}), stamp) AS inserted"
            ),
            F.expr(
                f"max_by(struct({', '.join([*spec.updatable, 'stamp AS last_stamp'])}), stamp) AS updated"
            ),
        )
        .select(*within, "record_count", PRIMARY_KEY, "inserted.*", "updated.*")
    )


def upsert(target_df: DataFrame, changes_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge stamped, typed records into ``target_df``, returning the table's columns plus lineage.

    The wide target is joined only to the key, lineage and updatable columns of the changes. When those are
    small enough to broadcast, the target is streamed and only its rows with matching keys are shuffled.
    """
    if LINEAGE_COLUMNS[0] not in target_df.columns:
        target_df = target_df.withColumns(
            {name: F.lit(None).cast(STAMP_TYPE) for name in LINEAGE_COLUMNS}
        )

    # Most records are updates. Only those with a new id, or that precede the stored row, need all their columns.
    existing_df = prefilter_by_batch_keys(target_df, changes_df, PRIMARY_KEY)
    insert_records_df = skew_safe_join(
        changes_df, _to_merge_candidates(existing_df, spec), PRIMARY_KEY
    ).where("rival IS NULL OR stamp < rival.first_stamp")
    inserts_df = _apply_merge_candidate(
        deduplicate_changes(insert_records_df, spec, within=["rival"]), spec
    )
    combined_df = target_df.selectExpr(*spec.names, *LINEAGE_COLUMNS).unionByName(
        inserts_df
    )

    updates_df = _to_merge_candidates(
        deduplicate_changes(changes_df, spec.narrowed_to(spec.updatable)), spec
    )
    not_superseded = "NOT coalesce(rival.first_stamp < first_stamp, false)"
    return _apply_merge_candidate(
        combined_df.join(updates_df, PRIMARY_KEY, "left").where(not_superseded), spec
    )


def action(since_epoch: int = 0) -> Column:
    """Classify a row as ``inserted``, ``updated`` or ``kept`` by the loads from ``since_epoch`` onward."""
    return (
        F.when(F.col("first_stamp.epoch") >= since_epoch, "inserted")
        .when(F.col("last_stamp.epoch") >= since_epoch, "updated")
        .otherwise("kept")
        .alias("action")
    )


def _to_merge_candidates(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each id with a ``rival`` struct of the lineage and updatable columns needed to merge rows of that id."""
    return df.selectExpr(
        PRIMARY_KEY,
        f"struct({', '.join([*LINEAGE_COLUMNS, *spec.updatable])}) AS rival",
    )


def _apply_merge_candidate(df: DataFrame, spec: TableSpec) -> DataFrame:
    candidate_is_newer = (
        "coalesce(rival.last_stamp > last_stamp, rival.last_stamp IS NOT NULL)"
    )
    update_exprs = {
        name: f"IF({candidate_is_newer}, rival.{name}, {name}) AS {name}"
        for name in [*spec.updatable, "last_stamp"]
    }
    return df.selectExpr(
        *[update_exprs.get(name, name) for name in [*spec.names, *LINEAGE_COLUMNS]]
    )
