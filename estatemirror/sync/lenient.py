"""The lenient sync: a bad record is set aside, and all others still load.

The outcome is that of applying each table's records one by one in arrival order. A record of an id
that is not in the table is an *orphan* if one of its foreign keys names no row at that moment. An
orphan changes nothing, so its children can be orphans too, and a later record may still insert it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatemirror.model.spec import PRIMARY_KEY, TableSpec
from estatemirror.operators.frames import union_all
from estatemirror.operators.graph import find_nodes_reaching_exit
from estatemirror.operators.joins import skew_safe_join
from estatemirror.operators.ordered import with_previous_value
from estatemirror.operators.upsert import upsert
from estatemirror.sources.pages import filter_pages_by_table
from estatemirror.sources.records import explode_record_json
from estatemirror.storage.replica import Replica
from estatemirror.storage.scratch import materialize, materialize_with_counts
from estatemirror.sync.staging import Staged, labelled, newcomers, stage

PARENT_MISSING = "parent_missing"


def sync_with_quarantine(
    replica: Replica,
    pages: DataFrame,
    specs: Sequence[TableSpec],
    *,
    drop_copies: bool = False,
) -> DataFrame:
    """Load all records of the given tables, parents first, in one commit.

    The commit also adds to two tables of the replica's store: ``quarantine`` gets the invalid and
    orphan records with their JSON and ``faults``, and ``bad_pages`` the pages that held none.
    What an earlier load has set aside is not added again.
    ``drop_copies`` merges repeated stored rows, for tables whose key was never enforced.

    Returns:
        ``page_id``, ``position``, ``table_name``, ``id`` and ``outcome`` of every landed record:
        ``deleted``, ``invalid``, ``orphan``, ``inserted`` or ``updated``.
    """
    staged = stage(pages, specs, replica.store, replica.epoch + 1)
    keys = {name: replica.keys(name) for name in replica.specs}
    outcomes = []
    for part in staged:
        verdicts = materialize(
            _classify_new_records(newcomers([part], keys), part.spec)
        )
        keys[part.spec.name] = keys[part.spec.name].union(
            verdicts.where("outcome = 'inserted'").select(PRIMARY_KEY)
        )
        outcomes.append(_get_record_outcomes(part, verdicts))
    outcomes = materialize(union_all(outcomes))

    # Written apart, the refusals have a known size, so that wide rows need not be shuffled to meet them.
    refused = materialize(outcomes.where("outcome IN ('invalid', 'orphan')"))
    is_refused = F.expr("stamp.page_id = page_id AND stamp.position = position")
    merged = {}
    for part in staged:
        stored = replica.read(part.spec.name, lineage=True)
        admitted = part.usable.join(
            refused.select("page_id", "position"), is_refused, "anti"
        )
        merged[part.spec.name] = upsert(
            stored.distinct() if drop_copies else stored, admitted, part.spec
        )
    set_aside = {
        "quarantine": with_record_json(refused, pages, specs),
        "bad_pages": outcomes.where("outcome = 'bad_page'").select(
            "table_name", "page_id"
        ),
    }
    for name, key in (
        ("quarantine", ["page_id", "position"]),
        ("bad_pages", ["page_id"]),
    ):
        if name in replica.store:
            rows = set_aside[name]
            set_aside[name] = rows.join(replica.store.read(name), key, "anti").select(
                *rows.columns
            )
    replica.write_merged(merged, set_aside, epoch=replica.epoch + 2)
    return outcomes.where("outcome != 'bad_page'").drop("faults")


def with_record_json(
    refused: DataFrame, pages: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Add the JSON ``record`` at each ``page_id`` and ``position``, parsing only those pages again."""
    holding = filter_pages_by_table(pages, specs).join(
        refused.select("page_id").distinct(), "page_id", "semi"
    )
    texts = explode_record_json(holding).select("page_id", "position", "record")
    return refused.join(texts, ["page_id", "position"], "left")


def _get_record_outcomes(staged: Staged, verdicts: DataFrame) -> DataFrame:
    records = labelled([staged], "stamp", "source_id", "state", "faults")
    return records.join(
        verdicts.select("stamp", "outcome", "unmet"), "stamp", "left"
    ).selectExpr(
        "stamp.page_id",
        "stamp.position",
        "table_name",
        f"source_id AS {PRIMARY_KEY}",
        "IF(state = 'usable', coalesce(outcome, 'updated'), state) AS outcome",
        f"""IF(outcome = 'orphan', transform(unmet, need -> named_struct(
            'column_name', need.column_name, 'problem', '{PARENT_MISSING}', 'value', need.parent_key)), faults
        ) AS faults""",
    )


def _classify_new_records(new_records: DataFrame, spec: TableSpec) -> DataFrame:
    """The newcomers of one table that are ``inserted`` or ``orphan``. The others are updates."""
    in_own_table = f"need.parent_table = '{spec.name}'"
    unmet = f"filter(needs, need -> NOT ({in_own_table} AND need.parent_key = {PRIMARY_KEY})) AS unmet"
    records, counts = materialize_with_counts(
        new_records.selectExpr(PRIMARY_KEY, "stamp", unmet),
        waiting=F.expr(f"exists(unmet, need -> {in_own_table})"),
    )
    insertable = (
        _find_insertable_in_hierarchy(records, spec)
        if counts["waiting"]
        else records.where("size(unmet) = 0")
    )
    inserts = insertable.groupBy(PRIMARY_KEY).agg(F.min("stamp").alias("inserted_at"))
    return (
        skew_safe_join(records, inserts, PRIMARY_KEY)
        .where("inserted_at IS NULL OR stamp <= inserted_at")
        .selectExpr(
            PRIMARY_KEY,
            "stamp",
            "unmet",
            "IF(stamp = inserted_at, 'inserted', 'orphan') AS outcome",
        )
    )


def _find_insertable_in_hierarchy(records: DataFrame, spec: TableSpec) -> DataFrame:
    """The records after which their id is in a table that has one foreign key to itself.

    That holds if the record needs nothing, or if it held for the last earlier record of its parent,
    or of its own id. These are edges back in time, so the question is one of reachability. The edge
    to the own id matters only if the id's records name different parents; leaving it out elsewhere
    keeps chains free of forks, which lets them be jumped.
    """
    candidates = records.where(
        f"forall(unmet, need -> need.parent_table = '{spec.name}')"
    ).selectExpr(PRIMARY_KEY, "stamp", "get(unmet, 0).parent_key AS parent")
    waiting = candidates.where("parent IS NOT NULL")
    wavering = (
        candidates.select(PRIMARY_KEY, "parent")
        .distinct()
        .groupBy(PRIMARY_KEY)
        .count()
        .where("count > 1")
        .select(PRIMARY_KEY)
    )
    timeline = union_all(
        [
            candidates.selectExpr(
                f"{PRIMARY_KEY} AS subject", "stamp", "true AS is_record"
            ),
            waiting.selectExpr("parent AS subject", "stamp", "false AS is_record"),
            skew_safe_join(waiting, wavering, PRIMARY_KEY, "semi").selectExpr(
                f"{PRIMARY_KEY} AS subject", "stamp", "false AS is_record"
            ),
        ]
    )
    order = F.struct("stamp", "is_record")
    record = F.when(F.col("is_record"), F.col("stamp"))
    answered = with_previous_value(timeline, ["subject"], order, record, "target")
    edges = union_all(
        [
            answered.where("NOT is_record AND target IS NOT NULL").selectExpr(
                "stamp AS node", "target"
            ),
            candidates.where("parent IS NULL").selectExpr("stamp AS node"),
        ]
    )
    return candidates.join(
        find_nodes_reaching_exit(edges).toDF("stamp"), "stamp", "semi"
    )
