"""Streams that maintain unit counts per building and track units whose building has not arrived yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatemirror.model.entities import OBJEKTS, UNIT_COUNT_COLUMNS, UNITS
from estatemirror.operators.conform import (
    validate_records,
    typed_value_sql,
    get_valid_records,
)
from estatemirror.operators.frames import run_concurrently
from estatemirror.operators.joins import (
    prefilter_by_batch_keys,
    skew_safe_join,
    join_parent,
)
from estatemirror.sources.records import explode_records
from estatemirror.storage.scratch import materialize
from estatemirror.storage.store import Parts, TableStore
from estatemirror.streaming.job import TransactionalStream, MergeOnReadTable

_PLACEMENT_COLUMNS = ["objekt__c", "type_of_unit__c"]
_COUNT_COLUMNS = ["unit_count", *UNIT_COUNT_COLUMNS]

# Each unit's building and type, from its latest record in arrival order. Deleted units have a null
# building. Units from the initial snapshot have a null page ID, which sorts before any streamed record.
UNIT_PLACEMENTS = MergeOnReadTable(
    "unit_placements",
    "id string, placed struct<page_id: bigint, position: int, objekt__c: string, type_of_unit__c: string>",
    lambda log: log.groupBy("id").agg(F.max("placed").alias("placed")),
)
UNIT_COUNTS = MergeOnReadTable(
    "unit_counts",
    "objekt__c string, " + ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
    lambda log: log.groupBy("objekt__c").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    ),
)
LANDED_BUILDINGS = MergeOnReadTable(
    "landed_buildings",
    "objekt__c string, building_fetched_at timestamp_ntz",
    lambda log: log.groupBy("objekt__c").agg(
        F.min("building_fetched_at").alias("building_fetched_at")
    ),
)
PENDING_UNITS = MergeOnReadTable(
    "held_units",
    "id string, objekt__c string, unit_fetched_at timestamp_ntz, building_fetched_at timestamp_ntz",
    lambda log: log.groupBy("id", "objekt__c").agg(
        F.min("unit_fetched_at").alias("unit_fetched_at"),
        F.min("building_fetched_at").alias("building_fetched_at"),
    ),
)


class UnitRollup(TransactionalStream):
    """Incrementally maintains each building's unit counts as units are added, moved, retyped and deleted.

    For each changed unit, a batch decrements the old building's counts and increments the new
    building's. Unchanged units are not recounted.
    """

    name = "unit_rollup"

    def __init__(self, store: TableStore, stored_units: DataFrame):
        """Initialize the counts from ``stored_units`` if the store is new. They are ignored on a restart."""
        super().__init__(store)
        if UNIT_PLACEMENTS.name not in store:
            placement_expr = "struct(bigint(NULL) AS page_id, int(NULL) AS position, objekt__c, type_of_unit__c) AS placed"
            placements = stored_units.selectExpr("id", placement_expr)
            store.commit(
                _write_appends(
                    store,
                    {
                        UNIT_PLACEMENTS: placements,
                        UNIT_COUNTS: _aggregate_count_deltas(
                            placements.selectExpr("placed", "1 AS sign")
                        ),
                    },
                )
            )

    def apply(self, batch_df: DataFrame) -> dict[str, Parts]:
        placement_exprs = [
            f"IF(deleted, NULL, {typed_value_sql(UNITS, name)}) AS {name}"
            for name in _PLACEMENT_COLUMNS
        ]
        records = (
            validate_records(explode_records(batch_df, [UNITS]), [UNITS])
            .where("state != 'invalid' AND source_id IS NOT NULL")
            .selectExpr(
                f"IF(deleted, source_id, {typed_value_sql(UNITS, 'id')}) AS id",
                f"struct(page_id, position, {', '.join(placement_exprs)}) AS placed",
            )
        )
        latest = materialize(UNIT_PLACEMENTS.fold(records))
        previous = UNIT_PLACEMENTS.fold(
            UNIT_PLACEMENTS.log(self.store).join(latest, "id", "semi")
        ).toDF("id", "before")
        deltas = (
            latest.join(previous, "id", "left")
            .where("before IS NULL OR before < placed")
            .selectExpr("stack(2, placed, 1, before, -1) AS (placed, sign)")
        )
        return _write_appends(
            self.store,
            {UNIT_PLACEMENTS: latest, UNIT_COUNTS: _aggregate_count_deltas(deltas)},
        )

    def counts(self) -> DataFrame:
        """Return the counts of every building with at least one unit, including unknown buildings."""
        type_counts = [f"CAST({name} AS int)" for name in UNIT_COUNT_COLUMNS]
        return (
            UNIT_COUNTS.read(self.store)
            .where("unit_count > 0")
            .selectExpr("objekt__c", "unit_count", *type_counts)
        )


class PendingUnitMatcher(TransactionalStream):
    """Buffers units whose building is not stored, and matches them once the building arrives.

    Stored data is filtered to the buildings referenced by the batch before any of it is shuffled.
    """

    name = "units_awaiting_building"

    def __init__(self, store: TableStore, stored_buildings: DataFrame):
        super().__init__(store)
        self.stored_buildings = stored_buildings

    def apply(self, batch_df: DataFrame) -> dict[str, Parts]:
        is_unit = f"table_name = '{UNITS.name}'"
        arrivals = get_valid_records(batch_df, [OBJEKTS, UNITS]).selectExpr(
            f"IF({is_unit}, {typed_value_sql(UNITS, 'id')}, NULL) AS id",
            f"IF({is_unit}, {typed_value_sql(UNITS, 'objekt__c')}, {typed_value_sql(OBJEKTS, 'id')}) AS objekt__c",
            "fetched_at",
        )
        arrivals = materialize(
            arrivals.groupBy("id", "objekt__c").agg(
                F.min("fetched_at").alias("fetched_at")
            )
        )
        existing_buildings = prefilter_by_batch_keys(
            self.stored_buildings, arrivals.selectExpr("objekt__c AS id"), "id"
        )
        arrivals = materialize(
            join_parent(arrivals, "objekt__c", existing_buildings, "anti")
        )
        units = arrivals.where("id IS NOT NULL").withColumnRenamed(
            "fetched_at", "unit_fetched_at"
        )
        buildings = arrivals.where("id IS NULL").selectExpr(
            "objekt__c", "fetched_at AS building_fetched_at"
        )

        referenced_buildings = LANDED_BUILDINGS.log(self.store).join(
            units.select("objekt__c").distinct(), "objekt__c", "semi"
        )
        landed_buildings = LANDED_BUILDINGS.fold(
            referenced_buildings.unionByName(buildings)
        )
        resolved_units = skew_safe_join(
            PENDING_UNITS.log(self.store).drop("building_fetched_at"),
            buildings,
            "objekt__c",
            "inner",
        )
        matches = skew_safe_join(units, landed_buildings, "objekt__c").unionByName(
            resolved_units
        )
        return _write_appends(
            self.store,
            {LANDED_BUILDINGS: buildings, PENDING_UNITS: PENDING_UNITS.fold(matches)},
        )

    def waits(self) -> DataFrame:
        """Return each unit-building pair with its first arrival times and status: ``ready``, ``waited`` or ``orphan``."""
        status_expr = """CASE
            WHEN building_fetched_at IS NULL THEN 'orphan'
            WHEN building_fetched_at > unit_fetched_at THEN 'waited'
            ELSE 'ready'
        END AS status"""
        return PENDING_UNITS.read(self.store).selectExpr("*", status_expr)


def _aggregate_count_deltas(deltas: DataFrame) -> DataFrame:
    type_counts = [
        F.expr(f"sum(IF(placed.type_of_unit__c = '{unit_type}', sign, 0)) AS {name}")
        for name, unit_type in UNIT_COUNT_COLUMNS.items()
    ]
    building_deltas = deltas.where("placed.objekt__c IS NOT NULL")
    return building_deltas.groupBy("placed.objekt__c").agg(
        F.sum("sign").alias("unit_count"), *type_counts
    )


def _write_appends(
    store: TableStore, rows_by_table: dict[MergeOnReadTable, DataFrame]
) -> dict[str, Parts]:
    results = run_concurrently(
        lambda table: table.extended(store, rows_by_table[table]), rows_by_table
    )
    return {name: parts for result in results for name, parts in result.items()}
