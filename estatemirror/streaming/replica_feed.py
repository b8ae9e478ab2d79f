"""Streaming upserts that keep the replica's tables in sync as pages land."""

from __future__ import annotations

from pyspark.sql import DataFrame

from estatemirror.operators.conform import VALIDATION_ERRORS_TYPE
from estatemirror.operators.frames import union_all
from estatemirror.operators.upsert import STAMP_TYPE
from estatemirror.sources.pages import filter_pages_by_table
from estatemirror.storage.replica import (
    MOST_CHANGE_SETS,
    Replica,
    get_changes_table_name,
)
from estatemirror.storage.store import Parts
from estatemirror.streaming.job import TransactionalStream, MergeOnReadTable
from estatemirror.sync.staging import USABLE, labelled, stage

REJECTED_RECORDS = MergeOnReadTable(
    "set_aside",
    f"table_name string, stamp {STAMP_TYPE}, source_id string, state string, faults {VALIDATION_ERRORS_TYPE}",
    lambda log: log.distinct(),
)


class ReplicaUpsertStream(TransactionalStream):
    """Upserts the valid records of each batch into a replica and quarantines the rest.

    Each row tracks when its first and last record arrived, so out-of-order pages still merge
    correctly. Foreign keys are not enforced, since a parent may arrive after its child.
    """

    name = "replica_feed"

    def __init__(self, replica: Replica):
        super().__init__(replica.store)
        self.replica = replica

    def apply(self, batch_df: DataFrame) -> dict[str, Parts]:
        staged_tables = stage(
            batch_df, list(self.replica.specs.values()), self.store, self.replica.epoch
        )
        rejected = labelled(
            staged_tables, "stamp", "source_id", "state", "faults"
        ).where("state IN ('invalid', 'bad_page')")
        changes = {
            get_changes_table_name(staged.spec.name): self.replica.pending(
                staged.spec.name
            )
            | {staged.path: USABLE}
            for staged in staged_tables
        }
        return changes | REJECTED_RECORDS.extended(self.store, rejected)

    def after_commit(self) -> None:
        self.replica.compact(more_than=MOST_CHANGE_SETS)

    def set_aside(self) -> DataFrame:
        """Return invalid records with their ``faults``, plus malformed and missing pages with a null ``position``."""
        rejected = REJECTED_RECORDS.read(self.store).selectExpr(
            "stamp.page_id",
            "stamp.position",
            "table_name",
            "source_id AS id",
            "state",
            "faults",
        )
        missing_pages = filter_pages_by_table(
            self.lost_pages(), list(self.replica.specs.values())
        )
        return union_all(
            [
                rejected,
                missing_pages.selectExpr(
                    "page_id", "table_name", "'bad_page' AS state"
                ),
            ]
        )
