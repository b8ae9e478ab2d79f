"""Export a replica's committed data to a relational database."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from estatemirror.storage.database import Database
from estatemirror.storage.replica import Replica

logger = logging.getLogger(__name__)


def deliver(replica: Replica, database: Database, *, constraints: bool = False) -> None:
    """Sync the database's tables with the replica in a single transaction.

    The first export loads all rows. If only syncs have run since the last export, the rows they touched
    are upserted. A table that has been reset, repaired or deleted from is fully reloaded, along with the
    tables that reference it. Progress is saved after the load, so a failed export is retried by the
    next run. Retries are idempotent.

    With ``constraints``, foreign keys and comments are also added to the tables.
    """
    tables = {}
    full_reload_specs = []
    rewrite_counts = {}
    progress = {}
    for name, spec in replica.specs.items():
        parents = {key.parent for key in spec.foreign_keys}
        rewrite_counts[name] = replica.rewrites(name) + sum(
            rewrite_counts.get(parent, 0) for parent in parents
        )
        progress_key = f"delivery_of_{name}_to_{database.fingerprint}"
        last_export = replica.store.progress.get(progress_key)
        progress[progress_key] = {
            "epoch": replica.epoch,
            "rewrites": rewrite_counts[name],
        }
        tables[spec] = replica.read(name, lineage=True)
        if last_export and last_export["rewrites"] != rewrite_counts[name]:
            full_reload_specs.append(spec)
        elif last_export:
            tables[spec] = tables[spec].where(
                F.col("last_stamp.epoch") >= last_export["epoch"]
            )
        database.create_table(spec)
    database.load(tables, emptying=full_reload_specs)
    replica.store.commit({}, **progress)
    logger.info("Delivered %s to the database", ", ".join(replica.specs))
    if constraints:
        database.add_constraints(list(tables))
