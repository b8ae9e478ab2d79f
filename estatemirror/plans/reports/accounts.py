"""Account reports: hierarchies, duplicate detection, and the version history that the sync overwrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemirror.functions.columns import ascii_lower, normalize_text
from estatemirror.model.entities import ACCOUNTS
from estatemirror.operators.conform import typed_column_exprs, get_valid_records
from estatemirror.operators.frames import union_all
from estatemirror.operators.graph import (
    find_chain_roots,
    connected_components,
    compute_subtree_sums,
)
from estatemirror.operators.joins import skew_safe_join, join_parent
from estatemirror.operators.ordered import with_previous_value, with_preceding_sum
from estatemirror.operators.rollups import count_children
from estatemirror.operators.similarity import find_pairs_within_edit_distance
from estatemirror.sources.dataset import Dataset
from estatemirror.storage.scratch import materialize, new_scratch_path
from estatemirror.storage.store import TableStore

EMAIL_COLUMNS = ("person_email", "email__c", "email_2__pc", "email_2__c")
# Dummy values entered when a person has no email address.
PLACEHOLDER_EMAILS = ("keine@unbekannt.example",)
TRACKED_COLUMNS = ("name", "billing_city", "account_balance", "parent_id")


def account_hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's root account and its depth in the hierarchy.

    ``status`` is ``ok`` if the root has no parent or references itself, and ``broken`` if its parent is
    unknown. Accounts in or below a cycle have status ``cycle`` and no root.
    """
    return _find_root_accounts(Dataset(spark, data_dir)["accounts"])


def account_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up member count, balance and owned buildings over each account and its descendants."""
    dataset = Dataset(spark, data_dir)
    nodes = (
        dataset["accounts"]
        .join(
            count_children(dataset["objekts"], "eigentumer__c", "buildings"),
            "id",
            "left",
        )
        .selectExpr(
            "id",
            "parent_id AS parent",
            "1L AS member_count",
            "CAST(account_balance AS decimal(38,0)) AS total_balance",
            "coalesce(buildings, 0) AS building_count",
        )
    )
    return compute_subtree_sums(
        materialize(nodes), ["member_count", "total_balance", "building_count"]
    )


def account_load_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign fetched accounts to load waves, parents first, so loading an empty table satisfies its foreign key.

    The first valid record per id is used. ``wave`` is null for an account that can never be loaded
    because its ancestors include a cycle or an id that was not fetched.
    """
    accounts = materialize(
        get_valid_records(Dataset(spark, data_dir)["api_pages"], [ACCOUNTS])
        .selectExpr(
            "page_id", "position", *typed_column_exprs(ACCOUNTS, ["id", "parent_id"])
        )
        .groupBy("id")
        .agg(F.expr("min_by(parent_id, struct(page_id, position)) AS parent_id"))
    )
    waves = _find_root_accounts(accounts).selectExpr(
        "id", "IF(status = 'ok', depth, NULL) AS wave"
    )
    return accounts.join(waves, "id")


def duplicate_account_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    placeholders: Sequence[str] = PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Group accounts that are transitively connected by a shared email address or IBAN.

    Each account is linked only to the lowest id that shares the value, so the number of edges stays
    linear even when many accounts share it.
    """
    identifier_structs = [
        F.struct(F.lit("email").alias("kind"), F.trim(name).alias("value"))
        for name in EMAIL_COLUMNS
    ]
    identifier_structs.append(
        F.expr("struct('bank' AS kind, replace(bankverbindung_iban__c, ' ') AS value)")
    )
    identifiers = (
        Dataset(spark, data_dir)["accounts"]
        .select("id", F.inline(F.array(*identifier_structs)))
        .withColumn("value", ascii_lower("value"))
        .where(~F.col("value").isin("", *placeholders))
    )
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(F.min("id").alias("a"), F.max("id").alias("last"))
        .where("a < last")
    )
    components = connected_components(
        skew_safe_join(
            identifiers, shared_identifiers, ["kind", "value"], "inner"
        ).selectExpr("a", "id AS b")
    )
    with_group_size = join_parent(
        components,
        "component",
        count_children(components, "component", "size"),
        "inner",
        group_size="size",
    )
    return with_group_size.selectExpr("id", "component AS group_id", "group_size")


def similar_account_pairs(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Find pairs of accounts with the same billing address and names within edit distance ``max_edits``.

    Name, street and postal code are trimmed and lowercased. Accounts missing any of them are skipped.
    """
    normalized_cols = [
        normalize_text(name).alias(name)
        for name in ("name", "billing_street", "billing_postal_code")
    ]
    accounts = (
        Dataset(spark, data_dir)["accounts"].select("id", *normalized_cols).dropna()
    )
    return find_pairs_within_edit_distance(
        accounts.selectExpr(
            "id", "struct(billing_street, billing_postal_code) AS block", "name AS text"
        ),
        max_edits,
    )


def account_version_history(
    spark: SparkSession,
    data_dir: str,
    *,
    tracked: Sequence[str] = TRACKED_COLUMNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the SCD Type 2 history of each account's ``tracked`` columns.

    The stored row and all valid records are ordered by modification time, so late-arriving records
    are placed correctly. Ties go to the last record to arrive. A record that changes no tracked
    column does not create a version. ``valid_to`` is null for the current version.
    """
    dataset = Dataset(spark, data_dir)
    columns = ["id", "last_modified_date", *tracked]
    fetched_records = get_valid_records(dataset["api_pages"], [ACCOUNTS]).selectExpr(
        "page_id", "position", *typed_column_exprs(ACCOUNTS, columns)
    )
    # Stored rows have a null page_id, which sorts first, so fetched records take precedence on ties.
    states = (
        union_all([fetched_records, dataset["accounts"].select(*columns)])
        .groupBy("id", F.col("last_modified_date").alias("valid_from"))
        .agg(
            F.max_by(F.struct(*tracked), F.struct("page_id", "position")).alias("state")
        )
    )
    order_col = F.col("valid_from")
    changes = with_previous_value(
        materialize(states), ["id"], order_col, F.col("state"), "before"
    ).where("NOT state <=> before")
    versions = with_preceding_sum(
        changes.drop("before"), ["id"], order_col, F.lit(1), "earlier"
    )
    next_versions = versions.selectExpr(
        "id", "earlier - 1 AS earlier", "valid_from AS valid_to"
    )
    history = versions.join(next_versions, ["id", "earlier"], "left").selectExpr(
        "id",
        "CAST(earlier + 1 AS int) AS version_no",
        "state.*",
        "valid_from",
        "valid_to",
    )
    store = TableStore(spark, output_dir or new_scratch_path(spark, "history"))
    store.publish({"account_history": history})
    return store.read("account_history", history.schema.toDDL())


def _find_root_accounts(accounts: DataFrame) -> DataFrame:
    chain_roots = find_chain_roots(
        accounts.where("parent_id != id").selectExpr("id", "parent_id AS parent")
    )
    child_accounts = join_parent(chain_roots, "top", accounts, known="true").selectExpr(
        "id",
        "IF(known, top, below_top) AS root_id",
        "CAST(IF(known, steps, steps - 1) AS int) AS depth",
        "CASE WHEN known THEN 'ok' WHEN top IS NULL THEN 'cycle' ELSE 'broken' END AS status",
    )
    root_accounts = accounts.where("parent_id IS NULL OR parent_id = id")
    return child_accounts.unionByName(
        root_accounts.selectExpr("id", "id AS root_id", "0 AS depth", "'ok' AS status")
    )
