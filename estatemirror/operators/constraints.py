"""Key constraint checks. Parquet enforces no constraints, so each check is a job that returns the violating rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatemirror.model.spec import PRIMARY_KEY, ColumnSpec, TableSpec
from estatemirror.operators.conform import NULL_VALUE, TOO_LONG
from estatemirror.operators.frames import union_all
from estatemirror.operators.joins import prefilter_by_batch_keys, skew_safe_join

DUPLICATE_KEY = "repeated_key"


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``id`` and ``row_count`` for ids that occur more than once in a table.

    Rows with a null id cannot be reported by id, so they fail the job with an error that names the table.
    """
    counts_df = (
        union_primary_keys(tables)
        .groupBy("table_name", PRIMARY_KEY)
        .agg(F.count("*").alias("row_count"))
    )
    null_id_error = F.raise_error(
        F.format_string(
            "Table %s holds %d rows with a null id", "table_name", "row_count"
        )
    )
    return counts_df.where(
        F.when(F.col(PRIMARY_KEY).isNull(), null_id_error).otherwise(
            F.col("row_count") > 1
        )
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows from a table whose ids are expected to be unique.

    Duplicate rows share an id, so this first runs an eager count on the ids alone. Full rows are shuffled
    only if some id, including null, occurs more than once.
    """
    duplicate_ids_df = df.groupBy(PRIMARY_KEY).count().where("count > 1")
    return df if duplicate_ids_df.isEmpty() else df.distinct()


def violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``table_name``, ``id``, ``column_name`` and ``problem`` for each not-null, length or unique key violation."""
    rules = [
        (column.name, NULL_VALUE, f"{column.name} IS NULL")
        for column in spec.columns
        if column.required
    ]
    rules += [
        (column.name, TOO_LONG, f"length(rtrim({column.name})) > {column.max_length}")
        for column in spec.columns
        if column.max_length
    ]
    checks_sql = ", ".join(
        f"IF({condition}, struct('{name}', '{error_code}'), NULL)"
        for name, error_code, condition in rules
    )
    column_violations_df = df.selectExpr(
        PRIMARY_KEY,
        f"inline(array_compact(array({checks_sql}))) AS (column_name, problem)",
    )
    duplicate_ids_df = (
        df.groupBy(PRIMARY_KEY)
        .count()
        .where("count > 1")
        .selectExpr(PRIMARY_KEY, f"'{PRIMARY_KEY}'", f"'{DUPLICATE_KEY}'")
    )
    return column_violations_df.union(duplicate_ids_df).selectExpr(
        f"'{spec.name}' AS table_name", "*"
    )


def union_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``id`` for every row of every table."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", PRIMARY_KEY)
        for name, df in tables.items()
    )


def unpivot_foreign_keys(
    df: DataFrame, foreign_keys: Iterable[ColumnSpec], *passthrough_columns: str
) -> DataFrame:
    """Unpivot foreign keys to rows of ``passthrough_columns``, ``column_name``, ``parent_table`` and ``parent_key``.

    Null keys are dropped. The long format lets a single join check any number of foreign keys.
    """
    structs_sql = ", ".join(
        f"struct('{key.name}' AS column_name, '{key.parent}' AS parent_table, {key.name} AS parent_key)"
        for key in foreign_keys
    )
    return df.selectExpr(*passthrough_columns, f"inline(array({structs_sql}))").where(
        "parent_key IS NOT NULL"
    )


def unresolved(
    keys_df: DataFrame, parents: Mapping[str, DataFrame], prefilter: bool = False
) -> DataFrame:
    """Return the rows from ``unpivot_foreign_keys`` that have no match in their parent table.

    Set ``prefilter`` for a small batch of keys, to filter large parent tables to those keys before the join.
    """
    join_keys = ["parent_table", "parent_key"]
    parent_keys_df = union_primary_keys(parents).toDF(*join_keys)
    return skew_safe_join(
        keys_df,
        (
            prefilter_by_batch_keys(parent_keys_df, keys_df, "parent_key")
            if prefilter
            else parent_keys_df
        ),
        join_keys,
        "anti",
    )


def find_dangling_keys(
    df: DataFrame, spec: TableSpec, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a stored table's foreign keys that have no parent row, once each even if the row is duplicated."""
    parents = {key.parent: tables[key.parent] for key in spec.foreign_keys}
    return unresolved(
        unpivot_foreign_keys(
            df, spec.foreign_keys, f"'{spec.name}' AS table_name", PRIMARY_KEY
        ),
        parents,
    ).distinct()
