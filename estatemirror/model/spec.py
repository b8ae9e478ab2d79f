"""Spec classes that declare a mirrored table's columns, source fields and constraints."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRIMARY_KEY = "id"

_PRIMITIVE_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


@dataclass(frozen=True)
class ColumnSpec:
    """One column of a mirrored table.

    Attributes:
        data_type: ``string``, ``int``, ``boolean``, ``date``, ``timestamp_ntz`` or ``decimal(p,s)``.
        max_length: Maximum length of a text column in code points, or None for no limit.
        source: The case-sensitive JSON key it is loaded from, or None if it is never loaded.
        required: Whether the column has a NOT NULL constraint.
        default: SQL expression used when a load omits the column entirely.
        parent: The referenced table, if the column is a foreign key.
        cascade: Whether deleting the parent row cascades to this row. Otherwise the delete is rejected.
    """

    name: str
    data_type: str = "string"
    max_length: int | None = None
    source: str | None = None
    required: bool = False
    default: str | None = None
    parent: str | None = None
    cascade: bool = False
    comment: str | None = None

    @property
    def spark_type(self) -> DataType:
        if self.data_type in _PRIMITIVE_TYPES:
            return _PRIMITIVE_TYPES[self.data_type]
        precision, scale = (
            self.data_type.removeprefix("decimal(").removesuffix(")").split(",")
        )
        return DecimalType(int(precision), int(scale))

    @property
    def field(self) -> StructField:
        """The column's ``StructField``, with its constraints as metadata that is stored in the Parquet footer."""
        properties = {
            "primary_key": self.name == PRIMARY_KEY,
            "required": self.required,
            "max_length": self.max_length,
            "source_field": self.source,
            "default_value": self.default,
            "parent_table": self.parent,
            "on_delete": self.parent and ("cascade" if self.cascade else "refuse"),
            "comment": self.comment,
        }
        metadata = {key: value for key, value in properties.items() if value}
        return StructField(self.name, self.spark_type, metadata=metadata)


@dataclass(frozen=True)
class TableSpec:
    """A table keyed by ``id`` that mirrors one source object.

    ``updatable`` lists the only columns that an upsert overwrites for an existing id. All others are
    *frozen*: they keep the value they were inserted with. Extend the list with ``dataclasses.replace``.
    """

    name: str
    source_object: str
    columns: tuple[ColumnSpec, ...]
    comment: str = ""
    updatable: tuple[str, ...] = ("name", "last_modified_by_id", "last_modified_date")

    def __getitem__(self, name: str) -> ColumnSpec:
        return {column.name: column for column in self.columns}[name]

    def narrowed_to(self, column_names: Collection[str]) -> TableSpec:
        """Return a copy of this spec with only the primary key and the given columns."""
        columns = tuple(
            column
            for column in self.columns
            if column.name == PRIMARY_KEY or column.name in column_names
        )
        return replace(
            self,
            columns=columns,
            updatable=tuple(name for name in self.updatable if name in column_names),
        )

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def frozen(self) -> list[str]:
        return [
            name
            for name in self.names
            if name != PRIMARY_KEY and name not in self.updatable
        ]

    @property
    def loaded(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.source]

    @property
    def foreign_keys(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.parent]

    @property
    def schema(self) -> StructType:
        return StructType([column.field for column in self.columns])

    @property
    def ddl(self) -> str:
        """A DDL string of column names and types only, for reading files without schema inference."""
        return ", ".join(f"{column.name} {column.data_type}" for column in self.columns)
