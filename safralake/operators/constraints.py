"""Relational constraint checks for Parquet tables, which have no built-in enforcement."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DataType, StringType, StructField, StructType

from safralake.functions.parsing import parse_as
from safralake.operators.joins import join_lookup

CELL_RULES = ("required", "type", "length")


@dataclass(frozen=True)
class Field:
    """A column's name and type. Length-limited strings are declared as ``VarcharType``."""

    name: str
    declared_type: DataType
    required: bool = False
    default: str | None = None

    @property
    def max_length(self) -> int | None:
        """The maximum length of a string column in characters, or ``None`` for other columns."""
        return getattr(self.declared_type, "length", None)

    @property
    def spark_type(self) -> DataType:
        """The data type used in DataFrames and Parquet files."""
        return StringType() if self.max_length else self.declared_type

    @property
    def sql_type(self) -> str:
        """The type name used in SQL statements."""
        return self.declared_type.simpleString().upper()


@dataclass(frozen=True)
class Table:
    """A table's columns, primary key and optional foreign key to a dimension table."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    foreign_key: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in order."""
        return [field.name for field in self.fields]

    @property
    def definitions(self) -> list[str]:
        """The column definitions for a ``CREATE TABLE`` statement."""
        return [f"{field.name} {field.sql_type}" for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(
            [StructField(field.name, field.spark_type) for field in self.fields]
        )


def validate_cells(df: DataFrame, table: Table, keep: Sequence[str] = ()) -> DataFrame:
    """Cast rows to the table's types and flag violations in ``breaks_<rule>`` columns.

    ``required``: a required value is null. ``type``: a non-null value is not numeric or does not
    fit the column type. ``length``: a string is too long. Strings are parsed strictly; numbers are
    cast.
    """
    is_string = {name: data_type == "string" for name, data_type in df.dtypes}
    numeric_fields = [field for field in table.fields if not field.max_length]
    typed_cols = {
        f"_typed_{field.name}": (
            parse_as(field.name, field.spark_type)
            if is_string[field.name]
            else expr(f"try_cast({field.name} AS {field.sql_type})")
        )
        for field in numeric_fields
    }
    violations = {
        "required": [
            f"{field.name} IS NULL" for field in table.fields if field.required
        ],
        "type": [
            f"{field.name} IS NOT NULL AND _typed_{field.name} IS NULL"
            for field in numeric_fields
        ],
        "length": [
            f"length({field.name}) > {field.max_length} IS TRUE"
            for field in table.fields
            if field.max_length
        ],
    }
    value_exprs = [
        field.name if field.max_length else f"_typed_{field.name} AS {field.name}"
        for field in table.fields
    ]
    flag_exprs = [
        f"{' OR '.join(violations[rule]) or 'FALSE'} AS breaks_{rule}"
        for rule in CELL_RULES
    ]
    return df.withColumns(typed_cols).selectExpr(*keep, *value_exprs, *flag_exprs)


def check_foreign_key(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Set ``breaks_foreign_key`` on rows whose non-null key is missing from the dimension table."""
    dimension_keys = dimension.select(*keys).distinct().withColumn("_known", lit(True))
    is_orphan = " AND ".join(
        [*(f"{key} IS NOT NULL" for key in keys), "_known IS NULL"]
    )
    joined = join_lookup(facts, dimension_keys, keys, "left")
    return joined.withColumn("breaks_foreign_key", expr(is_orphan)).drop("_known")


def with_rejection_reason(df: DataFrame) -> DataFrame:
    """Replace the violation flags with ``reason``: comma-separated rule names, or null if valid."""
    flags = [name for name in df.columns if name.startswith("breaks_")]
    rule_exprs = ", ".join(
        f"if({flag}, '{flag.removeprefix('breaks_')}', NULL)" for flag in flags
    )
    return df.withColumn(
        "reason", expr(f"nullif(concat_ws(',', {rule_exprs}), '')")
    ).drop(*flags)
