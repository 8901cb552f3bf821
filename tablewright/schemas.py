"""Type name resolution and schema comparison for contracts and schema drift checks."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.errors import ParseException
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.errors import ConfigError, ContractError

# Warehouse aliases for the scalar types. A plain timestamp has no time zone,
# and a plain float is 64-bit.
_SCALAR_TYPES = {
    "text": StringType(),
    "string": StringType(),
    "varchar": StringType(),
    "int": IntegerType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "long": LongType(),
    "real": FloatType(),
    "float": DoubleType(),
    "double": DoubleType(),
    "double precision": DoubleType(),
    "numeric": DecimalType(38, 9),
    "decimal": DecimalType(38, 9),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "datetime": TimestampNTZType(),
    "timestampntz": TimestampNTZType(),
    "timestamp_ntz": TimestampNTZType(),
    "timestamptz": TimestampType(),
    "bytea": BinaryType(),
}


def resolve_type(type_name: str) -> DataType:
    """Resolve a warehouse type name to a Spark type, falling back to Spark DDL.

    String lengths are ignored, so ``varchar(20)`` neither truncates nor rejects longer values.
    """
    type_name = re.sub(r"(?i)(\s+not)?\s+null$", "", type_name.strip())
    normalized = " ".join(type_name.lower().split())
    if normalized in _SCALAR_TYPES:
        return _SCALAR_TYPES[normalized]
    if re.fullmatch(r"(text|string|varchar) ?\( ?\d+ ?\)", normalized):
        return StringType()
    if match := re.fullmatch(
        r"(?:numeric|decimal) ?\( ?(\d+) ?(?:, ?(\d+) ?)?\)", normalized
    ):
        return DecimalType(int(match[1]), int(match[2] or 0))
    if array_match := re.fullmatch(r"(?is)array\s*[(<](.+)[)>]", type_name):
        return ArrayType(resolve_type(array_match[1]))
    try:
        return DataType.fromDDL(type_name)
    except ParseException as error:
        raise ConfigError(f"unknown type {type_name!r}") from error


def declared_schema(columns: Mapping[str, str]) -> StructType:
    """Build a schema from a mapping of column names to type names."""
    return StructType(
        [StructField(col, resolve_type(dtype)) for col, dtype in columns.items()]
    )


@dataclass(frozen=True)
class SchemaDifference:
    """The differences between an actual and an expected schema. Each list is sorted by name."""

    added: list[str]
    removed: list[str]
    retyped: list[str]
    common: list[str]

    def __bool__(self) -> bool:
        return bool(self.added or self.removed or self.retyped)

    def __str__(self) -> str:
        changes = {
            "added": self.added,
            "removed": self.removed,
            "retyped": self.retyped,
        }
        return "; ".join(
            f"{kind}: {', '.join(names)}" for kind, names in changes.items() if names
        )


def compare_schemas(
    actual: Iterable[StructField], expected: Iterable[StructField]
) -> SchemaDifference:
    """Compare column names and types, ignoring column order, case and nullability at any depth."""
    actual_types, expected_types = (
        {field.name.lower(): field.dataType.simpleString().lower() for field in schema}
        for schema in (actual, expected)
    )
    common = sorted(actual_types.keys() & expected_types.keys())
    return SchemaDifference(
        added=sorted(actual_types.keys() - expected_types.keys()),
        removed=sorted(expected_types.keys() - actual_types.keys()),
        retyped=[name for name in common if actual_types[name] != expected_types[name]],
        common=common,
    )


def check_contract(
    model: str, schema: StructType, contract: Mapping[str, str] | None
) -> None:
    """Raise ``ContractError`` if the schema differs from the contract, ignoring column order."""
    if contract and (difference := compare_schemas(schema, declared_schema(contract))):
        raise ContractError(f"{model} breaks its contract ({difference})")
