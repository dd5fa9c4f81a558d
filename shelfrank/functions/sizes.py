"""Estimates of uncompressed row sizes, which determine how much memory a broadcast needs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_SLOT_BYTES = 8


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate row size in bytes: a fixed slot per value, plus the contents of strings, arrays, maps and structs."""
    return _struct_bytes(F.struct("*"), schema)


def has_fixed_width(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(has_fixed_width(field.dataType) for field in data_type)
    return not isinstance(data_type, (StringType, BinaryType, ArrayType, MapType))


def _struct_bytes(value: Column, schema: StructType) -> Column:
    return sum(
        (_value_bytes(value[field.name], field.dataType) for field in schema),
        F.lit(_SLOT_BYTES).cast("bigint"),
    )


def _array_bytes(values: Column, element_type: DataType) -> Column:
    if has_fixed_width(element_type) and not isinstance(element_type, StructType):
        return F.array_size(values).cast("bigint") * _SLOT_BYTES
    return F.aggregate(
        values,
        F.lit(0).cast("bigint"),
        lambda acc, value: acc + _value_bytes(value, element_type),
    )


def _value_bytes(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType() | BinaryType():
            content_bytes = F.octet_length(value)
        case ArrayType():
            content_bytes = _array_bytes(value, data_type.elementType)
        case MapType():
            content_bytes = _array_bytes(
                F.map_keys(value), data_type.keyType
            ) + _array_bytes(F.map_values(value), data_type.valueType)
        case StructType():
            content_bytes = _struct_bytes(value, data_type)
        case _:
            return F.lit(_SLOT_BYTES)
    return F.coalesce(content_bytes, F.lit(0)) + _SLOT_BYTES
