"""Hash expressions for sort-based operators, salts and checksums."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
    VariantType,
)


def prepend_key_hash(*keys: str) -> list[Column | str]:
    """Prefix ``keys`` with their hash, which gives the same groups and sorts much faster.

    Spark's fast sort prefix comparison covers only the first eight bytes of the first key, and most
    owners and table names share those bytes.
    """
    return [F.xxhash64(*keys), *keys]


def is_hashable(data_type: DataType) -> bool:
    """Return whether Spark's hash functions support this type."""
    if isinstance(data_type, StructType):
        return all(is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


def fingerprint(value: Column, data_type: DataType, seed: int = 0) -> Column:
    """Hash a ``value`` of any type, accounting for nulls, lengths and nesting at every depth.

    Spark's built-in hashes skip nulls and flatten nested values, so ``[[1], [2]]`` collides with
    ``[[1, 2]]``. This hashes each component separately first. Only map entry order is ignored.
    """
    if isinstance(data_type, UserDefinedType):
        return fingerprint(F.unwrap_udt(value), data_type.sqlType(), seed)
    if isinstance(data_type, StructType):
        parts = [
            fingerprint(value[field.name], field.dataType, seed) for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        parts = [
            F.transform(
                value, lambda item: fingerprint(item, data_type.elementType, seed)
            )
        ]
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        entry_hashes = F.transform(
            F.map_entries(value), lambda item: fingerprint(item, entry_type, seed)
        )
        parts = [F.sort_array(entry_hashes)]
    elif isinstance(data_type, VariantType):
        parts = [F.schema_of_variant(value), F.to_json(value)]
    elif isinstance(data_type, StringType):
        # Hash the raw bytes, since a collation may treat different strings as equal.
        parts = [value.cast("binary")]
    elif isinstance(data_type, FloatType | DoubleType):
        # 0.0 and -0.0 differ only when cast to string.
        parts = [value, F.when(value == 0, value.cast("string"))]
    else:
        parts = [value]
    return F.xxhash64(F.lit(seed), value.isNull(), *parts)
