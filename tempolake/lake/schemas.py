"""Schema evolution: adding columns and widening types."""

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

# Ordered narrowest to widest. Spark can read a Parquet value as any wider type in the same chain.
_TYPE_WIDENING_CHAINS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


class SchemaConflict(ValueError):
    """Raised when a column has two types and neither can be widened to the other."""


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Recursively merge two schemas, appending new columns. Names match case-insensitively."""
    merged_fields = {field.name.lower(): field for field in existing}
    for field in incoming:
        existing_field = merged_fields.setdefault(field.name.lower(), field)
        data_type = _merge_types(field.name, existing_field.dataType, field.dataType)
        merged_fields[field.name.lower()] = StructField(existing_field.name, data_type)
    return StructType(list(merged_fields.values()))


def _merge_types(name: str, existing: DataType, incoming: DataType) -> DataType:
    if isinstance(existing, StructType) and isinstance(incoming, StructType):
        return merge_schemas(existing, incoming)
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(_merge_types(name, existing.elementType, incoming.elementType))
    old = existing.simpleString()
    new = incoming.simpleString()
    if old == new:
        return existing
    for chain in _TYPE_WIDENING_CHAINS:
        if old in chain and new in chain:
            return incoming if chain.index(new) > chain.index(old) else existing
    raise SchemaConflict(
        f"column {name!r} was {old} and is now {new}; declare a schema and rescue"
    )
