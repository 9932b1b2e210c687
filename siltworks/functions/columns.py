"""Column expression helpers that support arbitrary source column names and types."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

# Randomly generated once. Do not change it: persisted tables have column names with this suffix.
_INTERNAL_SUFFIX = "_7c1e9b4d2a6f0358"


def internal_name(name: str) -> str:
    """Return an internal column name, suffixed to avoid collisions with source columns."""
    return name + _INTERNAL_SUFFIX


def public_names(names: Iterable[str]) -> list[str]:
    return [name for name in names if not name.endswith(_INTERNAL_SUFFIX)]


def quoted(name: str) -> str:
    """Quote an identifier so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quoted(name) for name in names]


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.expr(quoted(name))


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, like SQL's IS DISTINCT FROM."""
    return ~left.eqNullSafe(right)


def struct_of(columns: Sequence[str]) -> Column:
    """Combine the given columns into a struct."""
    return F.expr(f"struct({', '.join(quote_identifiers(columns))})")


def to_comparable(df: DataFrame, name: str) -> Column:
    """Convert a column for use as a sort or join key. Only maps and variants need conversion."""
    return _to_sortable(column(name), df.schema[name].dataType)


def row_sort_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a composite sort key from the columns. Nulls sort first; strings and binary values compare bytewise."""
    if all_sortable(df, columns):
        return struct_of(columns)
    return F.struct(*(to_comparable(df, name).alias(name) for name in columns))


def max_row(
    df: DataFrame, columns: Sequence[str], condition: Column | None = None
) -> Column:
    """Aggregate each group to a struct of the row with the highest `row_sort_key` among those matching `condition`."""
    sort_key = row_sort_key(df, columns)
    if condition is not None:
        sort_key = F.when(condition, sort_key)
    return (
        F.max(sort_key)
        if all_sortable(df, columns)
        else F.max_by(struct_of(columns), sort_key)
    )


def all_sortable(df: DataFrame, columns: Iterable[str]) -> bool:
    return all(_is_sortable(df.schema[name].dataType) for name in columns)


def _is_sortable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_sortable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_sortable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))


def _to_sortable(value: Column, data_type: DataType) -> Column:
    if _is_sortable(data_type):
        return value
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.sort_array(_to_sortable(F.map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _to_sortable(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = (
            _to_sortable(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    return F.to_json(value)
