"""Input table schemas and schema validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(18, 4)
RATE = DecimalType(5, 4)

_BIGINT = LongType()
_STRING = StringType()
_LOCAL_TIME = TimestampNTZType()


def _struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_SALES_TYPES = dict(
    row_id=_BIGINT,
    order_id=_STRING,
    order_date=_STRING,
    customer_id=_STRING,
    customer_name=_STRING,
    segment=_STRING,
    region=_STRING,
    product_id=_STRING,
    product_name=_STRING,
    category=_STRING,
    sub_category=_STRING,
    sales=MONEY,
    quantity=_BIGINT,
    discount=RATE,
    profit=MONEY,
)
_LISTING_TYPES = dict(
    product_id=_BIGINT,
    title=_STRING,
    description=_STRING,
    rating=DoubleType(),
    ratings_count=_BIGINT,
    initial_price=_BIGINT,
    in_stock=BooleanType(),
    category=_STRING,
)

SALES_COLUMNS = tuple(_SALES_TYPES)
PRODUCT_COLUMNS = (
    "product_id",
    "title",
    "rating",
    "ratings_count",
    "initial_price",
    "category",
)

SALES_SCHEMA = _struct(**_SALES_TYPES)
CATALOG_FILE_SCHEMA = _struct(**_LISTING_TYPES, listed_on=_STRING)

TABLE_SCHEMAS = {
    "order_lines": _struct(**_SALES_TYPES, loaded_at=_LOCAL_TIME),
    "order_line_changes": _struct(
        change_id=_BIGINT, op=_STRING, **_SALES_TYPES, loaded_at=_LOCAL_TIME
    ),
    "order_line_staging": _struct(
        line_no=_BIGINT, **dict.fromkeys(SALES_COLUMNS, _STRING)
    ),
    "product_listings": _struct(
        src_order=_BIGINT, **_LISTING_TYPES, listed_on=DateType()
    ),
    "product_updates": _struct(
        update_id=_BIGINT,
        scraped_at=_LOCAL_TIME,
        **{name: _LISTING_TYPES[name] for name in PRODUCT_COLUMNS},
    ),
    "product_files": _struct(file_id=_BIGINT, file_name=_STRING, content=_STRING),
}

# Source types that may be cast to each target type.
_COMPATIBLE_TYPES = {
    LongType: (IntegralType,),
    DoubleType: (NumericType,),
    DecimalType: (NumericType,),
    StringType: (StringType, IntegralType, DateType, TimestampType, TimestampNTZType),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def require_columns(columns: Iterable[str], required: Iterable[str]) -> None:
    """Raise `SchemaError` listing all missing required columns, if there are any."""
    available = list(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise SchemaError(f"missing columns {missing}; found {available}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project `df` to the columns and types of `schema`.

    Compatible types are cast: doubles to decimals (NaN becomes null), narrow integers to bigint,
    dates to ISO strings. Incompatible types, such as string amounts, raise `SchemaError`.
    """
    require_columns(df.columns, schema.names)
    columns, mismatches = [], []
    for field in schema:
        actual = df.schema[field.name].dataType
        compatible_types = _COMPATIBLE_TYPES.get(
            type(field.dataType), (type(field.dataType),)
        )
        if isinstance(actual, compatible_types):
            columns.append(F.col(field.name).cast(field.dataType))
        else:
            expected = field.dataType.simpleString()
            mismatches.append(
                f"{field.name} is {actual.simpleString()}, expected {expected}"
            )
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    return df.select(*columns)
