"""Schema definitions and validation for the billing tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


USAGE_QUANTITY_TYPE = DecimalType(10, 2)
PRICE_TYPE = DecimalType(12, 4)
FRACTION = DecimalType(4, 2)
PRICING_TYPE = _struct(default=PRICE_TYPE, effective_list=_struct(default=PRICE_TYPE))

SCHEMAS = {
    "usage_records": _struct(
        record_id=LongType(),
        account_id=LongType(),
        workspace_id=LongType(),
        resource_id=LongType(),
        usage_date=DateType(),
        usage_start_time=TimestampType(),
        usage_end_time=TimestampType(),
        billing_origin_product=StringType(),
        sku_name=StringType(),
        usage_unit=StringType(),
        usage_quantity=USAGE_QUANTITY_TYPE,
        record_type=StringType(),
        custom_tags=ArrayType(_struct(key=StringType(), value=StringType())),
        ingested_at=TimestampType(),
    ),
    "usage_feed": _struct(
        line_id=LongType(),
        file_name=StringType(),
        received_at=TimestampType(),
        body=StringType(),
    ),
    "list_prices": _struct(
        sku_name=StringType(),
        price_start_time=TimestampType(),
        price_end_time=TimestampType(),
        pricing=PRICING_TYPE,
    ),
    "price_updates": _struct(
        update_id=LongType(),
        sku_name=StringType(),
        price_start_time=TimestampType(),
        price_end_time=TimestampType(),
        pricing=PRICING_TYPE,
        published_at=TimestampType(),
    ),
    "group_discounts": _struct(product_group=StringType(), discount_pct=FRACTION),
    "sku_discounts": _struct(sku_name=StringType(), discount_pct=FRACTION),
    "contract_terms": _struct(
        contract_id=LongType(),
        account_id=LongType(),
        contract_start=DateType(),
        contract_years=IntegerType(),
        contract_amount_usd=DoubleType(),
        expected_annual_dbu_usd=DoubleType(),
        renews_contract_id=LongType(),
    ),
    "contract_discounts": _struct(
        contract_id=LongType(),
        product_group=StringType(),
        discount_pct=FRACTION,
    ),
    "top_ups": _struct(
        top_up_id=LongType(),
        contract_id=LongType(),
        purchased_on=DateType(),
        amount_usd=DoubleType(),
    ),
    "discount_ladder": _struct(
        term_years=IntegerType(),
        min_annual_usd=DoubleType(),
        discount_pct=FRACTION,
    ),
    "accounts": _struct(
        account_id=LongType(),
        parent_account_id=LongType(),
        account_name=StringType(),
    ),
}

# Usage columns required for pricing. Jobs request any additional columns by name.
PRICING_COLUMNS = (
    "usage_date",
    "billing_origin_product",
    "sku_name",
    "usage_unit",
    "usage_quantity",
)

# Record types that correct an earlier record.
CORRECTION_TYPES = ("RETRACTION", "RESTATEMENT")


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def check_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaMismatchError`` listing all missing or mistyped columns. Extras are allowed."""
    mismatches = _find_mismatches("", actual, expected)
    if mismatches:
        raise SchemaMismatchError(f"Table {table}: " + "; ".join(mismatches))


def _find_mismatches(path: str, actual: DataType, expected: DataType) -> list[str]:
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        mismatches = []
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            if field.name in actual.names:
                mismatches += _find_mismatches(
                    field_path, actual[field.name].dataType, field.dataType
                )
            else:
                mismatches.append(f"column {field_path} is missing")
        return mismatches
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _find_mismatches(path, actual.elementType, expected.elementType)
    if actual == expected:
        return []
    return [f"column {path} is {actual.simpleString()}, not {expected.simpleString()}"]
