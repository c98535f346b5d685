"""Schema definitions and validation for the source tables."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID_TYPE = LongType()
TEXT_TYPE = StringType()
MONEY_TYPE = DecimalType(19, 4)
TIMESTAMP_TYPE = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def build_table_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "territories": build_table_schema(
        territory_id=ID_TYPE,
        territory_name=TEXT_TYPE,
        country_code=TEXT_TYPE,
        sales_ytd=MONEY_TYPE,
        sales_last_year=MONEY_TYPE,
        cost_ytd=MONEY_TYPE,
        cost_last_year=MONEY_TYPE,
    ),
    "customers": build_table_schema(customer_id=ID_TYPE, store_id=ID_TYPE),
    "sales_orders": build_table_schema(
        order_id=ID_TYPE,
        customer_id=ID_TYPE,
        territory_id=ID_TYPE,
        order_date=TIMESTAMP_TYPE,
        total_due=MONEY_TYPE,
    ),
    "order_lines": build_table_schema(
        order_id=ID_TYPE, product_id=ID_TYPE, line_total=MONEY_TYPE
    ),
    "products": build_table_schema(
        product_id=ID_TYPE,
        product_name=TEXT_TYPE,
        subcategory_id=ID_TYPE,
        list_price=MONEY_TYPE,
        standard_cost=MONEY_TYPE,
    ),
    "subcategories": build_table_schema(subcategory_id=ID_TYPE, category_id=ID_TYPE),
    "categories": build_table_schema(category_id=ID_TYPE, category_name=TEXT_TYPE),
    "order_changes": build_table_schema(
        change_id=ID_TYPE,
        order_id=ID_TYPE,
        change_type=TEXT_TYPE,
        changed_at=TIMESTAMP_TYPE,
        customer_id=ID_TYPE,
        territory_id=ID_TYPE,
        order_date=TIMESTAMP_TYPE,
        total_due=MONEY_TYPE,
    ),
}

# Tables read by the reports. The CDC feed is only required by the jobs that consume it.
SALES_TABLES = tuple(name for name in SCHEMAS if name != "order_changes")


def validate_schema(table_name: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` listing every declared column that is missing or has the wrong type.

    Extra columns are allowed. Spark reads a missing Parquet column as all nulls, so without this
    check a report could silently come out empty.
    """
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table_name]:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
