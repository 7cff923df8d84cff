"""Declared schemas and imposing them on raw text tables.

``conform`` gives a text table the declared column names, order and types in
one projection.  Text that does not convert becomes NULL instead of failing
the load: integers must be an optional minus and digits (outer spaces
allowed) within range, dates a valid ``yyyy-MM-dd``; other types use
``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructType, _parse_datatype_string

from strata.functions.parse import int_text, iso_date

# Raw CRM customer extract as declared for the silver layer.
CUSTOMER_SCHEMA = (
    "cst_id int, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date"
)

# Declared silver table schemas (dwh_create_date last on every table).
SILVER_SCHEMAS = {
    "crm_cust_info": CUSTOMER_SCHEMA + ", dwh_create_date date",
    "crm_prd_info": "prd_id int, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, "
    "prd_start_dt date, prd_end_dt date, dwh_create_date date",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, "
    "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, dwh_create_date date",
    "erp_cust_az12": "cid string, bdate date, gen string, dwh_create_date date",
    "erp_loc_a101": "cid string, cntry string, dwh_create_date date",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string, dwh_create_date date",
}


def as_struct(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else _parse_datatype_string(schema)


def _convert(c: Column, dtype, source_dtype) -> Column:
    if dtype == source_dtype:
        return c
    if not isinstance(source_dtype, StringType):
        return c.try_cast(dtype)
    if isinstance(dtype, IntegerType):
        return int_text(c)
    if isinstance(dtype, DateType):
        return iso_date(c)
    return c.try_cast(dtype)


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """``df`` with exactly the declared columns, in order, converted to the declared types.

    Columns are matched by name, case-insensitively; a declared column the
    table lacks is NULL.
    """
    struct = as_struct(schema)
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for field in struct.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            out.append(_convert(F.col(src.name), field.dataType, src.dataType).alias(field.name))
    return df.select(*out)
