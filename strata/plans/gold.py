"""Gold layer: the star schema over the silver tables.

* ``dim_customers`` - CRM customers enriched with ERP birth date, gender and
  country, numbered 1..N by a dense surrogate key;
* ``dim_products``  - current product versions with their category, numbered
  the same way;
* ``fact_sales``    - every cleansed order line with both surrogate keys.

Surrogate keys are computed by ``with_dense_key`` (range partitions and a
checkpoint), never by a single-partition window, and the dimensions are
therefore materialised once: the fact and every report reuse the same
numbering.  Lookups go through ``left_lookups``, which broadcasts a dimension
only after measuring it and otherwise deals the rows of hot keys over many
tasks, so the heavily skewed sales keys do not overload one.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.functions.text import prefer_known
from strata.operators.keys import with_dense_key
from strata.operators.lookup import Lookup, left_lookup, left_lookups
from strata.operators.ordering import asc
from strata.plans import silver
from strata.sources.extracts import read_extracts

DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "customer_number", "first_name", "last_name",
    "country", "marital_status", "gender", "birthdate", "create_date",
]
DIM_PRODUCT_COLUMNS = [
    "product_key", "product_id", "product_number", "product_name", "category_id",
    "category", "subcategory", "maintenance", "cost", "product_line", "start_date",
]
FACT_COLUMNS = [
    "order_number", "product_key", "customer_key", "order_date", "shipping_date",
    "due_date", "sales_amount", "quantity", "price",
]


def build_dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension from silver customers, demographics and locations.

    Both enrichments are left joins on the exact customer key; a repeated
    ERP key multiplies customers, as in the source systems.
    """
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    enriched = left_lookups(customers, [Lookup(demo, "cst_key", "_demo_cid"), Lookup(loc, "cst_key", "_loc_cid")])
    rows = enriched.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_known("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    return with_dense_key(rows, "customer_key", [asc(c) for c in DIM_CUSTOMER_COLUMNS[1:]])


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: current versions (open end date) with their category."""
    current = products.where(F.col("prd_end_dt").isNull())
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    enriched = left_lookup(current, cats, "cat_id", "_cat_id")
    rows = enriched.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = ["start_date", "product_number"] + [c for c in DIM_PRODUCT_COLUMNS[1:] if c not in ("start_date", "product_number")]
    return with_dense_key(rows, "product_key", [asc(c) for c in order]).select(*DIM_PRODUCT_COLUMNS)


#: Attributes of the dimensions by which reports group the facts.
DESCRIBING_COLUMNS = {"product": ["category", "subcategory", "product_line"], "customer": ["country"]}


def described_facts(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """The sales fact with the ``DESCRIBING_COLUMNS`` of its product and customer.

    They come with the keys, so a report need not look up the keys again; Spark
    leaves out those that it does not read.
    """
    products = dim_products.select(F.col("product_number").alias("_prd_number"), "product_key", *DESCRIBING_COLUMNS["product"])
    customers = dim_customers.select(F.col("customer_id").alias("_cst_id"), "customer_key", *DESCRIBING_COLUMNS["customer"])
    facts = left_lookups(
        sales, [Lookup(products, "sls_prd_key", "_prd_number"), Lookup(customers, "sls_cust_id", "_cst_id")]
    )
    return facts.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *DESCRIBING_COLUMNS["product"],
        *DESCRIBING_COLUMNS["customer"],
    )


def build_fact_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Sales fact: each silver order line with its product and customer keys.

    A product number is matched to the current product version whatever the
    order date.  Unmatched lines keep NULL keys; lines are never dropped.
    """
    return described_facts(sales, dim_products, dim_customers).select(*FACT_COLUMNS)


PRODUCT_HISTORY_COLUMNS = [
    "product_version_key", "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance", "cost", "product_line", "start_date", "end_date", "is_current",
]


def build_dim_products_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product version with its category, validity interval and a dense version key.

    The companion of ``dim_products`` for joining facts to the version valid
    on their date.  Versions are numbered 1..N by product number, start date,
    then the remaining columns (NULLs last).
    """
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    enriched = left_lookup(products, cats, "cat_id", "_cat_id")
    rows = enriched.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
        F.col("prd_end_dt").alias("end_date"),
        F.col("prd_end_dt").isNull().alias("is_current"),
    )
    order = ["product_number", "start_date"] + [c for c in PRODUCT_HISTORY_COLUMNS[1:] if c not in ("product_number", "start_date")]
    return with_dense_key(rows, "product_version_key", [asc(c) for c in order]).select(*PRODUCT_HISTORY_COLUMNS)


@dataclass
class Star:
    """The three gold relations built together (dimensions are materialised).

    ``described`` holds the ``described_facts``; relations read back from tables lack them.
    """

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    described: DataFrame | None = None


def build_star(silver_tables: dict[str, DataFrame]) -> Star:
    """Build the star schema from the six silver tables (keyed by extract name)."""
    dim_c = build_dim_customers(
        silver_tables["crm_cust_info"], silver_tables["erp_cust_az12"], silver_tables["erp_loc_a101"]
    )
    dim_p = build_dim_products(silver_tables["crm_prd_info"], silver_tables["erp_px_cat_g1v2"])
    facts = described_facts(silver_tables["crm_sales_details"], dim_p, dim_c)
    return Star(dim_c, dim_p, facts.select(*FACT_COLUMNS), facts)


def silver_from_raw(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The six silver tables computed from the raw extracts under ``root``."""
    return {name: silver.cleanse(name, raw, as_of) for name, raw in read_extracts(spark, root).items()}


def star_from_raw(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> Star:
    """The star schema computed from the raw extracts under ``root``."""
    return build_star(silver_from_raw(spark, root, as_of))


#: Column types that the star schema is documented with; all other columns are short texts.
INT_COLUMNS = ["customer_key", "customer_id", "product_key", "product_id", "cost", "sales_amount", "quantity", "price"]
DATE_COLUMNS = ["birthdate", "create_date", "start_date", "order_date", "shipping_date", "due_date"]
TEXT_BYTES = 50


def check_gold_catalog_of(star: Star) -> DataFrame:
    """How many values of each gold column do not fit its documented type, and the longest text in bytes.

    A copy into a SQL warehouse rejects such values.  One pass over each relation.
    """
    def described(relation: str, df: DataFrame) -> DataFrame:
        rows = []
        for c in df.columns:
            kind = "INT" if c in INT_COLUMNS else "DATE" if c in DATE_COLUMNS else f"VARCHAR({TEXT_BYTES})"
            size = F.octet_length(F.col(c).cast("string"))
            too_large = {"INT": F.col(c).isNotNull() & F.col(c).cast("bigint").try_cast("int").isNull(), "DATE": F.lit(False)}.get(kind, size > TEXT_BYTES)
            longest = F.max(size) if kind.startswith("VARCHAR") else F.lit(None)
            rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("documented_type"), F.count(F.lit(1)).alias("rows"),
                                 F.count_if(too_large).alias("misfits"), longest.cast("int").alias("max_bytes")))
        return df.agg(F.array(*rows).alias("columns")).select(F.lit(relation).alias("relation"), F.explode("columns").alias("c")).select("relation", "c.*")

    return (described("dim_customers", star.dim_customers).union(described("dim_products", star.dim_products))
            .union(described("fact_sales", star.fact_sales)))


# Jobs: each builds the star from the raw extracts under ``root``.
def dim_customers(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension built from the raw extracts under ``root``."""
    s = silver_from_raw(spark, root, as_of)
    return build_dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_products(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Product dimension (current versions) built from the raw extracts under ``root``."""
    s = silver_from_raw(spark, root, as_of)
    return build_dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def dim_products_history(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Every product version with validity and version key, from the raw extracts under ``root``."""
    s = silver_from_raw(spark, root, as_of)
    return build_dim_products_history(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def check_gold_catalog(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Values of the star schema that do not fit their documented types, from the raw extracts under ``root``."""
    return check_gold_catalog_of(star_from_raw(spark, root, as_of))


def fact_sales(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Sales fact with both surrogate keys, from the raw extracts under ``root``."""
    return star_from_raw(spark, root, as_of).fact_sales
