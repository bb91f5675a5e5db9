"""Star schema: customer and product dimensions and the sales fact.

Surrogate keys are dense 1..N numbers in a defined order. They are assigned
with ``number_rows`` (a range-partitioned global sort), never with a window
that has no partitioning, which would run the whole dimension in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.rules import norm, prefer_source
from strata.operators.joins import lookup_join
from strata.operators.ordering import number_rows

DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "customer_number", "first_name", "last_name",
                        "country", "marital_status", "gender", "birthdate", "create_date"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "product_number", "product_name", "category_id",
                       "category", "subcategory", "maintenance", "cost", "product_line", "start_date"]
FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales_amount", "quantity", "price"]
#: The order in which customers are numbered.
CUSTOMER_ORDER = DIM_CUSTOMER_COLUMNS[1:]


#: What the published tables hold.
TABLE_COMMENTS = {
    "dim_customers": "Customers with their demographics and country; a customer with repeated ERP rows has several rows",
    "dim_products": "Current products with their category",
    "fct_sales": "Order lines, linked to customers and products by surrogate keys",
}
#: What the columns of the published tables mean.
COLUMN_COMMENTS = {
    "customer_key": "Surrogate key of the customer row; joins fct_sales to dim_customers",
    "customer_id": "Customer id in the CRM system",
    "customer_number": "Customer code that the CRM and ERP systems share",
    "first_name": "Given name, trimmed",
    "last_name": "Family name, trimmed",
    "country": "Country of residence by its full name; n/a if unknown",
    "marital_status": "Married, Single, or N/A if unknown",
    "gender": "Female, Male, or N/A if unknown; the CRM value where it is known, else that of the ERP system",
    "birthdate": "Date of birth; null if unknown or after the run date",
    "create_date": "Day on which the CRM system created the customer record",
    "product_key": "Surrogate key of the product row; joins fct_sales to dim_products",
    "product_id": "Id of the product version in the CRM system",
    "product_number": "Product code, without its category prefix",
    "product_name": "Name of the product",
    "category_id": "Category code taken from the product key",
    "category": "Product category; null if the code matches none",
    "subcategory": "Division of the category",
    "maintenance": "Whether the product needs maintenance (Yes or No)",
    "cost": "Cost of one unit in whole currency units; 0 if unknown",
    "product_line": "Product line by its full name; N/A if unknown",
    "start_date": "First day on which this version of the product was valid",
    "order_number": "Sales order; one order may have several lines",
    "order_date": "Day of the order; null if the source date is invalid",
    "shipping_date": "Day on which the order was shipped",
    "due_date": "Day on which payment was due",
    "sales_amount": "Amount of the line in whole currency units: quantity times price",
    "quantity": "Units ordered",
    "price": "Price of one unit in whole currency units",
}


def customer_rows(customers: DataFrame, erp_customers: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers with ERP birth date, gender and country, without surrogate keys.

    Inputs are the cleansed customer, ERP demographic and ERP location
    tables. Each customer row is joined to every matching ERP row, so a
    repeated ERP id gives the customer several rows.
    """
    e = erp_customers.select(F.col("cid").alias("_e_cid"), "bdate", F.col("gen").alias("_e_gen"))
    loc = locations.select(F.col("cid").alias("_l_cid"), "cntry")
    joined = lookup_join(customers, e, "cst_key", "_e_cid")
    joined = lookup_join(joined, loc, "cst_key", "_l_cid")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "_e_gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, erp_customers: DataFrame, locations: DataFrame) -> DataFrame:
    """The rows of ``customer_rows`` numbered by customer id."""
    keyed = number_rows(customer_rows(customers, erp_customers, locations), CUSTOMER_ORDER, "customer_key")
    return keyed.select(*DIM_CUSTOMER_COLUMNS)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category, without surrogate keys. A
    product number filed under two category prefixes has two current rows."""
    current = products.where(F.col("prd_end_dt").isNull())
    cats = categories.select(F.col("id").alias("_k_id"), "cat", "subcat", "maintenance")
    joined = lookup_join(current, cats, "cat_id", "_k_id")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def product_order() -> list[Column | str]:
    """The order in which products are numbered."""
    return ["start_date", norm("product_number").asc_nulls_first(), *[c for c in DIM_PRODUCT_COLUMNS[1:] if c != "start_date"]]


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The rows of ``product_rows`` numbered by start date and product number."""
    keyed = number_rows(product_rows(products, categories), product_order(), "product_key")
    return keyed.select(*DIM_PRODUCT_COLUMNS)


def sales_with(sales: DataFrame, customers: DataFrame, products: DataFrame,
               customer_columns: Sequence[str] = (), product_columns: Sequence[str] = ()) -> DataFrame:
    """Every cleansed sale with columns of its customer and current product.

    A sale is joined to every row of its customer id and of its product number, whatever the order date;
    unmatched keys give nulls and no sale is dropped. ``customers`` and ``products`` are dimensions, or their
    rows without surrogate keys: numbering those takes a sort that many reports don't need.

    One account can hold a large share of all sales. So tasks keep only their customers in memory and pass the sales by
    them, instead of sorting all sales of an account.
    """
    dc = customers.select(F.col("customer_id").alias("_dc_id"), *customer_columns).hint("shuffle_hash")
    dp = products.select(F.col("product_number").alias("_dp_num"), *product_columns)
    joined = lookup_join(sales, dc, "sls_cust_id", "_dc_id", text=False)
    joined = lookup_join(joined, dp, "sls_prd_key", "_dp_num")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *customer_columns, *product_columns,
    )


def fct_sales_enriched(sales: DataFrame, customers_dim: DataFrame, products_dim: DataFrame,
                       customer_attrs: Sequence[str] = (), product_attrs: Sequence[str] = ()) -> DataFrame:
    """The sales fact plus chosen dimension attributes, in one pass.

    Since keys are unique in each dimension, carrying attributes here equals joining the
    fact back to the dimensions by key, without the extra joins.
    """
    found = sales_with(sales, customers_dim, products_dim, ["customer_key", *customer_attrs], ["product_key", *product_attrs])
    return found.select(*FACT_COLUMNS, *customer_attrs, *product_attrs)


def fct_sales(sales: DataFrame, customers_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Every cleansed order line with its customer and current product keys."""
    return fct_sales_enriched(sales, customers_dim, products_dim).select(*FACT_COLUMNS)


def data_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """What each column of the published tables holds, its type, and in how many rows it is filled (one aggregate for each table)."""
    found = None
    for name, df in tables.items():
        rows = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(at).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                                  F.lit(COLUMN_COMMENTS[f.name]).alias("description"), F.count(f.name).alias("filled_rows")) for at, f in enumerate(df.schema, 1)])
        described = df.agg(rows.alias("columns")).select(F.inline("columns"))
        found = found.unionByName(described) if found else described
    return found
