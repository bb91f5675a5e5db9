"""Column -> Column cleansing rules, built only from Spark built-in functions."""

from strata.functions.rules import (
    audit_stamp, date_from_parts, decode, extract_category_id, extract_product_number, fill_default,
    leading_spaces, norm, null_after, parse_int_date, parse_iso_date, prefer_source, remove_separator,
    repair_price, repair_sales, standardize_country, strip_prefix,
)

__all__ = [
    "audit_stamp", "date_from_parts", "decode", "extract_category_id", "extract_product_number",
    "fill_default", "leading_spaces", "norm", "null_after", "parse_int_date", "parse_iso_date",
    "prefer_source", "remove_separator", "repair_price", "repair_sales", "standardize_country",
    "strip_prefix",
]
