"""Declared schemas of the retailer's and the university's source tables.

Reads check every file against these declarations (see ``tables.read_table``),
so a job never runs on a file whose columns or types drifted.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# One DDL string per table, in the column order of the extracts.
TABLE_DDL: dict[str, str] = {
    "order_lines": (
        "sales_order_detail_id BIGINT, sales_order_id BIGINT, carrier_tracking_number STRING, "
        "order_qty INT, product_id BIGINT, special_offer_id INT, unit_price DECIMAL(19,4), "
        "unit_price_discount DECIMAL(5,2), modified_date TIMESTAMP_NTZ"
    ),
    "order_headers": (
        "sales_order_id BIGINT, revision_number INT, order_date TIMESTAMP_NTZ, due_date TIMESTAMP_NTZ, "
        "ship_date TIMESTAMP_NTZ, status INT, online_order_flag BOOLEAN, purchase_order_number STRING, "
        "customer_id BIGINT, sales_person_id BIGINT, territory_id INT, ship_to_address_id BIGINT, "
        "ship_method STRING, sub_total DECIMAL(19,4), tax_amt DECIMAL(19,4), freight DECIMAL(19,4), "
        "total_due DECIMAL(19,4), comment STRING, modified_date TIMESTAMP_NTZ"
    ),
    "order_invoices": (
        "invoice_id BIGINT, sales_order_id BIGINT, delivery_address_id BIGINT, currency_code STRING, "
        "exchange_rate DECIMAL(12,6), issued_at TIMESTAMP_NTZ"
    ),
    "customer_accounts": (
        "customer_id BIGINT, person_id BIGINT, store_id BIGINT, store_name STRING, territory_id INT, "
        "account_number STRING, modified_date TIMESTAMP_NTZ"
    ),
    "persons": (
        "business_entity_id BIGINT, person_type STRING, title STRING, first_name STRING, "
        "middle_name STRING, last_name STRING, email_address STRING, email_promotion INT, "
        "phone_number STRING, phone_type STRING, job_title STRING, org_node ARRAY<INT>, hire_date DATE, "
        "is_sales_person BOOLEAN, sales_quota DECIMAL(19,4), modified_date TIMESTAMP_NTZ"
    ),
    "addresses": (
        "address_id BIGINT, entity_id BIGINT, address_type STRING, address_line1 STRING, "
        "address_line2 STRING, city STRING, postal_code STRING, state_code STRING, state_name STRING, "
        "country_code STRING, country_name STRING, modified_date TIMESTAMP_NTZ"
    ),
    "products": (
        "product_id BIGINT, name STRING, product_number STRING, color STRING, standard_cost DECIMAL(19,4), "
        "list_price DECIMAL(19,4), size STRING, weight DOUBLE, subcategory STRING, category STRING, "
        "vendor_id BIGINT, vendor_name STRING, sell_start_date TIMESTAMP_NTZ, sell_end_date TIMESTAMP_NTZ, "
        "discontinued_date TIMESTAMP_NTZ, modified_date TIMESTAMP_NTZ"
    ),
    "inventory": (
        "product_id BIGINT, location_id INT, shelf STRING, bin INT, quantity INT, modified_date TIMESTAMP_NTZ"
    ),
    "line_requests": (
        "request_id BIGINT, received_at TIMESTAMP_NTZ, action STRING, sales_order_id BIGINT, "
        "product_id BIGINT, unit_price DECIMAL(19,4), order_qty INT, unit_price_discount DECIMAL(5,2)"
    ),
    "person_extracts": (
        "extract_id INT, extracted_at TIMESTAMP_NTZ, business_entity_id BIGINT, first_name STRING, "
        "last_name STRING, email_promotion INT, modified_date TIMESTAMP_NTZ"
    ),
    "student_choices": (
        "student_id BIGINT, student_name STRING, gpa DOUBLE, branch STRING, section STRING, "
        "subject_id STRING, preference INT"
    ),
    "subjects": "subject_id STRING, subject_name STRING, max_seats INT, remaining_seats INT",
    "subject_requests": (
        "request_id BIGINT, student_id BIGINT, subject_id STRING, requested_at TIMESTAMP_NTZ"
    ),
}


def table_schema(name: str) -> StructType:
    """The declared StructType of a source table."""
    return StructType.fromDDL(TABLE_DDL[name])
