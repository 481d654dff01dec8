"""Table specifications of the warehouse: schemas, keys, widths, constraints.

Every table has a fixed schema that is enforced on write. Feeds bind by
position, so the order of fields matters. Widths are the declared maximum
character lengths of text columns; Spark's own ``varchar`` cast checks nothing,
so they are validated explicitly (see ``kiln.operators.quality``).
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

RAW_TEXT_WIDTH = 50


@dataclass(frozen=True)
class TableSpec:
    """Schema and constraints of one table.

    ``key`` is the column audited by the table checks; ``primary_key`` is a
    column that must be unique; ``required`` columns must hold no NULL;
    ``widths`` maps text columns to their maximum length; ``foreign_keys`` maps
    a column to ``(parent_table, parent_column)``.
    """

    name: str
    layer: str
    schema: T.StructType
    key: str | None = None
    primary_key: str | None = None
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)
    spread_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in re.split(r",(?![^()]*\))", ddl):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.lower()], True))
    return T.StructType(fields)


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(10,2)": T.DecimalType(10, 2),
}


def _raw_widths(schema: T.StructType) -> dict[str, int]:
    return {f.name: RAW_TEXT_WIDTH for f in schema.fields if isinstance(f.dataType, T.StringType)}


# ---------------------------------------------------------------- bronze feeds

CRM_CUST_INFO = _schema(
    "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date"
)
CRM_PRD_INFO = _schema(
    "prd_id bigint, prd_key string, prd_nm string, prd_cost double, prd_line string, "
    "prd_start_dt date, prd_end_dt date"
)
CRM_SALES_DETAILS = _schema(
    "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
    "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price double"
)
ERP_CUST_AZ12 = _schema("cid string, bdate date, gen string")
ERP_LOC_A101 = _schema("cid string, cntry string")
ERP_PX_CAT_G1V2 = _schema("id string, cat string, subcat string, maintenance string")

# Feed name -> (schema, audited key column, columns that nearly identify a row).
_FEEDS = [
    ("crm_cust_info", CRM_CUST_INFO, "cst_id", ("cst_id", "cst_key")),
    ("crm_prd_info", CRM_PRD_INFO, "prd_id", ("prd_id", "prd_key")),
    ("crm_sales_details", CRM_SALES_DETAILS, "sls_ord_num", ("sls_ord_num", "sls_prd_key")),
    ("erp_cust_az12", ERP_CUST_AZ12, "cid", ("cid",)),
    ("erp_loc_a101", ERP_LOC_A101, "cid", ("cid",)),
    ("erp_px_cat_g1v2", ERP_PX_CAT_G1V2, "id", ("id",)),
]

BRONZE: dict[str, TableSpec] = {
    name: TableSpec(name, "bronze", schema, key=key, widths=_raw_widths(schema), spread_by=spread)
    for name, schema, key, spread in _FEEDS
}
FEED_NAMES: tuple[str, ...] = tuple(BRONZE)

# --------------------------------------------------------------------- silver

SILVER: dict[str, TableSpec] = {
    "crm_cust_info": TableSpec(
        "crm_cust_info", "silver",
        _schema(
            "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
            "cst_marital_status string, cst_gndr string, cst_create_date date, "
            "dwh_created_at timestamp_ntz"
        ),
        key="cst_id",
    ),
    "crm_prd_info": TableSpec(
        "crm_prd_info", "silver",
        _schema(
            "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost double, "
            "prd_line string, prd_start_dt date, prd_end_dt date, dwh_created_at timestamp_ntz"
        ),
        key="prd_id",
    ),
    "crm_sales_details": TableSpec(
        "crm_sales_details", "silver",
        _schema(
            "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
            "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, "
            "sls_price double, dwh_created_at timestamp_ntz"
        ),
        key="sls_ord_num",
    ),
    "erp_cust_az12": TableSpec(
        "erp_cust_az12", "silver",
        _schema("cid string, bdate date, gen string, dwh_created_at timestamp_ntz"),
        key="cid",
    ),
    "erp_loc_a101": TableSpec(
        "erp_loc_a101", "silver",
        _schema("cid string, cntry string, dwh_created_at timestamp_ntz"),
        key="cid",
    ),
    "erp_px_cat_g1v2": TableSpec(
        "erp_px_cat_g1v2", "silver",
        _schema(
            "id string, cat string, subcat string, maintenance string, "
            "dwh_created_at timestamp_ntz"
        ),
        key="id",
    ),
}

# ----------------------------------------------------------------------- gold

DIM_CUSTOMERS = TableSpec(
    "dim_customers", "gold",
    _schema(
        "customer_key string, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, "
        "birthday date, created_at timestamp_ntz, dwh_registered_at timestamp"
    ),
    key="customer_key",
    primary_key="customer_key",
    required=("customer_key", "customer_id", "country", "marital_status", "gender", "created_at"),
    widths={
        "customer_number": 30, "first_name": 100, "last_name": 100,
        "country": 30, "marital_status": 30, "gender": 30,
    },
)

DIM_PRODUCTS = TableSpec(
    "dim_products", "gold",
    _schema(
        "product_key string, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "cost decimal(10,2), product_line string, start_date date, dwh_registered_at timestamp"
    ),
    key="product_key",
    primary_key="product_key",
    required=(
        "product_key", "product_id", "product_number", "product_name",
        "category_id", "cost", "start_date",
    ),
    widths={
        "product_number": 100, "product_name": 100, "category_id": 50, "category": 100,
        "subcategory": 100, "maintenance": 100, "product_line": 100,
    },
)

FACT_SALES = TableSpec(
    "fact_sales", "gold",
    _schema(
        "order_key string, product_key string, customer_key string, order_number string, "
        "order_date date, shipping_date date, due_date date, sales_amount int, quantity int, "
        "price decimal(10,2), dwh_registered_at timestamp"
    ),
    key="order_key",
    required=(
        "order_key", "product_key", "customer_key", "order_number",
        "sales_amount", "quantity", "price",
    ),
    widths={"order_number": 50},
    foreign_keys={
        "product_key": ("dim_products", "product_key"),
        "customer_key": ("dim_customers", "customer_key"),
    },
)

GOLD: dict[str, TableSpec] = {
    spec.name: spec for spec in (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES)
}

# ----------------------------------------------------------------- audit log

SEVERITIES = ("PASS", "WARNING", "CRITICAL")

AUDIT_RESULT = _schema(
    "layer_name string, table_name string, check_name string, error_count bigint, severity string"
)

AUDIT_LOG = TableSpec(
    "data_quality", "logs",
    _schema(
        "id string, layer_name string, table_name string, check_name string, "
        "error_count bigint, severity string, executed_by string, registered_at timestamp"
    ),
    primary_key="id",
    required=(
        "id", "layer_name", "table_name", "check_name", "error_count",
        "severity", "executed_by", "registered_at",
    ),
    widths={"layer_name": 50, "table_name": 50, "check_name": 50, "executed_by": 50},
)

LAYERS: dict[str, dict[str, TableSpec]] = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}

#: Tables whose keys another table refers to, with that table's name.
REFERRED_TO: dict[tuple[str, str], str] = {
    (spec.layer, parent): spec.name
    for tables in LAYERS.values() for spec in tables.values() for parent, _ in spec.foreign_keys.values()
}

# ------------------------------------------------------- delivered sales lines

SALES_FEED_LINES = _schema("file_name string, received_at timestamp, line_no int, line string")
SALES_FEED_LINES_SPREAD = ("file_name", "line_no")
