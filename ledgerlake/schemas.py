"""Schema definitions for the platform's tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

ID = LongType()
COUNT = LongType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)

MONTH = "issue_date_yearmonth"
MAX_NAME_LENGTH = 255
INVOICE_TOPIC = "postgres.public.invoices"


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


CUSTOMERS = schema(customer_id=ID, customer_name=TEXT)
INVOICES = schema(
    invoice_id=ID, issue_date=TIME, issuer_id=ID, receiver_id=ID, amount_usd=AMOUNT
)
INVOICE_COLUMNS = tuple(INVOICES.names)
INVOICE_VALUES = INVOICE_COLUMNS[1:]
MONTHLY_INVOICES = schema(INVOICES, issue_date_yearmonth=DATE)

MESSAGES = schema(
    msg_offset=LongType(),
    topic=TEXT,
    msg_partition=IntegerType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    msg_timestamp=TimestampType(),
    timestamp_type=IntegerType(),
)
MESSAGE_KEYS = ["topic", "msg_partition", "msg_offset"]

RAW_CUSTOMERS = schema(row_id=ID, customer_name=TEXT)
RAW_INVOICES = schema(row_id=ID, batch_id=ID, **dict.fromkeys(INVOICE_COLUMNS, TEXT))

SUMMARY = schema(
    business_id=ID,
    issue_date_yearmonth=DATE,
    total_amount_issued=TOTAL,
    total_amount_received=TOTAL,
)

TABLES = {
    "customers": CUSTOMERS,
    "invoices": INVOICES,
    "invoice_messages": MESSAGES,
    "raw_customers": RAW_CUSTOMERS,
    "raw_invoices": RAW_INVOICES,
    "invoice_lookups": schema(lookup_id=ID, requested_at=TIME, invoice_id=ID),
    "business_profiles": schema(
        profile_id=ID,
        customer_id=ID,
        valid_from=TIME,
        industry=TEXT,
        country=TEXT,
        credit_rating=TEXT,
        parent_id=ID,
    ),
    "payments": schema(
        payment_id=ID, invoice_id=ID, payer_id=ID, paid_at=TIME, amount_usd=AMOUNT
    ),
    "portal_activity": schema(activity_id=ID, logged_at=TIME, body=TEXT),
    "support_notes": schema(
        note_id=ID, written_at=TIME, customer_id=ID, body=TEXT, category=TEXT
    ),
    "risk_reviews": schema(
        review_id=ID, invoice_id=ID, reviewed_at=TIME, is_fraud=FLAG
    ),
}
