"""Subscription record schema for JSON payloads and tables."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

# JSON field names are case-sensitive. Table columns use the same names in lowercase.
RECORD_FIELDS = (
    "address",
    "birth_date",
    "createdAt",
    "gender",
    "id",
    "payment_method",
    "payment_term",
    "plan",
    "state_UF",
    "status",
    "subscription_term",
    "uid",
    "updatedAt",
    "user_name",
)
RECORD_COLUMNS = tuple(name.lower() for name in RECORD_FIELDS)

# Fields supplied by the subscription service. The rest come from the user profile.
SERVICE_FIELDS = (
    "id",
    "uid",
    "plan",
    "status",
    "payment_method",
    "subscription_term",
    "payment_term",
)

PII_COLUMNS = ("user_name", "birth_date", "address")


def record_schema(field_names: tuple[str, ...] = RECORD_FIELDS) -> StructType:
    """Build a schema for the given fields: ``id`` is a 64-bit integer and the rest are strings."""
    return StructType(
        [
            StructField(name, LongType() if name == "id" else StringType())
            for name in field_names
        ]
    )
