"""Parsing of single-line Brazilian addresses: ``street, number district 00000-000 town / UF``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_distinct,
    get,
    initcap,
    isnotnull,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    right,
    rtrim,
    split,
    substring_index,
    trim,
    upper,
    when,
)

from planlake.functions.values import alias_columns

_STATE_AT_END = r" ?/ ?([A-Za-z]{2})\z"
_POSTCODE = r"(?<![0-9])([0-9]{5})-?([0-9]{3})(?![0-9])"
# The street ends at a comma or a backslash, or else at its last word before a number.
_STREET_AND_REST = r"\A(?:([^,\\]*+)[,\\]|(.*?)(?= [0-9]+(?: [^0-9]*)?\z|\z))(.*)"
_NUMBER_AND_DISTRICT = r"(?i)\A ?(?:n[º°.] ?)?(?:([0-9]+[a-z]?|s/n)\b)?[ ,-]*(.*)"
_CONNECTIVE = r" D(a|as|e|o|os)(?= )"


def compare_states(events: DataFrame) -> DataFrame:
    """Count messages and subscriptions by ``state_uf`` and address state, flagging mismatches."""
    suffix = right(rtrim("address"), lit(4))
    address_state = upper(
        nullif(regexp_extract(suffix, r"\A/ ([A-Za-z]{2})\z", 1), lit(""))
    )
    messages = events.select(
        "message_id", "uid", "state_uf", address_state.alias("address_state")
    )
    states_match = col("state_uf") == col("address_state")
    return (
        messages.distinct()
        .groupBy("state_uf", "address_state")
        .agg(
            when(states_match, "agree")
            .when(~states_match, "differ")
            .otherwise("unknown")
            .alias("finding"),
            count("*").alias("n_messages"),
            count_distinct("uid").alias("n_subscriptions"),
        )
    )


def standardise_addresses(events: DataFrame) -> DataFrame:
    """Return parsed addresses per subscription, with record counts and first/last received times.

    Records are aggregated first, so each address is parsed only once per subscription.
    """
    addresses = events.groupBy("uid", "address").agg(
        count("*").alias("n_records"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return with_address_parts(addresses)


def with_address_parts(df: DataFrame) -> DataFrame:
    """Parse ``address`` into standardised component columns.

    Names are title-cased with whitespace collapsed, the postcode is hyphenated and the state is
    upper-cased. Semicolon-delimited directions before the street are kept as ``complement``.
    Missing components, as in a truncated address, are null. ``completeness`` is ``complete``,
    ``partial`` or ``missing``.
    """
    normalised_address = trim(regexp_replace("address", r"[\s\p{Z}]+", " "))
    main_address = substring_index("text", ";", -1)
    segmented = (
        df.withColumn("text", normalised_address)
        .withColumn("main", main_address)
        .withColumn(
            "halves", split(regexp_replace("main", _STATE_AT_END, ""), _POSTCODE, 2)
        )
        .withColumn("head", trim(get("halves", 0)))
        .withColumn("rest", regexp_extract("head", _STREET_AND_REST, 3))
    )
    postcode = regexp_replace(regexp_substr("main", lit(_POSTCODE)), _POSTCODE, "$1-$2")
    parts = {
        "street": _standardise_place_name(
            regexp_replace("head", _STREET_AND_REST, "$1$2")
        ),
        "number": upper(_trim_to_null(regexp_extract("rest", _NUMBER_AND_DISTRICT, 1))),
        "district": _standardise_place_name(
            regexp_extract("rest", _NUMBER_AND_DISTRICT, 2)
        ),
        "postcode": postcode,
        "town": _standardise_place_name(get("halves", 1)),
        "address_state": upper(_trim_to_null(regexp_extract("main", _STATE_AT_END, 1))),
    }
    complement = _trim_to_null(left("text", length("text") - length("main") - 1))
    n_parts = sum(isnotnull(name).cast("int") for name in parts)
    completeness = (
        when(n_parts == len(parts), "complete")
        .when(n_parts > 0, "partial")
        .otherwise("missing")
    )
    parsed = segmented.select(
        *df.columns, *alias_columns(parts), complement.alias("complement")
    )
    return parsed.withColumn("completeness", completeness)


def _trim_to_null(text: Column) -> Column:
    return nullif(btrim(text, lit(" ,-/")), lit(""))


def _standardise_place_name(text: Column) -> Column:
    return regexp_replace(initcap(_trim_to_null(text)), _CONNECTIVE, " d$1")
