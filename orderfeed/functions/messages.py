"""JSON serialization and deserialization of order messages."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    make_valid_utf8,
    map_keys,
    map_values,
    regexp_replace,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

from orderfeed.schema import ORDER_COLUMNS

NUMBER_FIELDS = ("price", "quantity")
DATE_FIELDS = ("order_date", "delivery_date")

# JSON cannot represent non-finite numbers, so these prices are serialized as strings.
_NON_FINITE_PRICES = ("NaN", "Infinity", "-Infinity")

# Randomized to avoid collisions with message content.
_SENTINEL_FIELD = secrets.token_hex(6)
_NUMBER_MARKER = f"#{secrets.token_hex(6)}"

# Captures the text before the next JSON number, then the number. Skips over string literals.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)


def encode_order_message() -> Column:
    """Serialize the order columns as a single-line JSON object, omitting null fields."""
    return to_json(struct(*ORDER_COLUMNS), {"ignoreNullFields": "true"})


def message_text() -> Column:
    """Decode a topic record's value as UTF-8, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(col("msg_value").cast("string"))


def build_raw_schema(field_names: Sequence[str]) -> StructType:
    """Build an all-string schema whose fields accept any JSON value; ``cast_field`` validates them.

    Parsing directly with the order schema would accept dates such as ``2025`` and, for duplicate
    keys, would fall back to an earlier value when the last one has the wrong type.
    """
    return StructType([StructField(name, StringType()) for name in field_names])


def raw_field_text(raw: Column) -> Column:
    """Return a ``build_raw_schema`` field as text: strings unescaped, other values as JSON."""
    unmarked = regexp_replace(raw, f'"?{_NUMBER_MARKER}([^"]*)"?', "$1")
    return when(raw.contains(_NUMBER_MARKER), unmarked).otherwise(raw)


def cast_field(message: Column, name: str) -> Column:
    """Cast a ``build_raw_schema`` field to its order schema type, or null on a type mismatch."""
    raw = message[name]
    if name in DATE_FIELDS:
        return when(
            raw.rlike(r"^\d{4}-\d\d-\d\d(\z|[ T]\d\d?:\d\d)"), raw.try_cast("date")
        )
    if name not in NUMBER_FIELDS:
        return raw_field_text(raw)
    number = when(
        raw.startswith(_NUMBER_MARKER), substr(raw, lit(len(_NUMBER_MARKER) + 1))
    )
    if name == "price":
        return number.when(raw.isin(*_NON_FINITE_PRICES), raw).try_cast("double")
    return number.try_cast("int")


def with_parsed_json(
    df: DataFrame, name: str, text: Column, data_type: DataType
) -> DataFrame:
    """Parse ``text`` into column ``name``; null unless it is exactly one ``data_type`` JSON value.

    ``from_json`` alone is too permissive, so the text is wrapped in an envelope. A sentinel entry
    must directly follow the value, which catches trailing content that would otherwise be ignored.
    A corrupt record column catches syntax errors inside fields that the parser would read past.
    Numbers are quoted and marked so ``1.50`` is not normalized to ``1.5``; see ``raw_field_text``.
    """
    text = regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    envelope = concat(
        lit('{"entries":{"":'), text, lit(f',"{_SENTINEL_FIELD}":null}}}}')
    )
    envelope_schema = (
        StructType()
        .add("entries", MapType(StringType(), data_type))
        .add("broken", StringType())
    )
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "broken",
    }
    # The single-element explode blocks predicate pushdown, which would parse the JSON repeatedly.
    parsed = explode(array(from_json(envelope, envelope_schema, options)))

    entries = col(name)["entries"]
    corrupt_record = col(name)["broken"]
    is_valid = corrupt_record.isNull() & (
        map_keys(entries) == lit(["", _SENTINEL_FIELD])
    )
    value = when(is_valid, get(map_values(entries), 0))
    return df.withColumn(name, parsed).withColumn(name, value)
