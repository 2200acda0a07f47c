"""Decoding of transaction message payloads.

A payload is valid when it is UTF-8 JSON holding one object with the keys
first_name, state, product and city.  Values are kept exactly as sent; a
non-string value becomes its JSON text (null gives 'null', true gives
'true'), and a repeated key's last value wins.  ``amount`` counts only when
it is a JSON number that a double can hold.

The checks are built-in expressions: ``is_valid_utf8``, a count of the JSON
values in the text, and one ``from_json`` that takes the text of every field
(numbers keep their fraction: 12.0 stays '12.0') and ``amount`` as a VARIANT,
whose type tells a JSON number from a numeric-looking string.  Only rows with a
field that is null or absent are read again, for their keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys a valid message must carry, in the digest's order after the key.
REQUIRED_FIELDS = ("first_name", "state", "product", "city")
# Optional text fields carried into the landed table.
OPTIONAL_FIELDS = ("last_name", "tr_time_str")

# Outcomes of validation, in report order.
OUTCOMES = ("valid", "not_json", "not_object", "missing_field")

PAYLOAD_SCHEMA = ("first_name string, state string, product string, city string, "
                  "last_name string, tr_time_str string, amount variant")
# Anything but an object, or an object's end before a closing bracket.
MAY_CLOSE_BRACKET = r"^[ \t\r\n]*[^ \t\r\n{]|\}[ \t\r\n]*\]"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def payload_text(payload: str | Column = "payload") -> Column:
    col = F.col(payload) if isinstance(payload, str) else payload
    return col.cast("string")


def cleaned(value: Column) -> Column:
    """Text without white space at its ends and without repetition; empty text is null.

    A text that is one piece written ten or more times becomes that piece.
    The shortest piece ends where the text first recurs in its own double.
    """
    bare = F.regexp_replace(value, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z", "")

    def shortest(text: Column) -> Column:
        piece = F.call_function("locate", text, F.concat(text, text), F.lit(2)) - 1
        return F.when(F.length(text) == 0, None).when(F.length(text) >= 10 * piece, F.left(text, piece)).otherwise(text)

    # Inside an array's function the trimmed text is worked out once.
    return F.transform(F.array(bare), shortest)[0]


def decode_payloads(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``outcome``, the text fields and ``amount`` decoded from ``payload``.

    ``outcome`` is one of 'valid', 'not_json' (not UTF-8 or not JSON, empty
    included), 'not_object' (JSON but not one object) or 'missing_field'.
    Field values are NULL unless their key is present; a present JSON null
    reads 'null'.  ``amount`` is a double only when it is a JSON number.

    The payload is parsed once per row: the parse sits inside a generator,
    which the optimizer neither splits into per-field parses nor moves
    filters below.  A row with text in all four required fields is an object
    by construction; only the other rows go through the key and array checks.
    """
    text = payload_text(payload)
    parsed = df.select("*", F.inline(F.array(F.struct(text.alias("__text"),
                                                      F.from_json(text, PAYLOAD_SCHEMA, _STRICT).alias("__p")))))
    p = F.col("__p")
    t = F.col("__text")
    # Wrapped in brackets, exactly one value must stand there: this rejects
    # trailing text, which from_json lets pass.  Text may also close the
    # bracket itself; a value put behind it is then not counted.
    wrapped = F.concat(F.lit("["), t, F.lit("]"))
    may_close = t.rlike(MAY_CLOSE_BRACKET)
    is_open = F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))) == 2
    is_json = F.coalesce(F.is_valid_utf8(t) & (F.json_array_length(wrapped) == 1) & (~may_close | is_open), F.lit(False))
    keys = F.map_keys(F.from_json(t, "map<string,string>", _STRICT))

    def all_of(tests: list[Column]) -> Column:
        return reduce(lambda a, b: a & b, tests)

    outcome = (F.when(~is_json, "not_json")
               .when(all_of([p[f].isNotNull() for f in REQUIRED_FIELDS]), "valid")
               .when(all_of([F.array_contains(keys, f) for f in REQUIRED_FIELDS]), "valid")
               .when(keys.isNotNull(), "missing_field")
               .when(F.from_json(wrapped, "array<string>", _STRICT).isNull(), "not_json")
               .otherwise("not_object"))
    fields = [F.when(is_json, F.when(p[f].isNotNull(), p[f]).when(F.array_contains(keys, f), "null")).alias(f)
              for f in REQUIRED_FIELDS + OPTIONAL_FIELDS]
    amount_type = F.schema_of_variant(p["amount"])
    numeric = amount_type.isin(*_NUMERIC_VARIANT_TYPES) | amount_type.startswith("DECIMAL")
    number = F.variant_get(p["amount"], "$", "double")
    amount = F.when(is_json & numeric & (F.abs(number) < float("inf")), number).alias("amount")
    keep = [c for c in df.columns]
    return parsed.select(*keep, outcome.alias("outcome"), *fields, amount)


# Fields of a clean transaction, with the text as sent.
CLEAN_TEXTS = ("first_name", "last_name", "state", "product", "city")
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def with_clean_fields(df: DataFrame, payload: str = "payload", changed: str = "changed") -> DataFrame:
    """Add the cleaned text fields and ``amount`` of valid payloads, and the names of fields that cleaning altered.

    Only JSON strings are text; other values are null.  States are in upper
    case.  ``amount`` is a JSON number or a string such as '512.20'.
    """
    schema = ", ".join(f"{f} variant" for f in (*CLEAN_TEXTS, "amount"))
    parsed = df.select("*", F.inline(F.array(F.struct(F.from_json(payload_text(payload), schema, _STRICT).alias("__p")))))

    def kind(f: str) -> Column:
        return F.schema_of_variant(F.col("__p")[f])

    def text(f: str) -> Column:
        return F.when(kind(f) == "STRING", F.variant_get(F.col("__p")[f], "$", "string"))

    sent = parsed.select(*df.columns, *[text(f).alias(f"__{f}") for f in (*CLEAN_TEXTS, "amount")],
                         *[F.coalesce(~kind(f).isin("STRING", "VOID"), F.lit(False)).alias(f"__{f}_other") for f in (*CLEAN_TEXTS, "amount")],
                         F.when(kind("amount").isin(*_NUMERIC_VARIANT_TYPES) | kind("amount").startswith("DECIMAL"),
                                F.variant_get(F.col("__p")["amount"], "$", "double")).alias("__number"))
    upper = F.translate("__state", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    amount = F.coalesce("__number", F.when(F.col("__amount").rlike(DECIMAL_TEXT), F.col("__amount").try_cast("double")))
    clean = sent.select(*df.columns, *[c for c in sent.columns if c.startswith("__")],
                        *[cleaned(upper if f == "state" else F.col(f"__{f}")).alias(f) for f in CLEAN_TEXTS],
                        F.when(F.abs(amount) < float("inf"), amount).alias("amount"))
    altered = [F.when(F.col(f"__{f}_other") | ~F.col(f).eqNullSafe(F.col(f"__{f}")), F.lit(f)) for f in CLEAN_TEXTS]
    altered.append(F.when(F.col("__amount").isNotNull() | F.col("__amount_other") & F.col("amount").isNull(), F.lit("amount")))
    return clean.select(*df.columns, *CLEAN_TEXTS, "amount", F.array_compact(F.array(*altered)).alias(changed))
