"""Reading keys out of JSON metadata text with one parse per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Top-level metadata keys read by the routing audit, as spelled in the source
# (case-sensitive), and the column names they are exposed under.
METADATA_KEYS = [("From", "from_number"), ("session_id", "session_id"),
                 ("ticket_id", "ticket_id"), ("department_name", "department_name")]

_SCHEMA = T.StructType([T.StructField(k, T.StringType(), True) for k, _ in METADATA_KEYS])


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: The next number outside strings, after all that comes before it.
_NUMBER = r"""\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)"""


def is_json_object(text: Column) -> Column:
    """True when the text is one valid JSON object and nothing else; False for NULL.

    The lenient readers also take single quotes, raw line breaks in strings and text
    after the object.  As the only element of an array, read strictly, such text
    fails.  An object may repeat a key; the last value counts.
    """
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", _STRICT)
    return F.json_object_keys(text).isNotNull() & F.coalesce(F.size(alone) == 1, F.lit(False))


def parse_metadata(text: Column, keys=METADATA_KEYS) -> Column:
    """Struct of the wanted keys as text.

    String values are kept as they are, numbers come back as written (``1.50``,
    ``1e3``), nested values as JSON text, and a missing key, JSON null or text that
    is not a valid JSON object gives NULL fields.  Of a repeated key the last value
    counts.
    """
    schema = T.StructType([T.StructField(k, T.StringType(), True) for k, _ in keys])
    parsed = F.from_json(text, schema)
    # The parser rewrites fractions and exponents, but not once they are strings.
    quoted = F.from_json(F.regexp_replace(text, F.lit(_NUMBER), F.lit('$1"$2"')), schema)
    as_written = F.struct(*[F.when(parsed[k].rlike(r"^[\[{]"), parsed[k]).otherwise(quoted[k]).alias(k) for k, _ in keys])
    return F.when(is_json_object(text), F.when(text.rlike(r"[0-9][.eE]"), as_written).otherwise(parsed))


def metadata_columns(df, text_col: str = "metadata", keys=METADATA_KEYS):
    """Add one column per wanted key, parsing the JSON once."""
    parsed = "__metadata"
    df = df.withColumn(parsed, parse_metadata(F.col(text_col), keys))
    for key, name in keys:
        df = df.withColumn(name, F.col(parsed).getField(key))
    return df.drop(parsed)
