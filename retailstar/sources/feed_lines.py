"""Reading landed JSON Lines text with a declared schema.

Each line is parsed once into Spark's VARIANT type (``try_parse_json``),
which keeps every JSON value's type, decodes Unicode escapes and gives NULL
for text that is not JSON.  A line is well formed when its whole text is one
JSON object.  Fields are then read by exact, case-sensitive name:

* a text field takes the value only when it is a JSON string;
* a number field takes a JSON number, or a string holding a decimal number;
* anything else, a missing field or JSON null gives NULL.

Everything stays in built-in expressions, so parsing runs in the JVM and
scales with the number of lines; no schema-inference pass is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from retailstar.schemas import FEEDS_BY_FILE, FeedSpec

KEY_BY_FEED = {name: spec.key for name, spec in FEEDS_BY_FILE.items()}
END_MARK = "end of line"
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parsed(lines: DataFrame, text: str = "line") -> DataFrame:
    """Add ``v``, the line as a VARIANT (NULL when not JSON), and
    ``well_formed``: the whole line is one JSON object.

    The parser stops after the first value, so the line is read as the first
    element of an array: text after the object then breaks the array or moves
    the end mark from its place.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(f',"{END_MARK}"]')))
    return (lines.withColumn("_whole", whole)
            .withColumn("v", F.try_variant_get("_whole", "$[0]", "variant"))
            .withColumn("well_formed", F.coalesce(
                (F.try_variant_get("_whole", "$[1]", "string") == END_MARK)
                & F.schema_of_variant("v").startswith("OBJECT"), F.lit(False)))
            .drop("_whole"))


def field(name: str) -> Column:
    """The variant value of a top-level field (NULL when missing)."""
    return F.expr(f"variant_get(v, '$[\"{name}\"]', 'variant')")


def field_type(name: str) -> Column:
    """The JSON type of a top-level field: STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>, or NULL."""
    return F.schema_of_variant(field(name))


def text_field(name: str) -> Column:
    """A field's value when it is a JSON string, else NULL."""
    return F.when(field_type(name) == "STRING", F.try_variant_get(field(name), "$", "string"))


def number_field(name: str) -> Column:
    """A field as double: a JSON number, or a string holding a decimal
    number; else NULL."""
    t = field_type(name)
    as_text = F.try_variant_get(field(name), "$", "string")
    return (F.when(t.rlike(NUMBER_TYPES), F.try_variant_get(field(name), "$", "double"))
            .when((t == "STRING") & as_text.rlike(DECIMAL_TEXT),
                  F.trim(as_text).cast(DoubleType())))


def key_is_text(feed: Column) -> Column:
    """The feed's key field is present and a JSON string."""
    cond = F.lit(False)
    for name, key in KEY_BY_FEED.items():
        cond = F.when(feed == name, field_type(key) == "STRING").otherwise(cond)
    return F.coalesce(cond, F.lit(False))


def feed_rows(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Well-formed lines of one feed as typed rows: ``file_name``,
    ``line_no``, ``ingest_date`` and the feed's fields."""
    p = parsed(lines.where(F.col("feed") == spec.file)).where("well_formed")
    cols = []
    for name, typ in spec.fields:
        read = number_field(name) if isinstance(typ, DoubleType) else text_field(name)
        cols.append(read.alias(name))
    return p.select("file_name", "line_no", "ingest_date", *cols)


def malformed(lines: DataFrame) -> DataFrame:
    """Lines that are not one JSON object, with their feed and position."""
    return parsed(lines).where(~F.col("well_formed")).drop("v", "well_formed")
