"""Cleaning rules for raw events.  Each takes and returns a DataFrame and
works on batch and streaming frames alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType, VariantType

from wardflow.schemas import EVENT_JSON, SILVER

# Accepted spellings of each gender, compared after upper-casing.
MALE_SPELLINGS = ["M", "MALE"]
FEMALE_SPELLINGS = ["F", "FEMALE"]
UNKNOWN_GENDER = "Unknown"
# Plausible age range; ages outside it are flagged, never changed.
MIN_AGE, MAX_AGE = 1, 110
# Field of the object that marks where a payload's text ends.
END_FIELD = "_end_of_text"
# A bare time or year would be completed from the day the job runs.
DATE_AND_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"


def decode_payload(df: DataFrame, column: str = "value", out: str = "raw_json") -> DataFrame:
    """Message bytes as UTF-8 text, invalid byte sequences replaced by U+FFFD."""
    return df.withColumn(out, F.expr(f"make_valid_utf8(cast(`{column}` as string))"))


def parse_events(df: DataFrame, column: str = "raw_json", schema: StructType = EVENT_JSON,
                 keep: list[str] | None = None) -> DataFrame:
    """Parse JSON text into the event fields.

    Text that is not one JSON object gives all fields null; a field of the
    wrong JSON type alone becomes null; unknown fields are ignored.
    """
    keep = keep or []
    # Parse once into a struct, then expand it in a second projection.
    # Extracting fields from the from_json call directly would let the
    # optimizer split it into one single-field parse per field.
    parsed = df.select(*keep, json_object(F.col(column), variant_text_schema(schema)).alias("_event"))
    return parsed.select(*keep, *[typed_field(f"_event.{f.name}", f.dataType).alias(f.name)
                                  for f in schema.fields])


def json_object(text: Column, schema: StructType | MapType) -> Column:
    """The fields of text that holds exactly one JSON object; null for any other text.

    The parser stops after the first value it can close, so a second object that names the text's hash follows the text in one array.
    It is found in its place only if the text is one whole object.
    """
    end = F.xxhash64(text).cast("string")
    element = StructType([*schema.fields, StructField(END_FIELD, StringType())]) if isinstance(schema, StructType) else schema
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END_FIELD}":"'), end, F.lit('"}]')), ArrayType(element),
                       {"allowSingleQuotes": "false"})
    # A filter over one element keeps the parse a single expression.
    return F.get(F.filter(F.array(both), lambda x: (F.size(x) == 2) & (F.get(x, F.lit(1))[END_FIELD].cast("string") == end)), F.lit(0))[0]


def variant_text_schema(schema: StructType) -> StructType:
    """The parse schema: text fields are read as VARIANT so their JSON type can
    be checked (from_json alone would turn a number into text)."""
    return StructType([StructField(f.name, VariantType() if isinstance(f.dataType, StringType)
                                   else f.dataType, True) for f in schema.fields])


def typed_field(path: str, data_type) -> Column:
    """A parsed field; a text field holding another JSON type becomes null."""
    if isinstance(data_type, StringType):
        v = F.col(path)
        return F.when(F.schema_of_variant(v) == F.lit("STRING"), v.cast("string"))
    return F.col(path)


def parse_event_time(df: DataFrame, column: str = "activity_time") -> DataFrame:
    """ISO-8601 text to timestamp; text without a full date and a time becomes null."""
    return df.withColumn(column, F.when(F.col(column).rlike(DATE_AND_TIME), F.try_to_timestamp(F.col(column))))


def clamp_event_time(df: DataFrame, clock: Column, column: str = "activity_time") -> DataFrame:
    """Null times and times after the clock become the clock."""
    return df.withColumn(column, F.coalesce(F.least(F.col(column), clock), clock))


def normalize_gender(df: DataFrame, column: str = "gender") -> DataFrame:
    """M/MALE -> Male, F/FEMALE -> Female ignoring case (not spaces); else Unknown."""
    up = F.upper(F.col(column))
    return df.withColumn(
        column,
        F.when(up.isin(MALE_SPELLINGS), F.lit("Male"))
        .when(up.isin(FEMALE_SPELLINGS), F.lit("Female"))
        .otherwise(F.lit(UNKNOWN_GENDER)))


def flag_unknown_gender(df: DataFrame, column: str = "gender") -> DataFrame:
    return df.withColumn("unknown_gender", F.col(column) == F.lit(UNKNOWN_GENDER))


def flag_invalid_age(df: DataFrame, column: str = "age", lo: int = MIN_AGE,
                     hi: int = MAX_AGE) -> DataFrame:
    """True outside [lo, hi], null when the age is null; the age is kept."""
    a = F.col(column)
    return df.withColumn("invalid_age", (a < F.lit(lo)) | (a > F.lit(hi)))


def conform_schema(df: DataFrame, schema: StructType = SILVER,
                   keep: list[str] | None = None) -> DataFrame:
    """Add missing expected columns as typed nulls and order them as declared;
    ``keep`` columns follow unchanged."""
    present = set(df.columns)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in present
            else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols, *[F.col(c) for c in (keep or [])])
