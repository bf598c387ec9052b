"""Payload fields that silver has no column for: kept with each row, and made columns of the stored table later."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, MapType, StringType, VariantType

from wardflow.functions import cleaning
from wardflow.plans.silver import as_clock, dedup_earliest, normalize_and_flag, parsed_payloads
from wardflow.schemas import EVENT_JSON

OTHER_FIELDS = "other_fields"
# How a VARIANT names the JSON values that a column of each type takes: text, and whole numbers of up to 64 bits.
TAKES = {StringType(): "STRING", LongType(): "BIGINT"}


def clean_with_other_fields(records: DataFrame, clock) -> DataFrame:
    """Silver rows, each with the other top-level fields of the record it was made from, by name; null if the payload isn't a JSON object."""
    fields = cleaning.json_object(F.col("raw_json"), MapType(StringType(), VariantType()))
    others = F.map_filter(fields, lambda name, _: ~name.isin(EVENT_JSON.names))
    landed = cleaning.decode_payload(records).withColumn(OTHER_FIELDS, others)
    return normalize_and_flag(dedup_earliest(parsed_payloads(landed, as_clock(clock), [OTHER_FIELDS])), keep=[OTHER_FIELDS])


def promote(silver: DataFrame, fields: dict[str, DataType]) -> DataFrame:
    """Make columns of kept fields. A value of another JSON type stays where it is, and the column is null there.

    Columns that exist keep their values and take those of rows written since, so promoting again changes nothing.
    """
    taken = lambda value, kind: F.coalesce(F.schema_of_variant(value) == TAKES[kind], F.lit(False))

    def column(name: str, kind: DataType) -> Column:
        value = F.try_element_at(OTHER_FIELDS, F.lit(name))
        found = F.when(taken(value, kind), value.try_cast(kind))
        return F.coalesce(F.col(name), found) if name in silver.columns else found

    moved = lambda name, value: reduce(Column.__or__, [(name == own) & taken(value, kind) for own, kind in fields.items()])
    rest = F.map_filter(OTHER_FIELDS, lambda name, value: ~moved(name, value))
    return silver.withColumns({name: column(name, kind) for name, kind in fields.items()} | {OTHER_FIELDS: rest})
