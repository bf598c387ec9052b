"""Hashed keys of the star schema.

Keys are SHA-256 hex digests of their parts joined by SEP.  Null parts are
skipped, as concat_ws does.  Timestamps enter through their text form in a
UTC session: yyyy-MM-dd HH:mm:ss with the fraction's trailing zeros cut.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between key parts.
SEP = "||"
# Text that stands for a null attribute in the change hash.
NULL_TEXT = "NA"


def _text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def hash_key(*parts: Column | str) -> Column:
    """SHA-256 hex of the non-null parts joined by SEP."""
    return F.sha2(F.concat_ws(SEP, *[_text(p) for p in parts]), 256)


def change_hash(*tracked: Column | str) -> Column:
    """SHA-256 hex of the tracked attributes, null written as NA."""
    return F.sha2(F.concat_ws(SEP, *[F.coalesce(_text(c), F.lit(NULL_TEXT)) for c in tracked]), 256)


def fact_key(patient_id: Column | str = "patient_id",
             admission_time: Column | str = "admission_time") -> Column:
    """Key of a stay: patient and admission time."""
    return hash_key(patient_id, admission_time)


def department_key(department: Column | str = "department",
                   hospital_id: Column | str = "hospital_id") -> Column:
    """Key of a (department, hospital) member."""
    return hash_key(department, hospital_id)
