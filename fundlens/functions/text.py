"""Text normalisation used by the workforce reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender spellings the reports recognise, lower-cased, with their display form.
GENDERS = {"female": "Female", "male": "Male", "non-binary": "Non-binary"}


def normalise_gender(c: Column | str) -> Column:
    """Trim surrounding white space, ignore case, and write 'Female', 'Male'
    or 'Non-binary'; anything else (null, empty, other text) becomes null."""
    c = F.col(c) if isinstance(c, str) else c
    key = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    out = F.lit(None).cast("string")
    for raw, shown in GENDERS.items():
        out = F.when(key == raw, F.lit(shown)).otherwise(out)
    return out


def gender_or_unknown(c: Column | str) -> Column:
    """Normalised gender, with 'Unknown' in place of null or other values."""
    return F.coalesce(normalise_gender(c), F.lit("Unknown"))
