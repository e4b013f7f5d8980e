"""Normalise device names so that different spellings of one name compare equal."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Unicode whitespace, excluding four separator control characters that Python's \s also matches.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def normalise_name(name: str) -> Column:
    """Apply NFKC, lowercase, then collapse and trim whitespace. Uses a UDF because Spark has no built-in NFKC."""
    return pandas_udf(_normalise, "string")(name)


def _normalise(names: pd.Series) -> pd.Series:
    return names.map(
        lambda name: _WHITE_SPACE.sub(
            " ", unicodedata.normalize("NFKC", name).lower()
        ).strip(" "),
        na_action="ignore",
    )
