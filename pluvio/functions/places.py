"""One key per place, whatever the spelling of its name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.shipping import ship_by_value

# Short names that no spelling rule relates to the usual one.
ALIASES = {"tp.hcm": "hcmc"}


def place_name_key(name: str | None) -> str | None:
    """``name`` without case, white space and diacritics; đ counts as d. Null stays null."""
    if name is None:
        return None
    letters = unicodedata.normalize("NFD", "".join(name.split()).casefold())
    key = "".join(c for c in letters if unicodedata.category(c) != "Mn").replace("đ", "d")
    return ALIASES.get(key, key)


@F.pandas_udf(T.StringType())
def place_key(names: pd.Series) -> pd.Series:
    """:func:`place_name_key` of a column. Spark has no function that decomposes Unicode text."""
    return names.map(place_name_key)


ship_by_value(__name__)
