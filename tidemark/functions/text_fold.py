"""Name folding for variant detection: Unicode NFC, trimmed, lower-cased.

Spark has no built-in Unicode normalisation, so the fold is an Arrow-batched
pandas UDF: one vectorised call per batch, applied only to distinct names.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold_name(name: Column) -> Column:
    """NFC-normalised, trimmed, lower-cased text of `name` (NULL stays NULL)."""

    # Defined here so that it is shipped to the Python workers by value.
    def nfc_fold(names: pd.Series) -> pd.Series:
        return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())

    return F.pandas_udf(nfc_fold, StringType())(name)
