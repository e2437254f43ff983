"""Name normalisation for matching inconsistently formatted names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, trim

from tallytide.functions.columns import ColumnOrName


def normalize_name(name: ColumnOrName) -> Column:
    """Convert a name to lowercase Unicode NFC, collapsing and trimming whitespace. Keeps accents.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Apply it to distinct names.
    """
    normalized = pandas_udf(_normalize_nfc_lower, "string")(name)
    return trim(regexp_replace(normalized, r"[ \t\r\n]+", " "))


def _normalize_nfc_lower(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFC").str.lower()
