"""Name normalization for matching. Runs in Python because Spark SQL cannot normalize Unicode."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(column: str) -> Column:
    """Normalize a name to lowercase NFC, trimming outer spaces and collapsing repeated ones."""

    def normalize(names: pd.Series) -> pd.Series:
        lowercased = names.str.normalize("NFC").str.lower()
        return lowercased.str.strip(" ").str.replace(" +", " ", regex=True)

    return F.pandas_udf(normalize, "string")(column)
