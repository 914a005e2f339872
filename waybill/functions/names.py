"""Place name normalisation for matching."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def normalise_name(name: Column) -> Column:
    """Strip accents from a name, lowercase it and trim surrounding spaces.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Apply it to distinct names only.
    """

    def normalise_text(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text)
        return (
            "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
            .lower()
            .strip(" ")
        )

    @pandas_udf("string")
    def normalise_udf(names: pd.Series) -> pd.Series:
        return names.map(normalise_text, na_action="ignore")

    return normalise_udf(name)
