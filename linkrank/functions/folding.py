"""Folding titles to find case and Unicode-normalisation variants."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's code with the tasks that run it, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold(text: str) -> str:
    return unicodedata.normalize("NFC", text).casefold()


@F.pandas_udf(StringType())
def fold_title(titles: pd.Series) -> pd.Series:
    """NFC normalisation followed by full Unicode case folding.

    Spark SQL has no Unicode normalisation function, so this small per-value
    helper runs as an Arrow-batched pandas UDF; the grouping around it stays in
    Spark.
    """
    return titles.map(_fold, na_action="ignore")
