"""Text normalisation for comparing names."""

from __future__ import annotations

import sys
import re
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

_SPACE_RUN = re.compile(r"\s+")


def normalize_name(name: str | None) -> str | None:
    """NFC, case-folded, white-space runs collapsed to one space and trimmed."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFC", name).casefold()
    # Case folding can produce decomposed forms again; recompose.
    folded = unicodedata.normalize("NFC", folded)
    return _SPACE_RUN.sub(" ", folded).strip()


def name_tokens(name: str | None) -> list[str] | None:
    """Distinct tokens of a normalised name, split on Unicode white space."""
    norm = normalize_name(name)
    if norm is None:
        return None
    return sorted(set(norm.split()))


# Ship this module's code with the UDFs so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def _normalize_udf(names: pd.Series) -> pd.Series:
    return names.map(normalize_name)


@F.pandas_udf(ArrayType(StringType()))
def _tokens_udf(names: pd.Series) -> pd.Series:
    return names.map(name_tokens)


def normalized(name: Column) -> Column:
    return _normalize_udf(name)


def tokens(name: Column) -> Column:
    return _tokens_udf(name)
