"""Cuts unreliable read ends by base quality.

The last bases of a read are its least certain ones.  The cut drops the end
whose qualities lie furthest below the limit in sum, so one good base between
bad ones doesn't stop it, and a read with a good end loses nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixbatch.functions.code_points import code_points
from helixbatch.functions.shipping import ship_by_value
from helixbatch.operators.read_qc import PHRED_OFFSET

ship_by_value(__name__)

QUALITY_LIMIT = 20


def kept_lengths(qualities: pd.Series, limit: int = QUALITY_LIMIT) -> np.ndarray:
    """Bases left of each read after dropping the end with the greatest sum of (limit - quality); ties drop least."""
    if not len(qualities):
        return np.zeros(0, np.int64)
    # a blank before each read, so that every place between two bases, and both ends, has its own sum
    codes, starts = code_points(" " + qualities)
    worth = codes.astype(np.int64) - PHRED_OFFSET - limit
    worth[starts] = 0
    sums = np.cumsum(worth)
    own = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(codes))))
    # what is dropped is worst where the sum of what is kept is greatest
    best = np.maximum.reduceat(sums, starts)[own] == sums
    return np.maximum.reduceat(np.where(best, np.arange(len(codes)), -1), starts) - starts


def trim_ends(reads: DataFrame, limit: int = QUALITY_LIMIT) -> DataFrame:
    """`reads` with seq and qual cut to the reliable part, which may be empty."""

    @F.pandas_udf("int")
    def kept(qualities: pd.Series) -> pd.Series:
        return pd.Series(kept_lengths(qualities, limit), dtype="int32")

    cut = reads.withColumn("_kept", kept.asNondeterministic()("qual"))
    return cut.withColumns({c: F.expr(f"left({c}, _kept)") for c in ("seq", "qual")}).drop("_kept")
