"""Characters of many strings as one array of numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd

from helixbatch.functions.shipping import ship_by_value


def code_points(strings: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all strings, concatenated, and each string's start offset."""
    codes = np.frombuffer("".join(strings.tolist()).encode("utf-32-le"), dtype=np.uint32)
    lengths = strings.str.len().to_numpy(dtype=np.int64)
    return codes, np.cumsum(lengths) - lengths


def one_by_one(*texts: str) -> list[np.ndarray]:
    """Code points of some texts, in one byte each if all of them are ASCII."""
    coding, kind = ("ascii", np.uint8) if all(t.isascii() for t in texts) else ("utf-32-le", np.uint32)
    return [np.frombuffer(t.encode(coding), kind) for t in texts]


ship_by_value(__name__)
