"""Keeps a caller's columns apart from those that an operator adds on its way."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(documents: DataFrame, names: Iterable[str]) -> tuple[DataFrame, list[Column]]:
    """`documents` with columns of these names renamed, and the selection that gives all its columns back.

    Names are compared as Spark does, without regard to case.
    """
    used = {n.lower() for n in names}
    taken = used | {c.lower() for c in documents.columns}
    renamed = {}
    for column in documents.columns:
        if column.lower() in used:
            new = f"given_{column}"
            while new.lower() in taken:
                new = f"given_{new}"
            taken.add(new.lower())
            renamed[column] = new
    return documents.withColumnsRenamed(renamed), [F.col(f"`{renamed.get(c, c)}`").alias(c) for c in documents.columns]
