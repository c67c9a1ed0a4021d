"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.tables import unit_hash


def sample_per_class(labelled: DataFrame, class_col: str, most: int, id_col: str = "doc_id") -> DataFrame:
    """About ``most`` rows of each class, or all of a smaller class.

    Rows are taken by a hash of their id, so the sample is the same on every
    run.  One aggregate over the narrow label columns sets the rate per class.
    """
    counts = {r[class_col]: r["count"] for r in labelled.where(F.col(class_col).isNotNull()).groupBy(class_col).count().collect()}
    rate = F.lit(0.0)
    for value, count in counts.items():
        rate = F.when(F.col(class_col) == F.lit(value), F.lit(most / count)).otherwise(rate)
    return labelled.where(F.col(id_col).isNotNull() & (unit_hash(id_col) < rate))


def with_text(sample: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add the texts of a bounded sample; the sample is broadcast, so no text is shuffled."""
    return docs.select(id_col, text_col).join(F.broadcast(sample), id_col)
