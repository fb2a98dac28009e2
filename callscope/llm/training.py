"""Bounded samples of labelled documents for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: str,
                    rows: dict[int, int], most_chars: int) -> tuple[list[str], list[int]]:
    """Texts and labels to learn from: up to rows[value] documents of each label value.

    Rows are taken from labels(doc_id, <label>) where the SQL condition ``allowed`` holds, in the order of a
    hash of the id, so the choice is the same in every run. Documents longer than
    most_chars and those without text are left out of the sample, which bounds its size.
    """
    known = labels.where(f"{label} IS NOT NULL AND doc_id IS NOT NULL AND ({allowed})")
    picked = None
    for value, n in rows.items():
        part = (known.where(F.col(label) == value).select("doc_id", F.col(label).alias("label"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(n))
        picked = part if picked is None else picked.union(part)
    chosen = (docs.select("doc_id", "text").where(F.length("text") <= most_chars)
              .join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    return chosen.column("text").to_pylist(), chosen.column("label").to_pylist()
