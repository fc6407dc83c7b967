"""Labelled rows that models are fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Models are fitted on at most so many labelled documents, chosen by a hash of their id.
MAX_EXAMPLES = 20_000


def labelled_examples(documents: DataFrame, labels: DataFrame, label_column: str, *, id_column: str = "doc_id",
                      text_column: str = "text", max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """A bounded sample of labelled texts: columns ``id``, ``text`` and ``label`` (0 or 1).

    Rows without an id or label are ignored. An id with several labels takes
    the highest; several documents of one id are one example each.
    """
    chosen = (labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
              .groupBy(F.col(id_column).alias("id")).agg(F.max(F.col(label_column).cast("int")).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_examples))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.join(F.broadcast(chosen), "id")
