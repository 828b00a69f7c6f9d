"""What tells one document from another."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Struct of the row's doc_id and a hash of its text.

    Rows that repeat an id with another text, or have none, stay apart; only
    repeated rows share a key.
    """
    return F.struct(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(F.col(f"`{text}`")).alias("text_hash"))
