"""Filter documents by query: ``*:*`` for all, ``host:NAME`` for one host, or a single word."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinscope.functions.text import has_word, tokens
from kinscope.functions.values import quoted
from kinscope.operators.lookup import lookup_join

MATCH_ALL = "*:*"
HOST_PREFIX = "host:"


def searchable_text(documents: DataFrame) -> Column:
    """Return the text that word queries search: ``body``, falling back to all stored fields or text columns."""
    if "body" in documents.columns:
        return F.col("body")
    if "doc_fields" in documents.columns:
        return F.expr("concat_ws(' ', flatten(array_compact(map_values(doc_fields))))")
    text_columns = [
        quoted(name)
        for name, dtype in documents.dtypes
        if dtype in ("string", "array<string>")
    ]
    return F.concat_ws(" ", *text_columns)


def select_documents(documents: DataFrame, query: str) -> DataFrame:
    """Return the documents that match a query."""
    if query == MATCH_ALL:
        return documents
    if query.startswith(HOST_PREFIX):
        return documents.where(F.col("host") == query.removeprefix(HOST_PREFIX))
    return documents.where(has_word(searchable_text(documents), query))


def scan_documents(
    documents: DataFrame, query: str = MATCH_ALL, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return matching documents, optionally projected to ``id`` and one column per stored field in ``fields``."""
    selected = select_documents(documents, query)
    if fields is None:
        return selected
    return selected.select(
        "id",
        *(F.try_element_at("doc_fields", F.lit(name)).alias(name) for name in fields),
    )


def match_queries(
    documents: DataFrame, keys: Sequence[str], queries: DataFrame
) -> DataFrame:
    """Evaluate many queries in one scan, pairing each document's ``keys`` with every matching ``queries`` row.

    Documents and ``query_text`` values are both converted to terms, which serve as the join key.
    """
    is_word = (
        f"query_text != '{MATCH_ALL}' AND NOT startswith(query_text, '{HOST_PREFIX}')"
    )
    # Prefix lowercased words with a space so that "HOST:x" cannot collide with a host query.
    query_terms = queries.withColumn(
        "term", F.expr(f"if({is_word}, ' ' || lower(query_text), query_text)")
    )
    words = F.array_distinct(F.coalesce(tokens(searchable_text(documents)), F.array()))
    terms_sql = f"array('{MATCH_ALL}', '{HOST_PREFIX}' || host) || transform(words, word -> ' ' || word)"
    document_terms = documents.withColumn("words", words).selectExpr(
        *keys, f"explode({terms_sql}) AS term"
    )
    return lookup_join(document_terms, query_terms, "term").drop("term")
