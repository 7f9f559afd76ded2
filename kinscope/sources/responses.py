"""Parse a search service's logged page responses into documents.

A payload looks like ``{"response": {"numFound": N, "docs": [{...}]}}``. Spark's built-in JSON functions
accept invalid JSON, reformat numbers, and cannot distinguish the string "[1]" from a list
when field types are unknown, so payloads go through Python's parser in Arrow batches.
"""

import json
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.operators.partitioning import batches_of, with_running_total, spread
from kinscope.operators.ranking import top_n_per_group
from kinscope.sources.tables import FIELD_MAP
from kinscope.storage.scratch import materialize

_PAGE_SCHEMA = f"struct<problem: string, num_found: bigint, docs: array<struct<id: string, doc_fields: {FIELD_MAP}>>>"
DOCUMENT_ARROW_TYPE = pa.struct(
    {"id": pa.string(), "doc_fields": pa.map_(pa.string(), pa.list_(pa.string()))}
)
_PAGE_ARROW_TYPE = pa.struct(
    {
        "problem": pa.string(),
        "num_found": pa.int64(),
        "docs": pa.list_(DOCUMENT_ARROW_TYPE),
    }
)

# Parsed pages use several times the memory of their raw text, so send and parse about this many bytes at a time.
PAYLOAD_BYTES_PER_BATCH = 1024 * 1024

# JSON escapes can produce unpaired surrogates, which UTF-8 cannot encode.
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


class _RawJsonInteger(str):
    """The original text of a JSON integer."""


class _RawJsonFloat(str):
    """The original text of a JSON number with a fraction or exponent."""


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _text(value: object) -> str | None:
    if value is None:
        return None
    if not isinstance(value, str):
        return json.dumps(value)
    return value if value.isascii() else _LONE_SURROGATE.sub("�", value)


def _parse_document(element: object, with_fields: bool) -> dict:
    if not (with_fields and isinstance(element, dict)):
        return {}
    fields = {
        _text(name): (
            [_text(item) for item in value]
            if isinstance(value, list)
            else [_text(value)]
        )
        for name, value in element.items()
        if value is not None
    }
    has_id = type(element.get("id")) in (str, _RawJsonInteger)
    return {
        "id": _text(element["id"]) if has_id else None,
        "doc_fields": list(fields.items()),
    }


def parse_page(
    payload: str | None, status: int | None = 200, with_fields: bool = True
) -> dict:
    """Parse one response into ``num_found`` and ``docs``, or a ``problem`` code if it is invalid."""
    if status != 200:
        return {"problem": "no_response" if status is None else "http_error"}
    try:
        parsed = json.loads(
            payload or "",
            parse_int=_RawJsonInteger,
            parse_float=_RawJsonFloat,
            parse_constant=_reject_json_constant,
        )
    except (ValueError, RecursionError):
        return {"problem": "invalid_json"}
    match parsed:
        case {"response": {"docs": list(elements)} as response}:
            total = response.get("numFound")
            is_int64 = (
                isinstance(total, _RawJsonInteger)
                and len(total) <= 20
                and -(2**63) <= int(total) < 2**63
            )
            documents = [_parse_document(element, with_fields) for element in elements]
            return {"num_found": int(total) if is_int64 else None, "docs": documents}
    return {"problem": "no_document_list"}


def parse_pages(
    statuses: pa.Array, payloads: pa.Array, with_fields: bool = True
) -> Iterator[pa.Array]:
    """Apply ``parse_page`` to a batch of responses, yielding consecutive chunks of bounded size."""
    sizes = pc.binary_length(payloads).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // PAYLOAD_BYTES_PER_BATCH, prepend=-1)
    )
    for start, end in pairwise([*chunk_starts.tolist(), len(payloads)]):
        rows = zip(payloads[start:end].to_pylist(), statuses[start:end].to_pylist())
        yield pa.array(
            (parse_page(*row, with_fields) for row in rows),
            _PAGE_ARROW_TYPE,
            size=end - start,
        )


def parse_responses(responses: DataFrame, with_fields: bool = True) -> DataFrame:
    """Parse each payload, adding ``problem`` (null for a valid response), ``num_found`` and ``docs``.

    ``docs`` has one struct of ``id`` and ``doc_fields`` per returned element. The id is null unless
    it is a string or an integer. If ``with_fields`` is False, the structs are left empty.
    """

    def parse(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for statuses, payloads in batches:
            yield from parse_pages(statuses, payloads, with_fields)

    page = F.arrow_udf(parse, _PAGE_SCHEMA)("http_status", "payload")
    return (
        spread(responses, "response_id")
        .withColumn("page", page)
        .select(*responses.columns, "page.*")
    )


def explode_documents(pages: DataFrame) -> DataFrame:
    """Explode parsed pages to one row per ``docs`` element, with its ``response_id`` and ``position``."""
    elements = pages.selectExpr(
        "scan_id", "response_id", "posexplode(docs) AS (position, document)"
    )
    return elements.select("scan_id", "document.*", "response_id", "position")


def get_latest_documents(pages: DataFrame) -> DataFrame:
    """Deduplicate documents by ``scan_id`` and ``id``, keeping the last one received."""
    documents = explode_documents(pages).where("id IS NOT NULL")
    return top_n_per_group(
        documents, ["scan_id", "id"], [F.desc("response_id"), F.desc("position")]
    )


def get_rejected_records(pages: DataFrame) -> DataFrame:
    """Return invalid responses (``position`` -1) and documents without an id, with ``reason`` and ``content``."""
    responses = pages.where("problem IS NOT NULL").selectExpr(
        "scan_id",
        "response_id",
        "-1 AS position",
        "problem AS reason",
        "payload AS content",
    )
    documents = (
        explode_documents(pages)
        .where("id IS NULL")
        .selectExpr(
            "scan_id",
            "response_id",
            "position",
            "nvl2(doc_fields, 'no_id', 'not_an_object')",
            "to_json(doc_fields)",
        )
    )
    return responses.union(documents)


def _materialize_parsed_pages(pages: DataFrame) -> DataFrame:
    """Materialize parsed pages in small batches. By default Spark sends a worker thousands of payloads at once."""
    with batches_of(pages.sparkSession, PAYLOAD_BYTES_PER_BATCH):
        return materialize(pages)


def parse_and_materialize_pages(responses: DataFrame) -> DataFrame:
    """Parse and materialize responses for reuse, keeping the raw payload of invalid responses only."""
    return _materialize_parsed_pages(
        parse_responses(responses).withColumn(
            "payload", F.expr("nvl2(problem, payload, NULL)")
        )
    )


def compute_resume_points(responses: DataFrame) -> DataFrame:
    """Compute ``num_found``, ``next_start``, ``is_complete`` and ``n_bad`` for each ``scan_id``.

    ``next_start`` is the first offset not covered by a valid page. Coverage is a running sum of +1 at
    each page's start and -1 at its end. It returns to 0 after every scan, so one global running sum
    is enough, and a scan of any size can be distributed across tasks.
    """
    pages = _materialize_parsed_pages(
        parse_responses(responses, with_fields=False)
        .selectExpr(
            "scan_id",
            "response_id",
            "problem IS NULL AS is_good",
            "num_found",
            "greatest(start_row, 0) AS first_offset",
            "greatest(start_row + coalesce(array_size(docs), 0), 0) AS end_offset",
        )
        .distinct()
    )
    coverage_deltas = (
        pages.selectExpr(
            "scan_id",
            "stack(3, 0L, 0, first_offset, 1, end_offset, -1) AS (position, step)",
        )
        .groupBy("scan_id", "position")
        .agg(F.expr("sum(step) AS step"))
    )
    gaps = with_running_total(
        coverage_deltas, ["scan_id", "position"], "step", "coverage"
    ).where("coverage = 0")
    first_gaps = gaps.groupBy("scan_id").agg(F.expr("min(position) AS next_start"))
    scan_stats = pages.groupBy("scan_id").agg(
        F.expr("max_by(num_found, response_id) FILTER (WHERE is_good) AS num_found"),
        F.expr("count_if(NOT is_good) AS n_bad"),
    )
    return scan_stats.join(first_gaps, "scan_id").selectExpr(
        "scan_id",
        "num_found",
        "next_start",
        "coalesce(next_start >= num_found, false) AS is_complete",
        "n_bad",
    )
