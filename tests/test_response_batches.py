"""Tests that responses are parsed in chunks, so worker memory does not grow with batch size."""

import json

import pyarrow as pa
import pytest

from kinscope.plans.ingest import ResponseStore
from kinscope.sources import responses

# Synthetic pages, each about a third of the chunk size.
FILLER = "x" * (responses.PAYLOAD_BYTES_PER_BATCH // 3)
PAYLOADS = [
    json.dumps({"response": {"numFound": n, "docs": [{"id": n, "text": FILLER}]}})
    for n in range(10)
] + [None]


def test_large_batch_is_parsed_in_bounded_chunks():
    chunks = list(
        responses.parse_pages(pa.array([200] * len(PAYLOADS)), pa.array(PAYLOADS))
    )
    assert (
        max(chunk.nbytes for chunk in chunks) < 1.5 * responses.PAYLOAD_BYTES_PER_BATCH
    )
    assert pa.concat_arrays(chunks).field("num_found").to_pylist() == [*range(10), None]


def test_chunked_ingest_preserves_document_response_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(responses, "spread", lambda df, *keys: df.coalesce(1))
    log_df = spark.createDataFrame(
        pa.table({"response_id": range(len(PAYLOADS)), "payload": PAYLOADS})
    )
    store = ResponseStore(spark, str(tmp_path))
    store.ingest(log_df.selectExpr("*", "1L AS scan_id", "200 AS http_status"))
    assert sorted(store.documents.read().select("response_id", "id").collect()) == [
        (n, str(n)) for n in range(10)
    ]
    assert store.quarantine.read().select("response_id", "reason").collect() == [
        (10, "invalid_json")
    ]


@pytest.mark.parametrize("own_size", [None, "67108864b"])
def test_limits_arrow_batch_size_and_preserves_session_config(
    spark, monkeypatch, own_size
):
    original_parse = responses.parse_pages
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def report_batch_size(statuses, payloads, with_fields):
        page = json.dumps({"response": {"numFound": payloads.nbytes, "docs": []}})
        return original_parse(statuses, pa.array([page] * len(payloads)), with_fields)

    monkeypatch.setattr(responses, "parse_pages", report_batch_size)
    monkeypatch.setattr(responses, "spread", lambda df, *keys: df.coalesce(1))
    session = spark.newSession()
    if own_size:
        session.conf.set(config_key, own_size)
    log_df = session.createDataFrame(pa.table({"payload": PAYLOADS * 3})).selectExpr(
        "*", "200 AS http_status"
    )
    (max_batch_bytes,) = (
        responses.parse_and_materialize_pages(log_df)
        .selectExpr("max(num_found)")
        .first()
    )
    assert max_batch_bytes < 2 * responses.PAYLOAD_BYTES_PER_BATCH
    assert session.conf.get(config_key, None) == own_size
