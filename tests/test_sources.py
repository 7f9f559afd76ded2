"""Tests for paginated scans, exports and response logs. Malformed lines and payloads are synthetic."""

import json
from dataclasses import replace
from urllib.parse import parse_qsl, urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from kinscope.plans.ingest import (
    ResponseStore,
    find_pairs_within_scans,
    import_pair_lines,
    import_vectors,
)
from kinscope.plans.similarity import SimilarityJob
from kinscope.sinks.pairs import format_pair_line, write_pair_lines
from kinscope.sources.exports import read_export
from kinscope.sources.paged import ScanError, scan_growing_pages, scan_pages
from kinscope.sources.service import SearchService
from kinscope.sources.snapshot import write_snapshot
from kinscope.sources.tables import read_table
from tests.comparison import assert_same_rows

IDS = [f"doc{number:02d}" for number in range(25)]


def _mock_service(
    response_hook=lambda offsets, response: response, **options
) -> SearchService:
    """Build an in-memory service. ``response_hook`` receives the requested offsets and may modify each response."""
    ids = IDS

    def get(url: str) -> str:
        params = dict(parse_qsl(urlsplit(url).query))
        start = int(params["start"])
        rows = int(params["rows"])
        documents = [
            {"id": doc_id, "asked": [params["q"], params.get("fl")]}
            for doc_id in ids[start : start + rows]
        ]
        return json.dumps(
            {
                "response": response_hook(
                    range(start, start + rows),
                    {"numFound": len(ids), "docs": documents},
                )
            }
        )

    return SearchService("https://search.example/files/", get=get, **options)


def _collect_scan_rows(spark, source, **options) -> list[tuple]:
    return sorted(
        scan_pages(spark, source, page_rows=10, **options)
        .select("row_offset", "id")
        .collect()
    )


def test_scan_passes_query_and_field_list_to_service(spark):
    last_row = scan_pages(
        spark, _mock_service(fields=("title",)), "title:a&b", start=24
    ).first()
    assert last_row.doc_fields == {"id": ["doc24"], "asked": ["title:a&b", "id,title"]}
    assert (last_row.row_offset, last_row.page_start, last_row.num_found) == (
        24,
        24,
        25,
    )


def test_scan_does_not_request_documents_beyond_limit(spark):
    def fail_beyond_limit(offsets, response):
        return None if offsets and offsets[-1] >= 15 else response

    assert (
        _collect_scan_rows(spark, _mock_service(fail_beyond_limit), start=3, limit=12)
        == list(enumerate(IDS))[3:15]
    )


@pytest.mark.parametrize("options", [{"limit": 0}, {"start": 99}])
def test_empty_offset_range_returns_no_rows(spark, options):
    assert _collect_scan_rows(spark, _mock_service(), **options) == []


def test_scan_fetches_remaining_rows_of_partial_pages(spark):
    truncating_service = _mock_service(
        lambda offsets, response: response | {"docs": response["docs"][:4]}
    )
    assert _collect_scan_rows(spark, truncating_service) == list(enumerate(IDS))


def test_task_retry_after_partial_read_produces_no_duplicates(spark):
    def fail_first_attempt(offsets, response):
        if offsets.start % 10 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")
        return response | {"docs": response["docs"][:4]}

    assert _collect_scan_rows(spark, _mock_service(fail_first_attempt)) == list(
        enumerate(IDS)
    )


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"numFound": 26}, "the total changed"),
        ({"docs": []}, "no documents at offset 10"),
        ({"docs": 1}, "unusable"),
    ],
)
def test_invalid_page_fails_scan(spark, change, message):
    faulty_service = _mock_service(
        lambda offsets, response: response | change if offsets.start == 10 else response
    )
    with pytest.raises(PythonException, match=message):
        _collect_scan_rows(spark, faulty_service)


def test_error_page_fails_scan_before_any_task_starts(spark):
    with pytest.raises(ScanError, match="invalid_json"):
        scan_pages(
            spark,
            SearchService(
                "https://search.example", get=lambda url: "<html>busy</html>"
            ),
        )


def test_job_compares_term_frequencies_of_service_stored_fields(spark, tmp_path):
    job = SimilarityJob(
        _mock_service(),
        str(tmp_path / "out"),
        query="a b c",
        vectorizer="tf",
        threshold=0.75,
    )
    assert job.run(spark).count() == len(IDS) * (len(IDS) - 1) // 2


@pytest.mark.parametrize(
    "fields", [{"id": {}, "unused": {}}, [{"name": "id"}, {"name": "unused"}]]
)
def test_service_field_listing_filters_stored_fields(spark, tmp_path, fields):
    base_service = _mock_service()
    listing_url = "https://search.example/files/fields"
    responses = {listing_url: json.dumps({"fields": fields})}
    listing_service = replace(
        base_service,
        listing_url=listing_url,
        get=lambda url: responses.get(url) or base_service.get(url),
    )
    for service, expected in (
        (base_service, {"id", "asked"}),
        (listing_service, {"id"}),
    ):
        fields_df = (
            SimilarityJob(service, str(tmp_path / "out"))
            .selection(spark)
            .stored_fields()
        )
        assert {row.field_name for row in fields_df.collect()} == expected
    with pytest.raises(ScanError, match="lists no fields"):
        replace(listing_service, get=lambda url: "{}").known_fields()


def test_snapshot_returns_query_results_in_id_order(spark, tmp_path):
    docs_df = spark.createDataFrame(
        [(doc_id, "keep" if doc_id < "doc20" else "drop") for doc_id in IDS],
        ["id", "body"],
    )
    snapshot = write_snapshot(docs_df, str(tmp_path / "a snapshot"), "keep")
    assert _collect_scan_rows(spark, snapshot, query="keep") == list(
        enumerate(IDS[:20])
    )
    with pytest.raises(ValueError, match="answers 'keep'"):
        scan_pages(spark, snapshot)


def test_read_export_quarantines_invalid_lines(spark, tmp_path):
    reason_by_line = {
        '{"id": "cut': "malformed",
        '{"id": "b", "size": "big"}': "malformed",
        '{"size": 1}': "no_id",
    }
    (tmp_path / "part.json").write_text("\n".join(['{"id": "a"}', "", *reason_by_line]))
    export = read_export(spark, str(tmp_path), "id string, size int")
    assert export.documents.collect() == [("a", None)]
    assert dict(export.problems.select("line", "reason").collect()) == reason_by_line


def test_ingest_is_idempotent_and_records_quarantine_reasons(
    spark, awkward_tables, tmp_path
):
    responses_df = read_table(spark, awkward_tables, "result_pages")
    store = ResponseStore(spark, str(tmp_path))
    store.ingest(responses_df)
    first_run_history = store.documents.history(), store.quarantine.history()
    store.ingest(responses_df)
    assert (store.documents.history(), store.quarantine.history()) == first_run_history
    assert dict(store.quarantine.read().groupBy("reason").count().collect()) == {
        "http_error": 2,
        "no_response": 1,
        "invalid_json": 4,
        "no_document_list": 2,
        "no_id": 5,
        "not_an_object": 2,
    }


def test_pair_output_is_partitioned_by_scan_id(spark, awkward_tables, tmp_path):
    responses_df, fields_df = (
        read_table(spark, awkward_tables, name)
        for name in ("result_pages", "index_fields")
    )
    pairs = (
        find_pairs_within_scans(responses_df, fields_df, str(tmp_path))
        .select("scan_id", format_pair_line())
        .collect()
    )
    text_by_partition = {
        partition_dir.name: b"".join(
            part.read_bytes() for part in partition_dir.glob("part-*")
        ).decode()
        for partition_dir in (tmp_path / "pairs").glob("scan_id=*")
    }
    assert pairs and all(
        f"{line}\n" in text_by_partition[f"scan_id={scan_id}"]
        for scan_id, line in pairs
    )
    assert sum(map(len, text_by_partition.values())) == sum(
        len(line) + 1 for _, line in pairs
    )


def test_import_vectors_quarantines_invalid_vectors(spark, awkward_tables, tmp_path):
    import_vectors(read_table(spark, awkward_tables, "sparse_vectors"), str(tmp_path))
    valid, invalid = (
        set(pq.read_table(tmp_path / name)["status"].to_pylist())
        for name in ("sound", "quarantine")
    )
    assert valid == {"ok"}
    assert invalid == {"missing", "length_mismatch", "unsorted", "not_finite", "zero"}


def test_versioned_scan_ignores_concurrent_inserts(spark):
    initial_docs = [{"id": doc_id, "version": i} for i, doc_id in enumerate(IDS)]
    new_docs = [
        {"id": f"{doc_id}-new", "version": 100 + i} for i, doc_id in enumerate(IDS)
    ]

    def get(url: str) -> str:
        params = dict(parse_qsl(urlsplit(url).query))
        max_version = int(params.get("fq", "999]").split()[-1][:-1])
        matches = [
            doc
            for doc in initial_docs + new_docs * bool(TaskContext.get())
            if doc["version"] <= max_version
        ]
        field, direction = params["sort"].split()
        matches.sort(key=lambda doc: doc[field], reverse=direction == "desc")
        page = matches[int(params["start"]) :][: int(params["rows"])]
        return json.dumps({"response": {"numFound": len(matches), "docs": page}})

    service = SearchService(
        "https://search.example/files", get=get, version_field="version"
    )
    assert _collect_scan_rows(spark, service) == list(enumerate(IDS))


def test_growing_scan_includes_appended_documents(spark):
    def simulate_appends(offsets, response):
        page = response["docs"][:3]
        return {
            "docs": page,
            "numFound": min(25, (offsets.start + len(page)) // 7 * 7 + 7),
        }

    scan_df = scan_growing_pages(
        spark, _mock_service(simulate_appends), page_rows=5
    ).select("row_offset", "id", "num_found")
    assert sorted(scan_df.collect()) == [
        (offset, doc_id, 25) for offset, doc_id in enumerate(IDS)
    ]
    assert (
        scan_growing_pages(
            spark, _mock_service(lambda offsets, response: {"docs": [], "numFound": 0})
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("change", "message"),
    [({"numFound": 24}, "the total changed"), ({"docs": 1}, "unusable")],
)
def test_growing_scan_fails_on_deletion_or_invalid_page(spark, change, message):
    faulty_service = _mock_service(
        lambda offsets, response: response | change if offsets.start == 10 else response
    )
    with pytest.raises(Exception, match=message):
        scan_growing_pages(spark, faulty_service, page_rows=10)


def test_pair_lines_round_trip_and_invalid_lines_are_quarantined(spark, tmp_path):
    ids = ["a", "a,b", "b,c", "c", "c", "", ' "q" ', "x,,y,"]
    valid_pairs = [("a,b", "a,b", 1.0), ("x,,y,", ' "q" ', -0.25), ("", "c", 0.9)]
    invalid_lines = {
        "bad_score": [
            "",
            "0.5",
            "a,c,",
            "a,c,NaN",
            "a,c,1e999",
            "a,c,1d",
            "a,nobody,x",
        ],
        "unknown_id": ["a,0.5", "A,c,0.5", "a, c,0.5", "," * 100_000 + "1"],
        "ambiguous": ["a,b,c,0.5"],
    }
    lines_dir = tmp_path / "lines"
    tables_dir = tmp_path / "tables"
    write_pair_lines(
        spark.createDataFrame(valid_pairs * 2, ["id_a", "id_b", "score"]),
        str(lines_dir),
    )
    (lines_dir / "more.txt").write_text(
        "".join(f"{line}\n" for lines in invalid_lines.values() for line in lines)
    )
    imported_df = import_pair_lines(
        str(lines_dir), spark.createDataFrame(zip(ids), ["id"]), str(tables_dir)
    )

    pairs_df = spark.read.parquet(str(tables_dir / "pairs")).select(
        "id_a", "id_b", "score", "n_copies"
    )
    assert_same_rows(pairs_df.collect(), [(*pair, 2) for pair in valid_pairs])
    expected_quarantine = [
        (line, 1, status) for status, lines in invalid_lines.items() for line in lines
    ]
    assert_same_rows(
        spark.read.parquet(str(tables_dir / "quarantine")).collect(),
        expected_quarantine,
    )
    assert imported_df.count() == len(valid_pairs) + len(expected_quarantine)
