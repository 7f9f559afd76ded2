"""Tests for SimilarityJob on six documents whose scores can be verified by hand."""

import json
import math
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kinscope.__main__ import main
from kinscope.operators.measures import COSINE, MEASURES, ColumnMeasure, Measure
from kinscope.operators.pair_scores import score_pairs
from kinscope.operators.vectorizers import term_counts, tfidf
from kinscope.plans.requests import run_requests
from kinscope.plans.similarity import SimilarityJob
from kinscope.sources.collection import read_index
from kinscope.sources.tables import read_table
from tests.awkward import write_table
from tests.brute_force import index_of, find_similar_pairs
from tests.comparison import assert_same_rows

DOCUMENTS = {
    "/data/a/one.html": {
        "body": ["hello world"],
        "tags": ["x", "yy"],
        "title": ["flash"],
    },
    "/data/a/two.html": {"body": ["hello earth"], "tags": ["xyz"], "title": ["flush"]},
    "/data/b/three.html": {"body": [""], "title": ["a longer title"]},
    "/data/b/four/": {"body": ["b" * 40], "unknown": ["zzz"]},
    "Aa": {"body": ["bb"], "title": ["t"]},
    "BB": {"body": ["bb"], "title": ["t"]},
}

EXPECTED_LINES = [
    "/data/a/one.html,/data/a/two.html,1.000000",
    "/data/a/one.html,Aa,0.970085",
    "/data/a/one.html,BB,0.970085",
    "/data/a/two.html,Aa,0.970085",
    "/data/a/two.html,BB,0.970085",
    "Aa,BB,1.000000",
]

_SHORT_ID_NODES = [
    {"name": name, "id": name, "score": 0.9700851265450804} for name in ("Aa", "BB")
]
_DOC_TWO_NODE = {"name": "two.html", "id": "/data/a/two.html"}
EXPECTED_TREE = {
    "name": "root",
    "children": [
        {
            "name": "one.html",
            "id": "/data/a/one.html",
            "children": [_DOC_TWO_NODE | {"score": 1 - 1e-16}, *_SHORT_ID_NODES],
        },
        _DOC_TWO_NODE | {"children": _SHORT_ID_NODES},
        {
            "name": "Aa",
            "id": "Aa",
            "children": [{"name": "BB", "id": "BB", "score": 1.0}],
        },
    ],
}


@pytest.fixture
def index(spark, tmp_path) -> dict[str, str]:
    """Write the six documents and their field list, and return the job's input and output path options."""
    documents = [
        {
            "id": doc_id,
            "body": fields["body"][0],
            "doc_fields": fields | {"id": [doc_id]},
        }
        for doc_id, fields in DOCUMENTS.items()
    ]
    write_table(tmp_path, "index_docs", documents)
    write_table(
        tmp_path,
        "index_fields",
        [{"field_name": name} for name in ("body", "id", "tags", "title")],
    )
    file_names = {
        "source": "index_docs.parquet",
        "fields": "index_fields.parquet",
        "out": "out",
    }
    return {option: str(tmp_path / name) for option, name in file_names.items()}


def _read_output_lines(output_dir: str | Path) -> list[str]:
    return sorted(
        line
        for part in Path(output_dir).glob("part-*")
        for line in part.read_text().splitlines()
    )


def test_cli_writes_one_line_per_pair(index):
    main([f"--{option}={path}" for option, path in index.items()])
    assert _read_output_lines(index["out"]) == EXPECTED_LINES


def test_existing_output_directory_raises_and_is_not_modified(spark, index):
    existing_file = Path(index["out"]) / "part-0"
    existing_file.parent.mkdir()
    existing_file.write_text("earlier")
    with pytest.raises(FileExistsError):
        SimilarityJob(**index).run(spark)
    assert _read_output_lines(index["out"]) == ["earlier"]


def test_tree_output_overwrites_existing_file(spark, index):
    Path(index["out"]).write_text("earlier " * 1000)
    assert SimilarityJob(**index, format="cluster").run(spark).count() == len(
        EXPECTED_LINES
    )
    assert Path(index["out"]).read_text() == json.dumps(EXPECTED_TREE, indent=2) + "\n"


def test_tree_contains_only_root_when_no_pairs_match(spark, index):
    assert SimilarityJob(**index, format="cluster", query="absent").run(spark).isEmpty()
    assert json.loads(Path(index["out"]).read_text()) == {
        "name": "root",
        "children": [],
    }


def test_query_and_where_clause_filter_documents(spark, index):
    SimilarityJob(**index, query="BB", where="length(id) = 2").run(spark)
    assert _read_output_lines(index["out"]) == ["Aa,BB,1.000000"]


@pytest.mark.parametrize(
    "wrong",
    [
        {"source": ""},
        {"out": None},
        {"format": "CSV"},
        {"vectorizer": "fancy"},
        {"measure": "Cosine"},
    ],
)
def test_rejects_missing_or_invalid_options(wrong):
    with pytest.raises(ValueError):
        SimilarityJob(**{"source": "documents", "out": "pairs"} | wrong)


@pytest.mark.filterwarnings("ignore:the measure has no slack")
def test_measure_without_slack_scores_all_pairs(spark, index):
    MEASURES.register(
        "size_gap",
        Measure(score=lambda dot, square_a, square_b: abs(square_a - square_b)),
    )
    SimilarityJob(**index, measure="size_gap", threshold=1700).run(spark)
    assert _read_output_lines(index["out"]) == [
        "/data/b/four/,Aa,1760.000000",
        "/data/b/four/,BB,1760.000000",
    ]


def test_registry_rejects_duplicate_measure_name():
    with pytest.raises(ValueError, match="already registered"):
        MEASURES.register("cosine", Measure(score=lambda dot, square_a, square_b: dot))


def test_json_lines_with_custom_id_column_use_columns_as_fields(spark, tmp_path):
    (tmp_path / "rows.json").write_text(
        '{"key": 9, "a.b": "xx"}\n{"key": 10, "a.b": "yyyy"}\n{"key": 11}\n'
    )
    schema = "key int, `a.b` string"
    SimilarityJob(
        str(tmp_path / "rows.json"),
        str(tmp_path / "out"),
        schema=schema,
        id_column="key",
    ).run(spark)
    assert _read_output_lines(tmp_path / "out") == ["10,9,1.000000"]


def test_dataframe_with_custom_id_column_respects_field_list(spark, tmp_path):
    df = spark.createDataFrame(
        [("a", "unlisted", "xx"), ("b", "", "yy"), ("c", "", "")],
        ["key", "id", "title"],
    )
    write_table(
        tmp_path, "index_fields", [{"field_name": "key"}, {"field_name": "title"}]
    )
    SimilarityJob(
        df, f"{tmp_path}/out", f"{tmp_path}/index_fields.parquet", id_column="key"
    ).run(spark)
    assert _read_output_lines(tmp_path / "out") == ["a,b,1.000000"]


def test_null_document_id_fails_job(spark, index):
    pq.write_table(
        pa.table({"id": ["a", None], "title": ["same", "same"]}), index["source"]
    )
    with pytest.raises(Exception, match="a document has no id"):
        SimilarityJob(**index).run(spark)


def test_requests_write_to_isolated_directories_and_rejected_requests_write_nothing(
    spark, index, tmp_path
):
    requests = [
        {"request_id": 1, "out_path": "../../pairs"},
        {"request_id": 2, "out_path": "/trees/all.json", "out_format": "cluster"},
        {"request_id": 3, "out_path": "pairs", "measure_name": "Cosine"},
        {"request_id": 4, "out_path": "pairs", "query_text": "absent"},
    ]
    write_table(tmp_path, "run_requests", requests)
    run_requests(
        read_index(spark, tmp_path),
        read_table(spark, tmp_path, "run_requests"),
        index["out"],
    )
    output_dir = Path(index["out"])
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "request-1",
        "request-2",
        "request-4",
    ]
    assert _read_output_lines(output_dir / "request-1/pairs") == EXPECTED_LINES
    assert (
        json.loads((output_dir / "request-2/trees/all.json").read_text())
        == EXPECTED_TREE
    )
    assert _read_output_lines(output_dir / "request-4/pairs") == []


def test_job_and_score_pairs_compute_idf_over_full_index(
    spark, awkward_tables, tmp_path
):
    expected = find_similar_pairs(index_of(awkward_tables).tfidf, 0.7)
    job = SimilarityJob(
        f"{awkward_tables}/index_docs.parquet",
        f"{tmp_path}/out",
        vectorizer="tfidf",
        threshold=0.7,
    )
    assert_same_rows(
        job.run(spark).drop("line").collect(),
        [(*pair, score) for pair, score in expected.items()],
    )
    min_pair = min(expected, key=expected.get)
    scored_df = score_pairs(
        spark.createDataFrame([min_pair], ["id_a", "id_b"]),
        read_index(spark, awkward_tables),
        tfidf,
    )
    assert scored_df.first().score == pytest.approx(expected[min_pair])


def test_term_counts_can_be_exploded_with_blank_text(spark, awkward_tables):
    entries_df = term_counts(read_index(spark, awkward_tables)).selectExpr(
        "explode(dims)"
    )
    assert entries_df.count() == sum(
        map(len, index_of(awkward_tables).term_counts.values())
    )


@pytest.mark.filterwarnings("ignore:the measure has no slack")
@pytest.mark.parametrize(
    ("options", "output"), [({}, "csv"), ({"at_most": COSINE}, "cluster")]
)
def test_column_measure_supports_custom_expressions(
    spark, index, tmp_path, options, output
):
    def max_cosine_term(a, b):
        norm_a, norm_b = (
            F.sqrt(
                F.aggregate(F.map_values(vec), F.lit(0.0), lambda acc, x: acc + x * x)
            )
            for vec in (a, b)
        )
        return F.array_max(
            F.map_values(F.map_zip_with(a, b, lambda _, x, y: x * y))
        ) / (norm_a * norm_b)

    MEASURES.register(
        f"largest_term_{output}", ColumnMeasure(max_cosine_term, **options)
    )
    result_df = SimilarityJob(
        **index, measure=f"largest_term_{output}", threshold=0.55, format=output
    ).run(spark)
    scores = [
        (
            id_a,
            id_b,
            max(a[name] * b.get(name, 0) for name in a)
            / math.hypot(*a.values())
            / math.hypot(*b.values()),
        )
        for (id_a, a), (id_b, b) in combinations(
            sorted(index_of(str(tmp_path)).lengths.items()), 2
        )
    ]
    expected = [pair for pair in scores if pair[2] >= 0.55]
    assert 0 < len(expected) < len(scores)
    id_columns = ("id_a", "id_b") if output == "csv" else ("group_id", "child_id")
    assert_same_rows(result_df.select(*id_columns, "score").collect(), expected)


def test_hash_order_applies_to_pair_ids_in_both_output_formats(spark, index):
    def hash_string(text: str) -> int:
        return (
            sum(ord(char) * 31**power for power, char in enumerate(reversed(text)))
            + 2**31
        ) % 2**32

    expected = [
        tuple(sorted(line.split(",")[:2], key=hash_string))
        for line in EXPECTED_LINES[:-1]
    ]
    csv_df = SimilarityJob(**index, hash_order=True).run(spark)
    tree_df = SimilarityJob(
        **index | {"out": f"{index['out']}.json"}, hash_order=True, format="cluster"
    ).run(spark)
    assert_same_rows(csv_df.select("id_a", "id_b").collect(), expected)
    assert_same_rows(tree_df.select("group_id", "child_id").collect(), expected)


@pytest.mark.parametrize("hash_order", [False, True])
def test_tree_out_matches_standalone_cluster_output(spark, index, tmp_path, hash_order):
    side_output = tmp_path / "beside.json"
    standalone_output = tmp_path / "alone.json"
    SimilarityJob(**index, hash_order=hash_order, tree_out=str(side_output)).run(spark)
    SimilarityJob(
        **index | {"out": str(standalone_output)},
        hash_order=hash_order,
        format="cluster",
    ).run(spark)
    assert side_output.read_text() == standalone_output.read_text()
    with pytest.raises(ValueError, match="format 'csv' only"):
        SimilarityJob(**index, format="cluster", tree_out=str(side_output))
