"""Small edge-case tables. All content, including the corrupted payloads, is synthetic test data.

A third of the documents share one vector, and the data is skewed toward one host and one scan. It also
covers similarity chains, exact ties, duplicate ids, nulls at every level and ids that need escaping.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinscope.sources.tables import SCHEMAS

START = datetime(2025, 4, 1, tzinfo=UTC)
EDGE_CASE_IDS = [
    "/",
    "Aa",
    "BB",
    "a,b",
    'say "hi"',
    " padded ",
    "two\nlines",
    "c\r\nr\r",
    "dir/sub//",
    "Ａ",
    "😀",
    "back\\",
]
WORDS = [
    "flash",
    "FLASH,",
    "flash9",
    "naïve",
    "Straße",
    "日本",
    "it's",
    "a_b",
    "42",
    *(f"w{n}" for n in range(60)),
]


def write_table(folder: Path, name: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def make_field_map(**lengths: int) -> dict[str, list[str]]:
    """Build a field map with exactly the given field lengths."""
    return {name: ["x" * length] for name, length in lengths.items()}


def _generate_field_maps(rng: random.Random) -> list[dict | None]:
    clusters = [
        make_field_map(
            title=rng.randint(1, 9),
            **{f"f{cluster}_{n}": rng.randint(15, 40) for n in range(3)},
        )
        for cluster in range(8)
        for _ in range(2 + 2 * cluster)
    ]
    chain = [
        make_field_map(**{f"c{n}": 20 for n in range(start, start + 12)})
        for start in range(11)
    ]
    duplicates = [make_field_map(crowd_a=30, crowd_b=40)] * 70
    near_duplicates = [make_field_map(crowd_a=60, crowd_b=80)] * 7 + [
        make_field_map(crowd_a=30 + n, crowd_b=35) for n in range(9)
    ]
    edge_cases = [
        None,
        {},
        {"title": None},
        {"title": [], "lang": [None, ""]},
        {"unlisted": ["skipped"]},
        {
            "Title": ["case matters"],
            "title": ["a😀b", None, " é "],
            "lang": ["de", "en"],
        },
        {
            "title": ["a😀b", "cdef"],
            "tags": ["x", None, ""],
            "lang": ["en"],
            "page_count": [],
        },
        make_field_map(small_a=9),
        make_field_map(small_b=12),
        make_field_map(small_b=13),
        make_field_map(pair=5),
        make_field_map(pair=5),
        make_field_map(edge_a=3, edge_b=1),
        make_field_map(edge_a=3, edge_c=1),
        make_field_map(**{f"s{n}": 1 for n in range(10)}),
        make_field_map(**{f"s{n}": 1 for n in range(9)}),
    ]
    return clusters + chain + duplicates + near_duplicates + edge_cases


def _generate_body(rng: random.Random, previous_docs: list[dict]) -> str | None:
    match rng.randrange(10):
        case 0:
            return rng.choice([None, "", " ?! "])
        case 1 | 2 | 3:
            return "the same text again"
        case 4 | 5 if previous_docs:
            return f"{rng.choice(previous_docs)['body']} {rng.choice(WORDS)}"
    return " ".join(rng.choices(WORDS, k=rng.randint(1, 9)))


def _generate_documents(rng: random.Random) -> list[dict]:
    field_maps = _generate_field_maps(rng)
    ids = [
        f"https://site.example/{n}/file"
        for n in rng.sample(range(1000), len(field_maps))
    ]
    duplicates_start = field_maps.index(make_field_map(crowd_a=30, crowd_b=40))
    ids[duplicates_start : duplicates_start + len(EDGE_CASE_IDS)] = EDGE_CASE_IDS
    ids[field_maps.index(make_field_map(crowd_a=60, crowd_b=80))] = " "
    documents: list[dict] = []
    for i, (doc_id, fields) in enumerate(zip(ids, field_maps)):
        document = {
            "id": doc_id,
            "host": rng.choice(["big", "big", "big", "Big", ' a,"b" ', "", None]),
            "content_type": rng.choice(
                ["text/html", "TEXT/HTML", "application/pdf", None, None, None]
            ),
            "doc_version": 1000 + 2 * i,
            "indexed_at": rng.choice(
                [None, *(START - timedelta(days=days) for days in (1, 31, 32, 59, 60))]
            ),
            "body": _generate_body(rng, documents),
            "doc_fields": fields,
        }
        documents.append(document)
    rng.shuffle(documents)
    return documents


def _generate_updates(rng: random.Random, documents: list[dict]) -> list[dict]:
    feed = []
    # The first change has the same version as its stored document.
    versions = [documents[0]["doc_version"], *rng.sample(range(901, 2000, 2), 149)]
    for i, version in enumerate(versions):
        change_type = (
            rng.choice(["add"] * 8 + ["delete", "delete", "commit", "ADD"])
            if i
            else "delete"
        )
        arrived_at = START + timedelta(minutes=20 * (i // 2))
        delay = rng.choice([0, 1, 20, 40, 60, 60, 61, -1, 90_000, None])
        doc_id = rng.choice(
            [None, "hot", "hot", f"new{i % 30}", f"new{i}", rng.choice(documents)["id"]]
        )
        fields = rng.choice(documents)["doc_fields"]
        if fields and i % 3 == 0:
            fields = fields | {
                rng.choice(["extra", "Extra", "extra ", "é"]): rng.choice(
                    [None, [], ["😀", None]]
                )
            }
        change = {
            "doc_version": version,
            "id": doc_id if i else documents[0]["id"],
            "change_type": change_type,
            "event_time": (
                None if delay is None else arrived_at - timedelta(minutes=delay)
            ),
            "arrived_at": arrived_at,
            "host": rng.choice(["big", None]),
            "doc_fields": fields,
        }
        feed += [change] * rng.choice([1, 1, 1, 2])
    return feed


def _generate_responses(rng: random.Random, documents: list[dict]) -> list[dict]:
    def make_payload(docs: list, num_found: object = 40) -> str:
        return json.dumps(
            {"response": {"numFound": num_found, "docs": docs}},
            indent=rng.choice([None, 1]),
        )

    def sample_docs(count: int) -> list[dict]:
        return [
            {"id": document["id"], **(document["doc_fields"] or {})}
            for document in rng.sample(documents, count)
        ]

    edge_case_docs = [
        {
            "id": 7,
            "title": "[1, 2]",
            "tags": [1, True, None, "é"],
            "lang": None,
            "pair": [],
        },
        {"id": "7", "title": False, "tags": -12},
        {"id": None},
        {"id": 1.5},
        {"id": True},
        {"id": ["list"]},
        {"title": "no id"},
        "not an object",
        None,
    ]
    responses = [
        *(
            (1, start_row, 200, make_payload(sample_docs(10)))
            for start_row in (0, 10, 10, 15, 25, 40)
        ),
        (2, 0, 200, make_payload(edge_case_docs, 9)),
        (3, 0, 200, make_payload([], 0)),
        (4, 5, 200, make_payload(sample_docs(3), "8")),
        (5, 0, 200, make_payload(sample_docs(2))[:-9]),
        (5, 0, 200, make_payload(sample_docs(2)) + " trailing"),
        (5, 0, 200, make_payload(sample_docs(2)).replace('"', "'")),
        (5, 0, 200, '{"response": {"docs": {}}}'),
        (5, 0, 200, "[]"),
        (5, 0, 200, ""),
        (5, 0, 500, make_payload(sample_docs(2))),
        (5, 0, None, None),
        (6, -2, 200, make_payload(sample_docs(4), 2)),
        (6, 2, 503, "<html>busy</html>"),
    ]
    rows = [
        {
            "response_id": response_id,
            "scan_id": scan_id,
            "query_text": "q",
            "start_row": start_row,
            "page_rows": 10,
            "fetched_at": START + timedelta(minutes=rng.randrange(600)),
            "http_status": status,
            "payload": payload,
        }
        for response_id, (scan_id, start_row, status, payload) in enumerate(responses)
    ]
    return rows + rows[::4]


def _generate_records(rng: random.Random) -> list[dict]:
    durations = [
        None,
        0.0,
        12.5,
        -3.0,
        1e-4,
        0.001,
        1e7,
        1.25e7,
        2e23,
        math.nan,
        math.inf,
        -math.inf,
    ]
    records = [
        {
            "id": rng.choice(
                ["/a/hot", f"/share/{i}", f"/share/{i}", rng.choice(EDGE_CASE_IDS)]
            ),
            "title": rng.choice(
                [None, "", ' "quoted"\r\n😀 \x00 ', "t" * rng.randrange(80)]
            ),
            "authors": rng.choice([None, [], [None], ["Ann", None, ""]]),
            "keywords": rng.choice([None, ["k" * rng.randrange(50)]]),
            "summary": rng.choice([None, "s" * rng.randrange(300)]),
            "size_bytes": rng.choice([None, -1, 0, 2**62]),
            "page_count": rng.choice([None, 12]),
            "duration_s": rng.choice(durations),
            "is_encrypted": rng.choice([None, True, False]),
            "modified_at": rng.choice([None, START + timedelta(microseconds=123_456)]),
        }
        for i in range(130)
    ]
    return records + [records[0] | {"id": "/a/repeated"}] * 65


def _generate_dense_vectors(rng: random.Random, num_dims: int) -> list[list | None]:
    centroids = [[rng.gauss(0, 1) for _ in range(num_dims)] for _ in range(6)]
    vectors = [
        [value + rng.gauss(0, 0.33) for value in rng.choice(centroids)]
        for _ in range(150)
    ]
    base, tail = vectors[0], vectors[1][1:]
    invalid = [
        None,
        [],
        base[:-3],
        [0.0] * num_dims,
        *([value, *tail] for value in (None, math.nan, math.inf)),
    ]
    return [
        *invalid,
        *vectors,
        *[base] * 12,
        [2 * value for value in base],
        [-value for value in base],
    ]


def _generate_sparse_vectors(rng: random.Random) -> list[dict]:
    valid = [
        (
            [-5, cluster, 2**39 + cluster],
            [rng.uniform(-0.3, 0.3), rng.uniform(1, 2), rng.choice([-2.0, -1.5, 1.5])],
        )
        for cluster in range(5)
        for _ in range(12)
    ]
    invalid = [
        (None, [1.0]),
        ([1], None),
        ([None], [1.0]),
        ([1], [None]),
        ([1, 2], [1.0]),
        ([2, 1], [1.0, math.nan]),
    ]
    invalid += [
        ([1, 1], [1.0, 1.0]),
        ([1], [math.nan]),
        ([1], [-math.inf]),
        ([], []),
        ([1, 2], [0.0, -0.0]),
    ]
    rows = [
        {"id": f"v{rng.randrange(50)}", "directions": indices, "magnitudes": values}
        for indices, values in valid + invalid
    ]
    return rows + rows[:1] * 30


def _generate_requests() -> list[dict]:
    options = [
        {},
        {"out_format": "cluster", "threshold": 0.99},
        {"query_text": "FLASH", "threshold": 0.0, "out_path": "../../escape"},
        {
            "query_text": "host:big",
            "threshold": 1.0,
            "out_format": "cluster",
            "out_path": "/absolute/tree.json",
        },
        {"query_text": "host:Big", "threshold": -math.inf, "out_format": "cluster"},
        {"query_text": "HOST:big"},
        {"query_text": "host:"},
        {"query_text": "", "out_format": "cluster", "out_path": ""},
        {"query_text": "same", "threshold": math.nan},
        {"query_text": "same", "threshold": 1.5, "out_format": "cluster"},
        {"vectorizer_name": "tf"},
        {"measure_name": "Cosine"},
        {"out_format": "CSV"},
        {"out_path": None},
    ]
    return [
        {"request_id": i, "out_path": "runs/out"} | overrides
        for i, overrides in enumerate(options)
    ]


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    documents = _generate_documents(rng)
    field_names = {
        name for document in documents for name in document["doc_fields"] or {}
    } - {"unlisted", "Title"}
    ids = [document["id"] for document in documents] + ["unknown"] + ["Aa"] * 100
    texts = [
        rng.choice(
            [None, "", "😀" * rng.randrange(9), "t" * rng.randrange(400), "t" * 50]
        )
        for _ in range(240)
    ]
    tables = {
        "index_docs": documents,
        "index_fields": [
            {"field_name": name, "shard": f"shard{shard}"}
            for name in sorted(field_names | {"id", "unused", "Ａ", "😀"})
            for shard in range(1 + len(name) % 3)
        ],
        "index_updates": _generate_updates(rng, documents),
        "result_pages": _generate_responses(rng, documents),
        "file_records": _generate_records(rng),
        "doc_embeddings": [
            {"id": f"e{n * 37 % 211}", "embedding": row}
            for n, row in enumerate(_generate_dense_vectors(rng, 48))
        ],
        "embeddings": [
            {"vec_id": n * 37 % 211 - 20, "embedding": row}
            for n, row in enumerate(_generate_dense_vectors(rng, 16))
        ],
        "sparse_vectors": _generate_sparse_vectors(rng),
        "pair_judgments": [
            {
                "judgment_id": n,
                "id_a": rng.choice(ids),
                "id_b": rng.choice(ids),
                "is_similar": label,
            }
            for n, label in enumerate(
                rng.choices([True, False, None], [4, 4, 1], k=300)
            )
        ],
        "run_requests": _generate_requests(),
        "documents": [
            {
                "doc_id": n - 9,
                "text": text,
                "lang": rng.choice(["en", None]),
                "source": "src",
                "n_chars": n % 3 or None,
            }
            for n, text in enumerate(texts)
        ],
        "customer": [
            {
                "c_custkey": n - 9,
                "c_name": text,
                "c_nationkey": n % 3 or None,
                "c_acctbal": [None, -1.5, 0.0][n % 3],
            }
            for n, text in enumerate(texts)
        ],
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)
