"""Brute-force Python reference implementations for results that cannot be expressed in SQL."""

import math
import re
from collections import Counter, defaultdict
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def utf16_length(text: str) -> int:
    return len(text.encode("utf-16-le")) // 2


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def cosine(a: dict, b: dict) -> float:
    """Return the cosine similarity of two sparse vectors, or 0 if either is a zero vector."""
    norm_product = math.sqrt(sum(w * w for w in a.values())) * math.sqrt(
        sum(w * w for w in b.values())
    )
    return (
        sum(weight * b.get(dim, 0) for dim, weight in a.items()) / norm_product
        if norm_product
        else 0.0
    )


def build_matrix(vectors: dict[str, dict]) -> tuple[list[str], np.ndarray]:
    """Return the sorted ids of the non-zero vectors and a dense matrix with one row per id."""
    ids = sorted(doc_id for doc_id, vector in vectors.items() if any(vector.values()))
    columns = {
        dim: n
        for n, dim in enumerate({dim for vector in vectors.values() for dim in vector})
    }
    matrix = np.zeros((len(ids), len(columns)))
    for row, doc_id in enumerate(ids):
        for dim, weight in vectors[doc_id].items():
            matrix[row, columns[dim]] = weight
    return ids, matrix


def cosines(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    return matrix @ matrix.T / np.outer(norms, norms)


def find_similar_pairs(
    vectors: dict[str, dict], threshold: float
) -> dict[tuple[str, str], float]:
    ids, matrix = build_matrix(vectors)
    scores = cosines(matrix)
    return {
        (ids[a], ids[b]): float(scores[a, b])
        for a, b in zip(*np.nonzero(np.triu(scores >= threshold, 1)))
    }


def read_valid_embeddings(data_dir: str) -> tuple[list[str], np.ndarray]:
    valid = {
        row["id"]: vector
        for row in read_rows(data_dir, "doc_embeddings")
        if len(vector := np.array(row["embedding"] or [], dtype=float)) == 48
        and np.isfinite(vector).all()
        and vector.any()
    }
    return sorted(valid), np.array([valid[doc_id] for doc_id in sorted(valid)])


class InMemoryIndex:
    """An index loaded fully into memory for computing expected results."""

    def __init__(self, data_dir: str):
        self.documents = {row["id"]: row for row in read_rows(data_dir, "index_docs")}
        self.listed = {row["field_name"] for row in read_rows(data_dir, "index_fields")}
        self.term_counts = {
            doc_id: Counter(words(row["body"]))
            for doc_id, row in self.documents.items()
        }
        self.lengths = {
            doc_id: {
                field: sum(utf16_length(value or "") for value in values or [])
                for field, values in row["doc_fields"] or []
                if field in self.listed
            }
            for doc_id, row in self.documents.items()
        }

    @cached_property
    def tfidf(self) -> dict[str, dict]:
        doc_freq = Counter(
            term for counts in self.term_counts.values() for term in counts
        )
        num_docs = sum(map(bool, self.term_counts.values()))
        return {
            doc_id: {
                term: count * math.log(num_docs / doc_freq[term])
                for term, count in counts.items()
            }
            for doc_id, counts in self.term_counts.items()
        }

    @cached_property
    def pairs(self) -> dict[tuple[str, str], float]:
        return find_similar_pairs(self.lengths, 0.9)

    @cached_property
    def links(self) -> dict[str, dict[str, float]]:
        graph: dict[str, dict[str, float]] = {node: {} for node in self.documents}
        for (a, b), score in self.pairs.items():
            graph[a][b] = graph[b][a] = score
        return graph

    def leaders(self) -> list[tuple]:
        leaders, rows = set(), []
        for node in sorted(self.documents):
            leader = min(leaders.intersection(self.links[node]), default=node)
            leaders.add(leader)
            rows.append((node, leader, self.links[node].get(leader)))
        return rows

    def forest(self) -> list[tuple]:
        components = {node: {node} for node in self.documents}
        edges = []
        for (a, b), score in sorted(
            self.pairs.items(), key=lambda pair: (-round(pair[1], 9), pair[0])
        ):
            if b not in components[a]:
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
                edges.append((a, b, score))
        return edges

    def centrality(self) -> list[tuple]:
        graph = {node: neighbors for node, neighbors in self.links.items() if neighbors}
        weighted_degree = {
            node: sum(neighbors.values()) for node, neighbors in graph.items()
        }
        ranks = dict.fromkeys(graph, 1.0)
        for _ in range(20):
            ranks = {
                node: 0.15
                + 0.85
                * sum(
                    ranks[src] * score / weighted_degree[src]
                    for src, score in neighbors.items()
                )
                for node, neighbors in graph.items()
            }
        return [(node, len(graph[node]), ranks[node]) for node in graph]

    def _waves(
        self, seeds: dict[str, str], by_majority: bool
    ) -> dict[str, tuple[str, int]]:
        visited, frontier, depth = (
            {node: (label, 0) for node, label in seeds.items()},
            seeds,
            0,
        )
        while frontier:
            depth += 1
            candidates = defaultdict(Counter)
            for node, label in frontier.items():
                for neighbor in self.links[node].keys() - visited.keys():
                    candidates[neighbor][label] += by_majority
            frontier = {
                node: min(votes, key=lambda label: (-votes[label], label))
                for node, votes in candidates.items()
            }
            visited |= {node: (label, depth) for node, label in frontier.items()}
        return visited

    def hops(self) -> list[tuple]:
        seeds = {
            node: node for node, counts in self.term_counts.items() if "flash" in counts
        }
        return [
            (node, depth, seed)
            for node, (seed, depth) in self._waves(seeds, by_majority=False).items()
        ]

    def inferred_types(self) -> list[tuple]:
        seeds = {
            node: row["content_type"]
            for node, row in self.documents.items()
            if row["content_type"] is not None
        }
        inferred = self._waves(seeds, by_majority=True)
        return [
            (node, *inferred.get(node, (None, None)))
            for node in self.documents
            if node not in seeds
        ]


@cache
def index_of(data_dir: str) -> InMemoryIndex:
    return InMemoryIndex(data_dir)
