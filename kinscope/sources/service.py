"""A paginated source backed by a live search service."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_type

from kinscope.sources.paged import Page, ScanError
from kinscope.sources.responses import DOCUMENT_ARROW_TYPE, parse_page

_TIMEOUT_SECONDS = 120


def is_service_url(source: str) -> bool:
    return source.startswith(("http://", "https://"))


def download(url: str) -> str:
    """Return the response body. A failed request raises, so that Spark retries the task."""
    with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
        return response.read().decode("utf-8")


@dataclass(frozen=True)
class SearchService:
    """Client for a ``<url>/select`` endpoint that returns JSON pages as described in ``sources.responses``.

    Queries are passed through unchanged, so they can use the service's full query language.
    ``fields`` limits the stored fields requested. Override ``get`` to add authentication or throttling.
    ``version_field`` names a numeric field that increases with every write. When set, a scan excludes
    documents added after it started (those above ``last_version``) instead of failing on them.
    ``listing_url`` is a JSON endpoint whose ``fields`` lists the index's fields, either as an object
    keyed by field name or as a list of objects with a ``name``.
    """

    url: str
    fields: tuple[str, ...] = ()
    get: Callable[[str], str] = download
    version_field: str | None = None
    last_version: int | None = None
    listing_url: str | None = None

    schema = from_arrow_type(DOCUMENT_ARROW_TYPE)

    def known_fields(self) -> list[str] | None:
        if not self.listing_url:
            return None
        match json.loads(self.get(self.listing_url)):
            case {"fields": dict(fields)}:
                return list(fields)
            case {"fields": list(fields)}:
                return [field["name"] for field in fields]
        raise ScanError(f"{self.listing_url} lists no fields")

    def pinned(self, query: str) -> "SearchService":
        if not self.version_field or self.last_version is not None:
            return self
        latest_documents = self._select(
            query, 0, 1, f"{self.version_field} desc", [self.version_field]
        )["docs"]
        versions = (
            int(dict(document["doc_fields"])[self.version_field][0])
            for document in latest_documents
        )
        return replace(self, last_version=max(versions, default=0))

    def fetch(
        self, query: str, start: int, num_rows: int, columns: Sequence[str]
    ) -> Page:
        # Pages are fetched by different tasks at different times, so the sort order must be deterministic.
        page = self._select(query, start, num_rows, "id asc", self.fields)
        return Page(
            pa.Table.from_pylist(page["docs"], pa.schema(DOCUMENT_ARROW_TYPE)),
            page["num_found"],
        )

    def _select(
        self,
        query: str,
        start: int,
        num_rows: int,
        sort_order: str,
        fields: Sequence[str],
    ) -> dict:
        parameters = {
            "q": query,
            "start": start,
            "rows": num_rows,
            "sort": sort_order,
            "wt": "json",
        }
        if fields:
            parameters["fl"] = ",".join(dict.fromkeys(["id", *fields]))
        if self.last_version is not None:
            parameters["fq"] = f"{self.version_field}:[* TO {self.last_version}]"
        page = parse_page(
            self.get(f"{self.url.rstrip('/')}/select?{urlencode(parameters)}")
        )
        if page.get("num_found") is None:
            raise ScanError(
                f"unusable answer at offset {start}: {page.get('problem', 'no total')}"
            )
        return page
