"""Command-line entry point for the similarity job: ``python -m kinscope --source PATH --out PATH``."""

import argparse
from collections.abc import Sequence

from kinscope.operators.measures import MEASURES
from kinscope.operators.vectorizers import VECTORIZERS
from kinscope.plans.similarity import FORMATS, SimilarityJob
from kinscope.session import build_session
from kinscope.sources.service import SearchService, is_service_url
from kinscope.storage.scratch import scratch_scope


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kinscope", description="Find the similar documents of a collection."
    )
    add = parser.add_argument
    add(
        "--source",
        required=True,
        help="Parquet files, JSON lines (with --schema), or a search service's URL",
    )
    add(
        "--out",
        required=True,
        help="a new folder for format csv, a file for format cluster",
    )
    add(
        "--fields",
        help="listing of the fields that count: Parquet, or a service's URL for it (default: all)",
    )
    add("--schema", help="DDL schema of a JSON-lines source")
    add(
        "--id-column",
        default=SimilarityJob.id_column,
        help="column that names a document (default: %(default)s)",
    )
    add(
        "--query",
        default=SimilarityJob.query,
        help="*:* (default), host:NAME, one word, or a service's own query",
    )
    add("--where", help="SQL condition that documents must meet as well")
    add(
        "--vectorizer",
        default=SimilarityJob.vectorizer,
        choices=VECTORIZERS.names(),
        help="default: %(default)s",
    )
    add(
        "--measure",
        default=SimilarityJob.measure,
        choices=MEASURES.names(),
        help="default: %(default)s",
    )
    add(
        "--threshold",
        default=SimilarityJob.threshold,
        type=float,
        help="lowest score kept (default: %(default)s)",
    )
    add(
        "--round-scores",
        action="store_true",
        help="compare scores with the threshold at nine decimals",
    )
    add(
        "--format",
        default=SimilarityJob.format,
        choices=FORMATS,
        help="default: %(default)s",
    )
    add(
        "--hash-order",
        action="store_true",
        help="put the id with the lower string hash first in each pair",
    )
    add(
        "--tree-out",
        help="with format csv, a JSON file that gets the tree of the same pairs",
    )
    add(
        "--version-field",
        help="a service's rising version number, to leave out what is added during the scan",
    )
    add("--master", help="Spark master (default: that of spark-submit, or local)")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a similarity job. Scripts can call this after registering custom vectorizers or measures."""
    parser = _parser()
    options = vars(parser.parse_args(argv))
    master = options.pop("master")
    version_field = options.pop("version_field")
    if is_service_url(options["source"]):
        listing_url = (
            options.pop("fields") if is_service_url(options["fields"] or "") else None
        )
        options["source"] = SearchService(
            options["source"], version_field=version_field, listing_url=listing_url
        )
    try:
        with scratch_scope():
            SimilarityJob(**options).run(build_session(master))
    except (ValueError, FileExistsError) as error:
        parser.error(str(error))


if __name__ == "__main__":
    main()
