"""Filters for an index's change feed, which holds full-document adds, deletes and commit markers."""

from pyspark.sql import DataFrame

_IS_CHANGE = "change_type IN ('add', 'delete')"


def select_valid_changes(feed: DataFrame) -> DataFrame:
    """Return the adds and deletes with a non-null id, adding an ``is_deleted`` flag."""
    return feed.where(f"{_IS_CHANGE} AND id IS NOT NULL").selectExpr(
        "*", "change_type = 'delete' AS is_deleted"
    )


def select_additions(feed: DataFrame) -> DataFrame:
    """Return the adds with a non-null id."""
    return feed.where("change_type = 'add' AND id IS NOT NULL")


def select_invalid_changes(feed: DataFrame) -> DataFrame:
    """Return the adds and deletes with a null id, adding a rejection ``reason``."""
    return feed.where(f"{_IS_CHANGE} AND id IS NULL").selectExpr(
        "*", "'no_id' AS reason"
    )
