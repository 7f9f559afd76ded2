"""Column expressions for sparse vectors stored as two parallel array columns.

Arguments are column names: ``dims`` holds the dimensions and ``weights`` holds their values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_norm(weights: str) -> Column:
    return F.expr(f"aggregate({weights}, 0D, (total, w) -> total + double(w) * w)")


def norm(weights: str) -> Column:
    return F.sqrt(squared_norm(weights))


def dot_product(dims_a: str, weights_a: str, dims_b: str, weights_b: str) -> Column:
    """Return the dot product over shared dimensions, or null if either vector is null."""
    return F.expr(f"""aggregate(
            map_values(map_zip_with(
                map_from_arrays({dims_a}, {weights_a}),
                map_from_arrays({dims_b}, {weights_b}),
                (dim, a, b) -> coalesce(a * b, 0D))),
            0D, (total, product) -> total + product)""")


def cosine(dot: str, norm_a: str, norm_b: str) -> Column:
    """Return the unclamped cosine similarity, or null if either norm is null or zero."""
    return F.expr(f"try_divide({dot}, {norm_a} * {norm_b})")


def format_vector(name: str, dims: str, weights: str) -> Column:
    """Format a vector as a readable string, such as ``(a/b):{2:11.0 10:0.0 }``."""
    entries = f"zip_with({dims}, {weights}, (dim, w) -> concat(dim, ':', w, ' '))"
    return F.expr(f"concat('(', {name}, '):{{', array_join({entries}, ''), '}}')")


def self_cosine(weights: str) -> Column:
    """Return a vector's cosine similarity with itself, which is 1 up to floating-point rounding."""
    return squared_norm(weights) / F.pow(norm(weights), 2)
