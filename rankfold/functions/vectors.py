"""Column functions on embedding arrays.

Arithmetic widens float32 elements to double; results are stored back as float32
where a vector is returned. All of these are per-row expressions that stay in the
JVM, with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(v: Column, dim: int) -> Column:
    """Not null, exactly ``dim`` values, all finite."""
    finite = F.forall(
        v,
        lambda x: x.isNotNull() & ~F.isnan(x) & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))),
    )
    return F.coalesce(v.isNotNull() & (F.size(v) == dim) & finite, F.lit(False))


def invalid_reason(v: Column, dim: int) -> Column:
    """Why a stored vector cannot be used: 'null', 'wrong_length' or 'not_finite'."""
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.size(v) != dim, F.lit("wrong_length"))
        .when(~is_valid_vector(v, dim), F.lit("not_finite"))
    )


def squared_norm(v: Column) -> Column:
    return F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def divide_by_norm(v: Column, norm: Column) -> Column:
    """``v / norm`` as floats, or ``v`` where the norm isn't positive. The norm is
    bound once per row; inside the element function it would be computed again for
    every element."""
    scale = F.array(F.when(norm > 0, norm).otherwise(F.lit(1.0)))
    return F.transform(scale, lambda n: F.transform(v, lambda x: (x.cast("double") / n).cast("float")))[0]


def l2_normalize(v: Column) -> Column:
    """``v / |v|`` computed in double; an all-zero vector stays all zero."""
    return divide_by_norm(v, F.sqrt(squared_norm(v)))


def dot(u: Column, v: Column) -> Column:
    """Inner product in double; equals the cosine for unit vectors."""
    return F.aggregate(
        F.zip_with(u, v, lambda a, b: a.cast("double") * b.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def squared_l2(u: Column, v: Column) -> Column:
    """Squared Euclidean distance; on unit vectors ``2 - 2 * dot``."""
    return F.aggregate(
        F.zip_with(u, v, lambda a, b: (a.cast("double") - b.cast("double")) * (a.cast("double") - b.cast("double"))),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def is_zero_vector(v: Column) -> Column:
    return F.forall(v, lambda x: x == 0)
