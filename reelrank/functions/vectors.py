"""Arithmetic on latent factor vectors stored as array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.functions.values import non_finite_to_null


def dot_product(left: str, right: str, size: int) -> Column:
    """Compute the dot product of two array columns in double precision; null if either is null.

    The unrolled sum is ten times faster than ``aggregate`` over ``zip_with``. The ``forall`` is
    deliberate: it excludes the sum from whole-stage codegen, which would generate a method too
    large for the JVM to compile.
    """
    terms = [f"double(get({left}, {i})) * get({right}, {i})" for i in range(size)]
    while len(terms) > 1:
        terms = [
            f"({' + '.join(terms[start : start + 8])})"
            for start in range(0, len(terms), 8)
        ]
    both_not_null = F.forall(
        F.array(F.isnotnull(left), F.isnotnull(right)), lambda x: x
    )
    return F.when(both_not_null, F.expr(terms[0]))


def is_valid_vector(vector: Column, size: int) -> Column:
    """Check whether the array contains exactly ``size`` elements, all finite."""
    return (F.size(vector) == size) & F.forall(
        vector, lambda value: non_finite_to_null(value).isNotNull()
    )
