"""Lossless bit packing of small integers, which would otherwise take eight bytes each in a shuffle."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from reelrank.functions.values import quoted

WORD_BITS = 63


@dataclass(frozen=True)
class Packing:
    """SQL expressions to pack a table's columns (``carried``) and unpack them by name (``restored``)."""

    carried: Sequence[str]
    restored: Mapping[str, str]

    @classmethod
    def plain(cls, columns: Sequence[str]) -> "Packing":
        """Return a no-op packing that passes the columns through unchanged."""
        return cls(
            [quoted(name) for name in columns], {name: quoted(name) for name in columns}
        )

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> "Packing":
        """Pack integer columns into shared words, giving each enough bits for its range plus null."""
        integer_cols = [
            name
            for name in columns
            if isinstance(df.schema[name].dataType, IntegralType)
        ]
        if not integer_cols:
            return cls.plain(columns)
        min_max_exprs = (
            "array(min({0}), max({0}))".format(quoted(name)) for name in integer_cols
        )
        words, unpack_exprs, used_bits = [], {}, WORD_BITS
        for name, (low, high) in zip(
            integer_cols, df.selectExpr(*min_max_exprs).first(), strict=True
        ):
            low, high = low or 0, high or 0
            bit_width = (high - low + 1).bit_length()
            if bit_width > WORD_BITS:
                continue
            if used_bits + bit_width > WORD_BITS:
                words, used_bits = [*words, []], 0
            words[-1].append(
                f"shiftleft(coalesce({quoted(name)} - ({low}L) + 1, 0L), {used_bits})"
            )
            code = (
                f"(shiftright(_word_{len(words)}, {used_bits}) & {2**bit_width - 1}L)"
            )
            dtype = df.schema[name].dataType.simpleString()
            unpack_exprs[name] = (
                f"cast(if({code} = 0, NULL, {code} - 1 + ({low}L)) AS {dtype})"
            )
            used_bits += bit_width
        passthrough = cls.plain([name for name in columns if name not in unpack_exprs])
        pack_exprs = (
            f"{' | '.join(word)} AS _word_{n}" for n, word in enumerate(words, start=1)
        )
        return cls(
            [*passthrough.carried, *pack_exprs],
            {**passthrough.restored, **unpack_exprs},
        )
