"""A keyed permutation of short arrays of bounded integers, implemented as a Spark expression."""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    forall,
    left,
    lit,
    pmod,
    sha2,
    transform,
    when,
)

from tickwright.llm.columns import let, record

_ROUNDS = 10


def cell(value: Column, low: Column | int, high: Column | int) -> Column:
    """Build a struct of a value and the inclusive range it must lie in before and after permutation."""
    fields = {"value": value, "low": lit(low), "high": lit(high)}
    return record(**{name: column.cast("long") for name, column in fields.items()})


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating Feistel network whose halves are the even- and odd-indexed cells of an array.

    Each round adds a SHA-256 of the key and one half to every cell of the other half, modulo the
    size of the cell's range. Every round is therefore a bijection on exactly the given ranges, so
    no cycle walking is needed. Set ``inverse`` to undo the rounds.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, cells: Column, tweak: Column | str) -> Column:
        """Return the permuted values of an array of cells, or null if any is null or out of range.

        Different tweaks or ranges produce unrelated permutations.
        """
        return let(cells, lambda x: when(forall(x, _in_range), self._run(x, tweak)))

    def _run(self, cells: Column, tweak: Column | str) -> Column:
        key_digest = lit(hashlib.sha256(self.key.encode()).hexdigest())
        domain = _concat_values(lit(tweak), cells["low"], cells["high"])
        direction = -1 if self.inverse else 1

        def apply_round(values: Column, round_index: Column) -> Column:
            fixed_half = F.filter(values, lambda _, index: index % 2 != round_index % 2)

            def shift_value(value: Column, index: Column) -> Column:
                digest = sha2(
                    _concat_values(key_digest, round_index, index, fixed_half, domain),
                    256,
                )
                offset = direction * conv(left(digest, lit(15)), 16, 10).cast("long")
                low = cells[index]["low"]
                high = cells[index]["high"]
                shifted = low + pmod(value - low + offset, high - low + 1)
                return when(index % 2 == round_index % 2, shifted).otherwise(value)

            return transform(values, shift_value)

        return aggregate(
            lit(list(range(_ROUNDS))[::direction]), cells["value"], apply_round
        )


def _in_range(one: Column) -> Column:
    return one["value"].between(one["low"], one["high"])


def _concat_values(*values: Column) -> Column:
    return concat_ws("|", *(value.cast("string") for value in values))
