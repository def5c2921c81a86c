"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses an alternating Feistel network based on Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
Rounds alternate between even- and odd-indexed digits, shifting one half by a keyed SHA-256 digest of the other.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

N_ROUNDS = 10


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def permute(
    digits: Column, radices: Column, secret: Column, inverse: bool = False
) -> Column:
    """Return the successor of ``digits`` in a keyed cyclic ordering of all numbers with the given ``radices``.

    The number is encrypted, incremented and decrypted. Unlike encryption alone, this has no fixed points.
    With ``inverse``, it is decremented instead, which gives the predecessor.
    """
    tweaked_key = F.concat_ws(":", secret, radices.cast("array<string>"))

    def permute_with_key(key: Column) -> Column:
        encrypted = _apply_feistel_network(digits, radices, key, range(N_ROUNDS), 1)
        incremented = bind_once(
            encrypted,
            lambda number: _increment_digits(number, radices, -1 if inverse else 1),
        )
        return _apply_feistel_network(
            incremented, radices, key, reversed(range(N_ROUNDS)), -1
        )

    return bind_once(tweaked_key, permute_with_key)


def _apply_feistel_network(
    digits: Column, radices: Column, key: Column, rounds: Iterable[int], sign: int
) -> Column:
    def apply_round(state: Column, round_idx: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: i % 2 != round_idx % 2)

        def shift_active_half(digest: Column) -> Column:
            def shift_digit(digit: Column, i: Column) -> Column:
                shifted = F.pmod(
                    digit + sign * F.shiftrightunsigned(F.xxhash64(digest, i), 2),
                    radices[i],
                )
                return F.when(i % 2 == round_idx % 2, shifted).otherwise(digit)

            return F.transform(state, shift_digit)

        message = F.concat_ws(
            ":", key, round_idx.cast("string"), fixed_half.cast("array<string>")
        )
        return bind_once(F.sha2(message, 256), shift_active_half)

    return F.aggregate(F.lit(list(rounds)), digits.cast("array<long>"), apply_round)


def _increment_digits(digits: Column, radices: Column, delta: int) -> Column:
    """Add ``delta`` (1 or -1) with wraparound. A digit changes only if all preceding digits overflow."""
    overflow_limits = F.transform(
        radices, lambda radix: (radix - 1 if delta > 0 else F.lit(0)).cast("long")
    )

    def increment_digit(digit: Column, i: Column) -> Column:
        has_carry = F.slice(digits, 1, i) == F.slice(overflow_limits, 1, i)
        return F.when(has_carry, F.pmod(digit + delta, radices[i])).otherwise(digit)

    return F.transform(digits, increment_digit)
