"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), body)[0]


def keyed_hash(*parts: Column) -> Column:
    """Return the first 60 bits of the SHA-256 of the concatenated parts."""
    return F.conv(
        F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 15), 16, 10
    ).cast("long")


def permute(digits: Column, radices: Column, secret: Column) -> Column:
    """Map ``digits`` to another digit array with the same radices. For a given ``secret``, the mapping is a bijection.

    This is an alternating Feistel network whose halves are the even and odd positions. Each round computes the SHA-256
    of the secret, the round index and one half. It then adds a hash of that digest and the digit's position to each
    digit of the other half, modulo its radix. The running time is therefore linear in the number of digits.
    """

    def apply_rounds(radices: Column, secret: Column) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            fixed_half = F.filter(
                state, lambda _, index: (index + round_index) % 2 == 1
            ).cast("array<string>")

            def shift_digit(digest: Column, digit: Column, index: Column) -> Column:
                shifted = (digit + keyed_hash(digest, index)) % radices[index]
                return F.when((index + round_index) % 2 == 0, shifted).otherwise(digit)

            round_key = F.sha2(F.concat_ws("|", secret, round_index, fixed_half), 256)
            return let(
                round_key,
                lambda digest: F.transform(
                    state, lambda digit, index: shift_digit(digest, digit, index)
                ),
            )

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(_ROUNDS - 1)),
            digits.cast("array<long>"),
            apply_round,
        )

    bindings = F.struct(radices.alias("radices"), secret.alias("secret"))
    return let(
        bindings, lambda inputs: apply_rounds(inputs["radices"], inputs["secret"])
    )


def permute_with_cycle_walking(
    digits: Column,
    radices: Column,
    secret: Column,
    is_valid: Callable[[Column], Column],
    max_invalid: int,
) -> Column:
    """Apply ``permute`` within the set of valid numbers, assuming at most ``max_invalid`` numbers are invalid.

    Uses cycle walking (Black and Rogaway, 2002): the permutation is reapplied until the result is valid.
    """

    def step(state: Column, iteration: Column) -> Column:
        return F.when((iteration > 0) & is_valid(state), state).otherwise(
            permute(state, radices, secret)
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(max_invalid)), digits.cast("array<long>"), step
    )
