"""A keyed permutation of mixed-radix numbers, implemented as a column expression."""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradestream.functions.arrays import let


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating Feistel network whose halves are the digits at even and odd positions.

    Each round shifts every digit in one half, modulo its radix, by a value derived from the SHA-256
    digest of the key and the other half. This gives an exact permutation for any radices and any
    length, without cycle walking. ``inverse`` runs the rounds in reverse to decrypt.
    """

    key: str = field(repr=False)
    rounds: int = 10
    inverse: bool = False

    def __post_init__(self):
        if not self.key:
            raise ValueError("the key must not be empty")

    def permute(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Permute ``digits`` within their ``radices``; ``tweak`` selects the permutation."""
        first_round, last_round, sign = (
            (self.rounds - 1, 0, -1) if self.inverse else (0, self.rounds - 1, 1)
        )

        def apply_round(state: Column, round_index: Column) -> Column:
            def in_active_half(position: Column) -> Column:
                return (position + round_index) % 2 == 0

            def shift_digit(digest: Column, digit: Column, position: Column) -> Column:
                radix = F.get(radices, position)
                shift = F.when(
                    in_active_half(position),
                    F.pmod(F.xxhash64(digest, position), radix),
                ).otherwise(0)
                return F.pmod(digit + sign * shift, radix).cast("int")

            other_half = F.filter(
                state, lambda _, position: ~in_active_half(position)
            ).cast("array<string>")
            message = F.concat_ws(
                ",", F.lit(self.key), tweak, round_index, F.size(state), other_half
            )
            return let(
                F.sha2(message, 256),
                lambda digest: F.transform(
                    state, lambda digit, i: shift_digit(digest, digit, i)
                ),
            )

        return F.aggregate(
            F.sequence(F.lit(first_round), F.lit(last_round)), digits, apply_round
        )
