"""A keyed permutation of mixed-radix numbers, implemented as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feederlake.llm.documents import let

NUM_ROUNDS = 10


def make_digit(value: Column, min_value: Column | int, radix: Column | int) -> Column:
    """Build a mixed-radix digit with ``radix`` possible values, starting at ``min_value``."""
    min_value = F.lit(min_value).cast("int")
    radix = F.lit(radix).cast("int")
    offset = value.cast("int") - min_value
    return F.struct(
        offset.alias("offset"), radix.alias("radix"), min_value.alias("least")
    )


def permute(digits: Column, key: Column, inverse: bool = False) -> Column:
    """Apply the keyed permutation, or its inverse, to an array of :func:`make_digit` structs.

    Returns the resulting digit values. Uses an alternating Feistel network: each round adds a
    SHA-256 of the key, the round number and the unchanged digits to every other digit, modulo its
    radix. The inverse subtracts instead, running the rounds in reverse order.
    """
    rounds = list(range(NUM_ROUNDS))
    direction = -1 if inverse else 1

    def apply_network(digit_array: Column) -> Column:
        def apply_round(offsets: Column, round_idx: Column) -> Column:
            fixed_offsets = F.filter(offsets, lambda _, i: i % 2 != round_idx % 2)
            hash_inputs = (
                F.to_json(values) for values in (digit_array["radix"], fixed_offsets)
            )
            return let(
                F.sha2(F.concat_ws("|", key, round_idx, *hash_inputs), 256),
                lambda seed: F.transform(
                    offsets, lambda offset, i: shift_digit(offset, i, round_idx, seed)
                ),
            )

        def shift_digit(
            offset: Column, i: Column, round_idx: Column, seed: Column
        ) -> Column:
            shift = F.conv(
                F.substring(F.sha2(F.concat_ws("|", seed, i), 256), 1, 15), 16, 10
            )
            shifted = F.pmod(
                offset + direction * shift.cast("long"), digit_array[i]["radix"]
            ).cast("int")
            return F.when(i % 2 == round_idx % 2, shifted).otherwise(offset)

        offsets = F.aggregate(
            F.lit(rounds[::direction]), digit_array["offset"], apply_round
        )
        return F.zip_with(
            offsets, digit_array["least"], lambda offset, min_value: offset + min_value
        )

    return let(digits, apply_network)
