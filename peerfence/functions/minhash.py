"""MinHash over arrays of feature indices, matching the output of Spark ML's `MinHashLSH`."""

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ML's MinHash modulus and its default seed on the JVM.
HASH_PRIME = 2038074743
DEFAULT_SEED = 328749633


def _jvm_random_bits(seed: int) -> Iterator[int]:
    """Yield 31-bit values from the linear congruential generator used by `java.util.Random`."""
    state = seed ^ 0x5DEECE66D
    while True:
        state = (state * 0x5DEECE66D + 0xB) % 2**48
        yield state >> 17


def hash_coefficients(num_tables: int, seed: int) -> list[tuple[int, int]]:
    """Return `(a, b)` for each table's hash function `((1 + index) * a + b) mod HASH_PRIME`."""
    random_ints = (bits for bits in _jvm_random_bits(seed) if bits < HASH_PRIME - 1)
    return [(1 + next(random_ints), next(random_ints)) for _ in range(num_tables)]


def minhash_signature(
    indices_col: str, num_tables: int = 3, seed: int = DEFAULT_SEED
) -> Column:
    """Return an array with one MinHash value per table for the integer array in `indices_col`."""
    return F.array(
        *(
            F.expr(
                f"array_min(transform({indices_col}, i -> ((1L + i) * {a} + {b}) % {HASH_PRIME}))"
            )
            for a, b in hash_coefficients(num_tables, seed)
        )
    )
