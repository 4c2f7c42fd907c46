"""Hash expressions used by checksums, fingerprints and seeded pseudonyms.

A row's *value* is the first 8 hex digits of the MD5 of its text, read as an unsigned 32-bit
integer. Summing (or XOR-ing) the values of all rows gives an order-independent checksum that
two stores can compute separately and compare without moving rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferry.functions.text import null_as_text

NULL_SEED = 42  # seed given to a null source value by the pseudonym generators
SEED_MODULUS = 2**31


def md5_prefix_value(text: Column) -> Column:
    """First 8 hex digits of md5(text) as an unsigned integer (0 .. 2^32-1), as bigint."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def row_text(cols: Sequence[Column], sep: str = "|", null_marker: str = "NULL") -> Column:
    """Values joined by ``sep`` with null rendered as ``null_marker``."""
    return F.concat_ws(sep, *[null_as_text(c, null_marker) for c in cols])


def row_value(cols: Sequence[Column]) -> Column:
    """The 32-bit row value of a list of columns."""
    return md5_prefix_value(row_text(cols))


def sum_checksum(value: Column) -> Column:
    """Aggregate: md5 of the decimal text of the sum of row values; 'empty' when no rows.

    The sum runs in decimal(38,0) so it cannot overflow at any table size.
    """
    total = F.sum(value.cast("decimal(38,0)"))
    return F.when(F.count(F.lit(1)) == 0, F.lit("empty")).otherwise(F.md5(total.cast("string")))


def xor_checksum(value: Column) -> Column:
    """Aggregate: bitwise XOR of row values (0 for no rows). Two equal rows cancel."""
    return F.coalesce(F.bit_xor(value), F.lit(0).cast("bigint"))


def pseudo_seed(c: Column) -> Column:
    """Deterministic seed of a value: md5 prefix of its text modulo 2^31; null gives 42."""
    return F.when(c.isNull(), F.lit(NULL_SEED).cast("bigint")).otherwise(
        F.pmod(md5_prefix_value(c.cast("string")), F.lit(SEED_MODULUS).cast("bigint"))
    )


def permuted_id(c: Column, key: Column, rounds: int = 4) -> Column:
    """Another bigint for each bigint: different ids stay different, equal ids equal, and null stays null.

    A Feistel network over the two 31-bit halves of the low 62 bits; in each round one half is XOR-ed with a keyed hash
    of the other, which can always be undone. The two high bits stay, so ids that are not negative give none that are.
    """
    half = F.lit(2**31 - 1).cast("bigint")
    left, right = F.shiftright(c, 31).bitwiseAND(half), c.bitwiseAND(half)
    for i in range(rounds):
        mixed = md5_prefix_value(F.concat(key, F.concat(F.lit(f"{i}:"), right.cast("string")).cast("binary")))
        left, right = right, left.bitwiseXOR(mixed.bitwiseAND(half))
    high = c.bitwiseAND(F.lit(-(2**62)).cast("bigint"))
    return high.bitwiseOR(F.shiftleft(left, 31)).bitwiseOR(right)


def sample_rank_key(key: Column, seed: str) -> Column:
    """Reproducible sampling order: md5 of 'key:seed'; the n smallest form the sample."""
    return F.md5(F.concat(key.cast("string"), F.lit(":"), F.lit(seed)))
