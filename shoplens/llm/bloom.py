"""A blocked Bloom filter in built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A filter has at most this many blocks of 64 bits, so it can go to every task (about 3 MB)
#: however many members it has. Beyond a million members it only lets more others pass.
BLOCKS = 1 << 17
BITS_PER_MEMBER = 4


def free_prefix(df: DataFrame) -> str:
    """A prefix for columns of one's own that no column of ``df`` has, whatever they are called."""
    return "_" * (1 + max(len(name) for name in df.columns))


def _block(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(BLOCKS)).cast("int")


def _mask(value: Column) -> Column:
    """The bits of a member within its block: six bits of a second hash choose each."""
    bits = F.xxhash64(F.lit("bits"), value)
    mask = F.lit(0).cast("long")
    for k in range(BITS_PER_MEMBER):
        place = F.shiftrightunsigned(bits, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def possible_members(df: DataFrame, value: Column, members: DataFrame, name: str) -> DataFrame:
    """``df`` with the boolean column ``name``, which replaces one of that name: false only where ``value`` is null or surely not in ``members``.

    ``members`` has one column, of the type of ``value``. Its nulls are ignored.
    """
    member, own = F.col(members.columns[0]), free_prefix(df)
    block, bits = F.col(f"{own}block"), F.col(f"{own}bits")
    blocks = members.filter(member.isNotNull()).groupBy(_block(member).alias(f"{own}block")).agg(F.bit_or(_mask(member)).alias(f"{own}bits"))
    joined = df.join(F.broadcast(blocks), _block(value) == block, "left")
    possible = value.isNotNull() & (bits.bitwiseAND(_mask(value)) == _mask(value))
    return joined.withColumn(name, F.coalesce(possible, F.lit(False))).drop(f"{own}block", f"{own}bits")
