"""A split-block Bloom filter stored as a table, so it can scale beyond a single machine.

Each value hashes to one block of four 64-bit words and sets two bits in each word. The filter
is built by aggregating by block and probed by joining on block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.functions.columns import named_columns

_WORDS = [f"word_{index}" for index in range(4)]

# Sixteen bits per value gives a false positive rate of about 1 in 700.
_VALUES_PER_BLOCK = 16

SCHEMA = {"blocks": "bigint", "block": "bigint"} | dict.fromkeys(_WORDS, "bigint")


def build(df: DataFrame, column: str, capacity: int) -> DataFrame:
    """Build a Bloom filter over `column`, sized for at most `capacity` distinct values."""
    num_blocks = capacity // _VALUES_PER_BLOCK + 1
    return (
        df.groupBy(*named_columns(block=_block_index_expr(column, num_blocks)))
        .agg(
            *named_columns(
                **{
                    word: f"bit_or({mask})"
                    for word, mask in _bit_mask_exprs(column).items()
                }
            )
        )
        .selectExpr(f"{num_blocks}L AS blocks", "*")
    )


def probe(df: DataFrame, column: str, bloom: DataFrame, flag_column: str) -> DataFrame:
    """Add `flag_column`, which is true for every value in the filter and for occasional false positives."""
    first_row = bloom.select("blocks").first()
    match_expr = " AND ".join(
        f"({word} | {mask}) = {word}" for word, mask in _bit_mask_exprs(column).items()
    )
    return (
        df.select(
            "*",
            *named_columns(
                block=_block_index_expr(column, first_row.blocks if first_row else 1)
            ),
        )
        .join(bloom, "block", "left")
        .select(
            *df.columns,
            *named_columns(**{flag_column: f"coalesce({match_expr}, false)"}),
        )
    )


def _block_index_expr(column: str, num_blocks: int) -> str:
    return f"pmod(xxhash64({column}), {num_blocks})"


def _bit_mask_exprs(column: str) -> dict[str, str]:
    def bit_expr(hash_index: int) -> str:
        return f"shiftleft(1L, int(shiftright(xxhash64('bits', {column}), {6 * hash_index}) & 63))"

    return {
        word: f"({bit_expr(2 * index)} | {bit_expr(2 * index + 1)})"
        for index, word in enumerate(_WORDS)
    }
