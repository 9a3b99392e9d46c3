"""Diff two large, nearly identical tables by integer ID, using checksums to limit the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, expr, isnull, struct, xxhash64

from cifrario.operators.reshape import stack
from cifrario.runtime import broadcast_if_small, stage

BLOCK_ROWS = 1024
# Runs per block. A block's mismatched runs are tracked in a single 64-bit mask.
_RUNS = 64


def find_changed_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    number: str,
    columns: Sequence[str],
    block: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each ID whose `columns` differ, with old and new values in `anterior` and `nueva`.

    `number` names the integer ID column, which must be unique and non-null. `anterior` and `nueva`
    are structs, null if the ID is missing from that side. Comparisons are null-safe.

    Each block of `block` consecutive IDs is split into 64 runs, and both sides are reduced to one
    64-bit checksum per run. Only rows in mismatched runs are joined, so most rows avoid the shuffle
    even when changes are scattered across all blocks. Both sides are read twice.
    """
    row_struct = struct(*columns)
    run_keys = {
        "_block": expr(f"`{number}` DIV {block}"),
        "_run": expr(f"int(pmod(`{number}`, {block}) * {_RUNS} DIV {block})"),
    }
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(number, *columns, *map(isnull, columns)).alias("_hash")
    sides = [side.withColumns(run_keys) for side in (old_df, new_df)]
    # Rows that are identical on both sides cancel out in the XOR.
    grouped_runs = stack(side.select(*run_keys, row_hash) for side in sides).groupBy(
        *run_keys
    )
    changed_runs = grouped_runs.agg(bit_xor("_hash").alias("_hash")).filter(
        "_hash <> 0"
    )
    run_mask = expr("bit_or(shiftleft(1L, _run)) AS _mask")
    changed_blocks = broadcast_if_small(
        stage(changed_runs.groupBy(expr("_block AS _suspect")).agg(run_mask))
    )
    in_changed_run = expr("_block = _suspect AND getbit(_mask, _run) = 1")
    old_candidates, new_candidates = (
        side.join(changed_blocks, in_changed_run, "semi").select(
            number, row_struct.alias(name)
        )
        for side, name in zip(sides, ["anterior", "nueva"])
    )
    return old_candidates.join(new_candidates, number, "full").filter(
        "NOT anterior <=> nueva"
    )
