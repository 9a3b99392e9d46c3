"""Read multiline CSV records (quoted values with line breaks) in parallel splits.

Whether a line starts inside quotes depends on all preceding lines, which is why Spark reads such a
file in a single task. However, a line can only preserve the quote state, toggle it or reset it to a
fixed value, and the same holds for any sequence of lines. Each chunk of lines is therefore evaluated
for both entry states, and a prefix scan over per-chunk summaries resolves the actual one.

As in common CSV readers, a quote opens a value only at the start of a field, and a doubled quote
inside a quoted value is an escaped quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    every,
    last,
    lit,
    ltrim,
    max_by,
    octet_length,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cifrario.functions.text import WHITESPACE
from cifrario.operators.keyed import join_summary
from cifrario.operators.ordering import chunk_id
from cifrario.runtime import broadcast_if_small, stage, stage_result
from cifrario.sources.lines import LINE_COLUMNS, read_raw_lines, strip_carriage_return

# Rejection reason: the line's record has an unclosed quote or exceeds the size limit.
UNCLOSED_QUOTE_ERROR = "comillas"
MAX_RECORD_BYTES = 32 * 1024 * 1024

_CHUNK = ["ruta", "_chunk"]
_RECORD = ["ruta", "linea"]
_QUOTE_STATES = {"outside": False, "inside": True}


def has_multiline_records(spark: SparkSession, path: str, separator: str = ",") -> bool:
    """Return whether any record spans multiple lines. If not, each line is one record."""
    lines = spark.read.text(path, lineSep="\n").filter(col("value").contains('"'))
    return not lines.filter(_has_unclosed_quote(col("value"), separator)).isEmpty()


def read_records(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    encoding: str = "UTF-8",
    max_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read like `read_lines`, with a full record in `texto` and its number in the file in `linea`.

    Blank lines between records are not counted, and line breaks within a record are preserved. A
    stray quote could turn the rest of a file into one record, so a multiline record that is
    unterminated or exceeds `max_bytes` is not assembled. Its lines are returned individually, with
    the record's number and `motivo` set to `UNCLOSED_QUOTE_ERROR`.
    """

    def build_line_states() -> DataFrame:
        return _track_quote_states(
            read_raw_lines(spark, path, encoding=encoding), separator
        )

    line_states = stage_result(build_line_states)
    entry_state = col("_entry")
    lines = line_states.join(
        broadcast_if_small(stage(_resolve_chunk_entry_states(line_states))), _CHUNK
    ).select(
        "ruta",
        (col("_earlier") + _select_record_count(entry_state) + 1).alias("linea"),
        "texto",
        "motivo",
        "_filled",
        col("linea").alias("_line"),
        _starts_in_quotes(entry_state).alias("_continues"),
        _ends_in_quotes(entry_state).alias("_goes_on"),
    )
    is_fragment = col("_continues") | col("_goes_on")
    single_line_records = lines.filter(~is_fragment & col("_filled")).select(
        *LINE_COLUMNS
    )
    records = single_line_records.unionByName(
        _assemble_records(lines.filter(is_fragment), max_bytes)
    )
    return records.withColumn("texto", strip_carriage_return("texto"))


def _track_quote_states(lines: DataFrame, separator: str) -> DataFrame:
    """Add each line's quote state and prior record count in its chunk, for both entry states."""
    preceding = _before(Window.partitionBy(*_CHUNK).orderBy("linea"))
    has_quote = col("texto").contains('"')
    transition_columns = {
        "_chunk": chunk_id("linea"),
        "_filled": ltrim("texto", lit(WHITESPACE)) != "",
        "_from_outside": has_quote & _has_unclosed_quote(col("texto"), separator),
        "_from_inside": ~has_quote
        | _has_unclosed_quote(concat(lit('"'), "texto"), separator),
    }
    record_counts = {
        name: count.over(preceding)
        for name, count in _build_record_count_aggs().items()
    }
    return _compose_transitions(
        lines.withColumns(transition_columns), preceding
    ).withColumns(record_counts)


def _resolve_chunk_entry_states(line_states: DataFrame) -> DataFrame:
    """Return each chunk's entry quote state (`_entry`) and prior record count (`_earlier`)."""
    # This window has one row per chunk, i.e. one per 16,384 lines of a file.
    preceding = _before(Window.partitionBy("ruta").orderBy("_chunk"))
    exit_states = [
        max_by(_ends_in_quotes(lit(state)), "linea").alias(f"_from_{name}")
        for name, state in _QUOTE_STATES.items()
    ]
    counts = [count.alias(name) for name, count in _build_record_count_aggs().items()]
    chunks = _compose_transitions(
        line_states.groupBy(*_CHUNK).agg(*exit_states, *counts), preceding
    )
    record_offset = zeroifnull(
        F.sum(_select_record_count(col("_entry"))).over(preceding)
    )
    resolved_chunks = chunks.withColumn("_entry", _starts_in_quotes(lit(False)))
    return resolved_chunks.select(*_CHUNK, "_entry", record_offset.alias("_earlier"))


def _assemble_records(fragments: DataFrame, max_bytes: int) -> DataFrame:
    is_valid = ~every("_goes_on") & (F.sum(octet_length("texto") + 1) <= max_bytes)
    flagged = join_summary(
        fragments, fragments.groupBy(*_RECORD).agg(is_valid.alias("_sound")), _RECORD
    )
    sorted_lines = sort_array(collect_list(struct("_line", "texto")))["texto"]
    record_aggs = [
        array_join(sorted_lines, "\n").alias("texto"),
        F.max("motivo").alias("motivo"),
    ]
    rejected = (
        flagged.filter("NOT _sound")
        .withColumn("motivo", lit(UNCLOSED_QUOTE_ERROR))
        .select(*LINE_COLUMNS)
    )
    return (
        flagged.filter("_sound")
        .groupBy(*_RECORD)
        .agg(*record_aggs)
        .unionByName(rejected)
    )


def _has_unclosed_quote(line: Column, separator: str) -> Column:
    """Return whether a line that starts outside quotes ends inside them."""
    if len(separator) != 1:
        raise ValueError(
            "Records over several lines need a separator of one character."
        )
    escaped_sep = rf"\x{{{ord(separator):x}}}"
    quoted_prefix = '"(?:[^"]++|"")*+'
    return line.rlike(
        rf'\A(?:(?:{quoted_prefix}"|(?!"))[^{escaped_sep}]*+{escaped_sep})*+{quoted_prefix}\z'
    )


def _compose_transitions(transitions: DataFrame, preceding: WindowSpec) -> DataFrame:
    """Compose the quote state transitions over the `preceding` window.

    Each row gives its exit state when entered from outside and from inside quotes. A row starts in
    the state set by the most recent reset, inverted once for each toggle since then.
    """
    from_outside = col("_from_outside")
    from_inside = col("_from_inside")
    is_toggled = count_if(from_outside & ~from_inside).over(preceding) % 2 == 1
    reset_state = when(from_outside == from_inside, from_outside != col("_flipped"))
    last_reset_state = last(reset_state, ignorenulls=True).over(preceding)
    return transitions.withColumn("_flipped", is_toggled).withColumn(
        "_settled", last_reset_state
    )


def _starts_in_quotes(entry_state: Column) -> Column:
    return coalesce("_settled", entry_state) != col("_flipped")


def _ends_in_quotes(entry_state: Column) -> Column:
    return when(_starts_in_quotes(entry_state), col("_from_inside")).otherwise(
        col("_from_outside")
    )


def _build_record_count_aggs() -> dict[str, Column]:
    return {
        f"_records_{name}": count_if(~_ends_in_quotes(lit(state)) & col("_filled"))
        for name, state in _QUOTE_STATES.items()
    }


def _select_record_count(entry_state: Column) -> Column:
    return when(entry_state, col("_records_inside")).otherwise(col("_records_outside"))


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
