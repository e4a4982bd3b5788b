"""Assemble dump file lines into numbered records without forcing a whole file through a single task.

A quoted field may contain line breaks, so a line alone does not show whether it starts a record. Spark's
``multiLine`` option handles this by reading each file in one task. This module keeps the lines distributed:
each block of lines is reduced to its quote state transition, and a prefix scan over those summaries gives each
block's initial state. Only the line numbers of lines with quotes and the text of multiline records are shuffled.

Lines are merged only if they form a correctly quoted record. An unterminated quote corrupts only its
own line and does not consume the following records. Records end with LF or CRLF.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    get,
    getbit,
    greatest,
    isnotnull,
    lag,
    last,
    least,
    length,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from carparc.functions.delimited import (
    closes_quote,
    keeps_quote_open,
    opens_quote,
    strip_carriage_return,
)
from carparc.operators.lookups import broadcast_if_small, with_columns_once
from carparc.schemas import MONTH

FILE_KEY = (MONTH, "file_name")
LINES_PER_BLOCK = 8192

_BLOCK_KEY = ["file_id", "block"]
# Within a block, lines are flagged in 64-bit masks, one bit per line.
_LINES_PER_MASK = 64


def quote_state_transition(line: Column) -> Column:
    """Return a line's ``opens``, ``closes`` and ``stays_open`` quote flags as a struct, or null if it has no quote."""
    text = strip_carriage_return(line)
    flags = {
        "opens": opens_quote(text),
        "closes": closes_quote(text),
        "stays_open": keeps_quote_open(text),
    }
    return when(
        line.contains('"'), struct(*[flag.alias(name) for name, flag in flags.items()])
    )


def assemble_records(
    lines: DataFrame, parts: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Assemble lines into records with ``file_name``, month, ``record_no`` and ``raw_text`` columns.

    Args:
        lines: each line's ``text`` without the line feed, its ``quote_state_transition`` as ``effect``, the
            ``part_id`` and byte ``offset`` of its input split, and a ``line_id`` that is consecutive within
            that split. Must be materialized, because it is scanned several times.
        parts: one row per ``part_id``, with the month and ``file_name`` of its parent file and the
            ``part_name`` used to order that file's parts.
    """
    splits = broadcast_if_small(_summarize_splits(lines, parts))
    lines = lines.join(splits, ["part_id", "offset"]).withColumn(
        "line_no", col("line_id") + col("shift")
    )
    lines = lines.withColumn("block", expr(f"line_no DIV {lines_per_block}"))
    blocks = splits.select(
        "file_id", _explode_block_range("first_line", "last_line", lines_per_block)
    )
    block_index = _build_block_index(
        blocks, _find_multiline_records(lines), lines_per_block
    )

    mask_index, bit = _locate_in_block(lines_per_block)
    flags = get("masks", mask_index)
    continuation_count = flags["continued_before"] + bit_count(
        flags["continued"].bitwiseAND(_bitmask_up_to(bit))
    )
    numbered = lines.join(broadcast_if_small(block_index), _BLOCK_KEY).select(
        "file_name",
        MONTH,
        (
            col("line_no") - col("continued_before") - zeroifnull(continuation_count)
        ).alias("record_no"),
        "line_no",
        "text",
        getbit(flags["joined"], bit).eqNullSafe(1).alias("is_joined"),
    )
    sorted_texts = sort_array(collect_list(struct("line_no", "text"))).getField("text")
    merged_text = array_join(sorted_texts, "\n").alias("text")
    multiline_records = (
        numbered.filter("is_joined").groupBy(*FILE_KEY, "record_no").agg(merged_text)
    )
    records = (
        numbered.filter("NOT is_joined")
        .drop("line_no", "is_joined")
        .unionByName(multiline_records)
    )
    return records.select(
        "file_name",
        MONTH,
        "record_no",
        strip_carriage_return(col("text")).alias("raw_text"),
    )


def _explode_block_range(
    first_line: str, last_line: str, lines_per_block: int
) -> Column:
    return expr(
        f"explode(sequence({first_line} DIV {lines_per_block}, {last_line} DIV {lines_per_block})) AS block"
    )


def _locate_in_block(lines_per_block: int) -> tuple[Column, Column]:
    """Return a line's mask index within its block and its bit position within that mask."""
    position = f"int(line_no % {lines_per_block})"
    return expr(f"int({position} DIV {_LINES_PER_MASK})"), expr(
        f"{position} % {_LINES_PER_MASK}"
    )


def _bitmask_up_to(bit: Column) -> Column:
    return bitwise_not(call_function("shiftleft", lit(-2).cast("long"), bit))


def _summarize_splits(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Return each split's file key, numeric ``file_id``, line range and ``shift`` from line IDs to line numbers."""
    file_window = Window.partitionBy(*FILE_KEY)
    last_line = F.sum("line_count").over(
        file_window.orderBy(length("part_name"), "part_name", "part_id", "offset")
    )
    return (
        lines.groupBy("part_id", "offset")
        .agg(F.count("*").alias("line_count"), F.max("line_id").alias("last_id"))
        .join(parts, "part_id")
        .withColumns(
            {"file_id": F.min("part_id").over(file_window), "last_line": last_line}
        )
        .withColumns(
            {
                "first_line": expr("last_line - line_count + 1"),
                "shift": expr("last_line - last_id"),
            }
        )
        .select(
            "part_id",
            "offset",
            "file_id",
            *FILE_KEY,
            "first_line",
            "last_line",
            "shift",
        )
    )


def _with_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the running quote state. Each transition either sets it to ``value`` (if ``sets``) or XORs it with ``value``.

    ``open`` is the state after each transition, assuming no quote was open initially. From the first ``sets``
    transition onward it is ``settled``: independent of the initial state. Until then, an open start inverts it.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    value = col("value").cast("int")
    flips = col("flips")
    baseline = last(when(col("sets"), flips - value), ignorenulls=True).over(
        running_window
    )
    with_flips = transitions.withColumn("flips", F.sum(value).over(running_window))
    return with_flips.withColumns(
        {
            "open": (flips - zeroifnull(baseline)) % 2 == 1,
            "settled": baseline.isNotNull(),
        }
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the ``first_line`` and ``last_line`` of each multiline record."""
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")
    # A line such as `";2010;1` closes a quote if one is open, and otherwise opens one. Other lines set the state.
    transitions = (
        with_columns_once(
            lines.select(*_BLOCK_KEY, "line_no", "effect").dropna(),
            effect=col("effect"),
        )
        .select(*_BLOCK_KEY, "line_no", "effect.*")
        .filter("opens OR NOT stays_open")
        .withColumns({"sets": expr("NOT (opens AND closes)"), "value": col("opens")})
    )

    def scan(starts_open: bool) -> Column:
        """Flag record ends and track the latest record start in a block, given its initial quote state."""
        is_open = col("open") != (lit(starts_open) & ~col("settled"))
        was_open = lag(is_open, default=starts_open).over(block_window)
        start = when(is_open & ~(was_open & col("stays_open")), col("line_no"))
        return struct(
            (was_open & col("closes")).alias("ends"),
            F.max(start).over(block_window).alias("began"),
        )

    scans = _with_quote_state(transitions, block_window).withColumns(
        {"if_closed": scan(False), "if_open": scan(True)}
    )
    summaries = scans.groupBy(*_BLOCK_KEY).agg(
        bool_or("settled").alias("sets"),
        max_by("open", "line_no").alias("value"),
        *[F.max(f"{case}.began").alias(case) for case in ("if_closed", "if_open")],
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    resolved = when(col("entered_open"), col("if_open")).otherwise(col("if_closed"))
    previous_start = F.max(resolved).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    entry_states = _with_quote_state(summaries, file_window).withColumn(
        "entered_open", lag("open").over(file_window)
    )
    entry_states = entry_states.select(
        *_BLOCK_KEY, "entered_open", previous_start.alias("began_earlier")
    )
    first_line = coalesce(resolved["began"], "began_earlier").alias("first_line")
    record_ends = scans.join(entry_states, _BLOCK_KEY).filter(resolved["ends"])
    return record_ends.select("file_id", first_line, col("line_no").alias("last_line"))


def _build_block_index(
    blocks: DataFrame, multiline_records: DataFrame, lines_per_block: int
) -> DataFrame:
    """Build each block's line ``masks`` and count the continuation lines in preceding blocks.

    Each mask holds bits for the lines of multiline records (``joined``), bits for the continuation lines among
    them (``continued``), and the count of earlier continuation lines in the block (``continued_before``).
    Long records are split at block boundaries before being exploded into lines.
    """
    mask_index, bit = _locate_in_block(lines_per_block)
    flag = call_function("shiftleft", lit(1).cast("long"), bit)
    start = col("block") * lines_per_block
    lines_in_block = sequence(
        greatest("first_line", start), least("last_line", start + lines_per_block - 1)
    )
    masks = (
        multiline_records.select(
            "*", _explode_block_range("first_line", "last_line", lines_per_block)
        )
        .unionByName(blocks, allowMissingColumns=True)
        .repartition(*_BLOCK_KEY)
        .withColumn(
            "line_no", explode_outer(when(isnotnull("first_line"), lines_in_block))
        )
        .groupBy(*_BLOCK_KEY, mask_index.alias("mask"))
        .agg(
            bit_or(flag).alias("joined"),
            bit_or(when(expr("line_no > first_line"), flag).otherwise(0)).alias(
                "continued"
            ),
        )
    )
    sparse_entry = when(isnotnull("mask"), struct("mask", "joined", "continued"))
    block_masks = masks.groupBy(*_BLOCK_KEY).agg(
        collect_list(sparse_entry).alias("in_use"),
        F.sum(bit_count("continued")).alias("continued"),
    )

    def build_dense_entry(index: Column) -> Column:
        current = get(F.filter("in_use", lambda entry: entry["mask"] == index), 0)
        preceding = F.filter("in_use", lambda entry: entry["mask"] < index)["continued"]
        count = aggregate(
            preceding, lit(0), lambda acc, bits: acc + bit_count(bits)
        ).alias("continued_before")
        return struct(
            current["joined"].alias("joined"),
            current["continued"].alias("continued"),
            count,
        )

    mask_indices = sequence(lit(0), lit((lines_per_block - 1) // _LINES_PER_MASK))
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return block_masks.select(
        *_BLOCK_KEY,
        when(
            array_size("in_use") > 0, transform(mask_indices, build_dense_entry)
        ).alias("masks"),
        zeroifnull(F.sum("continued").over(preceding_window)).alias("continued_before"),
    )
