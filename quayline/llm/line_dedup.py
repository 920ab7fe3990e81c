"""Deduplicate passages across a corpus using sliding windows of lines.

Only the first occurrence of each window is computed. This is a minimum per window hash, which is partially
aggregated before the shuffle, so even a passage found in a third of all documents causes no skew.
Each document is then joined to its list of first occurrences; all its other windows are duplicates.

A single line may hold a whole paragraph, so a shorter run of lines also counts as a window if it has too
many words to recur by chance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    flatten,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quayline.llm.corpus import WHITESPACE
from quayline.operators.reuse import evaluate_once

PASSAGE_WORDS = 50


def remove_repeated_lines(
    docs: DataFrame, window_size: int = 3, passage_words: int | None = PASSAGE_WORDS
) -> DataFrame:
    """Remove from ``text`` every run of ``window_size`` lines that also appears earlier in the corpus.

    Shorter duplicate runs are also removed if they exceed ``passage_words`` words; ``None`` disables this.

    Occurrences are ordered by ``doc_id``, then by line, so duplicates within a document are removed too.
    Lines are split on ``\\n`` and trimmed for comparison. Blank lines do not count towards a window and
    are only removed from inside a removed window. Adds ``n_lines``, ``n_removed_lines`` and
    ``removed_spans``, the merged, zero-based ``(first_line, last_line)`` ranges in the original text.

    Every row is returned. Null texts and texts with no window are unchanged. Null ids sort last.
    Different texts with the same id are ordered by hash, and rows with identical id and text are
    treated as one document and get the same result.
    """
    if window_size < 1 or (passage_words or 0) < 0:
        raise ValueError(
            "a window needs at least one line, and passage_words may not be negative"
        )
    source_df = docs.drop("n_lines", "n_removed_lines", "removed_spans")
    lines = col("lines")
    trimmed_lines = col("bare")
    nonblank_indices = col("filled")
    doc_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("hash")
    )
    trim_expr = transform(
        _lines(col("text")), lambda line: btrim(line, lit(WHITESPACE))
    )
    lines_df = source_df.select(
        struct("*").alias("row"),
        doc_key.alias("doc"),
        evaluate_once(trim_expr).alias("bare"),
    )
    lines_df = lines_df.withColumn(
        "filled",
        evaluate_once(
            F.filter(
                _index_range(size(trimmed_lines)), lambda i: trimmed_lines[i] != ""
            )
        ),
    )
    lines_df = _with_windows(lines_df, window_size, passage_words)

    def get_line_indices(window_id: Column) -> Column:
        start, last_offset = _decode_window(window_id, window_size)
        return sequence(nonblank_indices[start], nonblank_indices[start + last_offset])

    duplicate_windows = array_except("windows", coalesce("firsts", array()))
    duplicate_indices = flatten(transform(duplicate_windows, get_line_indices))
    # Split the text again after the join to avoid shuffling both the text and its lines.
    marked_df = (
        lines_df.join(_find_first_occurrences(lines_df, window_size), "doc", "left")
        .select(
            "row",
            evaluate_once(sort_array(array_distinct(duplicate_indices))).alias(
                "removed"
            ),
        )
        .withColumn("lines", evaluate_once(_lines(col("row.text"))))
    )

    removed_indices = col("removed")
    retained_lines = transform(
        array_except(_index_range(size(lines)), removed_indices), lambda i: lines[i]
    )
    text = when(size(removed_indices) > 0, array_join(retained_lines, "\n")).otherwise(
        col("row.text")
    )
    return marked_df.withColumn("row", col("row").withField("text", text)).select(
        "row.*",
        size(lines).cast("bigint").alias("n_lines"),
        size(removed_indices).cast("bigint").alias("n_removed_lines"),
        _merge_line_ranges(removed_indices).alias("removed_spans"),
    )


def _with_windows(
    lines_df: DataFrame, window_size: int, passage_words: int | None
) -> DataFrame:
    """Add ``windows``, the runs of non-blank lines to check, encoded as ids for ``_decode_window``."""
    num_lines = size("filled")
    full_windows = transform(
        _index_range(num_lines - window_size + 1),
        lambda start: start * window_size + window_size - 1,
    )
    if passage_words is None:
        return lines_df.withColumn("windows", full_windows)

    def build_short_windows(length: int) -> Column:
        starts = F.filter(
            _index_range(num_lines - length + 1),
            lambda start: sum(col("words")[start + offset] for offset in range(length))
            > passage_words,
        )
        return transform(starts, lambda start: start * window_size + length - 1)

    # Stop counting a line's words once they exceed the threshold.
    word_counts = transform(
        "filled", lambda i: size(split(col("bare")[i], r"\s+", passage_words + 1))
    )
    return lines_df.withColumn("words", evaluate_once(word_counts)).withColumn(
        "windows",
        concat(full_windows, *map(build_short_windows, range(1, window_size))),
    )


def _decode_window(window_id: Column, window_size: int) -> tuple[Column, Column]:
    """Return a window's start index among the non-blank lines and the offset from there to its last line."""
    return (window_id / window_size).cast("int"), window_id % window_size


def _find_first_occurrences(lines_df: DataFrame, window_size: int) -> DataFrame:
    """Return the windows that first occur in each document. Uses 128-bit hashes, as 64-bit ones would collide."""
    start, last_offset = _decode_window(col("number"), window_size)
    window_lines = [
        when(last_offset >= offset, col("bare")[col("filled")[start + offset]])
        for offset in range(window_size)
    ]
    # Use explode_outer: with explode, the optimizer would add a size filter that recomputes the windows.
    return (
        lines_df.select(
            "doc", "bare", "filled", explode_outer("windows").alias("number")
        )
        .filter("number IS NOT NULL")
        .groupBy(xxhash64(lit(1), *window_lines), xxhash64(lit(2), *window_lines))
        .agg(F.min(struct("doc", "number")).alias("first"))
        .groupBy(col("first.doc").alias("doc"))
        .agg(collect_list("first.number").alias("firsts"))
    )


def _merge_line_ranges(sorted_indices: Column) -> Column:
    """Merge line indices into contiguous ranges. A start has no predecessor and an end has no successor."""
    starts = array_except(sorted_indices, transform(sorted_indices, lambda i: i + 1))
    ends = array_except(sorted_indices, transform(sorted_indices, lambda i: i - 1))
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("first_line"), end.alias("last_line")),
    )


def _index_range(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _lines(text: Column) -> Column:
    return when(text != "", split(text, "\n")).otherwise(array())
