"""Passage-level deduplication using sliding windows of lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from orderfeed.llm.columns import (
    WHITESPACE,
    bind,
    doc_id_sort_key,
    unwrap_rows,
    wrap_rows,
)
from orderfeed.operators.skew import join_per_key
from orderfeed.scratch import materialize


def drop_duplicate_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed_spans`` and ``removed_lines``.

    Text is split on line feeds, and lines are trimmed for comparison. A window is ``window_lines``
    consecutive lines, ignoring blank ones. Its first occurrence is chosen by ``doc_id`` (nulls
    last), then by line number. Every line covered by a later occurrence is removed, even within the
    same document. Each span holds its zero-based ``first`` and ``last`` line numbers.

    No rows are dropped. Null text stays null, text shorter than a window is unchanged, and text
    with all lines removed becomes empty. Rows with the same ID and text count as one occurrence and
    get the same result; other ties are broken by a hash of the text. Output columns overwrite
    existing columns of the same name, and empty input produces empty output.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    text = col("text").cast("string")
    doc_key = struct(doc_id_sort_key().alias("id"), xxhash64(text).alias("content"))
    keyed_df = wrap_rows(docs, origin=doc_key)
    lines = split(col("row.text").cast("string"), "\n")

    windows = keyed_df.select("origin", inline(_hash_line_windows(lines, window_lines)))
    duplicate_spans = _find_duplicate_windows(materialize(windows, "windows")).groupBy(
        "origin"
    )
    duplicate_spans = duplicate_spans.agg(
        sort_array(collect_set("span")).alias("spans")
    )
    duplicate_spans = duplicate_spans.select(
        "origin", _merge_spans(col("spans")).alias("spans")
    )

    spans = coalesce("spans", array())
    cleaned_text = when(isnull("spans"), col("row.text")).otherwise(
        _without(lines, spans)
    )
    cleaned_df = join_per_key(keyed_df, duplicate_spans, ["origin"], "left").select(
        "row",
        cleaned_text.alias("text"),
        spans.alias("removed_spans"),
        aggregate(spans, lit(0), lambda acc, s: acc + s.last - s.first + 1).alias(
            "removed_lines"
        ),
    )
    return unwrap_rows(cleaned_df, "text", "removed_spans", "removed_lines")


def _hash_line_windows(lines: Column, window_size: int) -> Column:
    """Return each window's ``span`` and two hashes, since 64 bits alone collide in a large corpus."""

    def index_line(line: Column, idx: Column) -> Column:
        return struct(
            idx.alias("number"), btrim(line, lit(WHITESPACE)).alias("content")
        )

    def build_windows(non_blank_lines: Column) -> Column:
        def hash_window(first_line: Column, idx: Column) -> Column:
            contents = [non_blank_lines[idx + k].content for k in range(window_size)]
            return struct(
                xxhash64(*contents).alias("hash"),
                F.hash(*contents).alias("check"),
                _span(
                    first_line.number, non_blank_lines[idx + window_size - 1].number
                ).alias("span"),
            )

        num_windows = greatest(size(non_blank_lines) - window_size + 1, lit(0))
        return transform(F.slice(non_blank_lines, 1, num_windows), hash_window)

    return bind(
        F.filter(transform(lines, index_line), lambda line: line.content != ""),
        build_windows,
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    occurrence = struct("origin", "span")
    duplicate_hashes = (
        windows.groupBy("hash", "check")
        .agg(F.min(occurrence).alias("earliest"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    matched_df = join_per_key(windows, duplicate_hashes, ["hash", "check"], "inner")
    return matched_df.filter(occurrence != col("earliest"))


def _span(first: Column, last: Column) -> Column:
    return struct(first.alias("first"), last.alias("last"))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted and have no nested spans."""

    def has_gap_before(idx: Column) -> Column:
        return coalesce(get(spans, idx).first > get(spans, idx - 1).last + 1, lit(True))

    start_spans = F.filter(spans, lambda _, idx: has_gap_before(idx))
    end_spans = F.filter(spans, lambda _, idx: has_gap_before(idx + 1))
    return zip_with(
        start_spans, end_spans, lambda start, end: _span(start.first, end.last)
    )


def _without(lines: Column, spans: Column) -> Column:
    def slice_between_spans(lines: Column) -> Column:
        starts = array_prepend(transform(spans, lambda span: span.last + 1), 0)
        ends = array_append(spans.first, size(lines))
        return zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )

    return array_join(flatten(bind(lines, slice_between_spans)), "\n")
