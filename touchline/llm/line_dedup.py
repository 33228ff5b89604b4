"""Deduplication of lines and runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

An *n-gram* is one or more consecutive lines. In each window of ``min_lines`` lines, or in the whole document if it
is shorter, the n-gram with the minimum hash is selected as a *fingerprint*, as is every long line. Identical runs
select the same fingerprints, so every repeated run contains one that occurs at least twice. Only fingerprints are
joined across the corpus, and only those that match are extended to runs.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_union,
    btrim,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.llm.frames import (
    let,
    store,
    store_with_cleanup,
    integer_divide,
    with_first_occurrence,
)
from touchline.llm.rows import pack_rows, row_key, unpack_rows, join_edits

# Some writing systems do not use spaces, so a line counts as at least one word per this many characters.
_CHARACTERS_PER_WORD = 10


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    gram_lines: int = 1,
    min_words: int | None = None,
    boilerplate_from: int | None = None,
) -> DataFrame:
    """Remove every run of ``min_lines`` lines or ``min_words`` words that has occurred before, in any document.

    A run is one or more consecutive whole lines. ``min_words`` defaults to ``min_lines``, so it does not matter how
    many lines the words span. Duplicates of a whole document are removed regardless of length, as are all but the
    first occurrence of any line that appears at least ``boilerplate_from`` times.

    Returns each row with its ``text`` cleaned and with ``removed_lines``, the 0-based numbers of the removed
    lines. Documents are ordered by ``doc_id``, with nulls first and ties broken by content. Lines are split on line
    feeds and compared after trimming spaces, tabs and carriage returns. Blank lines are ignored and preserved.
    Null and empty texts are unchanged. Rows that are identical in every column count as one document and get the
    same result. Long texts are not truncated, other columns pass through, and empty input gives empty output.
    """
    min_words = min_lines if min_words is None else min_words
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must be from 1 to min_lines")
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    rows = pack_rows(docs, key=row_key(docs))

    def find_lines_to_remove() -> DataFrame:
        hashed = store(
            rows.select("key", _hash_lines(col("row.text"), min_words).alias("lines")),
            "lines",
        )
        duplicates = _find_repeated_lines(hashed, min_lines, gram_lines, min_words)
        if boilerplate_from is not None:
            duplicates = duplicates.union(
                _find_short_boilerplate(hashed, min_words, boilerplate_from)
            )
        return duplicates.groupBy("key").agg(
            sort_array(collect_set("number")).alias("removed")
        )

    lines_to_remove = store_with_cleanup(
        docs.sparkSession, "repeated-lines", find_lines_to_remove
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), col("removed")
        )
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    text = col("row.text")
    return unpack_rows(
        join_edits(rows, lines_to_remove),
        text=when(col("removed").isNull(), text).otherwise(
            let(split(text, "\n"), rebuild_text)
        ),
        removed_lines=coalesce("removed", array().cast("array<int>")),
    )


def fingerprints(
    hashes: Column, word_counts: Column, min_lines: int, gram_lines: int, min_words: int
) -> Column:
    """Winnow a non-empty array of line ``hashes`` into ``(anchor, fingerprint)`` structs with 1-based anchors."""
    # A run that reaches min_words in fewer than min_lines lines must contain a line with at least this many words.
    long_line_threshold = math.ceil(min_words / max(min_lines - 1, 1))

    def is_long_line(anchor: Column) -> Column:
        return element_at(word_counts, anchor) >= long_line_threshold

    def hash_ngram(anchor: Column) -> Column:
        return xxhash64(
            F.slice(hashes, anchor, when(is_long_line(anchor), 1).otherwise(gram_lines))
        )

    def find_min_positions(ngrams: Column) -> Column:
        window_size = min_lines - gram_lines + 1
        return transform(
            _window_starts(hashes, min_lines),
            lambda start: -array_min(F.slice(ngrams, start, window_size))["at"],
        )

    # Negate positions so that ties between equal hashes go to the rightmost.
    ngrams = transform(
        _window_starts(hashes, gram_lines),
        lambda pos: struct(hash_ngram(pos).alias("hash"), (-pos).alias("at")),
    )
    anchors = array_union(
        let(ngrams, find_min_positions),
        F.filter(_window_starts(hashes, 1), is_long_line),
    )
    return transform(
        anchors,
        lambda anchor: struct(
            anchor.alias("anchor"), hash_ngram(anchor).alias("fingerprint")
        ),
    )


def _find_repeated_lines(
    hashed: DataFrame, min_lines: int, gram_lines: int, min_words: int
) -> DataFrame:
    """Return the document ``key`` and line ``number`` of each line in a run that has occurred before."""
    non_empty = hashed.filter(size("lines") > 0).select(
        "key", "lines.number", "lines.hash", "lines.words"
    )

    doc_fingerprints = fingerprints(
        col("hash"), col("words"), min_lines, gram_lines, min_words
    )
    doc_fingerprints = non_empty.select("key", inline(doc_fingerprints))
    doc_fingerprints = store(
        doc_fingerprints.select("fingerprint", struct("key", "anchor").alias("place")),
        "fingerprints",
    )
    matches = with_first_occurrence(
        doc_fingerprints, "fingerprint", "place", min_rows=2
    ).select("place.*")
    matched_docs = non_empty.join(
        matches.groupBy("key").agg(collect_set("anchor").alias("anchors")), "key"
    )

    runs = matched_docs.select(
        "key", inline(_candidate_extensions(min_lines, min_words))
    )
    runs = store(
        runs.select("run", "numbers", struct("key", "start").alias("place")), "runs"
    )
    first_run_end = struct(
        col("first.key"), (col("first.start") + size("numbers")).alias("start")
    )
    duplicate_runs = with_first_occurrence(runs, "run", "place", min_rows=2).filter(
        col("place") >= first_run_end
    )
    return duplicate_runs.select("place.key", explode("numbers").alias("number"))


def _find_short_boilerplate(
    hashed: DataFrame, min_words: int, boilerplate_from: int
) -> DataFrame:
    """Return ``key`` and ``number`` for frequent lines shorter than ``min_words``, excluding first occurrences."""
    short_lines = hashed.select("key", inline("lines")).filter(col("words") < min_words)
    occurrences = short_lines.select(
        "hash", struct("key", "number").alias("place")
    ).distinct()
    frequent = with_first_occurrence(
        occurrences, "hash", "place", min_rows=boilerplate_from
    )
    return frequent.filter(col("place") > col("first")).select("place.*")


def _candidate_extensions(min_lines: int, min_words: int) -> Column:
    """Extend each matched fingerprint backwards and forwards to every run that is large enough to remove.

    Extensions are compared by hash, which checks an occurrence against all others at once and avoids quadratic
    pairwise extension. A run is skipped if dropping its first line and dropping its last both leave large enough
    runs, since it is the union of those two and each has its own matched fingerprint.
    """
    hashes = col("hash")
    line_numbers = col("number")

    def get_candidate_starts(anchor: Column) -> Column:
        return sequence(greatest(anchor - (min_lines - 1), lit(1)), anchor)

    def meets_min_size(start: Column, width: Column) -> Column:
        word_count = aggregate(
            F.slice("words", start, width), lit(0), lambda acc, x: acc + x
        )
        return (width >= least(lit(min_lines), size(hashes))) | (
            word_count >= min_words
        )

    def build_runs(start: Column) -> Column:
        def is_candidate(width: Column) -> Column:
            return meets_min_size(start, width) & ~(
                meets_min_size(start, width - 1) & meets_min_size(start + 1, width - 1)
            )

        def build_run(width: Column) -> Column:
            run_hash = xxhash64(F.slice(hashes, start, width))
            return struct(
                start.alias("start"),
                run_hash.alias("run"),
                F.slice(line_numbers, start, width).alias("numbers"),
            )

        widths = sequence(lit(1), least(lit(min_lines), size(hashes) - start + 1))
        return transform(F.filter(widths, is_candidate), build_run)

    return flatten(
        transform(
            array_distinct(flatten(transform("anchors", get_candidate_starts))),
            build_runs,
        )
    )


def _hash_lines(text: Column, min_words: int) -> Column:
    """Return the ``number``, ``hash`` and ``words`` of each non-blank line. Word counts are capped at ``min_words``."""

    def summarize_line(line: Column, line_number: Column) -> Column:
        token_count = size(split(line, "[ \t\r]+", min_words))
        estimated_count = least(
            integer_divide(length(line), _CHARACTERS_PER_WORD), lit(min_words)
        ).cast("int")
        word_count = greatest(token_count, estimated_count)
        return struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            word_count.alias("words"),
        )

    lines = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r")))
    return F.filter(
        transform(lines, summarize_line), lambda line: line["hash"] != xxhash64(lit(""))
    )


def _window_starts(hashes: Column, width: int) -> Column:
    """Return the 1-based start of each sliding window of ``width`` lines. A shorter document is a single window."""
    return sequence(lit(1), greatest(size(hashes) - width + 1, lit(1)))
