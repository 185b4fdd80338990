"""Deduplicate runs of lines by winnowing, using only DataFrame operations.

A seed is an n-gram of consecutive lines. In every window of `min_lines` lines, the seed with the
minimum hash is selected as a fingerprint (Schleimer, Wilkerson and Aiken, 2003). Identical windows
select identical fingerprints, so no duplicate of that length can be missed. A shorter run that
has enough words, or covers a whole text, is fingerprinted directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import named_columns
from millrace.llm.documents import KEY, key_columns, with_results
from millrace.llm.tasks import store
from millrace.operators.joins import skew_safe_join

_TRIMMED_LINE = r"btrim(line, ' \t\u000B\u000C\r')"


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, seed_lines: int = 2, min_words: int = 50
) -> DataFrame:
    """Remove from `text` every run of `min_lines` or more lines that also starts at an earlier position.

    A shorter duplicate run is also removed if it has `min_words` or more words, split on ASCII
    whitespace, as is a text of any length that has the same lines as an earlier text.

    Earlier means in an earlier document or on an earlier line of the same one. Lines are trimmed and
    compared by 64-bit hashes. Blank lines neither count towards nor interrupt a run, and are removed
    with it if they fall inside it. `removed_lines` lists the zero-based numbers of the removed lines,
    and `n_lines_removed` counts them.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. See
    `documents` for document ordering, duplicate rows and other edge cases.
    """
    removed_lines = (
        find_repeated_line_ranges(docs, min_lines, seed_lines, min_words)
        .selectExpr(*KEY, "explode(sequence(first_line, last_line)) AS line")
        .groupBy(*KEY)
        .agg(*named_columns(lines="sort_array(collect_set(line))"))
    )

    def build_outputs(result: Column) -> dict[str, Column]:
        line_numbers = F.coalesce(result["lines"], F.array().cast("array<int>"))
        text = F.when(result.isNull(), F.col("text")).otherwise(
            _remove_lines(F.col("text"), line_numbers)
        )
        return {
            "text": text,
            "n_lines_removed": F.size(line_numbers).cast("long"),
            "removed_lines": line_numbers,
        }

    return with_results(docs, store(removed_lines), build_outputs)


def find_repeated_line_ranges(
    docs: DataFrame, min_lines: int, seed_lines: int, min_words: int = 50
) -> DataFrame:
    """Return the `first_line` and `last_line` of every window that duplicates an earlier one.

    Windows have `min_lines` lines or come from `_find_short_runs`, and overlapping windows cover
    longer runs. Each occurrence is joined only to the first one with the same fingerprint and
    extension, never pairwise, so a run shared by a third of all documents costs no more per copy
    than a rare one.
    """
    if not 1 <= seed_lines <= min_lines:
        raise ValueError("seed_lines must lie between 1 and min_lines")
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    lines = store(_hash_lines(docs, min_words))
    extended = _extend_seeds(
        _shared(_select_fingerprints(lines, min_lines, seed_lines)), min_lines
    )
    windows = store(
        extended.unionByName(_shared(_find_short_runs(lines, min_lines, min_words)))
    )

    join_keys = ["fingerprint", "extension"]
    position = "struct(doc, variant, first_line)"
    first_occurrences = windows.groupBy(*join_keys).agg(
        *named_columns(earliest=f"min({position})", copies="count(*)")
    )
    duplicates = skew_safe_join(
        windows, first_occurrences.filter("copies > 1"), join_keys
    ).filter(f"{position} > earliest")
    return duplicates.select(*KEY, "first_line", "last_line")


def _hash_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the line numbers, hashes and word counts (capped at `min_words`) of each document's non-blank lines."""
    lines = rf"""filter(
        transform(split(text, '\n'), (line, number) -> struct(
            number, xxhash64({_TRIMMED_LINE}) AS hash, size(split({_TRIMMED_LINE}, '\\s+', {min_words})) AS words)),
        line -> line.hash != xxhash64(''))"""
    hashed = docs.select(*key_columns(), *named_columns(lines=lines))
    return hashed.selectExpr(
        *KEY, "lines.number AS numbers", "lines.hash AS hashes", "lines.words AS words"
    )


def _shared(positions: DataFrame) -> DataFrame:
    """Keep the positions whose fingerprint occurs more than once."""
    duplicate_fingerprints = (
        positions.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    return skew_safe_join(positions, duplicate_fingerprints, ["fingerprint"])


def _find_short_runs(lines: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Find runs of fewer than `min_lines` lines that have at least `min_words` words or cover a whole text."""
    runs = f"""flatten(transform(sequence(1, least({min_lines - 1}, size(hashes))), width -> transform(
        filter(sequence(1, size(hashes) - width + 1), start -> width = size(hashes)
            OR aggregate(slice(words, start, width), 0L, (total, more) -> total + more) >= {min_words}),
        start -> struct(
            xxhash64(slice(hashes, start, width)) AS fingerprint,
            bigint(width) AS extension,
            element_at(numbers, start) AS first_line,
            element_at(numbers, start + width - 1) AS last_line))))"""
    return lines.filter(f"least({min_lines - 1}, size(hashes)) > 0").selectExpr(
        *KEY, f"inline({runs})"
    )


def _select_fingerprints(
    lines: DataFrame, min_lines: int, seed_lines: int
) -> DataFrame:
    """Select seeds by winnowing, each with the surrounding lines that a window containing it can cover."""
    context_lines = min_lines - seed_lines
    seed_hash = f"xxhash64(slice(hashes, place, {seed_lines}))"
    min_positions = f"""transform(sequence(1, size(hashes) - {min_lines - 1}), start ->
        array_min(transform(sequence(start, start + {context_lines}), place -> struct({seed_hash}, place))).place)"""
    context_slice = f"greatest(place - {context_lines}, 1), least(place - 1, {context_lines}) + {min_lines}"
    return lines.filter(f"size(hashes) >= {min_lines}").selectExpr(
        *KEY,
        f"""inline(transform(array_distinct({min_positions}), place -> struct(
            {seed_hash} AS fingerprint,
            slice(hashes, {context_slice}) AS near_hashes,
            slice(numbers, {context_slice}) AS near_numbers)))""",
    )


def _extend_seeds(positions: DataFrame, min_lines: int) -> DataFrame:
    """Extend each seed to every window of `min_lines` lines in its text that contains it."""
    return positions.selectExpr(
        *KEY,
        "fingerprint",
        f"""inline(transform(sequence(1, size(near_hashes) - {min_lines - 1}), start -> struct(
            xxhash64(slice(near_hashes, start, {min_lines})) AS extension,
            element_at(near_numbers, start) AS first_line,
            element_at(near_numbers, start + {min_lines - 1}) AS last_line)))""",
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda i: lines[i]), "\n")

    # Pass the split text as a lambda argument so that it is split once rather than once per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
