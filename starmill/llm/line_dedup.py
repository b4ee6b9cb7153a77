"""Delete runs of lines that occur earlier in the corpus, using built-in functions only.

Winnowing (Schleimer et al., 2003) picks the smallest hash in every window of consecutive line
n-grams. Equal runs pick the same one, so only the positions whose fingerprint occurs twice need a
closer look. Those are never paired with each other: each is extended both ways into the runs that
hold it, and is compared with the earliest position that extends in the same way. A run that a third
of all documents share thus costs one row for each of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    btrim,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    get,
    greatest,
    inline,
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

from starmill.llm.frames import (
    get_keyed_texts,
    evaluate_once,
    settle,
    join_document_results,
)
from starmill.llm.words import WHITE_SPACE
from starmill.operators.joins import lookup


def remove_repeated_lines(
    documents: DataFrame,
    min_run: int = 3,
    gram_lines: int = 2,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Delete every run of `min_run` or more lines that also starts earlier in the corpus.

    Earlier means in a document with a smaller integer id, or higher up in the same one. Lines are
    compared without the white space around them. Blank lines do not count, and go only if they lie
    inside a deleted run. `gram_lines`, the lines in a fingerprint, changes only the cost.

    Every row is returned, with the rest of its text, `removed_runs` (first and last line of each,
    counted from 1) and `n_removed_lines`. A text that loses all its lines becomes empty. Rows with
    a null id or text pass unchanged. Rows with equal id and text are one document and get one
    result; different texts under one id are ordered by their hash.
    """
    if not 1 <= gram_lines <= min_run:
        raise ValueError("gram_lines must lie between 1 and min_run")
    return _remove_duplicate_runs(documents, [(min_run, gram_lines)], id_col, text_col)


def remove_all_repeated_lines(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Delete every line that occurs earlier in the corpus, alone or in a run of any length.

    A blank line goes if the lines around it also follow each other earlier. All else is as in
    `remove_repeated_lines`, which suits texts whose short lines must stay, such as source code.
    """
    return _remove_duplicate_runs(documents, [(1, 1), (2, 1)], id_col, text_col)


def _remove_duplicate_runs(
    documents: DataFrame, searches: list[tuple[int, int]], id_col: str, text_col: str
) -> DataFrame:
    """Delete what any of the `searches`, each a `min_run` and its `gram_lines`, finds.

    Their runs may differ in length by one line at most, so that none lies strictly inside another.
    """
    lines = settle(_hash_lines(get_keyed_texts(documents, id_col, text_col)))
    extended = (
        _extend_matches(_filter_shared_fingerprints(_winnow(lines, run, gram)), run)
        for run, gram in searches
    )
    runs = _find_duplicate_runs(reduce(DataFrame.union, extended))

    def shortened(found: Column) -> Column:
        text = col(text_col).cast("string")
        removed = coalesce(found["runs"], array())
        count = aggregate(
            removed, lit(0), lambda n, run: n + run["last"] - run["first"] + 1
        )
        return struct(
            when(found.isNull(), text)
            .otherwise(_remove_line_ranges(text, found["runs"]))
            .alias(text_col),
            removed.alias("removed_runs"),
            count.cast("long").alias("n_removed_lines"),
        )

    return join_document_results(documents, runs, id_col, text_col, shortened)


def _hash_lines(texts: DataFrame) -> DataFrame:
    """The `hashes` and `numbers` of each document's lines that are not blank."""
    hashed = transform(
        split("text", "\n"),
        lambda line, index: struct(
            xxhash64(btrim(line, lit(WHITE_SPACE))).alias("hash"),
            (index + 1).alias("number"),
        ),
    )
    lines = F.filter(hashed, lambda line: line["hash"] != xxhash64(lit("")))
    return texts.withColumn("lines", lines).selectExpr(
        "doc", "variant", "lines.hash AS hashes", "lines.number AS numbers"
    )


def _winnow(lines: DataFrame, min_run: int, gram_lines: int) -> DataFrame:
    """A row for each window minimum: its `fingerprint`, and the lines that a run can reach."""
    reach = min_run - gram_lines

    def gram(at: Column) -> Column:
        return xxhash64(F.slice("hashes", at, gram_lines))

    def minimum(start: Column) -> Column:
        window = transform(
            sequence(start, start + reach),
            lambda at: struct(gram(at).alias("hash"), at.alias("at")),
        )
        return array_min(window)["at"]

    def position(at: Column) -> Column:
        first = greatest(at - reach, lit(1))
        length = at + min_run - first
        around = (
            F.slice(name, first, length).alias(name) for name in ("hashes", "numbers")
        )
        return struct(gram(at).alias("fingerprint"), *around)

    starts = sequence(lit(1), size("hashes") - min_run + 1)
    minima = array_distinct(transform(starts, minimum))
    return lines.filter(size("hashes") >= min_run).select(
        "doc", "variant", inline(transform(minima, position))
    )


def _filter_shared_fingerprints(positions: DataFrame) -> DataFrame:
    shared = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    return lookup(positions, shared, "fingerprint")


def _extend_matches(positions: DataFrame, min_run: int) -> DataFrame:
    """Grow each match backwards and forwards to `min_run` lines, in every way that it can."""

    def run(start: Column) -> Column:
        return struct(
            xxhash64(F.slice("hashes", start, min_run)).alias("extension"),
            element_at("numbers", start).alias("first"),
            element_at("numbers", start + min_run - 1).alias("last"),
        )

    starts = sequence(lit(1), size("hashes") - min_run + 1)
    return positions.select(
        "doc", "variant", "fingerprint", inline(transform(starts, run))
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Per document, the longest `runs` that its repeats of earlier runs chain into."""
    key = ["fingerprint", "extension"]
    place = struct("doc", "variant", "first")
    originals = runs.groupBy(*key).agg(F.min(place).alias("original"))
    repeats = lookup(runs, originals, key).filter(place > col("original"))
    listed = repeats.groupBy("doc", "variant").agg(
        sort_array(collect_set(struct("first", "last"))).alias("runs")
    )
    return listed.selectExpr(
        "doc",
        "variant",
        """zip_with(
            filter(runs, (run, i) -> coalesce(run.first > get(runs, i - 1).last + 1, true)),
            filter(runs, (run, i) -> coalesce(get(runs, i + 1).first > run.last + 1, true)),
            (opening, closing) -> named_struct('first', opening.first, 'last', closing.last)
        ) AS runs""",
    )


def _remove_line_ranges(text: Column, runs: Column) -> Column:
    def gaps(lines: Column) -> Column:
        def before(index: Column) -> Column:
            first = coalesce(get(runs, index - 1)["last"], lit(0)) + 1
            end = coalesce(get(runs, index)["first"], size(lines) + 1)
            return F.slice(lines, first, end - first)

        return flatten(transform(sequence(lit(0), size(runs)), before))

    return array_join(evaluate_once(split(text, "\n"), gaps), "\n")
