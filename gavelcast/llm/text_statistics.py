"""Compute text statistics using only Spark built-in functions, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from gavelcast.llm.rows import unpack_rows, row_struct
from gavelcast.llm.words import WORD_PATTERN

SYMBOL_PATTERN = "[#*$%&|<>]"


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace the following counts over the full ``text``. All are 0 for null or empty text.

    - ``n_words`` and ``word_chars``: words and the total code points in them
    - ``n_symbols`` and ``n_capitals``: characters matching :data:`SYMBOL_PATTERN` and uppercase letters
    - ``n_lines`` and ``n_dup_lines``: non-blank lines and those that duplicate an earlier line
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence
    """
    text = coalesce(col("row.text").cast("string"), lit(""))
    words = col("words")
    lines = col("lines")
    # Store each array in its own column so it is not recomputed for every element that references it.
    tokenized_docs = (
        docs.select(row_struct())
        .withColumn("words", regexp_extract_all(text, lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(
                split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
            ),
        )
        .withColumn("windows", _sorted_trigrams(words))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(col("windows")),
    }
    return unpack_rows(
        tokenized_docs, **{name: count.cast("long") for name, count in counts.items()}
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = size(words) - 2
    shifted_words = [
        F.slice(words, start, n_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    ]
    return when(
        n_trigrams > 1,
        sort_array(
            arrays_zip(*shifted_words, sequence(lit(1), n_trigrams).alias("at"))
        ),
    )


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def equals_previous(index: Column) -> Column:
        current = trigrams[index]
        previous = trigrams[index - 1]
        return (
            (current["c"] == previous["c"])
            & (current["b"] == previous["b"])
            & (current["a"] == previous["a"])
        )

    def get_word_positions(index: Column) -> Column:
        return array(
            *(
                trigrams[index - lag]["at"] + offset
                for lag in (0, 1)
                for offset in range(3)
            )
        )

    duplicate_indices = F.filter(
        sequence(lit(1), array_size(trigrams) - 1), equals_previous
    )
    return coalesce(
        array_size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        ),
        lit(0),
    )
