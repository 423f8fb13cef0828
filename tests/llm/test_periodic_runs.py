"""Test periodic run detection against an exhaustive search over all periods."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftally.llm import queries
from rooftally.llm.basic_factors import find_runs
from rooftally.llm.periodic_runs import collapse_runs, longest_run
from tests.llm.brute_force import remove_runs, build_run_report_row, find_periodic_runs
from tests.llm.corpus import (
    sort_nulls_first,
    get_executed_plan,
    prose,
    read_rows,
    collect_sorted_tuples,
    words,
)


def found(symbols, min_length=2) -> list[tuple]:
    return list(
        zip(
            *(
                array.tolist()
                for array in find_runs(np.array(symbols, np.int64), min_length)
            )
        )
    )


def brute_force_runs(symbols) -> list[tuple]:
    def has_period(start, end, period):
        return (
            0 <= start
            and end <= len(symbols)
            and symbols[start : end - period] == symbols[start + period : end]
        )

    runs = []
    for start in range(len(symbols)):
        for end in range(start + 1, len(symbols) + 1):
            period = next(
                period
                for period in range(1, end - start + 1)
                if has_period(start, end, period)
            )
            is_extendable = has_period(start - 1, end, period) or has_period(
                start, end + 1, period
            )
            if end - start >= 2 * period and not is_extendable:
                runs.append((start, end - start, period))
    return runs


def fibonacci_word(length: int) -> list[int]:
    previous, word = [0], [0, 1]
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


def test_runs_match_brute_force_for_all_short_binary_sequences():
    for length in range(12):
        for symbols in product(range(2), repeat=length):
            assert (
                found(symbols)
                == find_periodic_runs(symbols, 2)
                == brute_force_runs(symbols)
            )


repetitive_sequences = st.recursive(
    st.lists(st.integers(0, 2), min_size=1, max_size=4),
    lambda children: st.builds(
        lambda parts, repeats: sum(parts, []) * repeats,
        st.lists(children, max_size=3),
        st.integers(1, 6),
    ),
    max_leaves=6,
)


@settings(max_examples=400, deadline=None)
@given(st.lists(repetitive_sequences, max_size=5), st.integers(2, 14))
def test_runs_match_reference_for_nested_repeats(parts, min_length):
    symbols = sum(parts, [])
    assert found(symbols, min_length) == find_periodic_runs(symbols, min_length)


@pytest.mark.parametrize(
    "symbols",
    [
        fibonacci_word(5000),
        [bin(number).count("1") % 2 for number in range(4096)],
        [0, 1] * 300 + [0] + [0, 1] * 200 + [0],
        ([0] * 70 + [1]) * 9 + [0] * 200,
        [0] * 100_000,
    ],
    ids=[
        "fibonacci",
        "thue_morse",
        "pyramid_of_squares",
        "runs_within_a_run",
        "one_word",
    ],
)
def test_finds_runs_in_highly_repetitive_sequences(symbols):
    assert found(symbols) == (
        find_periodic_runs(symbols, 2) if any(symbols) else [(0, len(symbols), 1)]
    )


def test_report_matches_reference(spark, corpus_dir):
    expected = [
        build_run_report_row(row["doc_id"], words(row["text"]))
        for row in read_rows(corpus_dir, "documents")
    ]
    report_df = queries.summarize_periodic_runs(
        queries.read_table(spark, corpus_dir, "documents")
    )
    assert collect_sorted_tuples(report_df) == sort_nulls_first(expected)
    assert (
        "Exchange" not in get_executed_plan(report_df)
        and get_executed_plan(report_df).count("ArrowEvalPython") == 1
    )


def test_collapse_keeps_one_period_and_preserves_whitespace(spark):
    texts = [
        " Intro.\n\n" + "buy  now " * 7 + "buy\nthe end\n",
        "a " * 11,
        "a " * 12,
        "x y " * 3,
        "x y " * 3,
    ]
    docs_df = spark.createDataFrame(
        enumerate(texts), "doc_id long, text string"
    ).coalesce(1)
    assert collect_sorted_tuples(
        collapse_runs(docs_df).select("doc_id", "collapsed", "n_dropped")
    ) == [
        (0, " Intro.\n\nbuy  now the end\n", 13),
        (1, texts[1], 0),
        (2, "a ", 11),
        (3, texts[3], 0),
        (4, texts[4], 0),
    ]


def test_finds_run_at_end_of_very_long_text(spark):
    repeated_tokens = words(prose(1, 30_000))
    tokens = words(prose(0, 200_000)) + repeated_tokens * 2 + repeated_tokens[:7]
    row = collapse_runs(
        spark.createDataFrame([(" ".join(tokens),)], "text string")
    ).first()
    assert list(map(tuple, row.runs)) == [(200_000, 60_007, 30_000)]
    assert words(row.collapsed) == remove_runs(tokens, row.runs)


def test_longest_run_returns_first_run_on_tie(spark):
    docs_df = spark.createDataFrame(
        [("x " + "a b " * 6 + "c " * 12,), (None,)], "text string"
    )
    assert collect_sorted_tuples(
        collapse_runs(docs_df).select(longest_run("runs"))
    ) == [(None,), ((1, 12, 2),)]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(None, "a " * 20, "old", 1, 2)] * 2 + [(1, None, None, None, None)]
    collapsed_df = collapse_runs(
        spark.createDataFrame(
            rows, "id long, body string, RUNS string, row int, found int"
        ),
        text="body",
    )
    assert collapsed_df.columns == [
        "id",
        "body",
        "row",
        "found",
        "n_words",
        "n_dropped",
        "runs",
        "collapsed",
    ]
    assert collect_sorted_tuples(collapsed_df.drop("body")) == [
        (None, 1, 2, 20, 19, [(0, 20, 1)], "a ")
    ] * 2 + [(1, None, None, 0, 0, [], "")]
