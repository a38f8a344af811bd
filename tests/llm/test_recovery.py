"""Tests that operators that shuffle return the same results when their stages are recomputed."""

import pytest

from gridlens.llm.exact_dedup import mark_copies
from gridlens.llm.jaccard_join import near_duplicate_components
from gridlens.llm.language_model import train_and_score
from gridlens.llm.passage_dedup import remove_repeated_passages
from gridlens.llm.suffix_dedup import remove_repeats
from tests.interruptions import losing_shuffle_output
from tests.llm.corpora import documents, mutate_text, generate_text, collect_rows

OPERATORS = {
    "suffixes": remove_repeats,
    "copies": mark_copies,
    "language model": lambda docs: train_and_score(docs)[1],
    "passages": remove_repeated_passages,
    "near copies": near_duplicate_components,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, name):
    docs = documents(
        spark,
        [
            (n, mutate_text(generate_text(n % 90, 200), n % 180, n % 3))
            for n in range(240)
        ],
    )
    expected = collect_rows(OPERATORS[name](docs))
    with losing_shuffle_output(spark, times=8):
        assert collect_rows(OPERATORS[name](docs)) == expected
