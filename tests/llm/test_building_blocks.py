"""Test the array helpers, text views, message routing and tries against plain Python references."""

import bisect

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlens.llm.arrays import HashTable, factorize_rows, merge_intervals, batch_slices
from gridlens.llm.blocks import Blocks
from gridlens.llm.graphs import label_components, local_connected_components
from gridlens.llm.parcels import MessageRouter, get_address, gather_replies, receive
from gridlens.llm.runtime import materialize, ship_package
from gridlens.llm.texts import Texts, shingles, split_words
from gridlens.llm.trie import EliasFano, Trie
from gridlens.operators.components import connected_components
from gridlens.plans.runs import run_concurrently
from gridlens.sources.scratch import Scratch
from tests.llm.corpora import documents, generate_text, make_shingles, words_of

no_deadline = settings(deadline=None, database=None)
numbers = st.one_of(st.integers(0, 40), st.integers(0, 2**62 - 1))


def columns(rows, width):
    return np.array(rows, np.int64).reshape(-1, width).T


@no_deadline
@given(st.lists(st.tuples(numbers, st.integers(0, 2**40), st.integers(0, 3))))
def test_factorize_rows_assigns_codes_in_sorted_order(rows):
    unique_indices, codes = factorize_rows(*columns(rows, 3))
    assert [rows[i] for i in unique_indices] == sorted(set(rows))
    assert codes.tolist() == [sorted(set(rows)).index(row) for row in rows]


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
def test_merge_intervals_preserves_coverage_without_overlap(rows):
    groups, starts, sizes = columns(rows, 3)
    merged_indices, *merged = merge_intervals(groups, starts, starts + sizes)
    covered = [
        (group, pos) for group, start, end in zip(*merged) for pos in range(start, end)
    ]
    assert covered == sorted(
        {
            (group, pos)
            for group, start, size in rows
            for pos in range(start, start + size)
        }
    )
    assert (merged[1][merged_indices] <= starts).all() and (
        starts + sizes <= merged[2][merged_indices]
    ).all()


def test_batch_slices_cover_each_item_exactly_once():
    assert list(batch_slices(np.array([4, 0, 4, 30, 1, 1]), 8)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(batch_slices(np.array([], int), 8)) == []


@no_deadline
@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_hash_table_lookup_matches_dict(keys, extra_keys):
    expected = {key: i for i, key in enumerate(keys)}
    table = HashTable(np.array(list(expected), np.uint64), np.arange(len(keys)))
    lookup_keys = [*keys, *extra_keys, 0]
    assert table.get(np.array(lookup_keys, np.uint64)).tolist() == [
        expected.get(key, -1) for key in lookup_keys
    ]


@no_deadline
@given(st.lists(st.none() | st.text("aAbÉé\x00 \n\x1c", max_size=40), min_size=1))
def test_word_and_shingle_hashes_are_consistent_and_collision_free(texts):
    words = split_words(Texts.of(pa.array(["skipped", *texts], pa.string())[1:]))
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(words.hashes.tolist(), expected)))
        == len(set(expected))
        == len(set(words.hashes.tolist()))
    )
    hashes, counts = shingles(words, 3)
    hash_sets = [
        set(doc_hashes.tolist())
        for doc_hashes in np.split(hashes, np.cumsum(counts)[:-1])
    ]
    assert [len(hash_set) for hash_set in hash_sets] == [
        len(make_shingles(words_of(text), 3)) for text in texts
    ]
    assert len(set().union(*hash_sets)) == len(
        set().union(*(make_shingles(words_of(text), 3) for text in texts))
    )


def test_removing_ranges_preserves_text_boundaries():
    texts = Texts.of(pa.array(["abc", "", "de", "fgh"]))
    assert texts.without(
        np.array([2, 3, 6]), np.array([3, 5, 7])
    ).to_arrow().to_pylist() == [b"ab", b"", b"", b"fh"]


@pytest.mark.parametrize("fan_out", [3, 5, 23])
def test_replies_preserve_request_order_regardless_of_shuffle_count(spark, fan_out):
    ship_package(spark)
    router = MessageRouter(23, fan_out)

    def make_requests(partition):
        return np.random.default_rng(get_address(partition)).integers(
            0, 1000, 10 * get_address(partition)
        )

    def send_requests(partition):
        messages = router.send(
            make_requests(partition),
            make_requests(partition) % 23,
            get_address(partition),
        )
        assert len(messages) <= fan_out
        return messages

    def double_values(messages):
        requests, senders = receive(messages, np.dtype(int))
        assert (requests % 23 == get_address(messages)).all()
        return router.send(2.0 * requests, senders, get_address(messages), kind=7)

    def check_replies(partition, replies):
        doubled = gather_replies(
            replies, np.dtype(float), make_requests(partition) % 23, kind=7
        )
        return pa.table({"is_right": [(doubled == 2 * make_requests(partition)).all()]})

    address_df = spark.range(23).selectExpr("CAST(id AS INT) AS address")
    result_df = router.deliver(
        router.answer(router.start(address_df, send_requests), double_values),
        address_df,
        check_replies,
        "is_right BOOLEAN",
    )
    assert [row.is_right for row in result_df.collect()] == [True] * 23


@pytest.mark.parametrize(
    "hot", [lambda n: (n, "copy"), lambda n: (7, f"own {n}"), lambda n: (None, "copy")]
)
def test_blocks_stay_balanced_with_skewed_texts_ids_or_rows(spark, hot):
    blocks = Blocks(
        documents(
            spark, [hot(n) if n % 2 else (n, generate_text(n, 1)) for n in range(2000)]
        ),
        block_bytes=20_000,
    )
    sizes = [
        row.n
        for row in blocks.apply(
            lambda block: pa.table({"n": [len(block.ids)]}), "n BIGINT"
        ).collect()
    ]
    assert sum(sizes) == 2000 and max(sizes) < 1.3 * 2000 / blocks.count


def test_concurrent_materialization_restores_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    dfs = run_concurrently(
        spark,
        (lambda n=n: materialize(spark.range(10**n).repartition(2)) for n in range(6)),
    )
    assert [df.count() for df in dfs] == [10**n for n in range(6)] and spark.conf.get(
        config_key
    ) == original_value


def test_local_connected_components_merges_a_shuffled_chain():
    chain = np.random.default_rng(1).permutation(500) + 10
    nodes, roots = local_connected_components(
        np.append(chain[:-1], 3), np.append(chain[1:], 2)
    )
    assert dict(zip(nodes.tolist(), roots.tolist())) == {
        2: 2,
        3: 2,
        **dict.fromkeys(chain.tolist(), 10),
    }


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_edges_are_merged_per_partition_before_contraction(
    spark, monkeypatch, links_per_task
):
    edge_counts = []

    def connected_components_spy(edges_df, scratch):
        edge_counts.append(edges_df.count())
        return connected_components(edges_df, scratch)

    monkeypatch.setattr(
        "gridlens.llm.graphs.connected_components", connected_components_spy
    )
    ship_package(spark)
    pairs_df = spark.range(1600, numPartitions=4).selectExpr(
        "id div 40 AS node", "id % 40 AS neighbour"
    )
    with Scratch(spark) as scratch:
        labels = dict(
            label_components(
                pairs_df.filter("node % 2 = neighbour % 2"), scratch, links_per_task
            ).collect()
        )
    assert (
        labels == {node: labels[node % 2] for node in range(40)}
        and labels[0] != labels[1]
    )
    assert len(edge_counts) == 1 and 4 * 40 <= edge_counts[0] <= 8 * 40


@no_deadline
@given(st.lists(numbers).map(sorted), st.lists(numbers))
def test_elias_fano_supports_random_access_and_successor_queries(values, extra_targets):
    sequence = EliasFano.of(np.array(values, np.int64))
    targets = values + extra_targets
    assert sequence.take(np.arange(len(values))).tolist() == values
    indices, is_equal = sequence.successor(np.array(targets, np.int64))
    assert indices.tolist() == [
        bisect.bisect_left(values, target) for target in targets
    ]
    assert is_equal.tolist() == [target in values for target in targets]


def test_elias_fano_uses_few_bits_per_value():
    values = np.cumsum(np.random.default_rng(1).integers(0, 512, 10_000))
    assert 8 * sum(array.nbytes for array in EliasFano.of(values)) / len(values) < 12


trigrams = st.lists(st.tuples(*[st.integers(0, 4) | st.integers(0, 10**6)] * 3))


@no_deadline
@given(trigrams, trigrams)
def test_trie_finds_exactly_the_stored_ngrams(stored, extra_queries):
    stored, queries = sorted(set(stored)), extra_queries + stored
    indices = Trie.of(columns(stored, 3).T).find(columns(queries, 3).T)
    assert indices.tolist() == [
        stored.index(ngram) if ngram in stored else -1 for ngram in queries
    ]


def test_trie_lookup_uses_memory_mapped_file(tmp_path):
    ngrams = np.unique(np.random.default_rng(1).integers(0, 60, (50_000, 3)), axis=0)
    uri = (tmp_path / "a trie.arrow").as_uri()
    Trie.of(ngrams, level=np.arange(len(ngrams)).astype(np.uint8)).write(uri)
    allocated_before = pa.total_allocated_bytes()
    trie = Trie.open(uri)
    assert pa.total_allocated_bytes() - allocated_before < 1000
    assert (
        trie.values["level"][trie.find(ngrams)] == np.arange(len(ngrams)) % 256
    ).all()
    assert (tmp_path / "a trie.arrow").stat().st_size < 2.5 * len(ngrams)
