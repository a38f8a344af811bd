"""Exact Jaccard self-join of documents on word shingles, using a token-group matrix (Li, Yu and Koudas 2021).

1. Count shingles across the corpus and sort them rarest first. A shingle unique to one document cannot match, so
   documents with too many of them are pruned. Documents with identical shingle sets are deduplicated.
2. Partition the remaining documents by MinHash into size-bounded *groups* of similar documents. Each group stores
   the union of its members' shingles, which is its column of the token-group matrix.
3. A document's overlap with a group's union is an upper bound on its overlap with any member. Compare the document
   with the individual members only if that bound reaches the threshold.
4. The matrix is sparse and is never cross-joined with the documents. Two similar sets must share one of their rarest
   shingles (prefix filtering, Xiao et al. 2008), so the matrix rows for those shingles yield all candidate groups.

To find connected components, each document first queries only one leader group per prefix shingle, which connects a
large cluster of near duplicates in linear work. In a second pass, documents outside a shingle's largest component
query all other groups containing it. No edge between components is missed. Shingles are identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    row_number,
    struct,
)

from gridlens.functions.expressions import aliased_columns
from gridlens.llm.arrays import (
    distinct,
    factorize_rows,
    to_list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_struct_array,
)
from gridlens.llm.blocks import BLOCK_BYTES, Block, Blocks, document_key
from gridlens.llm.corpus import (
    read_corpus_table,
    row_hash,
    unique_column_name,
    text_or_empty,
)
from gridlens.llm.graphs import (
    EDGES_PER_TASK,
    label_components,
    local_connected_components,
)
from gridlens.llm.runtime import materialize
from gridlens.llm.texts import Texts, shingles, split_words
from gridlens.sources.scratch import Scratch

# Approximate limits on the members and shingles per group; exceeding either one splits the group.
GROUP_MEMBERS = 512
GROUP_SHINGLES = 1 << 17

JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 4, 1) + 1)]) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

# ``slot`` is a unique row id, and ``node`` is the slot of the first row in the block with the same shingle set. The
# columns from ``copies`` on apply only to that first row, and only if it can have a match. ``shared`` holds the
# shingles that also occur in other documents, rarest first.
_SHINGLE_SETS_SCHEMA = (
    "doc_id BIGINT, key BIGINT, slot BIGINT, node BIGINT, n_shingles BIGINT,"
    " copies BIGINT, digest BINARY, signature BIGINT, n_shared BIGINT, shared ARRAY<BIGINT>"
)
_EDGES_SCHEMA = "node BIGINT, neighbour BIGINT"
_GROUPS_SCHEMA = (
    "group_id BIGINT,"
    " content STRUCT<nodes: BINARY, copies: BINARY, sizes: BINARY, counts: BINARY, places: BINARY, union: BINARY>,"
    " links ARRAY<STRUCT<node: BIGINT, neighbour: BIGINT>>,"
    " rarest ARRAY<STRUCT<token: BIGINT, node: BIGINT, is_core: BOOLEAN>>"
)

# Number of shingles per dense matrix tile when comparing group members.
_TILE_SIZE = 4096


class _ShingleGroup(NamedTuple):
    """A group of shingle sets. Each member has ``counts`` shingles, stored in ``places`` as indices into ``union``."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    union: np.ndarray

    @classmethod
    def read(cls, content: pa.StructScalar) -> _ShingleGroup:
        return cls(
            *(
                np.frombuffer(
                    content[f].as_py(), np.int32 if f == "places" else np.int64
                )
                for f in cls._fields
            )
        )


def _incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, height: int, start: int, width: int
) -> np.ndarray:
    matrix = np.zeros((height, width), np.float32)
    in_tile = (columns >= start) & (columns < start + width)
    matrix[rows[in_tile], columns[in_tile] - start] = 1
    return matrix


@dataclass(frozen=True)
class _JaccardJoinTasks:
    """Executor-side steps of the join. Shingles are counted by the leading ``census_bits`` bits of their hash."""

    width: int
    percent: int
    census_bits: int

    def _sets(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and hashes of each document's distinct shingles, sorted by row and then hash."""
        hashes, counts = shingles(split_words(block.texts), self.width)
        unique_idx, codes = factorize_rows(hashes)
        pairs = distinct(segment_ids(counts) << 32 | codes)
        return pairs >> 32, hashes[unique_idx][pairs & 0xFFFFFFFF]

    def census_keys(self, block: Block) -> np.ndarray:
        return self._sets(block)[1] >> (64 - self.census_bits)

    def describe(self, block: Block, shingle_counts: pa.Table) -> pa.Table:
        """Build one shingle set row per document.

        Hash prefix collisions overestimate shingle frequencies, which adds work but never loses a match.
        """
        rows, hashes = self._sets(block)
        log_freqs = np.log2(
            block.corpus_counts(hashes >> (64 - self.census_bits), shingle_counts)
        ).astype(np.int8)
        n_docs = len(block.ids)
        sizes = np.bincount(rows, minlength=n_docs)
        shared_sizes = np.bincount(rows[log_freqs > 0], minlength=n_docs)
        can_match = (sizes > 0) & (100 * shared_sizes >= self.percent * sizes)
        rows, hashes, log_freqs = (
            column[can_match[rows]] for column in (rows, hashes, log_freqs)
        )

        digests = np.zeros((2, n_docs), np.uint64)
        np.add.at(digests[0], rows, hashes)
        np.add.at(digests[1], rows, mix64(hashes))
        digests = Texts(
            digests.T.copy().view(np.uint8).ravel(), 16 * np.arange(n_docs + 1)
        ).to_arrow()
        codes = digests.dictionary_encode().indices.to_numpy()
        first_rows = np.where(
            can_match, np.unique(codes, return_index=True)[1][codes], np.arange(n_docs)
        )
        is_canonical = can_match & (first_rows == np.arange(n_docs))

        selected = np.flatnonzero(is_canonical[rows] & (log_freqs > 0))
        selected = selected[
            np.argsort(rows[selected] << 8 | log_freqs[selected], kind="stable")
        ]
        rows, hashes, log_freqs, shared_sizes = (
            rows[selected],
            hashes[selected],
            log_freqs[selected],
            shared_sizes * is_canonical,
        )
        # Compute the MinHash over shingles near the document's median frequency to exclude edits and boilerplate.
        near_median = (
            np.abs(
                log_freqs
                - log_freqs[
                    (lengths_to_offsets(shared_sizes)[:-1] + shared_sizes // 2)[rows]
                ]
            )
            <= 1
        )
        signatures = np.full(n_docs, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(signatures, rows[near_median], hashes[near_median])
        return pa.table(
            {
                "doc_id": block.rows["doc_id"],
                "key": block.rows["key"],
                "slot": (block.address << 32) + np.arange(n_docs),
                "node": (block.address << 32) + first_rows,
                "n_shingles": sizes,
                "copies": np.bincount(first_rows, minlength=n_docs),
                "digest": digests.take(pa.array(np.arange(n_docs), mask=~is_canonical)),
                "signature": signatures.view(np.int64),
                "n_shared": shared_sizes,
                "shared": to_list_array(shared_sizes, hashes.view(np.int64)),
            }
        )

    def search(
        self, queries: _ShingleGroup, group: _ShingleGroup, query_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``queries`` and ``group`` of all similar pairs, restricted to ``query_nodes``."""
        union_idx = np.searchsorted(group.union, queries.union).clip(
            max=len(group.union) - 1
        )
        is_common = group.union[union_idx] == queries.union
        rows = segment_ids(queries.counts)
        is_hit = is_common[queries.places]
        upper_bounds = np.bincount(rows[is_hit], minlength=len(queries.nodes))
        is_candidate = 100 * upper_bounds >= self.percent * np.maximum(
            queries.sizes, group.sizes.min()
        )
        is_candidate &= np.isin(queries.nodes, query_nodes, kind="sort")
        if not is_candidate.any():
            return rows[:0], rows[:0]

        # Only shingles that the group shares with a candidate document become matrix columns.
        is_hit &= is_candidate[rows]
        used, hit_columns = np.unique(
            union_idx[queries.places[is_hit]], return_inverse=True
        )
        width = len(used)
        columns = np.full(len(group.union), -1)
        columns[used] = np.arange(width)
        candidates = (
            np.cumsum(is_candidate)[rows[is_hit]] - 1,
            hit_columns,
            is_candidate.sum(),
        )
        members = (segment_ids(group.counts), columns[group.places], len(group.nodes))
        overlaps = np.zeros((candidates[2], members[2]), np.int64)
        for start in range(0, width, _TILE_SIZE):
            tile = start, min(_TILE_SIZE, width - start)
            overlaps += (
                _incidence_matrix(*candidates, *tile)
                @ _incidence_matrix(*members, *tile).T
            ).astype(np.int64)
        union_sizes = queries.sizes[is_candidate, None] + group.sizes - overlaps
        left, right = np.nonzero(100 * overlaps >= self.percent * union_sizes)
        return np.flatnonzero(is_candidate)[left], right

    def _spanning_links(
        self, queries: _ShingleGroup, group: _ShingleGroup, query_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Reduce the similar pairs to at most one edge per document, preserving connectivity."""
        left, right = self.search(queries, group, query_nodes)
        nodes, roots = local_connected_components(
            queries.nodes[left], group.nodes[right]
        )
        return nodes[nodes != roots], roots[nodes != roots]

    def _rarest(
        self,
        nodes: np.ndarray,
        sizes: np.ndarray,
        counts: np.ndarray,
        tokens: np.ndarray,
    ):
        """Return each set's prefix length and prefix shingles. Any similar set must share one of these shingles.

        For the smaller of two similar sets, the shared shingle also falls within its shorter *core* prefix.
        """
        prefix_lengths = counts + (-sizes * self.percent // 100) + 1
        core_lengths = counts + (-sizes * 2 * self.percent // (100 + self.percent)) + 1
        prefix_tokens = tokens[
            concat_ranges(lengths_to_offsets(counts)[:-1], prefix_lengths)
        ]
        is_core = concat_ranges(0, prefix_lengths) < np.repeat(
            core_lengths, prefix_lengths
        )
        return prefix_lengths, to_struct_array(
            token=prefix_tokens, node=np.repeat(nodes, prefix_lengths), is_core=is_core
        )

    def form_groups(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute each group's shingle union, intra-group edges and prefix shingles."""
        for batch in batches:
            *scalar_columns, shared = batch["members"].flatten().flatten()
            nodes, copies, sizes, tokens = (
                column.to_numpy() for column in (*scalar_columns, shared.flatten())
            )
            counts = shared.value_lengths().to_numpy().astype(np.int64)
            group_offsets = lengths_to_offsets(
                batch["members"].value_lengths().to_numpy()
            )
            token_offsets = lengths_to_offsets(counts)
            groups, edges = [], []
            for start, end in zip(group_offsets, group_offsets[1:]):
                union, union_idx = np.unique(
                    tokens[token_offsets[start] : token_offsets[end]],
                    return_inverse=True,
                )
                members = (
                    column[start:end] for column in (nodes, copies, sizes, counts)
                )
                group = _ShingleGroup(*members, union_idx.astype(np.int32), union)
                groups.append([array.tobytes() for array in group])
                edges.append(
                    self._spanning_links(group, group, group.nodes)
                    if end - start > 1
                    else [nodes[:0]] * 2
                )
            sources, neighbours = map(np.concatenate, zip(*edges))
            prefix_lengths, prefixes = self._rarest(nodes, sizes, counts, tokens)
            columns = {
                "group_id": batch["group_id"],
                "content": to_struct_array(
                    **dict(zip(_ShingleGroup._fields, map(pa.array, zip(*groups))))
                ),
                "links": to_list_array(
                    [len(src) for src, _ in edges],
                    to_struct_array(node=sources, neighbour=neighbours),
                ),
                "rarest": to_list_array(
                    np.add.reduceat(prefix_lengths, group_offsets[:-1]), prefixes
                ),
            }
            yield pa.record_batch(columns)

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                self._spanning_links(
                    _ShingleGroup.read(queries),
                    _ShingleGroup.read(group),
                    query_nodes.values.to_numpy(),
                )
                for query_nodes, queries, group in zip(*batch.columns)
            ]
            yield pa.record_batch(
                [np.concatenate(endpoints) for endpoints in zip(*edges)],
                ["node", "neighbour"],
            )

    def count_links(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """For each member of a pair's first group, count similar documents in the second, including duplicates."""
        for batch in batches:
            counts = []
            for queries, group in (
                map(_ShingleGroup.read, pair) for pair in zip(*batch.columns)
            ):
                left, right = self.search(queries, group, queries.nodes)
                counts.append(
                    [
                        queries.nodes,
                        np.bincount(
                            left, group.copies[right], len(queries.nodes)
                        ).astype(int),
                    ]
                )
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*counts)],
                ["first_node", "similar"],
            )


def _assign_group_members(
    shingle_sets: DataFrame,
    distinct_sets: DataFrame,
    scratch: Scratch,
    group_members: int,
) -> DataFrame:
    """Collect the ``members`` of each group, salting skewed MinHash signatures to split them into several groups."""
    split_counts = distinct_sets.groupBy("signature").agg(
        ceil(
            greatest(count("*") / group_members, F.sum("n_shared") / GROUP_SHINGLES)
        ).alias("parts")
    )
    assignments = distinct_sets.join(
        materialize(split_counts.filter("parts > 1"), scratch), "signature", "left"
    ).selectExpr(
        "first_node AS node",
        "copies",
        "xxhash64(signature, pmod(xxhash64(digest), parts)) AS group_id",
    )
    return (
        shingle_sets.drop("copies")
        .join(assignments, "node")
        .groupBy("group_id")
        .agg(
            collect_list(struct("node", "copies", "n_shingles", "shared")).alias(
                "members"
            )
        )
    )


def _cross_component_candidates(
    cells: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find nodes in group ``one`` that share a prefix shingle with a member of ``other`` in a different component.

    At least one node of each such pair is outside the shingle's largest component, so only those nodes need to query.
    """
    labelled = cells.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    multi_component_tokens = (
        labelled.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            *aliased_columns(
                largest="max(struct(count, component)).component", components="count(*)"
            )
        )
        .filter("components > 1")
    )
    by_group = (
        labelled.join(materialize(multi_component_tokens, scratch), "token")
        .groupBy("token", "group_id")
        .agg(
            *aliased_columns(
                is_core="any(is_core)",
                sole_component="if(min(component) = max(component), min(component), NULL)",
                outsiders="collect_list(node) FILTER (WHERE component <> largest)",
            )
        )
    )
    other_groups = by_group.selectExpr(
        "token", "struct(group_id, is_core, sole_component) AS other"
    )
    return (
        by_group.filter("size(outsiders) > 0")
        .join(other_groups, "token")
        .filter("group_id <> other.group_id AND (is_core OR other.is_core)")
        .filter("(sole_component = other.sole_component) IS NOT TRUE")
        .groupBy(*aliased_columns(one="group_id", other="other.group_id"))
        .agg(
            *aliased_columns(asking="array_distinct(flatten(collect_list(outsiders)))")
        )
    )


class _TokenGroupMatrix:
    """Grouped shingle sets and the token-group matrix cells for prefix shingles that occur in multiple groups."""

    def __init__(
        self,
        shingle_sets: DataFrame,
        tasks: _JaccardJoinTasks,
        scratch: Scratch,
        group_members: int,
    ):
        self._join, self._scratch = tasks, scratch
        aggregates = aliased_columns(first_node="min(node)", copies="sum(copies)")
        distinct_sets = materialize(
            shingle_sets.groupBy("digest", "signature", "n_shared").agg(*aggregates),
            scratch,
        )
        self._equal_sets = shingle_sets.join(distinct_sets, "digest").select(
            "node", "first_node"
        )
        members = _assign_group_members(
            shingle_sets, distinct_sets, scratch, group_members
        )
        self._groups = materialize(
            members.mapInArrow(tasks.form_groups, _GROUPS_SCHEMA), scratch
        )

        cells = self._groups.select("group_id", inline("rarest"))
        leaders = cells.groupBy("token").agg(
            *aliased_columns(
                leader="min(group_id) FILTER (WHERE is_core)",
                is_shared="min(group_id) < max(group_id)",
            )
        )
        leaders = materialize(
            leaders.filter("is_shared AND leader IS NOT NULL").drop("is_shared"),
            scratch,
        )
        self._cells = materialize(cells.join(leaders, "token"), scratch)

    def _contents(self, pairs: DataFrame) -> DataFrame:
        """Replace the group ids ``one`` and ``other`` with the group contents, appended as the last two columns."""
        for side in ("one", "other"):
            pairs = pairs.join(
                self._groups.selectExpr(
                    f"group_id AS {side}", f"content AS {side}_content"
                ),
                side,
            )
        return pairs.drop("one", "other")

    def components(self, links_per_task: int) -> DataFrame:
        """Return the ``component`` of every node with at least one edge."""
        non_leader_cells = self._cells.filter("group_id <> leader")
        leader_pairs = non_leader_cells.groupBy(
            *aliased_columns(one="group_id", other="leader")
        ).agg(*aliased_columns(asking="collect_set(node)"))
        local_edges = self._groups.select(inline("links")).union(
            self._equal_sets.filter("node <> first_node")
        )
        edges = materialize(
            self._contents(leader_pairs)
            .mapInArrow(self._join.link, _EDGES_SCHEMA)
            .union(local_edges),
            self._scratch,
        )
        components = label_components(edges, self._scratch, links_per_task)

        candidates = _cross_component_candidates(
            non_leader_cells, components, self._scratch
        )
        new_edges = materialize(
            self._contents(candidates).mapInArrow(self._join.link, _EDGES_SCHEMA),
            self._scratch,
        )
        if new_edges.isEmpty():
            return components
        return label_components(edges.union(new_edges), self._scratch, links_per_task)

    def link_counts(self) -> DataFrame:
        """Return the number of similar documents (``n_links``) for every node that can have a match."""
        cells = self._cells.groupBy("token", "group_id").agg(
            *aliased_columns(is_core="any(is_core)")
        )
        core_cells = cells.filter("is_core").selectExpr("token", "group_id AS other")
        pairs = cells.join(core_cells, "token").selectExpr("group_id AS one", "other")
        self_pairs = self._groups.select("group_id", "group_id")
        symmetric_pairs = (
            pairs.union(pairs.select("other", "one")).union(self_pairs).distinct()
        )
        counts = self._contents(symmetric_pairs).mapInArrow(
            self._join.count_links, "first_node BIGINT, similar BIGINT"
        )
        return self._equal_sets.join(
            counts.groupBy("first_node").agg(
                *aliased_columns(n_links="sum(similar) - 1")
            ),
            "first_node",
        )


def near_duplicate_components(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    *,
    count_links: bool = False,
    block_bytes: int = BLOCK_BYTES,
    group_members: int = GROUP_MEMBERS,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Find connected components of documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``key`` (see ``document_key``), ``n_shingles``, ``component_id`` (the
    smallest id in the component), ``component_size``, and ``kept`` (true for exactly one row per component). Text is
    split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words`` yields one shingle; a null
    text or one without words has no shingles and no matches. Duplicate rows match like any other identical documents.
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored, and empty input
    returns no rows.

    ``count_links`` adds each row's exact match count as ``n_links``. This compares all pairs without materializing
    them, so the runtime is quadratic in the size of the largest cluster of distinct near duplicates.
    """
    if not (0 < percent <= 100 and shingle_words > 0):
        raise ValueError(
            "percent must be between 1 and 100, and shingle_words positive"
        )
    blocks = Blocks(docs, block_bytes)
    tasks = _JaccardJoinTasks(
        shingle_words, percent, census_bits=blocks.total_bytes.bit_length() + 4
    )
    with Scratch(docs.sparkSession) as scratch:
        shingle_sets = materialize(
            blocks.deliver(
                blocks.census(tasks.census_keys), tasks.describe, _SHINGLE_SETS_SCHEMA
            ),
            scratch,
        )
        matrix = _TokenGroupMatrix(
            shingle_sets.filter("n_shared > 0"), tasks, scratch, group_members
        )
        labelled = shingle_sets.join(
            matrix.components(links_per_task), "node", "left"
        ).selectExpr(
            "doc_id",
            "key",
            "slot",
            "node",
            "n_shingles",
            "coalesce(component, node) AS component",
        )
        if count_links:
            labelled = labelled.join(matrix.link_counts(), "node", "left").fillna(
                0, ["n_links"]
            )
        labelled = materialize(labelled)
    representatives = labelled.groupBy("component").agg(
        expr("min(struct(doc_id IS NULL AS is_nameless, doc_id, key, slot)) AS winner"),
        count("*").alias("size"),
    )
    return labelled.join(
        materialize(representatives.filter("size > 1")), "component", "left"
    ).selectExpr(
        "doc_id",
        "key",
        "n_shingles",
        "if(winner IS NULL, doc_id, winner.doc_id) AS component_id",
        "coalesce(size, 1) AS component_size",
        "coalesce(slot = winner.slot, true) AS kept",
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate component, with all its columns unchanged.

    Rows without words never match, so they are all retained, even exact duplicates.
    """
    key_col, tiebreak_col, rank_col = (
        unique_column_name(docs, name) for name in ("identity", "tie", "place")
    )
    representatives = near_duplicate_components(docs, percent, shingle_words).filter(
        "kept AND n_shingles > 0"
    )
    has_words = text_or_empty().rlike(r"[^\x20\x09-\x0D]")
    join_key = struct(
        document_key().alias("key"), col("doc_id").cast("long").alias("doc_id")
    )
    # Spark also applies the top-1 filter per key before the shuffle, so heavily duplicated rows do not cause skew.
    return (
        docs.filter(has_words)
        .select("*", join_key.alias(key_col), row_hash().alias(tiebreak_col))
        .withColumn(
            rank_col,
            row_number().over(Window.partitionBy(key_col).orderBy(tiebreak_col)),
        )
        .filter(col(rank_col) == 1)
        .join(
            representatives.select(struct("key", "doc_id").alias(key_col)),
            key_col,
            "left_semi",
        )
        .drop(key_col, tiebreak_col, rank_col)
        .union(docs.filter(~has_words))
    )


def query_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id among its direct and transitive near duplicates."""
    return near_duplicate_components(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )
