"""Find and cluster near-duplicates by the exact Jaccard similarity of their word shingles.

The search uses a token-group matrix (Li, Yu and Koudas, 2021), where a token is the 64-bit hash of
a shingle. Similar sets are partitioned into small groups, each stored with the union of its tokens.
A set's overlap with that union is an upper bound on its overlap with any member, so the members are
compared only if this bound can reach the threshold.

Three optimizations keep the cost proportional to the corpus size without missing any match:

- Documents with too many unique tokens cannot match anything and are pruned up front.
- Prefix filtering: a set finds candidate groups only through its rarest tokens, at least one of
  which any match must share. Boilerplate therefore generates no candidates.
- When only components are needed, a first pass checks one group per token, which connects large
  clusters of near-duplicates. A second pass checks all groups not yet connected to the set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartmill.llm import arrays
from chartmill.llm.frames import (
    with_arrow_columns,
    materialize_with_cleanup,
    unwrap_struct,
    wrap_in_struct,
)
from chartmill.llm.memory import iter_with_shared_heap
from chartmill.operators.graphs import connected_components
from chartmill.operators.joins import lookup
from chartmill.scratch import materialize
from chartmill.session import apply_runtime_settings

# Approximate upper limits on the number of sets and tokens in a group of similar sets.
MAX_GROUP_SETS = 64
MAX_GROUP_TOKENS = 2**16

_ROW_KEY = ["doc_id", "text_hash"]
_SETS_SCHEMA = pa.schema({"size": pa.int64(), "tokens": pa.list_(pa.int64())})
_LINKS_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})
_PAIRS_SCHEMA = pa.schema(
    dict.fromkeys(["class_a", "class_b", "n_shared", "n_union"], pa.int64())
)


class SimilarPairs(NamedTuple):
    """The result of a similarity join, with identical texts collapsed into one class.

    Attributes:
        members: Each row's `doc_id`, `n_shingles` and `class_id` (the minimum id with its text).
        pairs: Each match as `class_a` < `class_b`, with the set sizes `n_shared` and `n_union`.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return `members` with `n_links`, the number of other rows that each row matches."""
        class_sizes = (
            self.members.where("class_id IS NOT NULL").groupBy("class_id").count()
        )
        edges = self.pairs.selectExpr(
            "stack(2, class_a, class_b, class_b, class_a) (own, class_id)"
        )
        neighbor_sizes = lookup(edges, class_sizes, ["class_id"], "inner").select(
            "own", "count"
        )
        match_counts = class_sizes.selectExpr("class_id", "count - 1 AS rows").union(
            neighbor_sizes
        )
        totals = match_counts.groupBy("class_id").agg(F.sum("rows").alias("n_links"))
        return lookup(self.members, totals, ["class_id"]).fillna({"n_links": 0})


class Matches(NamedTuple):
    """A query's component, with the component, intersection size and union size of each match."""

    ours: int
    theirs: np.ndarray
    n_shared: np.ndarray
    n_union: np.ndarray


def find_pairs(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> SimilarPairs:
    """Find all similar pairs of distinct texts. See `find_components` for rules and edge cases.

    A row with an empty set forms its own class, and a row with a null id has no class. Distinct
    texts with the same minimum id share a class, which is never paired with itself. The number of
    pairs is quadratic in the cluster size; `find_components` finds clusters without listing them.
    """
    members, candidate_sets = _prepare_candidate_sets(docs, percent, shingle_words)
    group_pairs = _build_group_pairs(
        _group_by_min_hash(candidate_sets), _unconnected_pairs
    )
    pairs = group_pairs.mapInArrow(
        lambda batches: iter_with_shared_heap(_compute_similar_pairs(batches, percent)),
        from_arrow_schema(_PAIRS_SCHEMA),
    )
    members = members.selectExpr(
        "doc_id", "size AS n_shingles", "component AS class_id"
    )
    return SimilarPairs(materialize(members, "members"), materialize(pairs, "pairs"))


def find_components(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

    Words are compared after ASCII lowercasing. A text's set holds its distinct shingles of
    `shingle_words` words; a shorter text has a single shingle of all its words. Two sets match if
    their intersection is at least `percent` of their union, and matches are followed transitively.

    A null or blank text has an empty set and matches nothing. A row with a null id also matches
    nothing and gets a null component. Duplicate rows get identical results, and rows that share
    only an id are each compared by their own text. Extra columns are ignored, and empty input
    returns no rows.
    """
    return _compute_components(docs, percent, shingle_words).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the minimum id in each component, deduplicated by id and text."""
    duplicates = _compute_components(docs, percent, shingle_words).where(
        "component_id < doc_id"
    )
    rows = wrap_in_struct(
        docs, doc_id=F.col("doc_id").cast("bigint"), text_hash=F.hash("text")
    )
    # Many texts can have a null id, so collisions in the short hash would drop distinct texts.
    retained = lookup(rows, duplicates, _ROW_KEY, "left_anti").withColumn(
        "digest", _digest("row.text")
    )
    return unwrap_struct(retained.dropDuplicates([*_ROW_KEY, "digest"]))


def _compute_components(docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    def build_components() -> DataFrame:
        result, candidate_sets = _prepare_candidate_sets(docs, percent, shingle_words)
        for group_fn, pair_fn in (
            (_group_by_min_hash, _leading_pairs),
            (_group_by_component_or_min_hash, _unconnected_pairs),
        ):
            group_pairs = _build_group_pairs(group_fn(candidate_sets), pair_fn)
            links = group_pairs.mapInArrow(
                lambda batches: iter_with_shared_heap(
                    _compute_spanning_links(batches, percent)
                ),
                from_arrow_schema(_LINKS_SCHEMA),
            )
            links = materialize(links, "links")
            if not links.isEmpty():
                mapping = connected_components(links)
                candidate_sets = _relabel_components(candidate_sets, mapping)
                result = _relabel_components(result, mapping)
        return result.selectExpr(
            *_ROW_KEY, "size AS n_shingles", "component AS component_id"
        )

    return materialize_with_cleanup(docs.sparkSession, "components", build_components)


def _prepare_candidate_sets(
    docs: DataFrame, percent: int, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their text's minimum id as `component`, and the sets that may match."""
    if not (0 < percent <= 100 and shingle_words > 0):
        raise ValueError(
            "The threshold lies in 1 to 100, and a shingle has at least one word."
        )
    apply_runtime_settings(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("bigint"), F.hash("text").alias("text_hash"), "text"
    )
    unmatchable = materialize(
        _find_unmatchable_rows(rows, percent, shingle_words), "loners"
    )
    remaining = lookup(rows, unmatchable.select(*_ROW_KEY), _ROW_KEY, "left_anti")
    remaining = materialize(remaining.withColumn("digest", _digest("text")), "texts")
    sets = materialize(_build_distinct_sets(remaining, shingle_words), "sets")

    labelled = lookup(
        remaining.drop("text"), sets.drop("tokens"), ["digest"]
    ).selectExpr(
        *_ROW_KEY,
        "size",
        "IF(doc_id IS NULL OR size = 0, doc_id, component) AS component",
    )
    candidate_sets = materialize(
        _apply_prefix_filter(sets.where("component IS NOT NULL"), percent), "probes"
    )
    return (
        labelled.union(unmatchable.select(*_ROW_KEY, "size", "doc_id")),
        candidate_sets,
    )


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _with_shingle_tokens(
    rows: DataFrame, shingle_words: int, share: float = 1.0
) -> DataFrame:
    """Replace `text` with the `size` and sorted `tokens` of its shingle set.

    Only tokens in the lowest `share` of the hash range are kept; `size` counts the full set.
    """
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63

    def hash_shingles(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
        for chunk in arrays.iter_slices(texts):
            words = arrays.TokenizedWords(pc.ascii_lower(texts[chunk]))
            is_start = np.append(words.remaining() >= shingle_words, True)
            is_start[words.bounds] = True
            starts = np.flatnonzero(is_start[:-1])
            tokens, _, offsets = arrays.distinct_in_lists(
                words.gram_hashes(shingle_words)[starts],
                starts.searchsorted(words.bounds),
            )
            sampled = np.flatnonzero(tokens <= max_hash)
            yield np.diff(offsets), arrays.as_lists(
                tokens[sampled], sampled.searchsorted(offsets)
            )

    return with_arrow_columns(
        rows, hash_shingles, _SETS_SCHEMA, F.col("text").cast("string")
    ).drop("text")


def _find_unmatchable_rows(
    rows: DataFrame, percent: int, shingle_words: int
) -> DataFrame:
    """Return the key and `size` of rows that provably have too many unique tokens to match.

    A fixed fraction of the hash range is enough to prove this for most non-duplicate texts, so
    only that fraction is shuffled. Texts whose sample is inconclusive go on to the full search.
    """
    share = 1.5 * (100 - percent) / 100 + 0.01
    sampled = _with_shingle_tokens(
        rows.where("doc_id IS NOT NULL"), shingle_words, share
    )
    doc_cols = [*_ROW_KEY, "size"]
    by_token = sampled.select(*doc_cols, F.explode("tokens").alias("token")).groupBy(
        "token"
    )
    token_stats = by_token.agg(
        F.count("*").alias("sets"), *(F.min(name).alias(name) for name in doc_cols)
    )
    unique_counts = token_stats.where("sets = 1").groupBy(*doc_cols).count()
    return unique_counts.where(f"100 * (size - count) < {percent} * size").drop("count")


def _build_distinct_sets(rows: DataFrame, shingle_words: int) -> DataFrame:
    """Build one set per distinct text, with a `set_id` and the text's minimum id as `component`."""
    texts = rows.groupBy("digest").agg(
        F.min("doc_id").alias("component"), F.first("text").alias("text")
    )
    return _with_shingle_tokens(texts, shingle_words).withColumn(
        "set_id", F.monotonically_increasing_id()
    )


def _apply_prefix_filter(sets: DataFrame, percent: int) -> DataFrame:
    """Keep the sets with enough shared tokens, and add the rarest of those tokens as `probes`.

    Two sets can overlap only in tokens at least as frequent as their rarest common token. A
    probe's `room` is the largest size of another set for which that overlap meets the threshold.
    """
    postings = sets.select("set_id", "size", F.explode("tokens").alias("token"))
    shared = lookup(
        postings,
        postings.groupBy("token").count().where("count > 1"),
        ["token"],
        "inner",
    )
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("count"), "token")
    ranked = shared.withColumn(
        "overlap", F.row_number().over(frequency_window).cast("bigint")
    )
    probe = F.expr(
        f"struct(token, overlap * {100 + percent} div {percent} - size AS room)"
    )
    prefixes = ranked.where(f"100 * overlap >= {percent} * size").groupBy("set_id")
    return sets.join(prefixes.agg(F.collect_list(probe).alias("probes")), "set_id")


def _group_by_min_hash(sets: DataFrame) -> DataFrame:
    """Set `family` to the MinHash, whose collision probability equals the Jaccard similarity."""
    return sets.withColumn("family", F.col("tokens")[0])


def _group_by_component_or_min_hash(sets: DataFrame) -> DataFrame:
    """Like `_group_by_min_hash`, but a component that can fill a group gets its own `family`."""
    large_components = (
        sets.groupBy("component").count().where(F.col("count") >= MAX_GROUP_SETS)
    )
    family = F.expr("IF(count IS NULL, tokens[0], component)")
    return (
        lookup(sets, large_components, ["component"])
        .withColumn("family", family)
        .drop("count")
    )


def _build_group_pairs(
    sets: DataFrame, pair_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join each distinct group pair from `pair_fn` to its `queries` and target `members`."""
    groups = materialize(_split_into_groups(sets), "groups")
    pairs = pair_fn(groups)
    pairs = pairs.selectExpr(
        "least(group, target) AS group", "greatest(group, target) AS target"
    )
    queries = groups.selectExpr("group", "members AS queries")
    targets = groups.selectExpr("group AS target", "members", "token_union")
    with_queries = lookup(pairs.distinct(), queries, ["group"], "inner")
    return lookup(with_queries, targets, ["target"], "inner")


def _split_into_groups(sets: DataFrame) -> DataFrame:
    """Split each `family` into groups, with their `members`, `token_union` and `probes`.

    A group's `sibling` is the first group of its family.
    """
    required_groups = F.greatest(
        F.count("*") / MAX_GROUP_SETS, F.sum("size") / MAX_GROUP_TOKENS
    )
    oversized = (
        sets.groupBy("family")
        .agg(F.ceil(required_groups).alias("parts"))
        .where("parts > 1")
    )
    salt = F.pmod(F.xxhash64("digest"), F.coalesce("parts", F.lit(1)))
    grouped = lookup(sets, oversized, ["family"]).groupBy(
        F.xxhash64("family", salt).alias("group")
    )
    probes = F.expr(
        "transform(probes, probe -> struct(probe.token, probe.room, size, component))"
    )
    aggregated = grouped.agg(
        F.collect_list(F.struct("component", "tokens")).alias("members"),
        F.flatten(F.collect_list(probes)).alias("probes"),
        F.expr("xxhash64(min(family), 0L) AS sibling"),
    )
    union = F.sort_array(F.array_distinct(F.flatten("members.tokens")))
    return aggregated.withColumn("token_union", union)


def _build_token_group_matrix(groups: DataFrame) -> DataFrame:
    """Aggregate the probes into one matrix cell per token and group.

    `component` is null if the cell's members span several components. The smaller set of a
    matching pair has `room >= size`, so `is_target` holds for at least one of the pair's two cells.
    """
    cells = groups.select("group", F.inline("probes")).groupBy("token", "group")
    return cells.agg(
        F.min("size").alias("size"),
        F.max("room").alias("room"),
        F.expr("bool_or(room >= size) AS is_target"),
        F.expr(
            "IF(min(component) = max(component), min(component), NULL) AS component"
        ),
    )


def _leading_pairs(groups: DataFrame) -> DataFrame:
    """Pair each group with its `sibling` and, per token, with the target that has the smallest set.

    The smallest set is the most likely match unless it is only an excerpt, in which case the
    sibling pair connects the groups.
    """
    matrix = _build_token_group_matrix(groups)
    best_target = F.min_by("group", F.struct("size", "group")).alias("target")
    targets = (
        matrix.where("is_target")
        .groupBy("token")
        .agg(best_target, *_target_size_bounds())
    )
    candidates = lookup(
        matrix, targets, ["token"], "inner", where=_passes_size_filter()
    )
    return candidates.select("group", "target").union(groups.select("group", "sibling"))


def _unconnected_pairs(groups: DataFrame) -> DataFrame:
    """Pair each group with every target that shares a probe token and is not already connected.

    Cells are joined to a token's components before being expanded to groups, which avoids a
    quadratic self-join within a large component.
    """
    matrix = materialize(_build_token_group_matrix(groups), "matrix")
    targets = matrix.where("is_target").withColumnRenamed("component", "theirs")
    components = targets.groupBy("token", "theirs").agg(*_target_size_bounds())
    is_unconnected = F.expr("(component = theirs) IS NOT true")
    candidates = lookup(
        matrix,
        components,
        ["token"],
        "inner",
        where=is_unconnected & _passes_size_filter(),
    )
    target_cells = targets.selectExpr(
        "token",
        "theirs",
        "group AS target",
        "size AS target_size",
        "room AS target_room",
    )
    candidates = candidates.drop("target_size", "target_room")
    return lookup(
        candidates,
        target_cells,
        ["token", "theirs"],
        "inner",
        nulls_match=True,
        where=_passes_size_filter(),
    )


def _target_size_bounds() -> tuple[Column, Column]:
    return F.min("size").alias("target_size"), F.max("room").alias("target_room")


def _passes_size_filter() -> Column:
    return F.expr("target_size <= room AND size <= target_room")


def _compute_spanning_links(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a spanning forest over the matches of each group pair."""
    for batch in batches:
        links = []
        for queries, members, union in zip(
            *batch.select(["queries", "members", "token_union"])
        ):
            matches = _find_matches(
                queries.values, members.values, union.values.to_numpy(), percent
            )
            links += _build_spanning_forest(
                {match.ours, *match.theirs.tolist()} for match in matches
            )
        if links:
            yield pa.record_batch(list(zip(*links)), schema=_LINKS_SCHEMA)


def _compute_similar_pairs(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield all matches of each group pair, dropping the mirrored duplicates of a self-join."""
    for batch in batches:
        group_pairs = zip(
            *batch.select(["group", "target", "queries", "members", "token_union"])
        )
        for group, target, queries, members, union in group_pairs:
            matches = _find_matches(
                queries.values, members.values, union.values.to_numpy(), percent
            )
            is_cross_group = group != target
            pairs = [
                (
                    min(query_class, member_class),
                    max(query_class, member_class),
                    n_shared,
                    n_union,
                )
                for query_class, *columns in matches
                for member_class, n_shared, n_union in zip(
                    *(column.tolist() for column in columns)
                )
                if query_class < member_class
                or (is_cross_group and query_class > member_class)
            ]
            if pairs:
                yield pa.record_batch(list(zip(*pairs)), schema=_PAIRS_SCHEMA)


def _find_matches(
    queries: pa.StructArray, members: pa.StructArray, union: np.ndarray, percent: int
) -> Iterator[Matches]:
    """Yield each query's matches in a group, first pruning queries by overlap with its `union`."""
    tokens, offsets = arrays.flatten_lists(queries.field("tokens"))
    member_tokens, member_offsets = arrays.flatten_lists(members.field("tokens"))
    sizes = np.diff(offsets)
    member_sizes = np.diff(member_offsets)
    union_indices = arrays.lookup_sorted(
        union, np.arange(len(union)), tokens, len(union)
    )
    max_overlap = arrays.list_sums(union_indices < len(union), offsets)
    min_union = sizes + np.maximum(member_sizes.min() - max_overlap, 0)
    candidates = np.flatnonzero(100 * max_overlap >= percent * min_union)
    if not len(candidates):
        return

    incidence = np.zeros((len(union) + 1, len(members)), bool)
    incidence[union.searchsorted(member_tokens), arrays.owners(member_offsets)] = True
    query_components = queries.field("component").to_pylist()
    member_components = members.field("component").to_numpy()
    for query in candidates:
        n_shared = incidence[union_indices[offsets[query] : offsets[query + 1]]].sum(
            axis=0
        )
        n_union = sizes[query] + member_sizes - n_shared
        is_match = 100 * n_shared >= percent * n_union
        if is_match.any():
            yield Matches(
                query_components[query],
                member_components[is_match],
                n_shared[is_match],
                n_union[is_match],
            )


def _build_spanning_forest(node_sets: Iterable[set[int]]) -> list[tuple[int, int]]:
    """Merge overlapping node sets and return edges from each set's minimum to its other nodes."""
    components: list[set[int]] = []
    for nodes in node_sets:
        overlapping = [other for other in components if not nodes.isdisjoint(other)]
        components = [other for other in components if nodes.isdisjoint(other)] + [
            nodes.union(*overlapping)
        ]
    return [(root, node) for root, *rest in map(sorted, components) for node in rest]


def _relabel_components(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    joined = lookup(rows, mapping.toDF("component", "merged"), ["component"])
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )
