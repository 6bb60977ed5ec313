"""Group near-duplicate documents by LSH banding, verifying candidate pairs on the full texts.

1. Exact duplicates are collapsed to the smallest id, so each copy costs only one row.
2. Texts whose sketches match in a band share a bucket. Buckets are split into blocks, and each
   block emits only a spanning forest of its candidate pairs. The verified pairs form the initial
   groups; this connects a large cluster of near duplicates with about one comparison per text.
3. In buckets that still contain several groups, the texts outside the largest group are
   prefiltered against all others, block by block, so no bucket is capped or skipped. A pair that
   shares several such buckets is prefiltered only in the first.

The prefilter uses parity bitmaps and has no false negatives. Texts are shuffled only for the pairs
that pass it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cardloom.llm.components import find_connected_components
from cardloom.llm.sketching import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    shingle_batches,
    sketch_batches,
)
from cardloom.llm.text_arrays import flatten_binary_array, text_as_bytes
from cardloom.operators.joins import join_lookup
from cardloom.sources.tables import create_literal_df, write_table
from cardloom.workspace import (
    CheckpointedTable,
    checkpoint,
    resolve_output_folder,
    ensure_min_partitions,
    stage,
)

PAIR_SCHEMA = "low BIGINT, high BIGINT"
BLOCK_SIZE = 128
LARGE_BUCKET_BLOCKS = 8
SELECTIVE_PASSES = 4
WORDS_PER_BATCH = 1 << 18
# With at least this many texts per pair, verifying all pairs is cheaper than another pass.
TEXTS_PER_PAIR = 4


def find_near_duplicate_groups(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Each text is represented by its set of shingles, with A-Z lowercased; a text shorter than the
    shingle size forms a single shingle. Two texts are linked if their Jaccard similarity is at
    least ``rule.percent`` percent. ``component_id`` is the smallest id in the connected component,
    and that document is kept. ``block_size`` bounds the work per task without affecting the result.

    Null, empty and blank texts have no shingles and no links. Texts are never truncated. Rows that
    share an id count as one document with the links of all its texts, and each row is returned. A
    row with a null id has no links and no component, and is kept. Other columns are ignored, and
    empty input yields empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_as_bytes())
    sketched = ensure_min_partitions(texts).mapInArrow(
        partial(sketch_batches, rule), SKETCH_SCHEMA
    )
    sketches = write_table(
        sketched, resolve_output_folder(docs.sparkSession, None), "sketches"
    )
    can_link = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    distinct = stage(sketches.filter(can_link).groupBy("digest").agg(F.min("doc_id")))
    canonical = distinct.rows.toDF("digest", "doc_id")
    members = _get_bucket_members(
        sketches.join(canonical, ["digest", "doc_id"], "semi"), block_size
    )

    singleton_members = _collect_members(
        col("doc_id"), array().cast("array<bigint>").alias("earlier")
    )
    blocks = members.groupBy("bucket", "block").agg(singleton_members)
    forest_pairs = stage(
        blocks.mapInArrow(
            partial(_spanning_forest_batches, rule), PAIR_SCHEMA
        ).distinct()
    )
    roots = create_literal_df(docs.sparkSession, [], "node BIGINT, root BIGINT")
    roots = _verify_and_merge_groups(roots, forest_pairs, texts, distinct.n_rows, rule)

    grouped = _resolve_group_roots(members.withColumn("group", col("doc_id")), roots)
    candidate_pairs = _find_candidate_pairs(grouped, texts, rule, block_size)
    unverified_pairs = stage(
        candidate_pairs.join(forest_pairs.rows, ["low", "high"], "anti")
    )
    roots = _verify_and_merge_groups(
        roots, unverified_pairs, texts, distinct.n_rows, rule
    )

    groups = _resolve_group_roots(canonical.withColumnRenamed("doc_id", "group"), roots)
    rows = sketches.select("doc_id", "n_shingles", "digest")
    unlinked = rows.filter(~can_link).withColumn("group", col("doc_id"))
    return (
        rows.filter(can_link)
        .join(groups, "digest")
        .unionByName(unlinked)
        .selectExpr(
            "doc_id", "n_shingles", "group AS component_id", "doc_id <=> group AS kept"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` keeps, with all their columns."""
    duplicate_ids = stage(
        find_near_duplicate_groups(docs, rule).filter("NOT kept").select("doc_id")
    )
    return docs.join(duplicate_ids.for_join(), "doc_id", "anti").to(docs.schema)


def _get_bucket_members(sketches: DataFrame, block_size: int) -> DataFrame:
    """Return the members of multi-text buckets, deduplicating identical single-block buckets."""
    entries = sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    shared_buckets = shared_buckets.select(
        "bucket", ceil(col("count") / block_size).alias("n_blocks")
    )
    blocks = (
        join_lookup(entries, shared_buckets, ["bucket"], "inner")
        .groupBy("bucket", "n_blocks", _hash_to_block(col("n_blocks")).alias("block"))
        .agg(sort_array(collect_set("doc_id")).alias("ids"))
    )
    bucket_key = when(col("n_blocks") == 1, xxhash64("ids")).otherwise(col("bucket"))
    distinct_blocks = blocks.select(
        bucket_key.alias("bucket"), "block", "ids"
    ).distinct()
    members = distinct_blocks.select("bucket", "block", explode("ids").alias("doc_id"))
    return checkpoint(members.join(sketches.drop("buckets").distinct(), "doc_id"))


def _find_candidate_pairs(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return the pairs that share a bucket, belong to different groups and pass the prefilter."""
    multi_group = _find_multi_group_buckets(members, block_size)
    is_large = col("outer_blocks") > LARGE_BUCKET_BLOCKS
    if not multi_group.filter(is_large).isEmpty():
        pruned = _prune_isolated_texts(
            multi_group.filter(is_large), texts, rule
        ).select(members.columns)
        multi_group = multi_group.filter(~is_large).unionByName(
            _find_multi_group_buckets(pruned, block_size)
        )

    doc_buckets = collect_list("bucket").over(Window.partitionBy("doc_id", "digest"))
    earlier_buckets = F.filter("shared", lambda other: other < col("bucket")).alias(
        "earlier"
    )
    multi_group = multi_group.withColumn("shared", doc_buckets)
    n_outer = col("outer_blocks")
    n_inner = col("inner_blocks")
    block = when(col("group") == col("largest"), n_outer + _hash_to_block(n_inner))
    blocks = multi_group.groupBy(
        "bucket",
        n_outer,
        n_inner,
        block.otherwise(_hash_to_block(n_outer)).alias("block"),
    ).agg(_collect_members(col("group"), earlier_buckets))
    replicated_blocks = blocks.filter(col("block") < n_outer).select(
        "bucket",
        explode(sequence("block", n_outer + n_inner - 1)).alias("block"),
        col("members").alias("visitors"),
    )
    tiles = replicated_blocks.join(blocks, ["bucket", "block"]).select(
        "visitors", "members"
    )
    return tiles.mapInArrow(partial(_tile_batches, rule), PAIR_SCHEMA).distinct()


def _find_multi_group_buckets(members: DataFrame, block_size: int) -> DataFrame:
    """Keep multi-group buckets, adding the block counts inside and outside their largest group."""
    group_sizes = members.groupBy("bucket", "group").count()
    buckets = group_sizes.groupBy("bucket").agg(
        F.max(struct("count", "group"))["group"].alias("largest"),
        ceil(F.max("count") / block_size).alias("inner_blocks"),
        ceil((F.sum("count") - F.max("count")) / block_size).alias("outer_blocks"),
    )
    return checkpoint(
        members.join(stage(buckets.filter("outer_blocks > 0")).for_join(), "bucket")
    )


def _prune_isolated_texts(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Prune large buckets that shared boilerplate has filled with otherwise unrelated texts.

    A text that shares too few shingles with all the others combined cannot match any one of them.
    """
    shingle_sets = texts.join(
        stage(members.select("doc_id").distinct()).for_join(), "doc_id", "semi"
    )
    shingle_sets = shingle_sets.mapInArrow(
        partial(shingle_batches, rule.shingle_words),
        "digest BINARY, shingles ARRAY<BIGINT>",
    )
    by_shingle = shingle_sets.select(
        "digest", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("digest").alias("digest"), count("*").alias("n")
    ).filter("n = 1")
    unique_counts = unique_shingles.groupBy("digest").agg(count("*").alias("n_own"))
    n_shared = col("n_shingles") - zeroifnull("n_own")
    with_counts = members.join(unique_counts, "digest", "left")
    return with_counts.filter(100 * n_shared >= rule.percent * col("n_shingles"))


def _verify_and_merge_groups(
    roots: DataFrame,
    pairs: CheckpointedTable,
    texts: DataFrame,
    n_texts: int,
    rule: SimilarityConfig,
) -> DataFrame:
    """Merge groups until every pair is either within one group or has failed verification.

    In a large cluster, each band yields different candidates for a text, and each comparison
    shuffles two texts. So while there are many pairs, each group verifies only its pair with the
    lowest other group, and pairs that end up within one group are skipped. All remaining pairs are
    then verified.
    """
    group_cols = ("low_group", "high_group")
    lowest_pair = F.min(struct(least(*group_cols), "low", "high")).alias("pair")
    for _ in range(SELECTIVE_PASSES):
        if TEXTS_PER_PAIR * pairs.n_rows <= n_texts:
            break
        pair_per_group = (
            _filter_cross_group_pairs(pairs.rows, roots)
            .groupBy(greatest(*group_cols))
            .agg(lowest_pair)
        )
        selected = stage(pair_per_group.select("pair.low", "pair.high"))
        if 2 * selected.n_rows >= pairs.n_rows:
            break
        roots = _merged(roots, _confirm(selected, texts, rule))
        remaining = pairs.rows.join(selected.rows, ["low", "high"], "anti")
        pairs = stage(_filter_cross_group_pairs(remaining, roots).select("low", "high"))
    return _merged(roots, _confirm(pairs, texts, rule))


def _filter_cross_group_pairs(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    for side in ("low", "high"):
        pairs = _resolve_group_roots(pairs.withColumn("group", col(side)), roots)
        pairs = pairs.withColumnRenamed("group", f"{side}_group")
    return pairs.filter("low_group != high_group")


def _merged(roots: DataFrame, edges: CheckpointedTable) -> DataFrame:
    if not edges.n_rows:
        return roots
    return find_connected_components(
        stage(edges.rows.union(roots.select("root", "node")))
    )


def _confirm(
    pairs: CheckpointedTable, texts: DataFrame, rule: SimilarityConfig
) -> CheckpointedTable:
    """Return the pairs whose exact Jaccard similarity over word shingles meets the threshold."""
    if not pairs.n_rows:
        return pairs
    endpoints = pairs.rows.select("*", explode(array("low", "high")).alias("doc_id"))
    endpoints = texts.join(
        broadcast(endpoints) if pairs.is_small else endpoints, "doc_id"
    )
    pair_texts = endpoints.groupBy("low", "high").agg(
        collect_set(when(col("doc_id") == col("low"), col("text"))).alias("low_texts"),
        collect_set(when(col("doc_id") == col("high"), col("text"))).alias(
            "high_texts"
        ),
    )
    return stage(
        pair_texts.mapInArrow(partial(_verify_pair_batches, rule), PAIR_SCHEMA)
    )


def _resolve_group_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "group"), "group", "left")
    return joined.withColumn("group", coalesce("root", "group")).drop("root")


def _hash_to_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "doc_id"), n_blocks)


def _collect_members(group: Column, earlier_buckets: Column) -> Column:
    member = struct(
        "doc_id", group.alias("group"), "n_shingles", "bitmap", earlier_buckets
    )
    return collect_list(member).alias("members")


class _Members(NamedTuple):
    """The members of a block with the same bitmap width, each with its ``earlier`` buckets."""

    ids: np.ndarray
    groups: np.ndarray
    sizes: np.ndarray
    bitmaps: np.ndarray
    earlier: list[np.ndarray]

    def have_met(self, other: "_Members") -> np.ndarray:
        """Return a pairwise mask of which members share an earlier bucket with ``other``'s."""
        bucket_lists = self.earlier + other.earlier
        buckets = np.concatenate(bucket_lists)
        distinct = np.unique(buckets)
        rows = np.arange(len(bucket_lists)).repeat(list(map(len, bucket_lists)))
        incidence = np.zeros((len(bucket_lists), len(distinct)), np.float32)
        incidence[rows, distinct.searchsorted(buckets)] = 1
        return incidence[: len(self.ids)] @ incidence[len(self.ids) :].T > 0

    def folded(self, width: int) -> np.ndarray:
        """Return the bitmaps XOR-folded to ``width`` words."""
        return np.bitwise_xor.reduce(
            self.bitmaps.reshape(len(self.ids), -1, width), axis=1
        )


def _group_by_width(block: pa.ListScalar) -> list[_Members]:
    *numeric_fields, bitmaps, earlier = block.values.flatten()
    data, offsets = flatten_binary_array(bitmaps)
    widths, width_groups = np.diff(offsets), []
    buckets = earlier.values.to_numpy()
    bucket_offsets = earlier.offsets.to_numpy()
    for width in set(widths.tolist()):
        mask = widths == width
        words = data[np.repeat(mask, widths)].view(np.uint64).reshape(-1, width // 8)
        numeric_arrays = (field.to_numpy()[mask] for field in numeric_fields)
        bucket_lists = [
            buckets[bucket_offsets[idx] : bucket_offsets[idx + 1]]
            for idx in mask.nonzero()[0]
        ]
        width_groups.append(_Members(*numeric_arrays, words, bucket_lists))
    return width_groups


def _find_new_pairs(a: _Members, b: _Members) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of cross-group pairs sharing no earlier bucket; once each if ``a is b``."""
    is_new = a.groups[:, None] != b.groups
    if any(map(len, a.earlier)) and any(map(len, b.earlier)):
        is_new &= ~a.have_met(b)
    return np.nonzero(np.triu(is_new) if a is b else is_new)


def _prefilter_pairs(
    left: list[_Members], right: list[_Members], percent: int
) -> set[tuple[int, int, int]]:
    """Return (symmetric difference lower bound, low id, high id) for each pair that may match."""
    candidates = set()
    for a, b in (
        combinations_with_replacement(left, 2)
        if left is right
        else product(left, right)
    ):
        rows, columns = _find_new_pairs(a, b)
        width = min(a.bitmaps.shape[1], b.bitmaps.shape[1])
        a_bitmaps = a.folded(width)
        b_bitmaps = b.folded(width)
        batch_size = WORDS_PER_BATCH // width + 1
        for start in range(0, len(rows), batch_size):
            a_idx = rows[start : start + batch_size]
            b_idx = columns[start : start + batch_size]
            hamming_distance = np.bitwise_count(
                a_bitmaps[a_idx] ^ b_bitmaps[b_idx]
            ).sum(1, np.int64)
            min_difference = np.maximum(
                hamming_distance, np.abs(a.sizes[a_idx] - b.sizes[b_idx])
            )
            total_size = a.sizes[a_idx] + b.sizes[b_idx]
            is_candidate = min_difference * (100 + percent) <= total_size * (
                100 - percent
            )
            ids = np.sort([a.ids[a_idx], b.ids[b_idx]], axis=0)[:, is_candidate]
            candidates.update(zip(min_difference[is_candidate].tolist(), *ids.tolist()))
    return candidates


def _spanning_forest_batches(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for members in map(_group_by_width, batch["members"]):
            components = {
                doc_id: {doc_id}
                for width_group in members
                for doc_id in width_group.ids.tolist()
            }
            for _, low, high in sorted(
                _prefilter_pairs(members, members, rule.percent)
            ):
                if components[low] is not components[high]:
                    edges.append((low, high))
                    smaller, larger = sorted(
                        (components[low], components[high]), key=len
                    )
                    larger |= smaller
                    components.update(dict.fromkeys(smaller, larger))
        yield _to_pair_batch(edges)


def _tile_batches(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_block, right_block in zip(batch["visitors"], batch["members"]):
            right = _group_by_width(right_block)
            left = right if left_block == right_block else _group_by_width(left_block)
            if candidates := _prefilter_pairs(left, right, rule.percent):
                yield _to_pair_batch([(low, high) for _, low, high in candidates])


def _verify_pair_batches(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def get_shingles(text: bytes) -> set[tuple]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(rule.shingle_words, len(words)))
                )
            )
        )

    def is_similar(a: set[tuple], b: set[tuple]) -> bool:
        n_common = len(a & b)
        return n_common > 0 and 100 * n_common >= rule.percent * (
            len(a) + len(b) - n_common
        )

    for batch in batches:
        is_match = [
            any(
                is_similar(get_shingles(a), get_shingles(b))
                for a, b in product(low_texts.as_py(), high_texts.as_py())
            )
            for low_texts, high_texts in zip(batch["low_texts"], batch["high_texts"])
        ]
        yield batch.select(["low", "high"]).filter(pa.array(is_match, pa.bool_()))


def _to_pair_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    low_ids, high_ids = zip(*pairs) if pairs else ((), ())
    return pa.record_batch(
        {"low": pa.array(low_ids, pa.int64()), "high": pa.array(high_ids, pa.int64())}
    )
