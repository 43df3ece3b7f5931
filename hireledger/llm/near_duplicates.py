"""Near-duplicate detection using bottom-k MinHash sketches, verified against the full shingle sets.

1. Sketch every text with a single hash function. Texts with identical shingle sets collapse into one *node*.
2. Build an inverted index of sketch values with prefix filtering. Matching nodes share many values, so they also share
   one of their rarest, and a node is indexed only under those. This filters out boilerplate and unique texts.
3. Assign each posting list to an *owner*, its most representative member. One owner's lists form a *neighbourhood*,
   so a text is shuffled to a few tasks rather than once per list or per pair.
4. Each task takes one block of a neighbourhood, counts overlaps, filters candidates by the union sketch, verifies the
   exact Jaccard similarity, and emits only a spanning forest. Large neighbourhoods are split into blocks that each
   include the owner, so the cost of a near-duplicate group is linear in its size.
5. Recover all matches missed across block boundaries. Nodes that are still outside the neighbourhood's largest group,
   and that share enough shingles with other groups for a match to be possible, are compared against every block.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.llm.frames import pack_columns, store, unpack_columns, workspace
from hireledger.llm.sketches import SimilarityConfig
from hireledger.llm.words import map_texts, iter_text_chunks
from hireledger.operators.components import connected_components
from hireledger.operators.lookups import join_salted

BLOCK_SIZE = 256
# A text occupies one slot in a block, plus one for every multiple of this many shingles.
_SHINGLES_PER_SLOT = 4096


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row of `docs`.

    `component_id` is the lowest id in the row's connected component, and `kept` is true if that is the row's own id.
    Null texts and texts without words match nothing. Rows are keyed by id and text, so duplicate rows get the same
    result. Null ids sort last. `block_size` limits the texts per task and does not affect the result.
    """
    return _cluster_documents(docs, similarity, block_size).select(
        "doc.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("keeper.doc_id").alias("component_id"),
        F.col("doc.doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group: the one with the lowest id, with all columns."""
    canonical_keys = (
        _cluster_documents(docs, similarity, block_size)
        .filter(F.col("doc") == F.col("keeper"))
        .select("doc")
        .distinct()
    )
    return unpack_columns(
        pack_columns(docs, doc=_doc_key())
        .dropDuplicates(["doc"])
        .join(canonical_keys, "doc")
    )


def _doc_key() -> Column:
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return each row's key (`doc`), its shingle count (`size`) and the lowest key in its group (`keeper`)."""
    keyed_docs = docs.select(_doc_key().alias("doc"), "text")
    with workspace(docs.sparkSession) as store_result:
        sketch_col = map_texts(
            similarity.sketch, "text", "size long, digest binary, sketch array<long>"
        )
        sketches = store(
            keyed_docs.select("doc", sketch_col.alias("set")).select("doc", "set.*")
        )
        with_words = sketches.filter(F.col("size") > 0)
        without_words = sketches.filter(F.col("size") == 0)
        sketch_aggs = (F.first(name).alias(name) for name in ("size", "sketch"))
        nodes = store(
            with_words.groupBy("digest")
            .agg(F.min("doc").alias("doc"), F.count("*").alias("copies"), *sketch_aggs)
            .withColumn("node", F.monotonically_increasing_id())
        )
        members = store(
            _build_candidate_neighbourhoods(
                store(_build_prefix_index(nodes, similarity))
            )
        )
        candidates = nodes.select("doc", "node").join(members, "node", "left_semi")
        texts = store(keyed_docs.join(candidates, "doc").dropDuplicates(["node"]))
        roots = _find_duplicate_components(members, texts, similarity, block_size)

        grouped = store(
            _with_group(
                nodes.select("node", "digest", "doc").join(
                    members, "node", "left_semi"
                ),
                roots,
            )
        )
        canonical_by_group = store(
            grouped.groupBy("group").agg(
                F.min("doc").alias("keeper"), F.count("*").alias("nodes")
            )
        )
        canonical_by_node = join_salted(
            grouped, canonical_by_group, ["group"], size="nodes", spread_by="node"
        ).select("node", "keeper")
        canonical_key = F.coalesce("keeper", "doc").alias("keeper")
        canonical_by_digest = store(
            nodes.join(canonical_by_node, "node", "left").select(
                "digest", "copies", canonical_key
            )
        )
        result = join_salted(
            with_words, canonical_by_digest, ["digest"], size="copies", spread_by="doc"
        )
        return store_result(
            result.select("doc", "size", "keeper").union(
                without_words.select("doc", "size", "doc")
            )
        )


def _build_prefix_index(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index of each node's rarest sketch values, as `value`, `node`, `size` and `typical`.

    `typical` is the total frequency of the node's shared values. Matching nodes share at least `min_overlap` sketch
    values, so the rarest of those remains after both drop their `min_overlap - 1` most frequent values.
    """
    numerator, denominator = similarity.ratio()
    postings = nodes.select("node", "size", F.explode("sketch").alias("value"))
    value_counts = store(postings.groupBy("value").count().filter(F.col("count") > 1))
    min_overlap = F.least(
        F.ceil(F.col("size") * numerator / denominator),
        F.lit(similarity.least_overlap()),
    )
    return (
        join_salted(postings, value_counts, ["value"], size="count", spread_by="node")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "value"))).alias("shared"),
            F.sum("count").alias("typical"),
        )
        .filter(F.size("shared") >= min_overlap)
        .withColumn(
            "value",
            F.explode(
                F.slice(
                    "shared.value", 1, (F.size("shared") - min_overlap + 1).cast("int")
                )
            ),
        )
        .drop("shared")
    )


def _build_candidate_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Return distinct `owner`, `node`, `size` rows. Nodes in a posting list share an owner, which is also a member."""
    owner = F.max_by("node", F.struct("typical", -F.col("size"), "node")).alias("owner")
    owners = store(
        postings.groupBy("value")
        .agg(owner, F.count("*").alias("length"))
        .filter(F.col("length") > 1)
    )
    with_owner = join_salted(
        postings, owners, ["value"], size="length", spread_by="node"
    )
    return with_owner.select("owner", "node", "size").distinct()


def _find_duplicate_components(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Map each matched `node` to the `root` of its connected component. Roots themselves are omitted."""
    n_blocks = F.ceil(F.sum(_slot_count()) / block_size).alias("blocks")
    block_counts = store(
        members.groupBy("owner").agg(n_blocks, F.count("*").alias("nodes"))
    )
    owner_blocks = F.when(
        F.col("node") == F.col("owner"), F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    block_id = F.explode(
        owner_blocks.otherwise(F.array(F.pmod(F.xxhash64("node"), "blocks")))
    )
    with_counts = join_salted(
        members, block_counts, ["owner"], size="nodes", spread_by="node"
    )
    blocks = with_counts.select(
        "owner", block_id.alias("tile"), "node", F.col("node").alias("group")
    )
    roots = connected_components(_find_verified_edges(blocks, texts, similarity))

    multi_block_owners = block_counts.filter(F.col("blocks") > 1)
    if multi_block_owners.isEmpty():
        return roots
    candidates = _filter_linkable_members(
        store(
            _with_group(members.join(multi_block_owners, "owner", "left_semi"), roots)
        ),
        texts,
        similarity,
    )
    cross_block_roots = connected_components(
        _find_verified_edges(
            _build_comparison_tiles(candidates, block_size), texts, similarity
        )
    )
    remapped = roots.join(
        cross_block_roots.select(
            F.col("node").alias("root"), F.col("root").alias("further")
        ),
        "root",
        "left",
    )
    return remapped.select(
        "node", F.coalesce("further", "root").alias("root")
    ).unionByName(cross_block_roots)


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members that could still match another group in their neighbourhood.

    `common`, the number of a node's shingles found in any other group, is an upper bound on its intersection with a
    node of another group. This prunes the many texts that consist of a shared template plus unique words.
    """
    numerator, denominator = similarity.ratio()
    shingle_sets = texts.join(members.select("node", "group").distinct(), "node")
    shingle_sets = store(
        shingle_sets.select(
            "node",
            "group",
            map_texts(similarity.shingles, "text", "array<long>").alias("set"),
        )
    )
    shingles = shingle_sets.select("node", "group", F.explode("set").alias("shingle"))
    cross_group_shingles = store(
        shingles.groupBy("shingle")
        .agg((F.min("group") < F.max("group")).alias("crosses"))
        .filter("crosses")
    )
    overlaps = (
        shingles.join(cross_group_shingles, "shingle")
        .groupBy("node")
        .agg(F.count("*").alias("common"))
    )
    candidates = store(
        members.join(overlaps, "node").filter(
            denominator * F.col("common") >= numerator * F.col("size")
        )
    )
    min_sizes = store(candidates.groupBy("owner").agg(F.min("size").alias("smallest")))
    can_match = (numerator + denominator) * F.col("common") >= numerator * (
        F.col("size") + F.col("smallest")
    )
    return candidates.join(min_sizes, "owner").filter(can_match).select(members.columns)


def _build_comparison_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Pair each block of members outside the largest group with every block in the same neighbourhood."""
    group_sizes = members.groupBy("owner", "group").agg(
        F.sum(_slot_count()).alias("places")
    )
    block_counts = group_sizes.groupBy("owner").agg(
        F.max_by("group", F.struct("places", "group")).alias("main"),
        F.ceil(2 * F.max("places") / block_size).alias("main_blocks"),
        F.ceil(2 * (F.sum("places") - F.max("places")) / block_size).alias(
            "stray_blocks"
        ),
    )
    n_minor_blocks = F.col("stray_blocks")
    n_main_blocks = F.col("main_blocks")
    in_main = F.col("group") == F.col("main")
    node_hash = F.xxhash64("node")
    block_id = F.when(
        in_main, n_minor_blocks + F.pmod(node_hash, n_main_blocks)
    ).otherwise(F.pmod(node_hash, n_minor_blocks))
    other_block_id = F.explode(
        F.sequence(
            F.lit(0),
            F.when(in_main, n_minor_blocks).otherwise(n_minor_blocks + n_main_blocks)
            - 1,
        )
    )
    paired = members.join(
        store(block_counts.filter(n_minor_blocks > 0)), "owner"
    ).select("*", block_id.alias("own"), other_block_id.alias("other"))
    tile_id = F.least("own", "other") * (n_minor_blocks + n_main_blocks) + F.greatest(
        "own", "other"
    )
    return paired.select("owner", tile_id.alias("tile"), "node", "group")


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges (`a`, `b`) between the groups of nodes that share an `owner` and a `tile`."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = [
            shingles
            for chunk in iter_text_chunks(tile["text"])
            for shingles in similarity.sets(chunk)
        ]
        edges = similarity.spanning_links(shingle_sets, tile["group"].to_numpy())
        return pa.table(
            {
                name: pa.array((edge[i] for edge in edges), pa.int64())
                for i, name in enumerate("ab")
            }
        )

    with_text = tiles.join(texts, "node").select("owner", "tile", "group", "text")
    return with_text.groupBy("owner", "tile").applyInArrow(
        find_tile_edges, "a long, b long"
    )


def _with_group(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        nodes.join(roots, "node", "left")
        .withColumn("group", F.coalesce("root", "node"))
        .drop("root")
    )


def _slot_count() -> Column:
    return 1 + F.floor(F.col("size") / _SHINGLES_PER_SLOT)
