"""Connected components of similar sets that share a bucket, without enumerating all pairs in each bucket.

Only the components are needed, so a pair can be skipped once its two nodes are connected:

1. Each set is compared with one partner, the most central set that it shares a bucket with. This resolves
   near-duplicate clusters of any size in linear work.
2. In a small bucket that still spans several components, the members outside its largest (main) component are
   compared with its other members.
3. An oversized bucket, e.g. from documents that share a long passage, is first split by prefix filtering on its
   members' rarest elements (Xiao et al., 2008). This loses no edges and separates sets that share only the passage.
4. Buckets that are still oversized hold many sets right at the similarity threshold. These are compared in tiles of
   bounded size, each of which returns only edges that merge components.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tradegrid.llm.candidate_sets import CandidateSets
from tradegrid.llm.components import resolve_roots, connected_components
from tradegrid.operators.joins import salted_join
from tradegrid.session import (
    fits_broadcast,
    release_materialized,
    materialize,
    staged_briefly,
)

MAX_BUCKET_SIZE = 8

# One row per set and bucket: the set's node id, its size, and the size of the largest set it can match in that bucket.
_MEMBER_COLUMNS = ("bucket", "node", "size", "reach")
# Approximate total number of set elements on each side of a tile.
_TILE_ELEMENTS = 150_000


def _max_partner_size(overlap_col: str, percent: int) -> Column:
    """Return the largest possible size of a similar set, given the maximum overlap in ``overlap_col``."""
    return expr(f"{overlap_col} * {100 + percent} div {percent} - size").alias("reach")


def _join_lookup(
    members: DataFrame, lookup: DataFrame, key: str = "bucket"
) -> DataFrame:
    """Inner-join ``members`` to the materialized ``lookup``, using a broadcast if it fits and a salted join if not."""
    if fits_broadcast(lookup):
        return members.join(broadcast(lookup), key)
    return salted_join(members, lookup, [key], col("node"), "inner")


def find_shared_buckets(members: DataFrame, percent: int) -> DataFrame:
    """Materialize the ``members`` (``bucket``, ``node``, ``size``) of buckets that have more than one member.

    A set's ``centrality`` is the sum of its buckets' sizes. Among near-duplicates it is highest for the original.
    """
    with staged_briefly(
        members.groupBy("bucket").count().where(col("count") > 1)
    ) as bucket_sizes:
        centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
        return materialize(
            _join_lookup(members, bucket_sizes).select(
                "bucket", "node", "size", _max_partner_size("size", percent), centrality
            )
        )


def _initial_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each ``node`` with at most one ``partner``, always a more central one, so that the pairs form a forest."""
    rank_key = struct("centrality", "node")
    with staged_briefly(
        members.groupBy("bucket").agg(F.max(rank_key).alias("leader"))
    ) as leaders:
        pairs = (
            _join_lookup(members, leaders)
            .groupBy("node")
            .agg(F.max("leader")["node"].alias("partner"))
        )
        return materialize(pairs.where(col("node") != col("partner")))


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Materialize the members of multi-component buckets, with the ``main`` component and the ``members`` count."""
    labeled = members.join(roots, "node", "left").select(
        *_MEMBER_COLUMNS, coalesce("root", "node").alias("component")
    )
    bucket_stats = (
        labeled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", struct("count", "component")).alias("main"),
            F.sum("count").alias("members"),
            count("*").alias("components"),
        )
    )
    with staged_briefly(
        bucket_stats.where(col("components") > 1).drop("components")
    ) as unresolved_buckets:
        return materialize(_join_lookup(labeled, unresolved_buckets))


def _prefix_filter_buckets(elements: DataFrame, percent: int) -> DataFrame:
    """Materialize one bucket per prefix element, so any two similar sets share that of their rarest common element.

    With the elements of all sets in one global order, two sets have no overlap before their first common element. The
    later that element comes in a set, the smaller a partner must be, so the set is pruned from the bucket if no member
    is small enough.
    """
    elements = elements.withColumnRenamed("element", "bucket")
    with staged_briefly(
        elements.groupBy("bucket").count().where(col("count") > 1)
    ) as element_counts:
        # Elements unique to one set sort first, so they never count towards the remaining suffix.
        suffix_length = (
            row_number()
            .over(Window.partitionBy("node").orderBy(desc("count"), "bucket"))
            .cast("long")
        )
        ranked = (
            _join_lookup(elements, element_counts)
            .withColumn("left", suffix_length)
            .select("*", _max_partner_size("left", percent))
        )
        prefixes = materialize(
            ranked.where(100 * col("reach") >= percent * col("size")).select(
                *_MEMBER_COLUMNS
            )
        )
    # The smaller set of a similar pair has a maximum partner size of at least its own size.
    min_sizes = (
        prefixes.where(col("size") <= col("reach"))
        .groupBy("bucket")
        .agg(F.min("size").alias("least"))
    )
    with staged_briefly(min_sizes) as candidate_buckets:
        members = materialize(
            _join_lookup(prefixes, candidate_buckets)
            .where(col("reach") >= col("least"))
            .select(*_MEMBER_COLUMNS)
        )
    release_materialized(prefixes)
    return members


def _cross_component_pairs(members: DataFrame) -> DataFrame:
    """Return the distinct size-compatible pairs that share a small bucket and lie in different components (``a``, ``b``)."""
    non_main_members = members.where(col("component") != col("main"))
    others = non_main_members.select(
        "bucket", struct("node", "size", "reach", "component").alias("other")
    )
    sizes_compatible = (col("size") <= col("other.reach")) & (
        col("other.size") <= col("reach")
    )
    candidates = members.join(others.hint("merge"), "bucket").where(
        sizes_compatible & (col("component") != col("other.component"))
    )
    endpoints = struct("node", "component"), struct("other.node", "other.component")
    pairs = candidates.select(
        least(*endpoints).alias("one"), greatest(*endpoints).alias("other")
    ).select("one.*", "other.*")
    return pairs.toDF("node", "a", "partner", "b").distinct()


def _build_comparison_tiles(members: DataFrame) -> DataFrame:
    """Tile the comparisons of each non-main set (``asks``) with all sets in oversized buckets of the same ``main``."""
    is_outside_main = col("component") != col("main")
    distinct_members = materialize(
        members.select("main", "node", "size", "component").distinct()
    )
    axis_sizes = {"rows": when(is_outside_main, col("size")), "columns": col("size")}
    tile_counts = [
        ceil(F.sum(sizes) / _TILE_ELEMENTS).alias(axis)
        for axis, sizes in axis_sizes.items()
    ]
    with_tile_counts = _join_lookup(
        distinct_members,
        materialize(distinct_members.groupBy("main").agg(*tile_counts)),
        "main",
    )

    def assign_tiles(is_query: bool, hash_axis: str, replicate_axis: str) -> DataFrame:
        coordinates = {
            hash_axis: pmod(xxhash64("node"), hash_axis),
            replicate_axis: explode(sequence(lit(0), col(replicate_axis) - 1)),
        }
        replicated = with_tile_counts.where(
            is_outside_main | (not is_query)
        ).withColumns(coordinates)
        return replicated.select(
            xxhash64("main", *axis_sizes).alias("tile"),
            "node",
            "component",
            lit(is_query).alias("asks"),
        )

    return assign_tiles(True, "rows", "columns").union(
        assign_tiles(False, "columns", "rows")
    )


def link_buckets(
    members: DataFrame, sets: CandidateSets, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Map each ``node`` to a ``root``, such that similar ``sets`` that share a bucket have the same root.

    ``members`` is the output of ``find_shared_buckets``. Root nodes are omitted from the result. Buckets with more than
    ``max_bucket_size`` members are treated as oversized, which only affects performance.
    """
    initial_pairs = _initial_candidate_pairs(members)
    roots = resolve_roots(
        materialize(
            sets.similar_pairs(initial_pairs).withColumnRenamed("partner", "root")
        )
    )
    unresolved = _find_unresolved_members(members, roots)
    is_oversized = col("members") > max_bucket_size
    if unresolved.isEmpty():
        return roots

    if not unresolved.where(is_oversized).isEmpty():
        with staged_briefly(
            sets.elements(unresolved.where(is_oversized).select("node").distinct())
        ) as elements:
            prefix_members = _prefix_filter_buckets(elements, sets.percent)
        previous = unresolved
        unresolved = _find_unresolved_members(
            unresolved.where(~is_oversized)
            .select(*_MEMBER_COLUMNS)
            .union(prefix_members),
            roots,
        )
        release_materialized(previous, prefix_members)
    with staged_briefly(
        _cross_component_pairs(unresolved.where(~is_oversized))
    ) as pairs:
        edges = sets.similar_pairs(pairs).select("a", "b")
        if not unresolved.where(is_oversized).isEmpty():
            edges = edges.union(
                sets.spanning_links(
                    _build_comparison_tiles(unresolved.where(is_oversized))
                )
            )
        merged_roots = connected_components(edges)
    release_materialized(initial_pairs, unresolved)
    return resolve_roots(roots.union(merged_roots))
