"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings.

Two sets match if their Jaccard similarity reaches the threshold. Matching sets share a prefix
shingle under any global ordering. Following Rong et al., "Efficient and Scalable Processing of
String Similarity Join" (2013), the primary ordering generates candidates and the secondary
orderings filter them before verification. Non-matching pairs are never materialised as rows:

1. Deduplicate documents with identical shingle sets.
2. Order shingles rarest first, and drop sets whose prefix shares no shingle with another set.
3. Group the remaining sets by the smallest node id that shares a prefix shingle with them. Split
   each group (``crowd``) into cells of bounded size.
4. Compare the sets within each cell. Each group's pivot set is replicated to all of its cells.
5. Pair cells with overlapping prefixes, unless both are connected to the same pivot. A connected
   group of near-duplicates thus takes linear time, and any other is distributed over many tasks.
6. Filter each cell pair using only prefixes and small bitmaps. Only sets that still have a
   candidate under every ordering are shuffled in full for verification.
7. Compute the connected components of the matches.

Shingles are compared by 63-bit hashes, and whole sets and rows by 128-bit digests.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from barlake.llm.jaccard_tiles import (
    SetSketches,
    SimilarityConfig,
    Tile,
    compute_secondary_prefixes,
    parities,
)
from barlake.llm.ragged import RaggedArray
from barlake.llm.staging import Stage, scratch, stage_table
from barlake.llm.texts import (
    apply_text_udf,
    temp_column_name,
    struct_array,
    sanitize_text,
)
from barlake.llm.words import WHITESPACE, split_words
from barlake.operators.components import with_component_id
from barlake.operators.joins import join_lookup
from barlake.session import get_shuffle_partitions

DEFAULT_CELL_SHINGLES = 150_000

# Fixed overhead per set, added to its shingle count. Limits the number of small sets in a cell.
_SET_WEIGHT = 100

# A skewed shingle that generates more cell pairs than this is salted across multiple lanes.
_PAIRS_PER_LANE = 1_000_000


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    count_links: bool = False,
    cell_shingles: int = DEFAULT_CELL_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component. Text is split on ASCII
    whitespace, and only A to Z are lowercased. A text shorter than one shingle yields a single
    shingle of all its words. ``count_links`` adds ``n_links``, the number of other rows that a row
    matches, which requires verifying every candidate within a group.
    ``cell_shingles`` limits the work per task and does not affect the result.

    Texts that are null or have no words match nothing. Long texts are not truncated. Each input row
    produces one output row and is compared by its own text, even if its id is duplicated or null.
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored,
    and empty input produces empty output.
    """
    classes = _compute_similarity_classes(docs, similarity, count_links, cell_shingles)
    profiles = docs.select(
        "doc_id", _shingle_set_profile(similarity).alias("set")
    ).select("doc_id", "set.*")
    columns = {
        "n_shingles": F.col("size"),
        "component_id": F.coalesce("leader.doc_id", "doc_id"),
        **({"n_links": F.coalesce("n_links", F.lit(0))} if count_links else {}),
    }
    return (
        join_lookup(profiles, classes, ["digest"])
        .withColumns(columns)
        .select("doc_id", *columns)
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    cell_shingles: int = DEFAULT_CELL_SHINGLES,
) -> DataFrame:
    """Keep one row per ``similarity_classes`` component, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a digest of
    the text, then by the other columns cast to strings. Rows without words are retained, but
    deduplicated by id and text.
    """
    key = temp_column_name()
    is_leader_col = temp_column_name()
    classes = _compute_similarity_classes(docs, similarity, False, cell_shingles)
    leaders = classes.where(F.col("first") == F.col("leader")).select(
        F.col("leader.key").alias(key), F.lit(True).alias(is_leader_col)
    )
    has_words = sanitize_text().rlike(f"[^{WHITESPACE.decode()}]")
    flagged = _deduplicate_by_key(docs, key).join(leaders, key, "left")
    return flagged.where(F.col(is_leader_col) | ~has_words).drop(key, is_leader_col)


def _compute_similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool, cell_shingles: int
) -> DataFrame:
    """Return each distinct set's ``digest``, ``first`` row, component ``leader`` and ``n_links``."""
    docs = docs.select("doc_id", "text")
    with scratch(docs.sparkSession, "jaccard-join") as stage:
        sets = stage(_distinct_sets(docs, similarity))
        candidate_sets = stage(_with_shared_prefix(sets, similarity, stage))
        members = _with_shingles(
            _assign_cells(candidate_sets, cell_shingles, stage), docs, similarity
        )
        members = stage(_compare_within_cells(members, similarity, count_links))
        cross_cell_edges = stage(
            _compare_across_cells(members, similarity, count_links, stage)
        )

        edges = members.select(*cross_cell_edges.columns).union(cross_cell_edges)
        classes = with_component_id(
            sets.select("digest", "first", "n_copies"), edges, "first"
        )
        if count_links:
            counts = edges.groupBy("first").agg(F.sum("n_links").alias("n_links"))
            n_links = F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1
            classes = classes.join(counts, "first", "left").withColumn(
                "n_links", n_links
            )
        return stage_table(classes, "similarity-classes")


def _row_key() -> Column:
    """Hash the id and text into a join key that works even for null or duplicate ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat_ws(" ", doc_id, "text")))


def _deduplicate_by_key(docs: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``. Spark drops duplicates within each task before the shuffle."""
    tie_break_col = temp_column_name()
    row_number_col = temp_column_name()
    without_text = F.struct("*").dropFields("text").cast("string")
    keyed = docs.select("*", _row_key().alias(key), without_text.alias(tie_break_col))
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(tie_break_col))
    return (
        keyed.withColumn(row_number_col, row_number)
        .where(F.col(row_number_col) == 1)
        .drop(tie_break_col, row_number_col)
    )


def _shingle_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    for shingles in split_words(texts, WHITESPACE).shingles(similarity.shingle_words):
        sorted_hashes = np.sort(shingles >> 1).view(np.int64)
        is_first = np.ones(len(sorted_hashes), bool)
        is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        yield sorted_hashes[is_first]


def _max_counted_hash(similarity: SimilarityConfig) -> int:
    """Return the largest hash that the primary ordering ranks by frequency; the rest go by value.

    Any global ordering finds every match, so frequencies are only counted for a fraction of the
    hash space, large enough to leave a choice of rare shingles for each prefix.
    """
    fraction = 1.5 * (1 - similarity.threshold) + 0.05
    return min(int(fraction * 2**63), 2**63 - 1)


def _shingle_set_profile(similarity: SimilarityConfig) -> Column:
    """Compute a set's ``digest``, ``size`` and ``leading`` shingles under the primary ordering."""
    max_counted = _max_counted_hash(similarity)

    def get_leading_shingles(shingles: np.ndarray) -> np.ndarray:
        n_counted = shingles.searchsorted(max_counted, side="right")
        return shingles[: max(n_counted, similarity.prefix_size(len(shingles)))]

    def compute_profiles(texts: pa.Array) -> pa.Array:
        sets = list(_shingle_sets(texts, similarity))
        return struct_array(
            digest=pa.array(map(xxh3_128_digest, sets), pa.binary()),
            size=pa.array(map(len, sets), pa.int64()),
            leading=RaggedArray.of_rows(
                list(map(get_leading_shingles, sets)), np.int64
            ).to_lists(),
        )

    return apply_text_udf(
        compute_profiles,
        "digest binary, size long, leading array<long>",
        sanitize_text(),
    )


def _distinct_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with a unique ``node`` id."""
    row_ref = F.struct(
        F.isnull("doc_id").alias("is_nameless"), "doc_id", _row_key().alias("key")
    )
    return (
        docs.select(row_ref.alias("row"), _shingle_set_profile(similarity).alias("set"))
        .select("row", "set.*")
        .where(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.min("row").alias("first"),
            F.count("*").alias("n_copies"),
            F.first("leading").alias("leading"),
        )
        .withColumns(
            {"n_leading": F.size("leading"), "node": F.monotonically_increasing_id()}
        )
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _reach(similarity: SimilarityConfig, n_unshared: Column) -> Column:
    """Return the maximum size of a match that lacks this set's first ``n_unshared`` shingles."""
    num, denom = similarity.ratio
    return _integer_divide((F.col("size") - n_unshared) * (num + denom), num) - F.col(
        "size"
    )


def _with_shared_prefix(
    sets: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Keep the sets that may match, adding the ``prefix`` after their ``n_own`` unique shingles."""
    postings = sets.select("node", F.explode("leading").alias("shingle"))
    is_counted = F.col("shingle") <= _max_counted_hash(similarity)
    rank = F.when(is_counted, F.col("count")).otherwise(2**63 - 1).alias("rank")
    ranks = (
        postings.groupBy("shingle")
        .count()
        .select("shingle", rank)
        .where(F.col("rank") > 1)
    )
    sorted_shingles = F.sort_array(
        F.collect_list(F.struct("rank", "shingle"))
    ).shingle.alias("shared")
    shared_shingles = (
        postings.join(stage(ranks), "shingle").groupBy("node").agg(sorted_shingles)
    )

    num, denom = similarity.ratio
    shared_prefix_size = (
        _integer_divide(F.col("size") * (denom - num), denom) + 1 - F.col("n_own")
    )
    return (
        sets.select("node", "first", "size", "n_copies", "n_leading")
        .join(shared_shingles, "node")
        .withColumn("n_own", F.col("n_leading") - F.size("shared"))
        .where(shared_prefix_size > 0)
        .withColumn("prefix", F.slice("shared", 1, shared_prefix_size.cast("int")))
        .withColumn("reach", _reach(similarity, F.col("n_own")))
        .drop("n_leading", "shared")
    )


def _assign_cells(
    candidate_sets: DataFrame, cell_shingles: int, stage: Stage
) -> DataFrame:
    """Add each set's group (``crowd``), partition (``part`` of ``n_parts``) and group ``pivot``.

    The pivot is the set with the lowest fraction of unique shingles, which is typically the
    original that the near-duplicates derive from.
    """
    unique_fraction = (F.col("n_own") / F.col("size")).alias("own_share")
    postings = candidate_sets.select(
        "node", "size", unique_fraction, F.explode("prefix").alias("shingle")
    )
    min_nodes = postings.groupBy("shingle").agg(F.min("node").alias("least"))
    neighbours = join_lookup(postings, min_nodes, ["shingle"]).groupBy(
        "node", "size", "own_share"
    )
    assignments = stage(neighbours.agg(F.min("least").alias("crowd")))
    n_cells = F.ceil(F.sum(F.col("size") + _SET_WEIGHT) / cell_shingles)
    groups = assignments.groupBy("crowd").agg(
        F.least(n_cells, F.count("*")).alias("n_parts"),
        F.min(F.struct("own_share", "node")).node.alias("pivot"),
    )
    cells = join_lookup(assignments.select("node", "crowd"), groups, ["crowd"])
    return candidate_sets.join(cells, "node").withColumn(
        "part", F.pmod(F.xxhash64("node"), "n_parts")
    )


def _with_shingles(
    sets: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each set's full ``shingles``, recomputed from the text of its first row."""

    def serialise_shingles(texts: pa.Array) -> pa.Array:
        return RaggedArray.of_rows(
            list(_shingle_sets(texts, similarity)), np.int64
        ).to_binary()

    with_text = sets.join(
        _deduplicate_by_key(docs, "key"), F.col("first.key") == F.col("key")
    )
    shingles = apply_text_udf(serialise_shingles, "binary", sanitize_text()).alias(
        "shingles"
    )
    return with_text.select(*sets.columns, shingles)


def _compare_within_cells(
    members: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Compare the sets in each cell, adding a connected ``peer``, ``n_links`` and ``cell``.

    ``cell.follows_pivot`` marks sets connected to the pivot. It is false with ``count_links``.
    """

    def compare_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("is_pivot", "descending"), ("n_own", "ascending")])
        roots, n_links = Tile(cell, similarity).connect(
            len(cell), lambda row: row + 1, count_links
        )
        new_columns = {
            "peer": cell["first"].take(roots),
            "n_links": n_links,
            "follows_pivot": (roots == 0) & (not count_links),
        }
        return pa.table({**dict(zip(cell.column_names, cell.columns)), **new_columns})

    is_pivot = F.col("node") == F.col("pivot")
    all_parts = F.sequence(F.lit(0), F.col("n_parts") - 1)
    target_parts = F.when(is_pivot & F.lit(not count_links), all_parts).otherwise(
        F.array("part")
    )
    replicated = members.withColumn("is_pivot", is_pivot).withColumn(
        "seat", F.explode(target_parts)
    )
    schema = StructType([*replicated.schema]).add(
        "peer", members.schema["first"].dataType
    )
    schema = schema.add("n_links", "long").add("follows_pivot", "boolean")
    compared = replicated.groupBy("crowd", "seat").applyInArrow(
        compare_cell, schema.simpleString()
    )
    cell = F.struct("crowd", "part", "follows_pivot").alias("cell")
    output_cols = (
        "first",
        "peer",
        "n_links",
        "size",
        "n_copies",
        "n_own",
        "reach",
        "prefix",
        "shingles",
    )
    return compared.where(F.col("seat") == F.col("part")).select(cell, *output_cols)


def _find_cross_group_buckets(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a row per prefix ``shingle`` and ``cell``, for shingles in more than one ``party``.

    Cells connected to the same pivot share a ``party`` key; every other cell has its own.
    """
    postings = members.select(
        "cell", "size", "n_own", F.posexplode("prefix").alias("position", "shingle")
    )
    cell = F.col("cell")
    max_match_size = _reach(similarity, F.col("n_own") + F.col("position"))
    party_key = F.struct(
        cell.crowd, F.when(cell.follows_pivot, -1).otherwise(cell.part)
    )
    buckets = (
        postings.groupBy("shingle", "cell")
        .agg(F.min("size").alias("size"), F.max(max_match_size).alias("reach"))
        .withColumn("party", party_key)
    )
    n_pairs = (F.sum("count") ** 2 - F.sum(F.col("count") ** 2)) / 2
    n_salts = F.least(F.ceil(n_pairs / _PAIRS_PER_LANE), F.sum("count")).alias(
        "n_lanes"
    )
    salt_counts = (
        buckets.groupBy("shingle", "party").count().groupBy("shingle").agg(n_salts)
    )
    return join_lookup(buckets, salt_counts.where("n_lanes > 0"), ["shingle"], "inner")


def _find_candidate_cell_pairs(buckets: DataFrame) -> DataFrame:
    """Return the pairs of ``cells`` that may contain a match not yet found.

    Each cell is joined to its shingle's higher ``party`` keys first and only then to their cells,
    so pairs with the same key are never generated. The join is salted by ``lane``: each left cell
    hashes to one lane, and the right side is replicated to all of them.
    """
    salt = F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1)).alias("lane")
    right_cols = [
        F.col(name).alias(f"other_{name}")
        for name in ("party", "cell", "size", "reach")
    ]
    right = buckets.select("shingle", salt, *right_cols)
    join_keys = ["shingle", "lane"]
    left_cell = F.col("cell")
    right_cell = F.col("other_cell")
    sizes_compatible = (F.col("size") <= F.col("other_reach")) & (
        F.col("other_size") <= F.col("reach")
    )
    already_compared = (left_cell.crowd == right_cell.crowd) & (
        left_cell.part == right_cell.part
    )
    return (
        buckets.withColumn("lane", F.pmod(F.xxhash64("cell"), "n_lanes"))
        .repartition(get_shuffle_partitions(buckets.sparkSession), *join_keys)
        .join(right.select(*join_keys, "other_party").distinct(), join_keys)
        .where(F.col("party") < F.col("other_party"))
        .join(right, [*join_keys, "other_party"])
        .where(sizes_compatible & ~already_compared)
        .select(F.array(left_cell, right_cell).alias("cells"))
        .distinct()
    )


def _candidates(
    members: DataFrame, meetings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``first`` and ``side`` of the sets that pass all filters, per pair of ``cells``."""

    def compute_sketches(shingles: pa.Array) -> pa.Array:
        sets = RaggedArray.from_binary(shingles, np.uint64)
        secondary_prefixes = compute_secondary_prefixes(sets, similarity)
        return struct_array(
            further=secondary_prefixes.to_binary(), parities=parities(sets).to_binary()
        )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        sides = sorted(
            (np.flatnonzero(tile["side"].to_numpy() == n) for n in (0, 1)), key=len
        )
        return tile.select(output_cols).filter(
            SetSketches(tile, similarity).has_candidate(*sides)
        )

    output_cols = ["cells", "side", "first"]
    sketch = apply_text_udf(
        compute_sketches, "further binary, parities binary", F.col("shingles")
    )
    sketches = members.withColumn("outline", sketch).select(
        "cell", "first", "size", "reach", "prefix", "outline.*"
    )
    pair_sides = meetings.select("cells", F.posexplode("cells").alias("side", "cell"))
    joined = pair_sides.join(sketches, "cell")
    return joined.groupBy("cells").applyInArrow(
        filter_candidates, joined.select(output_cols).schema
    )


def _compare_across_cells(
    members: DataFrame, similarity: SimilarityConfig, count_links: bool, stage: Stage
) -> DataFrame:
    """Return ``first``, ``peer`` and ``n_links`` for the sets with a match in another cell."""

    def compare_cell_pair(tile: pa.Table) -> pa.Table:
        sides = tile["side"].to_numpy()
        smaller_side = np.bincount(sides).argmin()
        tile = tile.take(np.argsort(sides != smaller_side))
        n_rows = np.sum(sides == smaller_side)
        roots, n_links = Tile(tile, similarity).connect(
            n_rows, lambda _: n_rows, count_links
        )
        edges = {
            "first": tile["first"],
            "peer": tile["first"].take(roots),
            "n_links": n_links,
        }
        return pa.table(edges).filter(n_links > 0)

    cell_pairs = _find_candidate_cell_pairs(
        stage(_find_cross_group_buckets(members, similarity))
    )
    candidates = stage(_candidates(members, cell_pairs, similarity))
    tiles = candidates.join(members.drop("peer", "n_links"), "first").groupBy("cells")
    return tiles.applyInArrow(
        compare_cell_pair, members.select("first", "peer", "n_links").schema
    )
