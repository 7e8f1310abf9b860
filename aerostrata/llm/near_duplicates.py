"""Exact Jaccard similarity join on word shingles using signature trees, plus match clustering.

Candidates are pruned in stages, none of which drops a matching pair:

1. Deduplicate documents with identical shingle sets.
2. Filter out sets with too many shingles that appear in no other set.
3. Group sets with the same size and shared shingles, such as filled-in forms, into one profile.
4. In large groups of near duplicates, form a clique from the profiles close to the most typical
   member (the anchor). The triangle inequality guarantees they match without pairwise comparison.
5. Order profiles so that similar ones are adjacent, and partition them into trees of equal load.
6. Compare each tree with itself, and with the profiles of later trees that share one of its
   rarest shingles (prefix filtering). Tasks count their matches and return only a spanning
   forest, so no cluster is ever materialized as pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    every,
    explode,
    explode_outer,
    expr,
    first,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    log2,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from aerostrata.llm import arrays
from aerostrata.llm.expressions import total
from aerostrata.llm.signature_tree import Level, similar_pairs, token_bitmaps
from aerostrata.operators.components import (
    connected_components,
    local_connected_components,
)
from aerostrata.operators.joins import broadcast_or_salted_join
from aerostrata.sources.workspace import checkpoint

# Target profiles per tree. A tree holds fewer if their shingles would exceed TREE_SHINGLES.
TREE_PROFILES = 512
TREE_SHINGLES = 1 << 17
# A prefix shingle is hot if the profiles containing it would fill more than this many trees.
CROWD_TREES = 8
# Hash bits retained per shared shingle. The higher bits store the log2 of its frequency.
_HASH_BITS = 57
# Number of hash buckets used to order profiles, which bounds the size of the bucket offset table.
_NUM_HASH_RANGES = 1 << 20


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, count_links: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each row.

    Each document is represented by its set of ``shingle_words``-word shingles, with A-Z
    lower-cased; a shorter text is a single shingle. Two rows match if their Jaccard similarity is
    at least ``percent``. ``component_id`` is the lowest ``doc_id`` in the connected component.
    Shingles and sets are identified by 64-bit hashes. If ``count_links`` is false, an anchor's
    group only needs to be connected, which doubles its radius and skips far more comparisons in
    large clusters.

    Null texts and texts without words match nothing; long texts are not truncated. Rows with a
    null id are excluded from matching and get a null component. Duplicate rows are all returned
    and match each other. Empty input returns no rows. Only ``doc_id`` and ``text`` are read.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need a word, and the similarity must be from 1 to 100 percent"
        )
    docs = docs.select("doc_id", "text")
    build_shingles = partial(_build_shingle_sets, shingle_words=shingle_words)
    doc_sets = checkpoint(build_shingles(docs).drop("shingles"))
    is_eligible = isnotnull("doc_id") & (col("size") > 0)
    sets = checkpoint(
        _deduplicate_sets(doc_sets.filter(is_eligible), build_shingles(docs), percent)
    )
    candidate_sets = sets.filter(col("own") <= _max_missing_shingles(percent))
    candidate_keys = candidate_sets.selectExpr("doc_id", "set_id AS wanted", "copies")
    candidate_docs = broadcast_or_salted_join(docs, candidate_keys, ["doc_id"])
    # This filter only matters when rows with different texts share an id.
    candidates = checkpoint(build_shingles(candidate_docs)).filter("set_id = wanted")
    shared_sets = checkpoint(_get_shared_shingles(candidates, percent))

    anchor_percent = (100 + percent) / 2 if count_links else percent
    profiles = _with_anchor_cliques(
        checkpoint(_build_profiles(shared_sets, percent)), shared_sets, anchor_percent
    )
    matches = _run_tree_comparisons(
        _plan_tree_comparisons(_planted(profiles)), shared_sets, percent
    )
    components = checkpoint(_assign_components(sets, shared_sets, profiles, matches))
    clustered = _skew_join(doc_sets, components, "set_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce(when(is_eligible, col("component_id")), "doc_id").alias(
            "component_id"
        ),
        coalesce(when(is_eligible, col("n_links")), lit(0)).alias("n_links"),
    )
    return clustered if count_links else clustered.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the lowest-id document of each ``cluster_near_duplicates`` cluster, with all columns.

    Rows with a null id or no words are kept. Rows that share an id are kept if that id is the
    lowest in any cluster, and are then deduplicated by text.
    """
    is_representative = bool_or(col("doc_id") == col("component_id")).alias("leads")
    clusters = cluster_near_duplicates(docs, shingle_words, percent, count_links=False)
    id_stats = clusters.groupBy("doc_id").agg(
        is_representative, count("doc_id").alias("rows")
    )
    duplicates = checkpoint(id_stats.filter(~col("leads") | (col("rows") > 1)))
    result = broadcast_or_salted_join(
        docs, duplicates.select("doc_id"), ["doc_id"], "anti"
    )
    repeated_ids = duplicates.filter("leads").select("doc_id")
    if not repeated_ids.isEmpty():
        deduplicated = broadcast_or_salted_join(
            docs, repeated_ids, ["doc_id"], "semi"
        ).dropDuplicates(["doc_id", "text"])
        result = result.unionByName(deduplicated)
    return result.select(*(result[f"`{name}`"] for name in docs.columns))


def _build_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    hash_shingles = partial(_hash_shingles, width=shingle_words)
    shingles = arrays.make_text_udf(hash_shingles, "array<long>", bulky=True)("text")
    set_columns = {
        "set_id": xxhash64("shingles"),
        "size": size("shingles").cast("long"),
    }
    return docs.withColumn("shingles", shingles).drop("text").withColumns(set_columns)


def _hash_shingles(column: pa.Array, width: int) -> pa.Array:
    texts = arrays.TextBuffer(column, lower_ascii=True)
    starts, ends = texts.words()
    word_offsets = texts.borders_among(starts)
    n_words = np.diff(word_offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    row_indices, positions = arrays.expand_counts(counts)
    shingle_starts = word_offsets[row_indices] + positions
    shingle_ends = shingle_starts + np.minimum(n_words, width)[row_indices]
    shingles = arrays.hash_ranges(
        texts.hashes(starts, ends), shingle_starts, shingle_ends
    )
    return arrays.to_arrow_hash_lists(
        *arrays.distinct_rows(shingles, arrays.counts_to_offsets(counts))
    )


def _max_missing_shingles(percent: int) -> Column:
    """Return the maximum number of a set's shingles that a matching set can lack."""
    return expr(f"size * {100 - percent} div 100")


def _skew_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join with both sides read directly from a shuffle, so Spark splits skewed keys."""
    return rows.join(lookup.hint("merge"), key, how)


def _deduplicate_sets(
    doc_sets: DataFrame, shingled_docs: DataFrame, percent: int
) -> DataFrame:
    """Return one row per set with its lowest id, row count (``copies``) and ``own`` count.

    ``own`` is a lower bound on the number of shingles unique to the set. Sampling a fixed fraction
    of the hash range, 1.5 times the fraction allowed to be missing, rules out most sets without
    shuffling their other shingles. Sets that the sample cannot rule out remain candidates.
    """
    sample_fraction = min(1.5 * (100 - percent) / 100 + 0.01, 1.0)
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63
    # A plain explode would make Spark test for empty sets first, and shingle each text twice.
    set_shingles = shingled_docs.select(
        "set_id", explode_outer("shingles").alias("shingle")
    )
    unique_shingles = (
        set_shingles.filter(col("shingle") <= max_hash)
        # Shorter hashes are cheaper to shuffle; collisions only make unique shingles look shared.
        .groupBy(shiftrightunsigned("shingle", 16))
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("sole_holder"))
        .filter("set_id = sole_holder")
    )
    return (
        doc_sets.unionByName(
            unique_shingles.select("set_id", "sole_holder"), allowMissingColumns=True
        )
        .groupBy("set_id")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("doc_id").alias("copies"),
            F.max("size").alias("size"),
            count("sole_holder").alias("own"),
        )
    )


def _get_shared_shingles(candidates: DataFrame, percent: int) -> DataFrame:
    """Return each set's shared shingles, rarest first, dropping sets with too few to match.

    ``rarest`` is the prefix length for prefix filtering. Two matching sets must have a shingle in
    common in their prefixes, or more would be missing than the threshold allows.
    """
    set_shingles = candidates.select("set_id", explode("shingles").alias("shingle"))
    counts = checkpoint(
        set_shingles.groupBy("shingle").count().filter(col("count") > 1)
    )
    # Store the log2 frequency in the high bits so that hashes sort rarest first.
    frequency_bits = shiftleft(floor(log2("count")), _HASH_BITS)
    ranked_hash = frequency_bits + shiftrightunsigned("shingle", 64 - _HASH_BITS)
    metadata_cols = ["doc_id", "copies", "size"]
    prefix_length = _max_missing_shingles(percent) + 1 - (col("size") - size("shared"))
    return (
        _skew_join(set_shingles, counts, "shingle")
        .groupBy("set_id")
        .agg(sort_array(collect_set(ranked_hash)).alias("shared"))
        .join(
            candidates.groupBy("set_id").agg(
                *(F.min(name).alias(name) for name in metadata_cols)
            ),
            "set_id",
        )
        .withColumns(
            {"rarest": prefix_length.cast("int"), "profile": xxhash64("size", "shared")}
        )
        .filter(col("rarest") > 0)
    )


def _build_profiles(shared_sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per profile with a representative set and its row count (``rows``).

    ``twins`` equals ``rows`` if the profile's sets match each other, and is null otherwise.
    """
    overlap = size("shared")
    row_count = F.sum("copies")
    log_frequencies = transform(
        "shared", lambda shingle: shiftright(shingle, _HASH_BITS)
    )
    return shared_sets.groupBy(
        "profile",
        F.slice("shared", 1, col("rarest")).alias("rarest"),
        array_min(transform("shared", lambda shingle: xxhash64(shingle))).alias(
            "min_hash"
        ),
        greatest(overlap, lit(TREE_SHINGLES // TREE_PROFILES)).alias("load"),
    ).agg(
        F.min("set_id").alias("set_id"),
        F.min("doc_id").alias("lowest"),
        F.max(total(log_frequencies) / col("size")).alias("typicality"),
        row_count.alias("rows"),
        when(
            every(_meets_jaccard_threshold(percent, overlap, 2 * col("size"))),
            row_count,
        ).alias("twins"),
    )


def _meets_jaccard_threshold(
    percent: float, overlap: Column, size_sum: Column
) -> Column:
    return (100 + percent) * overlap.cast("long") >= percent * size_sum


def _with_anchor_cliques(
    profiles: DataFrame, shared_sets: DataFrame, anchor_percent: float
) -> DataFrame:
    """Assign a clique (``clan``) and a ``tree`` to profiles close enough to a hot shingle's anchor.

    All rows in a clique count as matching each other. Clique trees have negative ids and contain
    no other profiles.
    """
    prefix_shingles = profiles.withColumn("shingle", explode("rarest"))
    total_load = F.sum("load").alias("length")
    hot_shingles = checkpoint(
        prefix_shingles.groupBy("shingle")
        .agg(total_load, F.max(struct("typicality", "set_id")).alias("anchor"))
        .filter(col("length") > CROWD_TREES * TREE_SHINGLES)
    )
    if hot_shingles.isEmpty():
        return profiles.withColumns(
            dict.fromkeys(["clan", "tree"], lit(None).cast("long"))
        )

    anchors_by_set = _skew_join(prefix_shingles, hot_shingles, "shingle").groupBy(
        "set_id"
    )
    candidates = shared_sets.join(
        anchors_by_set.agg(F.max("anchor").set_id.alias("clan")), "set_id"
    )
    anchors = shared_sets.selectExpr(
        "set_id AS clan", "shared AS theirs", "size AS their_size"
    )
    overlap = size(array_intersect("shared", "theirs"))
    is_near_anchor = _meets_jaccard_threshold(
        anchor_percent, overlap, col("size") + col("their_size")
    )
    assignments = (
        _skew_join(candidates, anchors, "clan")
        .filter(is_near_anchor)
        .select("set_id", "clan")
    )
    with_cliques = checkpoint(profiles.join(assignments, "set_id", "left"))

    clique_aggs = (
        total_load,
        F.sum("rows").alias("clan_rows"),
        F.min("lowest").alias("clan_lowest"),
    )
    members = with_cliques.filter(isnotnull("clan"))
    tree_index = pmod("profile", ceil(col("length") / TREE_SHINGLES))
    clique_profiles = _skew_join(
        members, checkpoint(members.groupBy("clan").agg(*clique_aggs)), "clan"
    )
    clique_profiles = clique_profiles.withColumns(
        {
            "twins": col("clan_rows"),
            "lowest": col("clan_lowest"),
            "tree": _to_negative_id(xxhash64("clan", tree_index)),
        }
    )
    return clique_profiles.unionByName(
        with_cliques.filter(isnull("clan")), allowMissingColumns=True
    )


def _to_negative_id(number: Column) -> Column:
    return -1 - shiftrightunsigned(number, 2)


def _planted(profiles: DataFrame) -> DataFrame:
    """Assign a ``tree`` to each profile that is not in a clique.

    Profiles are bucketed by MinHash, which similar profiles usually share. Each bucket covers a
    range as long as its total load and is filled evenly, so a large bucket spans many trees.
    """
    bucket = when(isnull("clan"), pmod("min_hash", lit(_NUM_HASH_RANGES)))
    bucketed = profiles.withColumn("stretch", bucket)
    bucket_loads = (
        bucketed.dropna(subset="stretch")
        .groupBy("stretch")
        .agg(F.sum("load").alias("span"))
    )
    bucket_offsets = bucket_loads.withColumn(
        "end", F.sum("span").over(Window.orderBy("stretch"))
    )
    tree = coalesce("tree", expr(f"(`end` - pmod(profile, span)) div {TREE_SHINGLES}"))
    return bucketed.join(broadcast(bucket_offsets), "stretch", "left").withColumn(
        "tree", tree
    )


def _plan_tree_comparisons(tree_profiles: DataFrame) -> DataFrame:
    """Assign profiles to comparison groups, keyed by build tree (``host``) and batch (``shift``).

    Batch 0 is a tree's self-join. A profile also probes each earlier tree that shares one of its
    prefix shingles, so every pair is compared at most once. The trees of a clique have the same
    rank and no batch 0. Probes are split into batches of about one tree's load, which run as
    separate tasks. Each ``party`` array is a subset of one tree, which bounds its size.
    """
    entry = struct("set_id", "tree", "min_hash", "load", "lowest", "rows").alias(
        "entry"
    )
    rank = coalesce(_to_negative_id(col("clan")), "tree").alias("rank")
    rank_window = Window.partitionBy("shingle").orderBy("rank")
    earlier_trees = collect_list("tree").over(
        rank_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    probe_rows = (
        tree_profiles.select("tree", rank, entry, explode("rarest").alias("shingle"))
        .groupBy("shingle", "rank", "tree")
        .agg(collect_list("entry").alias("party"))
        .withColumn("hosts", earlier_trees)
        .select(explode("hosts").alias("host"), "tree", "party")
    )
    build_rows = tree_profiles.select(
        col("tree").alias("host"), "tree", array(entry).alias("party")
    )

    entries = col("party")
    batch = col("shift")
    is_probe = col("tree") != col("host")
    batch_window = Window.partitionBy("host").orderBy(is_probe, "tree")
    cumulative_load = F.sum(
        when(is_probe, total(entries.load, "long")).otherwise(0)
    ).over(batch_window)
    is_batch_start = batch > lag(batch).over(batch_window)
    with_build_entries = concat(first(entries).over(batch_window), entries)
    return (
        probe_rows.union(build_rows)
        .groupBy("host", "tree")
        .agg(array_distinct(flatten(collect_set(entries))).alias("party"))
        .withColumn("shift", ceil(cumulative_load / TREE_SHINGLES))
        .withColumn(
            "party", when(is_batch_start, with_build_entries).otherwise(entries)
        )
        .filter((col("host") >= 0) | (batch > 0))
        .select("host", "shift", inline(entries))
    )


def _run_tree_comparisons(
    comparisons: DataFrame, shared_sets: DataFrame, percent: int
) -> DataFrame:
    """Return match count (``linked``), root (``leader``) and ``lowest`` id by group and profile."""

    def match_group(group: pa.Table) -> pa.Table:
        sort_keys = [("visiting", "ascending"), ("min_hash", "ascending")]
        return _match_tree_group(group.sort_by(sort_keys), percent)

    return (
        _skew_join(
            comparisons,
            shared_sets.select("set_id", "profile", "size", "shared"),
            "set_id",
        )
        .withColumn("visiting", col("tree") != col("host"))
        .groupBy("host", "shift")
        .applyInArrow(
            match_group, "profile long, linked long, leader long, lowest long"
        )
    )


def _match_tree_group(group: pa.Table, percent: int) -> pa.Table:
    """Match build rows (which must come first) with probe rows, or self-join if there are none."""
    ids, sizes, row_counts, is_probe, min_doc_ids = (
        group[name].to_numpy().astype(np.int64)
        for name in ("profile", "size", "rows", "visiting", "lowest")
    )
    shared = group["shared"].combine_chunks()
    shingle_offsets = arrays.counts_to_offsets(shared.value_lengths().to_numpy())
    bitmaps = token_bitmaps(shared.flatten().to_numpy(), shingle_offsets)
    n_build = len(ids) - int(is_probe.sum())
    build_side, probe_side = (
        Level(bitmaps[side], sizes[side], sizes[side])
        for side in (slice(n_build), slice(n_build, None))
    )
    other_side, offset = (probe_side, n_build) if len(probe_side) else (None, 0)

    roots = np.arange(len(ids))
    match_counts = np.zeros(len(ids), np.int64)
    for a, b in similar_pairs(build_side, other_side, percent):
        b = b + offset
        np.add.at(match_counts, a, row_counts[b])
        np.add.at(match_counts, b, row_counts[a])
        roots = local_connected_components(len(ids), roots[a], roots[b])[roots]
    np.minimum.at(min_doc_ids, roots, min_doc_ids.copy())
    matches = {
        "profile": ids,
        "linked": match_counts,
        "leader": ids[roots],
        "lowest": min_doc_ids[roots],
    }
    return pa.table(matches).filter(match_counts > 0)


def _assign_components(
    sets: DataFrame, shared_sets: DataFrame, profiles: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each set whose rows have at least one match."""
    implied_matches = profiles.filter(isnotnull("twins"))
    implied_matches = implied_matches.select(
        "profile", "lowest", "twins", col("clan").alias("leader")
    )
    profile_matches = checkpoint(
        matches.unionByName(implied_matches, allowMissingColumns=True)
        .groupBy("profile")
        .agg(
            F.max("twins").alias("twins"),
            zeroifnull(F.sum("linked")).alias("linked"),
            F.min("lowest").alias("lowest"),
            F.min("leader").alias("node"),
            collect_set("leader").alias("leaders"),
        )
    )
    # A profile with different roots in different comparison groups connects those roots.
    edges = profile_matches.select(
        col("node").alias("a"), explode("leaders").alias("b"), "lowest"
    )
    edges = edges.filter("a <> b")
    components = checkpoint(connected_components(edges))
    edges_by_component = _skew_join(
        edges, components.toDF("a", "component"), "a"
    ).groupBy("component")
    min_doc_ids = checkpoint(edges_by_component.agg(F.min("lowest").alias("least")))
    node_labels = _skew_join(components, min_doc_ids, "component")

    matched_sets = _skew_join(
        shared_sets.select("set_id", "profile", "copies"), profile_matches, "profile"
    )
    matched_sets = _skew_join(matched_sets, node_labels, "node", "left").selectExpr(
        "set_id",
        "least(lowest, least) AS lowest",
        "coalesce(twins, copies) - 1 + linked AS links",
    )
    exact_duplicates = sets.filter("copies > 1").selectExpr(
        "set_id", "doc_id", "copies - 1"
    )
    return (
        matched_sets.union(exact_duplicates)
        .groupBy("set_id")
        .agg(F.min("lowest").alias("component_id"), F.max("links").alias("n_links"))
    )
