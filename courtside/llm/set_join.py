"""Exact, size-aware Jaccard similarity join that returns the connected components of similar sets.

See Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). Two similar sets must share
two shingles in their prefixes, which hold their rarest shingles. Sets with a short prefix are *light* and are indexed
by its two-element subsets. The rest are *heavy* and scan the inverted list of each prefix shingle. The boundary
between the two is chosen to minimize the estimated cost.

Inverted lists are never expanded into pairs. Sets are partitioned into shards of bounded size, with similar sets
usually co-located. Each pass selects some members of every list as probes, sends them to the shards that contain
members of other groups for comparison, and removes them from the list. A list is finished once only one group
remains in it. A million near-duplicates therefore cost only a few probes per shard, and no edge that would merge two
groups is missed.
"""

from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.set_matching import Threshold, find_group_links
from courtside.operators.components import connected_components
from courtside.operators.joins import lookup
from courtside.scratch import LoopState, materialize

# Costs are measured in inverted list entries scanned. Writing an entry costs more because it is stored and shuffled.
# Scan cost is capped because a long list usually collapses into one group after its first probes.
_ENTRY_COST = 8
_MAX_SCAN_LENGTH = 64
_MAX_LIGHT_PREFIX_LENGTH = 2 * _MAX_SCAN_LENGTH // _ENTRY_COST + 1

# The number of probes grows by this factor on each pass.
_PROBE_GROWTH = 32

# Lists longer than this are split into slices and scanned by multiple tasks.
_SLICE_ENTRIES = 4_096

# Fixed overhead that each set adds to its shard's load, on top of its shingle count.
_SET_LOAD = 64


class JoinSettings(NamedTuple):
    """Tuning parameters for the similarity join.

    ``boundary`` is the maximum prefix length of a light set, chosen by the cost model by default. ``shard_load`` is
    the approximate number of shingles per shard.
    """

    boundary: int | None = None
    shard_load: int = 1 << 18
    first_probes: int = 64


def join_sets(
    sets: DataFrame,
    known_links: DataFrame,
    threshold: Threshold,
    settings: JoinSettings,
) -> DataFrame:
    """Merge groups connected by similar sets or ``known_links``; map each ``node`` to its minimum id, ``root``.

    ``sets`` must be a materialized table of distinct sets with columns ``set_id``, ``group`` (the node id), ``size``
    and ``shared`` (the shingles that also occur in other sets, in a consistent global order).
    """
    sets = with_prefixes(sets, threshold)
    boundary = (
        cheapest_boundary(sets) if settings.boundary is None else settings.boundary
    )
    sets = sets.withColumns(
        {
            "lists": _inverted_list_entries(boundary),
            "load": F.size("shared") + _SET_LOAD,
        }
    )
    sharded = _assign_shards(sets, settings.shard_load)
    entries = sharded.select(
        "set_id", "group", "size", "load", "shard", F.inline_outer("lists")
    )
    columns, roots = entries.columns, known_links
    entries_state = LoopState(sets.sparkSession, "open-lists")
    roots_state = LoopState(sets.sparkSession, "groups")

    def merge_groups(entries: DataFrame, roots: DataFrame) -> DataFrame:
        return connected_components(
            roots.union(_probe(entries, sets, threshold, settings.shard_load))
        )

    for iteration in count():
        marked_entries = _prune_and_mark_probes(
            entries, threshold, settings.first_probes * _PROBE_GROWTH**iteration
        )
        entries, metrics = entries_state.replace(
            marked_entries, waiting=F.count_if("is_waiting")
        )
        roots = roots_state.advance(merge_groups, entries, roots)
        if not metrics["waiting"]:
            return roots
        entries = lookup(
            entries.where("is_crowded AND NOT is_probe"),
            roots,
            {"group": "node"},
            "left",
        )
        entries = entries.withColumn("group", F.coalesce("root", "group")).select(
            columns
        )


def with_prefixes(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Add a ``prefix`` column of shared prefix shingles, and drop sets with fewer than the two needed to match."""
    size = F.col("size")
    # Shingles unique to a set are the rarest, so they occupy the first positions of its prefix.
    length = F.greatest(
        threshold.most_unmatched(size) + 2 - (size - F.size("shared")), F.lit(0)
    ).cast("int")
    return sets.withColumn("prefix", F.slice("shared", 1, length)).where(
        F.size("prefix") >= 2
    )


def cheapest_boundary(sets: DataFrame) -> int:
    """Return the ``prefix`` length up to which enumerating subsets is cheaper than scanning inverted lists."""
    postings = sets.withColumn("length", F.size("prefix")).select(
        "length", F.explode("prefix").alias("shingle")
    )
    scan_costs = postings.groupBy("shingle").agg(
        F.least(F.count("*") - 1, F.lit(_MAX_SCAN_LENGTH)).alias("scan")
    )
    light_postings = postings.where(F.col("length") <= _MAX_LIGHT_PREFIX_LENGTH)
    light_postings = lookup(
        light_postings, scan_costs.where("scan > 0"), ["shingle"], "left"
    )
    # Each posting of a light set adds (length - 1) / 2 subsets and saves one scan.
    net_saving = F.zeroifnull("scan") - _ENTRY_COST * (F.col("length") - 1) / 2
    savings = light_postings.groupBy("length").agg(F.sum(net_saving)).collect()
    boundaries = range(1, _MAX_LIGHT_PREFIX_LENGTH + 1)
    return max(
        boundaries,
        key=lambda boundary: sum(
            saving for length, saving in savings if length <= boundary
        ),
    )


def _inverted_list_entries(boundary: int) -> Column:
    """Build a set's inverted index entries: the ``list`` key, its ``reach``, and whether the set ``scans`` the list.

    ``reach`` is an upper bound on the overlap with any set for which this is the first list in common. Light sets
    are added to the single-shingle lists only so that heavy sets can find them.
    """

    def make_entry(key: Column, num_skipped: Column, scans: Column) -> Column:
        return F.struct(
            key.alias("list"),
            (F.size("shared") - num_skipped).alias("reach"),
            scans.alias("scans"),
        )

    def make_pair_entries(second: Column, position: Column) -> Column:
        preceding = F.slice("prefix", 1, position)
        return F.transform(
            preceding,
            lambda first: make_entry(
                F.xxhash64(first, second), position - 1, F.lit(True)
            ),
        )

    def make_shingle_entries(scans: bool) -> Column:
        return F.transform(
            "prefix",
            lambda shingle, position: make_entry(shingle, position, F.lit(scans)),
        )

    light_entries = F.concat(
        make_shingle_entries(scans=False),
        F.flatten(F.transform("prefix", make_pair_entries)),
    )
    return F.when(F.size("prefix") <= boundary, light_entries).otherwise(
        make_shingle_entries(scans=True)
    )


def _assign_shards(sets: DataFrame, shard_load: int) -> DataFrame:
    """Assign a ``shard`` by minimum shingle hash, which tends to co-locate similar sets. Split oversized buckets."""
    num_buckets = (sets.select(F.sum("load")).first()[0] or 0) * 2 // shard_load + 1
    sets = sets.withColumn(
        "home", F.pmod(F.array_min("shared"), F.lit(num_buckets))
    ).drop("shared", "prefix")
    oversized = (
        sets.groupBy("home")
        .agg(F.ceil(F.sum("load") / shard_load).alias("shards"))
        .where("shards > 1")
    )
    salt = F.pmod("set_id", F.coalesce("shards", F.lit(1)))
    bucketed = lookup(sets, materialize(oversized, "crowded-shards"), ["home"], "left")
    return bucketed.withColumn("shard", F.col("home") + num_buckets * salt)


def _prune_and_mark_probes(
    entries: DataFrame, threshold: Threshold, num_probes: int
) -> DataFrame:
    """Keep the entries that could still link two groups, and flag about ``num_probes`` per list as ``is_probe``.

    Probes are sampled by hash from outside the list's largest group, so lists with the same members select the same
    probes. A list with more than ``num_probes`` such entries is flagged ``is_crowded``. Its most central member also
    becomes a probe, since the others may all be copies of it. Unselected entries outside the largest group are
    flagged ``is_waiting`` and deferred to a later pass.
    """
    centrality = F.struct(
        "scans", (F.col("reach") / F.col("size")).alias("part"), "set_id"
    )
    group_stats = entries.groupBy("list", "group").agg(
        F.count("*").alias("members"),
        F.max(centrality).alias("central"),
        F.min("size").alias("least_size"),
    )
    list_stats = group_stats.groupBy("list").agg(
        F.ceil(F.sum("members") / _SLICE_ENTRIES).alias("slices"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.max(F.struct("members", "group"))["group"].alias("largest"),
        F.max("central").alias("central"),
        F.min("least_size").alias("least_size"),
    )
    is_eligible = F.col("group") != F.col("largest")
    is_crowded = F.col("outsiders") > num_probes
    is_sampled = (F.xxhash64("set_id", F.lit(num_probes)) / 2.0**64 + 0.5) * F.col(
        "outsiders"
    ) <= num_probes
    is_probe = is_eligible & is_sampled | is_crowded & (
        F.col("set_id") == F.col("central.set_id")
    )
    flags = {
        "is_crowded": is_crowded,
        "is_probe": is_probe,
        "is_waiting": is_eligible & ~is_probe,
    }
    return (
        lookup(entries, list_stats.where("outsiders > 0 AND central.scans"), ["list"])
        .where(
            threshold.is_met(
                F.col("reach").cast("long"), F.col("size"), F.col("least_size")
            )
        )
        .withColumns(flags)
        .select(*entries.columns, "slices", *flags)
    )


def _probe(
    entries: DataFrame, sets: DataFrame, threshold: Threshold, shard_load: int
) -> DataFrame:
    """Compare each probe with the members of its lists and return the resulting links between groups.

    A shard with too many probes for one task is replicated, and its probes are split across the replicas.
    """
    shard_probes = materialize(_visits(entries, threshold), "visits")
    replica_counts = shard_probes.groupBy("shard").agg(
        F.ceil(F.sum("load") / (2 * shard_load)).alias("copies")
    )
    members = entries.select(shard_probes.columns).distinct()
    shard_rows = shard_probes.withColumn("is_probe", F.lit(True)).union(
        members.withColumn("is_probe", F.lit(False))
    )
    replica_id = F.expr(
        "explode(if(is_probe, array(pmod(xxhash64(set_id), copies)), sequence(0, copies - 1)))"
    )
    replicated = lookup(shard_rows, replica_counts, ["shard"]).withColumn(
        "copy", replica_id
    )

    def find_links(rows: pa.Table) -> pa.Table:
        return find_group_links(rows, threshold)

    return (
        lookup(replicated, sets.select("set_id", "size", "shared", "lists"), ["set_id"])
        .groupBy("shard", "copy")
        .applyInArrow(find_links, "group long, other_group long")
    )


def _visits(entries: DataFrame, threshold: Threshold) -> DataFrame:
    """Pair each probe with every ``shard`` where one of its lists has a candidate match from another group."""
    shard_stats = entries.groupBy(
        "list", F.pmod(F.xxhash64("shard"), "slices").alias("slice"), "shard"
    ).agg(
        F.min("group").alias("first_group"),
        F.max("group").alias("last_group"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.bool_or("scans").alias("any_scans"),
    )
    probes = (
        entries.where("is_probe")
        .drop("shard")
        .withColumn("slice", F.expr("explode(sequence(0, slices - 1))"))
    )
    return (
        lookup(probes, shard_stats, ["list", "slice"])
        .where("(group <> first_group OR group <> last_group) AND (scans OR any_scans)")
        .where(
            threshold.is_met(
                F.least("reach", "most_reach").cast("long"),
                F.col("size"),
                F.col("least_size"),
            )
        )
        .select("set_id", "group", "load", "shard")
        .distinct()
    )
