"""Exact similarity join on word shingles, split by the size of the sets.

Two documents link when their shingle sets have a Jaccard similarity of at
least 0.8.  Documents with equal sets form a class; only classes are compared.

*Small sets.*  Two sets of s and t elements are similar exactly when they have
o(s, t) elements in common, so when they have a subset of that size in common.
Each small set lists all its subsets of the sizes that count; equal subsets
link their sets, and nothing needs checking.

*Large sets.*  Each shingle has an inverted list of the sets that hold it.  Two
similar sets must meet in the lists of their rarest shingles, a fifth of each
set and one more, so only those lists are built.  With a tenth more, they
must meet in about as many lists; sets that share fewer lists with anyone are
done.  The others are compared if they meet in enough lists.

*The boundary* is the size at which listing subsets starts to cost more than
scanning lists; see :func:`boundary`.

Groups of near copies would yield all pairs of their members.  Only what they
connect matters, so each list first proposes a few pairs per member, with
centres drawn anew in each round, and the sets found to be connected fall
together.  The last round then compares every remaining pair of a list that is
not known to be connected.  No candidate is ever skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatplan.llm.components import connected
from seatplan.llm.shingle_sets import mix, set_hash, shingle_sets
from seatplan.operators.ordering import materialize

#: Documents that a task works on at a time.
ROWS = 500
#: A shingle that so many different sets of one batch hold is reported as possibly common.
OFTEN = 2
#: Common shingles that are put last in the order, at most; the list (8 bytes each) goes to every task.
MAX_COMMON = 800_000
#: Rounds with a few pairs per member before the full one.
ROUNDS = 1
#: Largest set for which subsets may be listed.
MAX_SMALL = 16


def overlap(s: int, t: int) -> int:
    """Common elements that sets of these sizes need: 100 * common >= 80 * (s + t - common)."""
    return -(-4 * (s + t) // 9)


#: One in so many elements.
SPARE = 10


def spare(s: int) -> int:
    """Lists that a set enters beyond those in which it must meet any similar set once."""
    return s // SPARE


def partners(s: int) -> range:
    """Sizes that a set similar to one of size s can have."""
    return range(-(-4 * s // 5), 5 * s // 4 + 1)


def boundary(sizes: dict[int, int], list_length: float = 2.0) -> int:
    """Largest set size handled by subsets, given how many sets there are of each size.

    A set of size s costs one row per listed subset, or else one row for each
    list it enters and one comparison of about s steps for each partner there.
    """
    best, least, total = 0, 0.0, 0.0
    for s in range(1, MAX_SMALL + 1):
        subsets = sum(comb(s, overlap(s, t)) for t in partners(s))
        lists = s - overlap(s, partners(s)[0]) + 1
        total += sizes.get(s, 0) * (subsets - lists * (1 + (list_length - 1) * s))
        if total <= least:
            best, least = s, total
    return best


#: Kinds of lists: of a shingle, of a common shingle, and of a subset shared by sets of one size or of two.
RARE, COMMON, SAME, SMALLER, LARGER = range(5)


def subset_keys(shingles: np.ndarray, small: int) -> Iterator[tuple[int, int]]:
    """Hash of each listed subset with the pair of sizes it serves, and this set's part in the pair."""
    s, parts = len(shingles), mix(shingles + np.uint64(7)).tolist()
    whole = sum(parts)
    for t in partners(s):
        if min(s, t) > small or max(s, t) > small:
            continue
        for left_out in combinations(parts, s - overlap(s, t)):
            key = np.array([(whole - sum(left_out) + min(s, t) * 1_000_003 + max(s, t)) % (1 << 64)], np.uint64)
            yield int(mix(key).view(np.int64)[0]), SAME if s == t else LARGER if s > t else SMALLER


def _in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for at in range(0, len(b), ROWS):
            yield b.iloc[at : at + ROWS]


def _profiles(texts: DataFrame) -> DataFrame:
    """A row per document with the hash and size of its set; rows of size -1 have shingles that many documents share."""
    def rows(ids: pa.Array, values: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        columns = [ids, pa.array(values, pa.int64()), pa.array(sizes, pa.int32()), pa.array(counts, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["id", "set", "size", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seen = {0: np.empty(0, np.uint64)}
            for at in range(0, b.num_rows, ROWS):
                part = b.slice(at, ROWS)
                sets = shingle_sets(part.column(1).to_pylist())
                sizes = np.array([len(s) for s in sets])
                names = [set_hash(s) for s in sets]
                yield rows(part.column(0), np.array(names, np.int64), sizes, np.zeros(len(sets)))
                seen.update(zip(names, sets))
            flat = np.concatenate(list(seen.values()))
            del seen
            flat.sort()
            again = flat[1:][flat[1:] == flat[:-1]]  # once less often than in all sets, which spares counting the many that stand alone
            values, counts = np.unique(again, return_counts=True)
            often = counts + 1 >= OFTEN
            n = int(often.sum())
            yield rows(pa.nulls(n, pa.int64()), values[often].view(np.int64), np.full(n, -1), counts[often] + 1)

    return texts.mapInArrow(run, "id long, set long, size int, n long")


def _postings(texts: DataFrame, common: np.ndarray, small: int) -> DataFrame:
    """The lists that each document's set enters: key of the list, hash and size of the set, kind of list."""
    sent = texts.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranked = sent.value
        order = np.argsort(ranked)
        may = np.zeros(1 << 22, bool)  # rules out most shingles before the search
        may[ranked >> np.uint64(42)] = True
        for part in _in_parts(batches):
            keys, names, sizes, kinds = [], [], [], []
            for s in shingle_sets(part["_text"].tolist()):
                n = len(s)
                if not n:
                    continue
                name = set_hash(s)
                found = list(subset_keys(s, small)) if n <= small else []
                # sets that can only be similar to small ones need no list
                if partners(n)[-1] > small:
                    place = np.zeros(n, np.int64)
                    asked = np.flatnonzero(may[s >> np.uint64(42)])
                    if len(asked):
                        at = order[np.minimum(np.searchsorted(ranked, s[asked], sorter=order), len(ranked) - 1)]
                        place[asked] = np.where(ranked[at] == s[asked], at + 1, 0)
                    chosen = np.argsort(place, kind="stable")[: n - overlap(n, partners(n)[0]) + 1 + spare(n)]
                    keys.append(s[chosen].view(np.int64))
                    kinds.append((place[chosen] > 0).astype(np.int8))
                    names.append(np.full(len(chosen), name))
                    sizes.append(np.full(len(chosen), n))
                if found:
                    keys.append(np.array([k for k, _ in found], np.int64))
                    kinds.append(np.array([k for _, k in found], np.int8))
                    names.append(np.full(len(found), name))
                    sizes.append(np.full(len(found), n))
            if keys:
                yield pd.DataFrame(dict(zip(("key", "set", "size", "kind"), map(np.concatenate, (keys, names, sizes, kinds)))))

    return texts.mapInPandas(run, "key long, set long, size int, kind byte")


def _shared_lists(postings: DataFrame) -> DataFrame:
    """Entries of the lists that hold at least two different sets, each once.

    Lists of rare shingles are short, so a window may gather them.  The other
    lists can hold any share of all documents; their entries are spread over
    all tasks and kept as they are.
    """
    spread = F.when(F.col("kind") == RARE, 0).otherwise(F.col("set"))
    here = Window.partitionBy("key", "_spread")
    marked = postings.withColumn("_spread", spread).withColumns({"_lo": F.min("set").over(here), "_hi": F.max("set").over(here)})
    return marked.where((F.col("kind") != RARE) | (F.col("_lo") < F.col("_hi"))).select("key", "set", "size", "kind").distinct()


def _subset_links(subsets: DataFrame) -> DataFrame:
    """Links (a, b) between sets with a common subset; each set links with one counterpart, which connects them all."""
    least = lambda kind: F.min(F.when(F.col("kind") == kind, F.col("node")))
    ends = subsets.groupBy("key").agg(least(SAME).alias("_same"), least(SMALLER).alias("_smaller"), least(LARGER).alias("_larger"))
    other = F.when(F.col("kind") == SAME, F.col("_same")).when(F.col("kind") == SMALLER, F.col("_larger")).otherwise(F.col("_smaller"))
    return subsets.join(ends, "key").select(F.col("node").alias("a"), other.alias("b")).where("a <> b").distinct()


def _sets(texts: DataFrame) -> DataFrame:
    """Shingle hashes of each document: ``node``, ``shingles``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _in_parts(batches):
            sets = [s.view(np.int64) for s in shingle_sets(part["_text"].tolist())]
            yield pd.DataFrame({"node": part["_id"].to_numpy(), "shingles": sets})

    return texts.mapInPandas(run, "node long, shingles array<long>")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar, by comparing the sets."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_b"))
    both = F.size(F.array_intersect("_a", "_b"))
    return pairs.join(left, "a").join(right, "b").where(100 * both >= 80 * (F.size("_a") + F.size("_b") - both)).select("a", "b")


def _lists_in_common(s: Column, t: Column) -> Column:
    """Lists that similar sets of s and t elements share at least.

    If two sets have o elements in common, their first p and q elements have
    at least o - max(s - p, t - q) in common.
    """
    # elements of a set of this size that enter no list
    unlisted = lambda n: F.ceil((n + F.ceil(n * 4 / 5)) * 4 / 9) - 1 - F.floor(n / SPARE)
    return F.greatest(F.lit(1), F.ceil((s + t) * 4 / 9) - F.greatest(unlisted(s), unlisted(t)))


def _sizes_fit(s: Column, t: Column) -> Column:
    """Whether sets of s and t elements can be similar at all."""
    return 5 * F.least(s, t) >= 4 * F.greatest(s, t)


def _rarest_lists(lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lists in which each node must meet every similar one, and all lists of each node as an array.

    Similar sets share at least one list and the spare ones of the smaller
    set, which has at least 4/5 of the other's size.  Nodes with fewer lists
    are done.  Of the others' lists, those needed to reach that number can be
    left out of the search; the longest are.  ``rest`` counts a node's lists
    from this one on, shortest first.
    """
    least = (1 + F.floor(F.ceil(F.col("size") * 4 / 5) / SPARE)).cast("int")
    lengths = lists.groupBy("key").agg(F.count(F.lit(1)).alias("length"))
    own = lists.join(lengths, "key").groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("length", "key"))).alias("keys"))
    own = materialize(own.where(F.size("keys") >= least).select("node", "size", F.col("keys.key").alias("keys"), least.alias("least")))
    n = F.size("keys")
    searched = own.select("node", "size", n.alias("n_lists"), F.posexplode(F.slice("keys", F.lit(1), n - F.col("least") + 1)).alias("_at", "key"))
    return searched.withColumn("rest", F.col("n_lists") - F.col("_at")).drop("_at"), own


def _promising(pairs: DataFrame, own: DataFrame) -> DataFrame:
    """Pairs (a, b) that share as many lists as similar sets of their sizes must."""
    s, t = F.col("_s"), F.col("_t")
    side = lambda node, size, keys: own.select(F.col("node").alias(node), F.col("size").alias(size), F.col("keys").alias(keys))
    both = pairs.distinct().join(side("a", "_s", "_k"), "a").join(side("b", "_t", "_l"), "b")
    return both.where(_sizes_fit(s, t) & (F.size(F.array_intersect("_k", "_l")) >= _lists_in_common(s, t))).select("a", "b")


def _few_pairs(members: DataFrame, round_: int) -> DataFrame:
    """Each member of a list with two of the list's centres, unless they are known to be connected.

    One centre is the member with the largest share of elements that others
    have too, as the original of many edited copies has; one is drawn anew in
    each round.
    """
    drawn = F.xxhash64(F.lit(round_), F.col("node"))
    centres = members.groupBy("key").agg(
        F.max(F.struct(F.col("n_lists") / F.col("size"), drawn, "node", "top")).alias("_hub"), F.min(F.struct(drawn, "node", "top")).alias("_drawn")
    )
    ends = F.array(*[F.struct(F.col(c)["node"].alias("node"), F.col(c)["top"].alias("top")) for c in ("_hub", "_drawn")])
    pairs = members.join(centres, "key").select("node", "top", F.explode(ends).alias("_c"))
    return pairs.where(F.col("top") != F.col("_c.top")).select(
        F.least("node", "_c.node").alias("a"), F.greatest("node", "_c.node").alias("b")
    )


def _all_pairs_left(members: DataFrame) -> DataFrame:
    """All pairs of a list not known to be connected: those outside its largest connected part, with every other member.

    Similar sets are paired in the first list that they share, so both must
    have as many lists from there on as they have to share.  This spares most
    near copies just below the threshold: what was changed in them is in no
    other set, and few lists are left.
    """
    parts = members.groupBy("key", "top").count()
    largest = parts.groupBy("key").agg(F.max(F.struct("count", "top")).alias("_m"), F.count(F.lit(1)).alias("_parts"))
    mixed = largest.where(F.col("_parts") > 1).select("key", F.col("_m.top").alias("_main"))
    here = members.join(mixed, "key")
    outside = here.where(F.col("top") != F.col("_main")).select(
        "key", F.col("node").alias("_n"), F.col("top").alias("_t"), F.col("size").alias("_s"), F.col("rest").alias("_r")
    )
    s, t = F.col("_s"), F.col("size")
    may_link = _sizes_fit(s, t) & (F.least("_r", "rest") >= _lists_in_common(s, t))
    # two members outside the largest part meet once
    once = (F.col("top") == F.col("_main")) | (F.col("_n") < F.col("node"))
    pairs = outside.join(here, "key").where((F.col("top") != F.col("_t")) & once & may_link)
    return pairs.select(F.least("node", "_n").alias("a"), F.greatest("node", "_n").alias("b"))


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents by links between similar ones.

    Returns ``id_col``, ``n_shingles long`` and ``component_id long``, the
    smallest id that a document reaches by links, itself included.  Shingles
    are five words in a row; a text of fewer words is one shingle; texts
    without words, null ones included, link with nothing.

    Ids are integers.  Rows that repeat an id are grouped each by its own
    text.  Rows with a null id come back with a null component and link
    nothing.  Other columns are left out.
    """
    source = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text"))
    profiles = materialize(_profiles(source))
    each = profiles.where(F.col("size") >= 0).select("id", "set", "size")
    named = each.where((F.col("size") > 0) & F.col("id").isNotNull())
    classes = materialize(named.groupBy("set", "size").agg(F.min("id").alias("node")))
    counts = profiles.where(F.col("size") < 0).groupBy("set").agg(F.sum("n").alias("n"))
    common = counts.orderBy(F.desc("n"), "set").limit(MAX_COMMON).toArrow()
    # most common last
    common = common.column("set").to_numpy()[::-1].astype(np.int64).view(np.uint64)
    sizes = {r["size"]: r["count"] for r in classes.where(F.col("size") <= MAX_SMALL).groupBy("size").count().collect()}

    postings = _postings(source.where(F.col("_id").isNotNull()), common, boundary(sizes))
    met = materialize(_shared_lists(postings).join(classes, ["set", "size"]).select("key", "kind", "node", "size"))
    links = materialize(_subset_links(met.where(F.col("kind") >= SAME)))
    lists = met.where(F.col("kind") < SAME).select("key", "node", "size")
    lists, own = _rarest_lists(lists)

    ids = own.select(F.col("node").alias("_id"))
    sets = materialize(_sets(source.join(ids, "_id", "left_semi")))
    tops = connected(links)
    for round_ in range(ROUNDS + 1):
        members = lists.join(tops, "node", "left").select("key", "node", "size", "n_lists", "rest", F.coalesce("top", "node").alias("top"))
        pairs = _few_pairs(members, round_) if round_ < ROUNDS else _all_pairs_left(members)
        found = materialize(_similar(_promising(pairs, own), sets))
        if not found.isEmpty():
            links = links.union(found)
            tops = connected(links)
    groups = classes.join(tops, "node", "left").select("set", "size", F.coalesce("top", "node").alias("_top"))
    found = each.join(groups, ["set", "size"], "left")
    return found.select(
        F.col("id").alias(id_col),
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("_top", "id")).alias("component_id"),
    )
