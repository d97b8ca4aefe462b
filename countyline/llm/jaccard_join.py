"""Group documents whose sets of five-word shingles are nearly equal, without losing a link.

Two documents link when their Jaccard similarity is at least a threshold.  The join narrows the
corpus in steps, each of which can only drop documents that provably have no partner:

1. **Sharing.**  A document may miss few shingles in a partner, so most of its shingles must occur
   elsewhere.  Shingles of the lower half of the hash range are dealt out by hash, and each document
   learns how many of its own are shared.  Nearly all documents end here.
2. **Copies.**  Documents with equal sets become one.
3. **Keys.**  Shingles are ordered by how many sets hold them, rare ones first.  A set's *prefix* is
   so long that two linked sets must share a shingle in it.  A rare one is a key by itself.  Frequent
   ones would make large groups: there the prefix is extended and every pair of neighbours in the
   order is one key, which linked sets must also share.
4. **Verification** on whole sets.  A key's sets are first compared with its smallest one, then with
   some others; sets found connected need no further comparison with each other.  Only keys that still
   hold several unconnected sets go on to compare the rest.

Shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyline.llm.words import Words, mix, slices
from countyline.operators.components import connected_components
from countyline.session import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Shingles in more sets than this are frequent, and become keys in pairs.
FREQUENT = 32
# Sets of a large group that its others are compared with before all pairs are.
LEADERS = 32
HALF = np.uint64(1 << 63)
# A list of up to this many ids, 8 bytes each, is sent whole to every executor.
BROADCAST_IDS = 2_000_000


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, one text after the other, and where each begins.

    A text with fewer words has one shingle, the whole text; one without words has none.
    """
    words = Words(texts)
    shingles, first = words.runs(size)
    counts = words.counts()
    doc = np.repeat(np.arange(len(counts)), np.diff(first))
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            more = counts[short] > i
            at = words.first[:-1][short[more]] + i
            whole[more] = mix(whole[more] + np.uint64(i + 1)) ^ words.hashes[at]
        doc, shingles = np.concatenate([doc, short]), np.concatenate([shingles, whole])
    order = np.lexsort((shingles, doc))
    doc, shingles = doc[order], shingles[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (shingles[1:] != shingles[:-1])
    doc, shingles = doc[new], shingles[new]
    return shingles, np.searchsorted(doc, np.arange(len(counts) + 1))


def may_miss(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of its ``n`` shingles a set can lack in a set that it links with."""
    return n - -(-n * percent // 100)


def _half_shares(docs: DataFrame, parts: int, percent: int) -> DataFrame:
    """Per document, n_shingles and ``spare``: what it could still miss, 0 or more if it may link."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            ids = np.asarray(batch.column("id"))
            shingles, first = shingle_sets(batch.column("text"))
            n = np.diff(first)
            doc = np.repeat(np.arange(len(n)), n)
            half = shingles < HALF
            shingles, doc = shingles[half], doc[half]
            kinds, at, times = np.unique(shingles, return_inverse=True, return_counts=True)
            here = times[at] > 1
            spare = may_miss(n, percent) - np.bincount(doc[~here], minlength=len(n))
            alone = times[at] == 1
            known = kinds[times > 1]
            # A shingle that this batch holds twice is sent once, without documents.
            keys = np.concatenate([shingles[alone], known])
            owner = np.concatenate([ids[doc[alone]], np.zeros(len(known), np.int64)])
            sure = np.concatenate([np.zeros(alone.sum(), bool), np.ones(len(known), bool)])
            to = keys % np.uint64(parts)
            order = np.lexsort((owner, sure, to))
            keys, owner, sure, to = (keys[order] >> np.uint64(31)).astype(np.uint32), owner[order], sure[order], to[order]
            cut = np.searchsorted(to, np.arange(parts + 1, dtype=np.uint64))
            rows = []
            for part in range(parts):
                own = slice(cut[part], cut[part + 1])
                docs_here = int((~sure[own]).sum())
                mine = part == 0
                if mine or cut[part] < cut[part + 1]:
                    rows.append((part, keys[own].tobytes(), owner[own][:docs_here].tobytes(), ids.tobytes() if mine else None, spare.astype(np.int64).tobytes() if mine else None, n.astype(np.int64).tobytes() if mine else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32()] + [pa.binary()] * 5, strict=True)], ["part", "keys", "owners", "ids", "spare", "n"])

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, keys, owners = None, [], []
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    yield from shared(keys, owners)
                    part, keys, owners = row["part"], [], []
                own = np.frombuffer(row["keys"], np.uint32)
                docs_here = np.frombuffer(row["owners"], np.int64)
                keys.append((own[: len(docs_here)], own[len(docs_here) :]))
                owners.append(docs_here)
                if row["ids"] is not None:
                    yield answers(*(np.frombuffer(row[c], np.int64) for c in ("ids", "spare", "n")))
        yield from shared(keys, owners)

    def shared(keys: list, owners: list) -> Iterator[pa.RecordBatch]:
        if keys:
            single, known = (np.concatenate(k) for k in zip(*keys, strict=True))
            kinds, at, times = np.unique(single, return_inverse=True, return_counts=True)
            common = (times > 1) | np.isin(kinds, known)
            ids, n = np.unique(np.concatenate(owners)[common[at]], return_counts=True)
            yield answers(ids, n, np.zeros(len(ids), np.int64))

    def answers(ids: np.ndarray, spare: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        """One row for each part of the documents, which get theirs by id."""
        to = ids % parts
        order = np.argsort(to, kind="stable")
        cut = np.searchsorted(to[order], np.arange(parts + 1))
        rows = np.stack([ids, spare, n])[:, order]
        some = np.flatnonzero(np.diff(cut))
        return pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array([rows[:, cut[i] : cut[i + 1]].tobytes() for i in some], pa.binary())], ["part", "answers"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [np.frombuffer(a, np.int64).reshape(3, -1) for b in batches for a in b.column("answers").to_pylist()]
        if got:
            ids, spare, n = np.concatenate(got, axis=1)
            order = np.argsort(ids)
            first = np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))
            yield pa.RecordBatch.from_arrays([pa.array(ids[order][first]), pa.array(np.add.reduceat(spare[order], first)), pa.array(np.maximum.reduceat(n[order], first))], ["id", "spare", "n_shingles"])

    dealt = docs.mapInArrow(deal, "part int, keys binary, owners binary, ids binary, spare binary, n binary")
    counted = dealt.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(share, "part int, answers binary")
    return counted.repartition(parts, "part").mapInArrow(add_up, "id long, spare long, n_shingles long")


def _sets(docs: DataFrame) -> DataFrame:
    """Each document's sorted shingles as an array."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            shingles, first = shingle_sets(batch.column("text"))
            sets = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), sets], ["id", "shingles"])

    return docs.mapInArrow(make, "id long, shingles array<long>")


def _keys(sets: DataFrame, percent: int) -> DataFrame:
    """Keys of which linked sets share at least one: (``key``, ``id``, ``n``, ``known``, ``alone``, ``place``).

    ``known`` is how many of the set's ``n`` shingles it can have in common with a set that it only
    meets at such keys: those in other sets, and at a pair of frequent ones just the frequent ones,
    since sets with a rare one in common and similar enough also meet at a rare key.  ``alone`` counts
    the shingles that stand before the key and are surely not common if the sets first meet there, and
    ``place`` the frequent ones before a pair.
    """
    rows = sets.select("id", F.explode("shingles").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("n_sets")).filter("n_sets > 1")
    ordered = rows.join(shared, "shingle").groupBy("id").agg(F.sort_array(F.collect_list(F.struct((F.col("n_sets") > FREQUENT).alias("frequent"), "n_sets", "shingle"))).alias("shared"))
    ordered = ordered.select("id", F.size(F.filter("shared", lambda s: ~s["frequent"])).alias("n_rare"), F.col("shared.shingle").alias("shared"))
    ordered = ordered.join(sets.select("id", F.size("shingles").alias("n")), "id")
    # Shingles of one set only come first in the order; the prefix goes on from there.
    missing = F.col("n") - F.ceil(F.col("n") * percent / 100)
    left = missing + 1 - (F.col("n") - F.size("shared"))
    ordered = ordered.withColumn("left", left.cast("int")).filter("left > 0")
    single = F.slice("shared", F.lit(1), F.least("left", "n_rare"))
    # Between two linked sets at most n * (100 - percent) / percent shingles differ, and each can
    # part one pair of neighbours.
    differ = F.floor(F.col("n") * (100 - percent) / percent)
    frequent = F.slice("shared", F.col("n_rare") + 1, (differ + missing + 2).cast("int"))
    pairs = F.when(F.col("left") > F.col("n_rare"), F.transform(F.slice(frequent, F.lit(2), F.size(frequent)), lambda s, i: F.xxhash64(F.get(frequent, i), s)))
    n_frequent = F.size("shared") - F.col("n_rare")
    keys = ordered.select("id", "n", F.size("shared").alias("known"), F.posexplode(single).alias("place", "key"))
    keys = keys.withColumns({"alone": F.col("n") - F.col("known") + F.col("place"), "place": F.lit(0)})
    keys = keys.unionByName(ordered.select("id", "n", n_frequent.alias("known"), (F.col("n") - n_frequent).alias("alone"), F.posexplode(pairs).alias("place", "key")))
    several = keys.groupBy("key").agg(F.count("*").alias("n_sets")).filter("n_sets > 1").select("key")
    return keys.join(several, "key")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (``a``, ``b``) whose sets are similar enough."""
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(first, "a").join(second, "b").filter(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def _can_link(percent: int) -> Column:
    """Whether sets ``one`` and ``other`` could be similar enough, by what they can have in common."""
    both = F.least("one.known", "other.known")
    return 100 * both >= percent * (F.col("one.n") + F.col("other.n") - both)


def _can_first_meet(percent: int) -> Column:
    """Whether similar sets ``one`` and ``other`` can have this key as their first common one.

    They have at least ``both`` shingles in common, so all others of a set have to fit into the rest
    of it.  Of the frequent shingles before a pair, those in common are parted by others, each of
    which parts one pair: they are a third of both sets' at most.
    """
    both = F.ceil(percent * (F.col("one.n") + F.col("other.n")) / (100 + percent))
    common = F.floor((F.col("one.place") + F.col("other.place")) / 3)
    fits = [F.col(f"{s}.alone") + F.col(f"{s}.place") - common <= F.col(f"{s}.n") - both for s in ("one", "other")]
    return fits[0] & fits[1]


def _labelled(keys: DataFrame, links: DataFrame | None) -> DataFrame:
    if links is None:
        return keys.withColumn("label", F.col("id"))
    labels = connected_components(links)
    return keys.join(labels, F.col("id") == F.col("node"), "left").select(*keys.columns, F.coalesce("component", "id").alias("label"))


def _open(labelled: DataFrame) -> DataFrame:
    """Keys whose sets are not all connected yet, with their number of sets."""
    spread = labelled.groupBy("key").agg(F.min("one.label").alias("low"), F.max("one.label").alias("high"), F.count("*").alias("n_sets"))
    return spread.filter("low != high").select("key", "n_sets")


def _with_smallest(labelled: DataFrame) -> DataFrame:
    """Every set with the one of the least id at each of its keys."""
    return labelled.join(labelled.groupBy("key").agg(F.min("one").alias("other")), "key")


def _with_leaders(labelled: DataFrame) -> DataFrame:
    """Every set with some others, picked by hash, at the largest of its keys that is still open.

    Not all sets of a large group are similar to its smallest one, but nearly all are to one of these.
    """
    rows = labelled.join(_open(labelled), "key")
    largest = rows.groupBy("one.id").agg(F.max(F.struct("n_sets", "key", "one")).alias("at")).select("at.key", "at.one")
    order = F.struct(F.xxhash64("one.id").alias("order"), "one")
    leaders = rows.groupBy("key", F.pmod(F.xxhash64("one.id", F.lit(1)), F.lit(LEADERS)).alias("nth")).agg(F.min(order).alias("leader"))
    return largest.join(leaders.select("key", F.col("leader.one").alias("other")), "key")


def _with_all(labelled: DataFrame, percent: int) -> DataFrame:
    """All pairs that share a key, are not connected yet and may be similar."""
    live = labelled.join(_open(labelled), "key").select("key", "one")
    others = live.select(F.col("key").alias("other_key"), F.col("one").alias("other"))
    return live.join(others, (F.col("key") == F.col("other_key")) & (F.col("one.label") < F.col("other.label")) & _can_first_meet(percent))


def link_groups(docs: DataFrame, percent: int = MIN_PERCENT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``id_column``, n_shingles and component_id.

    ``component_id`` is the least id that can be reached over links of at least ``percent`` percent
    similarity, the document's own included.  A text without words, or none, has no shingles and no
    links.  Rows that share an id are one document, with the larger n_shingles; rows without an id
    and other columns are left out; an empty table gives no rows.
    """
    if not 75 <= percent <= 100:
        raise ValueError("keys are only complete for similarities from 75 to 100 percent")
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    documents = materialize(_half_shares(docs, parts, percent), "shingle-shares")

    able = documents.filter("spare >= 0 and n_shingles > 0").select("id")
    # Ids of 8 bytes each; a longer list is joined by a shuffle.
    able = F.broadcast(able) if able.count() <= BROADCAST_IDS else able
    sets = materialize(_sets(docs.join(able, "id", "left_semi")), "shingle-sets")
    copies = sets.select("id", F.md5(F.array_join("shingles", ",").cast("binary")).alias("digest"))
    same = copies.groupBy("digest").agg(F.min("id").alias("first"))
    copies = materialize(copies.join(same, "digest").select("id", "first").distinct(), "shingle-copies")
    sets = materialize(sets.join(copies.filter("id = first").select("id"), "id", "left_semi").dropDuplicates(["id"]), "shingle-distinct")

    keys = materialize(_keys(sets, percent), "shingle-keys")
    links = None
    for candidates in (_with_smallest, _with_leaders, lambda labelled: _with_all(labelled, percent)):
        labelled = _labelled(keys, links).select("key", F.struct("id", "n", "known", "alone", "place", "label").alias("one"))
        pairs = candidates(labelled).filter((F.col("one.label") != F.col("other.label")) & _can_link(percent))
        pairs = pairs.select(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b")).distinct()
        found = materialize(_verified(pairs, sets, percent), "shingle-links")
        links = found if links is None else links.unionByName(found)
    links = links.unionByName(copies.filter("id != first").select(F.col("id").alias("a"), F.col("first").alias("b")))
    groups = materialize(connected_components(links), "shingle-groups")
    out = documents.join(groups, F.col("id") == F.col("node"), "left")
    return out.select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))
