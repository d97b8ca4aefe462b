"""A trie of conversation prefixes: which conversations start alike, and what sharing them saves.

Conversations are rebuilt from a head borrowed from another conversation and turns of their own, but
no rebuilt text or turn list is ever stored.  A run of turns has a fingerprint made of hash products
that compose: (hash, scale) of one run and of the next give those of both.  So the fingerprint of a
rebuilt prefix is ``shift + scale * f``, where f belongs to a prefix of the original conversation and
shift and scale to the whole conversation.  Equal fingerprints are then checked through the stored
digest of each turn.

Long conversations are no special case: they are cut into the ranges of a sorted table, whose
fingerprints compose as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyline.llm.words import text_bytes
from countyline.session import materialize

# Primes below 2^31, so that products fit into a long, each with a base of its hash products.
LANES = [(2147483647, 1118431277), (2147483629, 908415763), (2147483587, 1734016823)]
# Turns of a chain, or conversation ids of a node, that are put together in one step.
BLOCK = 4096
# Tasks over which the children of one node are dealt.
SALTS = 32

WORDS = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Heads:
    """Where rebuilt conversations take their head from, as expressions over ``conv_id``.

    ``source`` is the conversation that lends its first turns and ``length`` their number, at most
    ``longest``.
    """

    source: Column
    length: Column
    longest: int


def _each(make) -> Column:
    """One value per lane, as an array."""
    return F.array(*[make(i, p) for i, (p, _) in enumerate(LANES)])


def join_runs(first: Column, scale: Column, second: Column) -> Column:
    """Fingerprint of a run followed by another: ``scale`` belongs to the first run's length."""
    return _each(lambda i, p: (first[i] + scale[i] * second[i]) % p)


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    out = np.ones(max(n, 1), np.int64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * pow(base, done, prime) % prime
        done += more
    return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of each conversation within one sorted range, and fingerprint all prefixes.

    ``before`` and ``upto`` are fingerprints without and with the turn, ``scale`` the base's power
    for the turns up to it.
    """
    part = TaskContext.get().partitionId()
    last_id, place, state = None, 0, [(0, 1)] * len(LANES)
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        ids = batch.column("conv_id").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        sizes = np.diff(np.append(starts, n))
        nth = np.arange(n) - np.repeat(starts, sizes)
        goes_on = sizes[0] if ids[0] == last_id else 0
        digests = text_bytes(batch.column("digest"))[0].view(np.uint32).reshape(n, 8).astype(np.int64)
        before, upto, scale = (np.empty((n, len(LANES)), np.int64) for _ in range(3))
        for i, (prime, base) in enumerate(LANES):
            powers = _powers(base, prime, int(sizes.max()) + 1)
            terms = (digests[:, 2 * i] % prime) * powers[nth] % prime
            sums = np.concatenate([[0], np.cumsum(terms)])
            own = np.repeat(sums[starts], sizes)
            before[:, i], upto[:, i], scale[:, i] = (sums[:-1] - own) % prime, (sums[1:] - own) % prime, powers[nth + 1]
            if goes_on:
                f, s = state[i]
                for values in (before, upto):
                    values[:goes_on, i] = (f + s * values[:goes_on, i]) % prime
                scale[:goes_on, i] = s * scale[:goes_on, i] % prime
        place_of = nth + 1
        place_of[:goes_on] += place
        last_id, place, state = ids[-1], int(place_of[-1]), list(zip(upto[-1].tolist(), scale[-1].tolist(), strict=True))
        lanes = [pa.FixedSizeListArray.from_arrays(pa.array(v.ravel()), len(LANES)).cast(pa.list_(pa.int64())) for v in (before, upto, scale)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(np.full(n, part, np.int32)), pa.array(place_of), batch.column("digest"), batch.column("words"), *lanes],
            ["conv_id", "part", "place", "digest", "words", "before", "upto", "scale"],
        )


def _carry(runs: pd.DataFrame) -> pd.DataFrame:
    """Compose the runs of one conversation that lies in several ranges: what comes before each."""
    runs = runs.sort_values("part")
    place, f, s, out = 0, [0] * len(LANES), [1] * len(LANES), []
    for row in runs.itertuples():
        out.append((row.conv_id, row.part, place, f, s))
        f = [(a + b * int(c)) % p for a, b, c, (p, _) in zip(f, s, row.upto, LANES, strict=True)]
        s = [b * int(c) % p for b, c, (p, _) in zip(s, row.scale, LANES, strict=True)]
        place += row.place
    return pd.DataFrame(out, columns=["conv_id", "part", "places", "f", "s"])


def fingerprint_turns(turns: DataFrame) -> DataFrame:
    """Per turn: conv_id, place (from 1), digest and words of the turn, fingerprints before and upto.

    Turns stand by ``turn``, equal ones by role and text, nulls first.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    ordered = named.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
    digest = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"), 256))
    rows = ordered.select("conv_id", digest.alias("digest"), F.regexp_count("text", F.lit(WORDS)).cast("long").alias("words"))
    lanes = "before array<long>, upto array<long>, scale array<long>"
    ranges = materialize(rows.mapInArrow(_scan, f"conv_id long, part int, place long, digest binary, words long, {lanes}"), "turn-ranges")

    runs = ranges.groupBy("conv_id", "part").agg(F.max(F.struct("place", "upto", "scale")).alias("run")).select("conv_id", "part", "run.*")
    # At most two conversations of a range go on outside of it.
    ends = ranges.groupBy("part").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last"))
    edges = ends.select(F.explode(F.array("first", "last")).alias("conv_id")).groupBy("conv_id").count().where("count > 1").select("conv_id")
    carried = runs.join(edges, "conv_id", "left_semi").groupBy("conv_id").applyInPandas(_carry, "conv_id long, part int, places long, f array<long>, s array<long>")
    zero, one = _each(lambda i, p: F.lit(0).cast("long")), _each(lambda i, p: F.lit(1).cast("long"))
    joined = ranges.join(carried, ["conv_id", "part"], "left")
    f, s = F.coalesce("f", zero), F.coalesce("s", one)
    return joined.select(
        "conv_id",
        (F.col("place") + F.coalesce("places", F.lit(0))).alias("place"),
        "digest",
        "words",
        join_runs(f, s, F.col("before")).alias("before"),
        join_runs(f, s, F.col("upto")).alias("upto"),
    )


def _recipes(turns: DataFrame, heads: Heads) -> DataFrame:
    """Per conversation: its head's turns, and shift and scale that turn own fingerprints into rebuilt ones."""
    first = F.when(F.col("place") <= heads.longest, F.struct("place", "digest", "words", "before", "upto"))
    known = turns.groupBy("conv_id").agg(F.max("place").alias("n_turns"), F.sort_array(F.collect_list(first)).alias("first"))
    lenders = known.select(F.col("conv_id").alias("source"), F.col("first").alias("lent"))
    joined = known.select("*", heads.source.alias("source"), heads.length.cast("int").alias("skipped")).join(lenders, "source", "left")
    none = F.array().cast(known.schema["first"].dataType)
    joined = joined.withColumn("head", F.slice(F.coalesce("lent", none), F.lit(1), F.col("skipped")))
    joined = joined.withColumn("borrowed", F.size("head"))

    def end(run: Column, size: Column) -> Column:
        return F.coalesce(F.get(run, size - 1)["upto"], _each(lambda i, p: F.lit(0).cast("long")))

    # A head shorter than asked for moves the own turns up by as many places.
    moved = F.col("skipped") - F.col("borrowed")
    back = F.array(*[F.array(*[F.lit(pow(base, -k, p)).cast("long") for p, base in LANES]) for k in range(heads.longest + 1)])
    scale = F.element_at(back, moved + 1)
    own, lent = end(F.col("first"), F.col("skipped")), end(F.col("head"), F.col("borrowed"))
    shift = _each(lambda i, p: (lent[i] + p - scale[i] * own[i] % p) % p)
    n_rebuilt = F.col("borrowed") + F.greatest(F.col("n_turns") - F.col("skipped"), F.lit(0))
    return joined.select("conv_id", "head", "skipped", "borrowed", scale.alias("scale"), shift.alias("shift"), n_rebuilt.alias("n_rebuilt"))


def rebuilt_prefixes(turns: DataFrame, heads: Heads) -> DataFrame:
    """One row per prefix of each rebuilt conversation, its empty one included.

    Columns: conv_id, depth, node and parent (fingerprints), digest and words of the last turn, ends
    (whether the conversation ends here).
    """
    turns = fingerprint_turns(turns)
    recipes = materialize(_recipes(turns, heads), "rebuilt-conversations")
    how = recipes.select("conv_id", "skipped", "borrowed", F.col("scale"), "shift", "n_rebuilt")
    own = turns.join(how, "conv_id").where("place > skipped").select(
        "conv_id",
        (F.col("place") - F.col("skipped") + F.col("borrowed")).alias("depth"),
        join_runs(F.col("shift"), F.col("scale"), F.col("upto")).alias("node"),
        join_runs(F.col("shift"), F.col("scale"), F.col("before")).alias("parent"),
        "digest",
        "words",
        "n_rebuilt",
    )
    lent = recipes.select("conv_id", "n_rebuilt", F.explode("head").alias("turn")).select(
        "conv_id", F.col("turn.place").alias("depth"), F.col("turn.upto").alias("node"), F.col("turn.before").alias("parent"), "turn.digest", "turn.words", "n_rebuilt"
    )
    root = recipes.select(
        "conv_id",
        F.lit(0).cast("long").alias("depth"),
        _each(lambda i, p: F.lit(0).cast("long")).alias("node"),
        F.lit(None).cast("array<long>").alias("parent"),
        F.lit(None).cast("binary").alias("digest"),
        F.lit(0).cast("long").alias("words"),
        "n_rebuilt",
    )
    rows = own.unionByName(lent).unionByName(root)
    return rows.withColumn("ends", F.col("depth") == F.col("n_rebuilt")).drop("n_rebuilt")


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the id lists of each node, whose pieces arrive in order, one after the other."""
    key, digest = None, None
    for batch in batches:
        done = []
        for depth, node, piece in zip(*(batch.column(c).to_pylist() for c in ("depth", "node", "piece")), strict=True):
            if key == (depth, node):
                digest.update(b"," + piece.encode())
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = (depth, node), hashlib.sha256(piece.encode())
        yield _ends_batch(done)
    if key:
        yield _ends_batch([(*key, digest.hexdigest())])


def _ends_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    types = [pa.int64(), pa.list_(pa.int64()), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["depth", "node", "ends_sha256"])


def ends_digests(prefixes: DataFrame) -> DataFrame:
    """Per node where conversations end: SHA-256 of their ids, ascending and joined by commas."""
    block = F.floor(F.col("conv_id") / BLOCK)
    pieces = prefixes.where("ends").groupBy("depth", "node", block.alias("block")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    pieces = pieces.select("depth", "node", "block", F.concat_ws(",", F.col("ids").cast("array<string>")).alias("piece"))
    ordered = pieces.repartition("depth", "node").sortWithinPartitions("depth", "node", "block")
    return ordered.mapInArrow(_digest_ends, "depth long, node array<long>, ends_sha256 string")


def prefix_trie(turns: DataFrame, heads: Heads) -> DataFrame:
    """One row per distinct prefix of the rebuilt conversations of (conv_id, turn, role, text).

    Columns: conv_id (the least one that starts with the prefix), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens, ends_sha256.  The last three cover, in order, the childless
    prefixes that continue this one, the words that storing shared prefixes once saves from here on,
    and the ids of conversations that end here.

    A null role or text counts as empty; rows without conv_id belong to no conversation and are left
    out; repeated rows are turns of their own; other columns are ignored.  An empty table has no
    prefixes, not even the empty one.
    """
    prefixes = materialize(rebuilt_prefixes(turns, heads), "conversation-prefixes")
    key = ["depth", "node"]
    nodes = prefixes.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.count_if("ends").alias("n_ends"),
        F.max("words").alias("words"),
        F.max("parent").alias("parent"),
        (F.min("digest").eqNullSafe(F.max("digest")) & F.min("parent").eqNullSafe(F.max("parent"))).alias("equal"),
    )
    nodes = materialize(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), "prefix-nodes")
    if not nodes.where("NOT equal").isEmpty():
        raise ArithmeticError("two different prefixes have the same fingerprint; choose other bases in LANES")

    # The least conversation of a node is also that of one child at most, so every conversation
    # owns one chain of nodes, from some depth down to its end.
    chains = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.sum("saved").alias("saved"), F.max((F.col("n_convs") == F.col("n_ends")).cast("long")).alias("leaf")
    )
    chains = materialize(chains, "prefix-chains")
    hanging = prefixes.select("conv_id", *key).join(chains, "conv_id").where("depth < top")
    hanging = hanging.groupBy(*key).agg(F.sum("saved").alias("hanging_saved"), F.sum("leaf").alias("hanging_leaves"), F.count_if(F.col("top") == F.col("depth") + 1).alias("branches"))

    # What a node's own chain saves from it on: blocks of the chain first, then within its block.
    block = F.floor(F.col("depth") / BLOCK)
    blocks = nodes.groupBy("conv_id", block.alias("block")).agg(F.sum("saved").alias("block_saved"), F.max("depth").alias("block_end"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("block"))
    blocks = blocks.select(
        "conv_id", "block", F.coalesce(F.sum("block_saved").over(later.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("later_saved"), F.max("block_end").over(later).alias("end")
    )
    within = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    chained = nodes.withColumn("block", block).join(blocks, ["conv_id", "block"]).withColumn("own_saved", F.sum("saved").over(within) + F.col("later_saved"))
    chained = chained.join(chains.select("conv_id", "top", "leaf"), "conv_id")

    full = chained.join(hanging, key, "left").join(ends_digests(prefixes), key, "left").select(
        "conv_id",
        *key,
        "parent",
        "top",
        "branches",
        "n_convs",
        ((F.col("depth") < F.col("end")).cast("long") + F.coalesce("branches", F.lit(0))).alias("n_children"),
        (F.col("leaf") + F.coalesce("hanging_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("own_saved") + F.coalesce("hanging_saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
    full = materialize(full, "prefix-trie")
    # Only the top of a chain has a parent of another conversation.  One parent may have very many
    # such children, so it is copied to several tasks.
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    parents = full.where("branches > 0").select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), salts.alias("salt"))
    tops = full.where("depth = top AND depth > 0").withColumn("salt", F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)).cast("int")).join(parents, ["depth", "parent", "salt"])
    others = full.where("depth > top OR depth = 0").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return tops.select(columns).unionByName(others.select(columns))
