"""Near-duplicate groups by SimHash, with a generalised pigeonhole index.

Fingerprints of 64 bits link when at most ``distance`` bits differ.  The bits
are dealt into parts, correlated ones together, and each part gets a threshold
of its own so that two linked fingerprints agree in some part up to its
threshold.  Parts and thresholds are chosen by what they cost on a sample of
bounded size; the index itself holds every fingerprint.

Equal fingerprints are one node.  Nodes first link to the smallest node of
their bucket, which joins large groups with few links.  Other pairs are made
only between groups that are still apart.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfloor.llm.common import pieces
from salesfloor.operators.components import star_components
from salesfloor.session import written

#: Fingerprints that the index is laid out on; all of them are indexed.
SAMPLE = 2048
#: A probe row costs about as much as this many compared pairs.
PROBE_COST = 8


def fingerprints(texts: list[str], shingle: int) -> np.ndarray:
    """SimHash of the word shingles of each text; 0 for texts without words."""
    hashes, counts = [], []
    for text in texts:
        words = text.encode().lower().split()
        line = b" ".join(words)
        ends = list(itertools.accumulate(len(w) + 1 for w in words))
        starts = [0, *ends[:-1]]
        last = ends[shingle - 1 :] or ends[-1:]
        hashes += [xxhash.xxh64_intdigest(line[a : b - 1], 42) for a, b in zip(starts, last)]
        counts.append(len(last))
    sizes = np.array(counts, np.int64)
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        starts = (np.cumsum(sizes) - sizes)[full]
        ones = np.add.reduceat(bits, starts, dtype=np.int32)
        out[full] = np.packbits(2 * ones > sizes[full, None], axis=1).view(">u8").ravel()
    return out


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The SimHash of a text as a long; null counts as empty."""

    @F.arrow_udf("long")
    def simhash(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [fingerprints(p, shingle) for p in pieces(batch, 1 << 20)]
            yield pa.array(np.concatenate(parts).view(np.int64) if parts else np.array([], np.int64))

    return simhash(text)


def _parts(correlation: np.ndarray, count: int) -> list[list[int]]:
    """Deal the bits into equal parts, each grown by its most correlated bits."""
    free, out = set(range(64)), []
    for i in range(count):
        size = 64 // count + (i < 64 % count)
        part = [min(free, key=lambda b: correlation[b, list(free)].sum())]
        free.remove(part[0])
        while len(part) < size:
            best = max(free, key=lambda b: (correlation[b, part].sum(), -b))
            part.append(best)
            free.remove(best)
        out.append(sorted(part))
    return out


def _shares(bits: np.ndarray, distance: int) -> np.ndarray:
    """The share of pairs of rows that differ in at most 0, 1, ... bits."""
    found = np.zeros(bits.shape[1] + 1, np.int64)
    for at in range(0, len(bits), 256):
        some = bits[at : at + 256]
        apart = some.sum(1)[:, None] + bits.sum(1) - 2 * (some @ bits.T)
        found += np.bincount(apart.astype(np.int64).ravel(), minlength=len(found))
    found[0] -= len(bits)
    return np.cumsum(found)[: distance + 1] / max(len(bits) * (len(bits) - 1), 1)


def plan_index(sample: np.ndarray, total: int, distance: int) -> list[tuple[int, list[int]]]:
    """Choose parts and thresholds for ``total`` fingerprints.

    Returns the mask of each part and the flips to probe it with.  By the
    pigeonhole, thresholds must add up to ``distance`` less the number of parts
    plus one; a part with threshold -1 is not used.
    """
    bits = np.unpackbits(sample.astype(">u8").view(np.uint8)).reshape(-1, 64)[:, ::-1].astype(np.float32)
    centred = bits - bits.mean(0) if len(bits) else np.zeros((1, 64))
    spread = np.sqrt((centred**2).sum(0)) + 1e-9
    correlation = np.abs(centred.T @ centred) / np.outer(spread, spread)
    best: tuple[float, list] = (np.inf, [])
    for count in range(1, distance + 2):
        parts = _parts(correlation, count)
        costs = []
        for part in parts:
            near = _shares(bits[:, part], distance)
            row = [0.0]
            for t in range(distance + 1):
                flips = sum(comb(len(part), k) for k in range(t + 1))
                share = max(near[t], flips / 2.0 ** len(part))
                row.append(total * flips * PROBE_COST + total * total * share)
            costs.append(row)
        # Share out the thresholds: cheapest[s] is for a sum of s over the parts so far, each raised by 1.
        cheapest = {0: (0.0, [])}
        for row in costs:
            step: dict[int, tuple[float, list[int]]] = {}
            for s, (cost, chosen) in cheapest.items():
                for t, more in enumerate(row):
                    if s + t <= distance + 1 and cost + more < step.get(s + t, (np.inf,))[0]:
                        step[s + t] = cost + more, [*chosen, t - 1]
            cheapest = step
        cost, chosen = cheapest[distance + 1]
        if cost < best[0]:
            best = cost, [(p, t) for p, t in zip(parts, chosen) if t >= 0]
    signed = lambda bits: int(np.array(sum(1 << b for b in bits), np.uint64).astype(np.int64))
    return [
        (signed(part), [signed(c) for k in range(t + 1) for c in itertools.combinations(part, k)]) for part, t in best[1]
    ]


def pairs_between_groups(held: DataFrame, probes: DataFrame) -> DataFrame:
    """Pairs of a row of ``held`` and one of ``probes`` in the same bucket but not the same group.

    ``held`` has the bucket in ``at`` and the group in ``u``, ``probes`` in
    ``at`` and ``v``.  Rows of a bucket's largest group never meet each other.
    Rows of another group do, before they are dropped, but each of them would
    have met at least as many rows of the largest group: the work stays within
    twice the number of pairs returned, however large a group of copies is.
    """
    sizes = held.groupBy("at", "u").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("at").agg(F.max_by("u", F.struct("n", "u")).alias("top"), F.count("*").alias("groups"))
    largest = written(largest, "simhash-buckets")
    is_top = F.col("u") == F.col("top")
    meets = F.when(is_top, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    left = held.join(largest, "at").withColumn("in_top", F.explode(meets)).drop("top", "groups")
    right = probes.join(largest, "at").withColumn("in_top", F.col("v") == F.col("top"))
    right = right.where(~F.col("in_top") | (F.col("groups") > 1)).drop("top", "groups")
    return left.join(right, ["at", "in_top"]).where(F.col("u") != F.col("v")).drop("in_top")


def link(nodes: DataFrame, distance: int = 4) -> DataFrame:
    """Group the distinct fingerprints in column ``node``: node, component_id."""
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).toPandas()["node"].to_numpy(np.int64)
    index = plan_index(sample.view(np.uint64), max(nodes.count(), 1), distance)

    def keys(flips: bool) -> Column:
        return F.explode(
            F.array(
                *(
                    F.struct(F.lit(i).alias("part"), F.col("node").bitwiseXOR(flip).bitwiseAND(mask).alias("key"))
                    for i, (mask, all_flips) in enumerate(index)
                    for flip in (all_flips if flips else [0])
                )
            )
        )

    close = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance
    held = nodes.select("node", keys(False).alias("at")).select("at.part", "at.key", "node")
    hubs = held.groupBy("part", "key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    stars = held.join(hubs, ["part", "key"]).where(close("node", "hub") & (F.col("node") != F.col("hub")))
    edges = written(stars.select(F.col("node").alias("u"), F.col("hub").alias("v")).distinct(), "simhash-stars")
    groups = written(star_components(nodes, edges).select("node", "component_id"), "simhash-groups")

    held = groups.select(F.col("node").alias("a"), F.col("component_id").alias("u"), keys(False).alias("at"))
    probes = groups.select(F.col("node").alias("b"), F.col("component_id").alias("v"), keys(True).alias("at"))
    apart = pairs_between_groups(held, probes).where(close("a", "b"))
    bridges = written(apart.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct(), "simhash-links")
    tops = bridges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    merged = star_components(tops, bridges).select(F.col("node").alias("component_id"), F.col("component_id").alias("top"))
    return groups.join(merged, "component_id", "left").select("node", F.coalesce("top", "component_id").alias("component_id"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The near-duplicate group of every row of ``docs``.

    ``docs`` has doc_id, text and perhaps other columns, which are kept unless
    they are called fingerprint or component_id; the text is left out.
    ``component_id`` is the smallest doc_id that links reach, null if all of
    the group's are null.  Texts without words share fingerprint 0.
    """
    others = [c for c in docs.columns if c.lower() not in ("text", "fingerprint", "component_id")]
    prints = written(docs.select(*others, fingerprint(F.col("text"), shingle).alias("fingerprint")), "simhash-prints")
    nodes = prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("first"))
    nodes = written(nodes, "simhash-nodes")
    groups = written(link(nodes.select("node"), distance), "simhash-components")
    # Lookups are written first, so that Spark can split the rows of a very large group.
    members = nodes.join(groups, "node").groupBy(F.col("component_id").alias("root"))
    lowest = written(members.agg(F.min("first").alias("component_id")), "simhash-lowest")
    named = groups.withColumnRenamed("component_id", "root").join(lowest, "root")
    named = written(named.select(F.col("node").alias("fingerprint"), "component_id"), "simhash-named")
    return prints.join(named, "fingerprint").select(*others, "fingerprint", "component_id")
