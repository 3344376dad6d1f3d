"""SimHash near-duplicate groups by the generalised pigeonhole principle.

Fingerprints within ``distance`` bits of each other are found without
comparing all pairs: the 64 bits are divided into parts, each with its own
threshold, such that two close fingerprints must be close in at least one
part.  Correlated bits go into one part, which keeps the parts selective, and
dynamic programming gives each part the threshold that makes the fewest
probes and candidates.  Candidates are verified on all bits.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import hash_sample
from ledgerlens.llm.components import connected_components
from ledgerlens.tables import checkpoint_root

BITS = 64
DISTANCE = 3
SHINGLE_WORDS = 3


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint: a bit is set if it is set in over half of the shingles' hashes.

    Words are runs without ASCII white space, A-Z in lower case.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    votes, count = np.zeros(BITS, np.int64), max(len(words) - shingle_words + 1, 1)
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), 42) for s in shingles), "<u8", count)
    for part in np.split(hashes, range(100_000, count, 100_000)):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def simhash_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a bigint) of every row's whole text."""

    def hashed(batches):
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(hashed, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the columns of ``bits`` into equal parts, adding to each part the bit most correlated with it."""
    spread = bits - bits.mean(axis=0)
    scale = np.sqrt((spread ** 2).sum(axis=0)) + 1e-9
    alike = np.abs(spread.T @ spread) / np.outer(scale, scale)
    free, groups = set(range(bits.shape[1])), []
    for left in range(parts, 0, -1):
        size, group = round(len(free) / left), []
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: alike[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def estimated_cost(bits: np.ndarray, group: list[int], threshold: int, rows: int) -> float:
    """Probes sent plus candidates expected if ``rows`` fingerprints match within ``threshold`` on ``group``."""
    if threshold < 0:
        return 0.0
    near = np.zeros(threshold + 1)  # chance that two fingerprints differ in 0, 1, ... bits
    near[0] = 1
    for share in bits[:, group].mean(axis=0):
        differ = 2 * share * (1 - share)
        near = near * (1 - differ) + np.concatenate([[0], near[:-1]]) * differ
    seen = bits[:, group]
    counts = np.unique(np.packbits(seen, axis=1), axis=0, return_counts=True)[1]
    repeated = (counts * (counts - 1)).sum() / max(len(seen) * (len(seen) - 1), 1)
    return rows * sum(comb(len(group), n) for n in range(threshold + 1)) + rows ** 2 * max(near.sum(), repeated)


def allocate_thresholds(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds from -1 (part not used) that add up to ``total`` at the least cost.

    ``costs[part][t + 1]`` is the cost of threshold t.
    """
    best = {0: (0.0, [])}
    for part in costs:
        reached = {}
        for spent, (cost, chosen) in best.items():
            for threshold, more in enumerate(part, -1):
                option = (cost + more, [*chosen, threshold])
                reached[spent + threshold] = min(reached.get(spent + threshold, option), option)
        best = reached
    return best[total][1]


def probe_masks(sample: np.ndarray, rows: int, distance: int) -> list[tuple[int, int]]:
    """``(part mask, flipped bits)`` of every probe, from the cheapest division found for the sample.

    Thresholds add up to ``distance - parts + 1``: if every part differed by
    more than its threshold, the whole would differ by more than ``distance``.
    """
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    plans = []
    for parts in range(1, distance + 2):
        groups = correlated_parts(bits, parts)
        costs = [[estimated_cost(bits, g, t, rows) for t in range(-1, distance + 1)] for g in groups]
        chosen = allocate_thresholds(costs, distance - parts + 1)
        plans.append((sum(c[t + 1] for c, t in zip(costs, chosen)), groups, chosen))
    _, groups, chosen = min(plans)
    return [(sum(1 << b for b in group), sum(1 << b for b in flipped))
            for group, threshold in zip(groups, chosen)
            for n in range(threshold + 1) for flipped in combinations(group, n)]


def close_pairs(prints: DataFrame, distance: int = DISTANCE, sample: int = 5_000) -> DataFrame:
    """``a, b`` (a < b): all pairs of the distinct bigints in ``prints.fingerprint`` within ``distance`` bits.

    The parts are fitted to about ``sample`` fingerprints; which pairs are
    found does not depend on it.
    """
    rows = prints.count()
    chosen = prints.where(hash_sample(F.col("fingerprint"), sample, rows)).toPandas().fingerprint
    if len(chosen) == 0:
        chosen = prints.limit(1).toPandas().fingerprint
    masks = probe_masks(chosen.to_numpy(np.int64).view(np.uint64), rows, distance) if len(chosen) else [(1, 0)]

    def signed(value: int) -> int:
        return value - (1 << BITS) if value >> (BITS - 1) else value

    parts = sorted({mask for mask, _ in masks})
    index = prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*[
        F.struct(F.lit(n).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(signed(mask))).alias("bits"))
        for n, mask in enumerate(parts)])).alias("at")).select("a", "at.*")
    probes = prints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*[
        F.struct(F.lit(parts.index(mask)).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(signed(mask)))
                 .bitwiseXOR(F.lit(signed(flipped))).alias("bits")) for mask, flipped in masks])).alias("at")
    ).select("b", "at.*")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return index.join(probes, ["part", "bits"]).where(near).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", distance: int = DISTANCE,
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key, fingerprint, component_id`` for every row: the smallest key reachable over close fingerprints.

    Equal fingerprints meet once, so a group of copies of any size costs one
    probe.  Null and empty texts have fingerprint 0 and form a group like any
    other.  Rows with a null key are grouped too but give no component its
    name; repeated rows each keep their row.  An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    prints = simhash_fingerprints(docs, key, text, shingle_words).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min(key).alias("_first")).checkpoint()
    linked = connected_components(close_pairs(firsts.select("fingerprint"), distance))
    named = (firsts.join(linked, firsts.fingerprint == linked.node, "left")
             .select("fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_component")))
    smallest = named.groupBy("_component").agg(F.min("_first").alias("component_id"))
    groups = named.join(smallest, "_component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(key, "fingerprint", "component_id")
