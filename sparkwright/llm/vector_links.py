"""Near-duplicate embeddings by NN-descent.

A rough graph of nearest neighbours starts from vectors that fall on the same
side of a few random planes.  It misses many links; comparing the neighbours of
each vector with each other finds them, round after round, until hardly any
vector gains its first link.  A list of neighbours that is full of links grows.
Every link seen on the way joins two groups; within a group every pair is then
compared exactly.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.llm.blocks import deal_blocks, groups_of, spanning_links
from sparkwright.llm.storage import stored
from sparkwright.operators.graph import connected_components
from sparkwright.session import read_table

# Neighbours listed for each vector; a list full of links may double in each round.
NEIGHBOURS = 8
# Vectors compared with each other at a time.
CHUNK = 200
# Vectors in one bin before further planes split it, by SPLIT planes at a time and at most MORE_PLANES;
# what is still crowded then is compared in blocks.
CROWDED, SPLIT, MORE_PLANES, MOST_PLANES = 1000, 3, 12, 48
# Chance at which the first graph may miss a link at the least similarity, and the fewest tables of planes
# for it: the bins of a single table would leave no way from one to another.
MISSED, LEAST_TABLES = 0.05, 3
# Cosines are compared in single precision first.
ROUNDING = 1e-5
# Vectors whose links are listed by brute force to audit the groups, and the recall they must reach.
AUDITED, LEAST_RECALL, MOST_ROUNDS = 1000, 0.99, 12
# The graph is refined until a round raises the number of linked vectors by no more than this share.
STILL = 0.0005
EDGES = "node long, other long, cosine float, joins boolean"


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, unit): the vector over its length as doubles, null if it has no direction."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for x in batch["embedding"]:
                x = np.array(x.as_py() or [0.0], dtype=np.float64)  # a null component becomes NaN
                top = np.abs(x).max()
                ok = np.isfinite(top) and top > 0
                x = x / top if ok else x
                units.append((x / np.linalg.norm(x) + 0.0).tobytes() if ok else None)
            yield pa.record_batch({"vec_id": batch["vec_id"], "unit": pa.array(units, pa.binary())})

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, "vec_id long, unit binary")


def _matrix(column: pa.ChunkedArray, kind: type = np.float32) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype=np.float64).reshape(len(values), -1).astype(kind)


def _chunked(rows: DataFrame, seed: int) -> DataFrame:
    """Deal the members of each ``grp`` by chance into parts of about CHUNK, as ``low``."""
    sizes = rows.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("parts"))
    return (rows.join(sizes, "grp").withColumn("low", F.pmod(F.xxhash64("node", F.lit(seed)), "parts").cast("int"))
            .withColumn("high", F.lit(0)).drop("parts"))


def compare_groups(dealt: DataFrame, units: DataFrame, similarity: float, count: int, most: int = NEIGHBOURS) -> DataFrame:
    """Compare the members of each group; (node, other, cosine, joins) of the nearest to each.

    These are NEIGHBOURS rows for each vector, or up to ``most`` if they are links.

    ``dealt`` holds grp, low, high, node and least, the cosine that a new
    neighbour must beat.  However many links a vector has, the rows marked
    ``joins`` connect all members that links connect.
    """
    def run(table: pa.Table) -> pa.Table:
        node, least, all_units = table["node"].to_numpy(), table["least"].to_numpy(), _matrix(table["unit"])
        out = []
        for at in groups_of(table):
            cosine = all_units[at] @ all_units[at].T
            cosine[node[at][:, None] == node[at]] = -2
            linked = np.flatnonzero(cosine.max(axis=1) >= similarity - ROUNDING)
            if len(linked):
                own = node[at][linked]
                joins = spanning_links(own, own, cosine[np.ix_(linked, linked)] >= similarity - ROUNDING)
                out.append((joins[:, 0], joins[:, 1], np.full(len(joins), -2.0), np.ones(len(joins), dtype=bool)))
            k = min(most, len(at) - 1)
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            near = np.take_along_axis(near, np.argsort(-np.take_along_axis(cosine, near, axis=1), axis=1), axis=1)
            best = np.take_along_axis(cosine, near, axis=1)
            listed = (np.arange(k) < NEIGHBOURS) | (best >= similarity)
            row, column = np.nonzero(listed & (best > np.maximum(least[at], -1.5)[:, None]))
            out.append((node[at][row], node[at][near[row, column]], best[row, column], np.zeros(len(row), dtype=bool)))
        node, other, cosine, joins = (np.concatenate(x) for x in zip(*out)) if out else ([], [], [], [])
        return pa.table({"node": pa.array(node, pa.int64()), "other": pa.array(other, pa.int64()),
                         "cosine": pa.array(cosine, pa.float32()), "joins": pa.array(joins, pa.bool_())})

    bundle = F.pmod(F.xxhash64("grp", "low", "high"), F.lit(max(1, count // 5000)))
    return dealt.join(units, "node").withColumn("bundle", bundle).groupBy("bundle").applyInArrow(run, EDGES)


def _best_neighbours(edges: DataFrame, similarity: float, most: int = NEIGHBOURS) -> DataFrame:
    """The nearest neighbours of each vector, up to ``most`` if they are links, and all rows that join groups."""
    order = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    return (edges.groupBy("node", "other").agg(F.max("cosine").alias("cosine"), F.max("joins").alias("joins"))
            .withColumn("rank", F.row_number().over(order))
            .filter(F.col("joins") | (F.col("cosine") > -1.5) & (
                (F.col("rank") <= NEIGHBOURS) | (F.col("rank") <= most) & (F.col("cosine") >= similarity))).drop("rank"))


def _plane_codes(units: DataFrame, tables: int, seed: int) -> DataFrame:
    """(table, code, node): the sides of MOST_PLANES random planes on which each vector lies, for each table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _matrix(batch["unit"]) if len(batch) else np.zeros((0, 1))
            draw = np.random.default_rng(seed)
            for table in range(tables):
                code = ((unit @ draw.standard_normal((unit.shape[1], MOST_PLANES))) > 0) @ (1 << np.arange(MOST_PLANES, dtype=np.int64))
                yield pa.record_batch({"table": pa.array(np.full(len(batch), table), pa.int32()),
                                       "code": pa.array(code, pa.int64()), "node": batch["node"]})

    return units.select("node", "unit").mapInArrow(run, "table int, code long, node long")


def plane_bins(units: DataFrame, n: int, similarity: float, seed: int) -> DataFrame:
    """(grp, node): vectors on the same side of random planes, in as many tables as their links need.

    The planes of a table leave about CHUNK vectors in a bin; a bin of more
    than CROWDED is split by further planes.  Two vectors at the least
    similarity fall on the same side of a plane with a known chance, whatever
    the data.  More planes part more of them, so vectors from crowded bins go
    through more tables, until each misses a link with a chance of at most
    MISSED.
    """
    agree = 1 - math.acos(max(-1.0, min(1.0, similarity))) / math.pi
    planes = max(0, math.ceil(math.log2(max(1, n) / CHUNK)))
    most = min(MOST_PLANES, planes + MORE_PLANES)
    parted = 1 - agree ** planes
    tables = max(LEAST_TABLES, math.ceil(math.log(MISSED) / math.log(parted))) if parted > 0 else 1
    todo, risks, bins = units.select("node", "unit"), None, None
    for part in itertools.count():
        rows = _plane_codes(todo, tables, 1000 * seed + part).withColumn("planes", F.lit(planes))
        prefix = F.col("code").bitwiseAND(F.expr("shiftleft(1L, planes) - 1")).alias("prefix")
        split = False
        for depth in range(planes, most, SPLIT):
            full = stored(rows.filter(F.col("planes") == depth).groupBy("table", prefix).agg(F.count(F.lit(1)).alias("n"))
                          .filter(F.col("n") > CROWDED).select("table", "prefix", F.lit(True).alias("full")), "crowded-bins")
            if full.isEmpty():
                break
            split = True
            rows = (rows.withColumn("prefix", prefix).join(full, ["table", "prefix"], "left")
                    .withColumn("planes", F.when(F.col("full") & (F.col("planes") == depth), F.least(F.lit(depth + SPLIT), F.lit(most)))
                                .otherwise(F.col("planes"))).drop("prefix", "full"))
        rows = rows.select(F.xxhash64(F.lit(part), "table", "planes", prefix).alias("grp"), "node", "planes")
        rows = stored(rows, "vector-bins") if split else rows
        bins = rows.select("grp", "node") if bins is None else bins.union(rows.select("grp", "node"))
        if not split and part == 0:
            return bins
        risk = rows.groupBy("node").agg(F.sum(F.log1p(-F.pow(F.lit(agree), "planes"))).alias("risk"))
        risks = risk if risks is None else risk.join(risks.withColumnRenamed("risk", "before"), "node").select(
            "node", (F.col("risk") + F.col("before")).alias("risk"))
        risks = stored(risks.filter(F.col("risk") > math.log(MISSED)), "vectors-to-go")
        if risks.isEmpty():
            return bins
        todo = units.select("node", "unit").join(risks.select("node"), "node", "left_semi")


def audit_recall(units: DataFrame, groups: DataFrame, similarity: float) -> float:
    """The share of sampled vectors' links, found by brute force, that lie inside the groups.

    At most AUDITED vectors are drawn from all, and as many from those in a
    group.  Links are counted where they are found, not listed.
    """
    grouped = units.select("node", "unit").join(groups, "node", "left")
    order = F.xxhash64("node")
    sample = {r["node"]: r for rows in (grouped, grouped.filter("grp is not null"))
              for r in rows.orderBy(order).limit(AUDITED).collect()}
    ids = np.array(list(sample), dtype=np.int64)
    own = np.array([-1 if r["grp"] is None else r["grp"] for r in sample.values()], dtype=np.int64)
    alone = np.array([r["grp"] is None for r in sample.values()])
    queries = np.frombuffer(b"".join(bytes(r["unit"]) for r in sample.values()), dtype=np.float64).reshape(len(sample), -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = found = 0
        for batch in batches:
            for first in range(0, len(batch), 2000):
                part = batch.slice(first, 2000)
                near = (queries @ _matrix(part["unit"], np.float64).T) >= similarity
                near &= ids[:, None] != part["node"].to_numpy()
                together = own[:, None] == part["grp"].fill_null(-1).to_numpy()
                together &= ~alone[:, None] & part["grp"].is_valid().to_numpy(zero_copy_only=False)
                links, found = links + int(near.sum()), found + int((near & together).sum())
        yield pa.record_batch({"links": pa.array([links]), "found": pa.array([found])})

    links, found = grouped.mapInArrow(run, "links long, found long").agg(F.sum("links"), F.sum("found")).first()
    return found / links if links else 1.0


def first_graph(units: DataFrame, n: int, similarity: float, seed: int = 0) -> DataFrame:
    """Edges between vectors that share a bin of random planes."""
    bins = plane_bins(units, n, similarity, seed).withColumn("least", F.lit(-2.0).cast("float"))
    sizes = bins.groupBy("grp").agg(F.count(F.lit(1)).alias("n"))
    return compare_groups(deal_blocks(bins.join(sizes, "grp"), CROWDED), units, similarity, NEIGHBOURS * n)


def refined(graph: DataFrame, units: DataFrame, n: int, similarity: float, most: int, seed: int) -> DataFrame:
    """Edges found by comparing all vectors that are neighbours of one vector, in either direction."""
    near = graph.filter(F.col("cosine") > -1.5)
    count, worst = F.count(F.lit(1)), F.min("cosine")
    full = (count >= most) | (count >= NEIGHBOURS) & (worst < similarity)
    least = near.groupBy("node").agg(F.when(full, worst).otherwise(-2.0).cast("float").alias("least"))
    around = (near.select(F.col("node").alias("grp"), F.col("other").alias("node"))
              .union(near.select("other", "node")).union(near.select("node", "node").distinct()).distinct())
    around = around.join(least, "node", "left").fillna(-2.0, ["least"])
    return compare_groups(_chunked(around, seed), units, similarity, 2 * NEIGHBOURS * n, most)


def linked_groups(units: DataFrame, similarity: float) -> DataFrame:
    """(node, grp): groups of vectors that links connect, for every vector with a link.

    Neighbours of neighbours are compared until the number of linked vectors
    stands still.  If fewer than LEAST_RECALL of the audited links then lie
    inside the groups, new planes widen the graph and refinement goes on.
    Raises RuntimeError if MOST_ROUNDS do not suffice.
    """
    n = units.count()
    if not n:
        return units.select("node", F.col("node").alias("grp"))
    light = units.select("node", "unit")
    graph, linked = stored(_best_neighbours(first_graph(light, n, similarity), similarity), "neighbours"), 0
    most, recall, widen = NEIGHBOURS, 0.0, False
    for seed in range(1, MOST_ROUNDS + 1):
        most *= 2 if seed <= 3 else 1
        better = refined(graph, light, n, similarity, most, seed)
        better = better.union(first_graph(light, n, similarity, seed)) if widen else better
        graph = stored(_best_neighbours(graph.union(better), similarity, most), "neighbours")
        joins = graph.filter("joins").select("node", "other")
        before, linked = linked, joins.select("node").union(joins.select("other")).distinct().count()
        widen = False
        if linked - before <= STILL * linked:
            groups = stored(connected_components(joins).withColumnRenamed("component", "grp"), "vector-groups")
            recall = audit_recall(units, groups, similarity)
            if recall >= LEAST_RECALL:
                return groups
            widen = True
    raise RuntimeError(f"only {recall:.1%} of the audited links were found in {MOST_ROUNDS} rounds")


def _count_links(dealt: DataFrame, similarity: float, rows: int) -> DataFrame:
    """(a, b, n): links (a, b) that connect each group, and for b null the number n of links of a in two blocks."""
    def run(table: pa.Table) -> pa.Table:
        node, own, copies = (table[c].to_numpy() for c in ("node", "own", "copies"))
        a, b, n = [], [], []
        for at in groups_of(table):
            unit = _matrix(table["unit"].take(pa.array(at)), np.float64)
            left = own[at] == own[at].min()
            right = ~left if not left.all() else left
            near = unit[left] @ unit[right].T >= similarity
            near &= node[at][left][:, None] != node[at][right]
            links = spanning_links(node[at][left], node[at][right], near | (node[at][left][:, None] == node[at][right]))
            sides = [(left, near @ copies[at][right])] + ([] if left.all() else [(right, copies[at][left] @ near)])
            for side, counts in sides:
                a.append(node[at][side])
                b.append(np.full(side.sum(), -1))
                n.append(counts)
            a.append(links[:, 0])
            b.append(links[:, 1])
            n.append(np.zeros(len(links), dtype=np.int64))
        a, b, n = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (a, b, n))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64(), mask=b < 0) if len(b) else pa.array([], pa.int64()),
                         "n": pa.array(n, pa.int64())})

    bundle = F.pmod(F.xxhash64("grp", "low", "high"), F.lit(max(1, rows // 2000)))
    return dealt.withColumn("bundle", bundle).groupBy("bundle").applyInArrow(run, "a long, b long, n long")


def link_vectors(vectors: DataFrame, similarity: float = 0.95) -> DataFrame:
    """Group vectors whose cosine is at least ``similarity``.

    ``vectors`` holds vec_id and embedding; other columns are ignored.  Returns
    one row per input row: vec_id, n_links (other rows linked directly, copies
    included), component_id (the least vec_id reachable over links) and kept
    (vec_id = component_id).  A vector that is null, zero, or holds a null or
    non-finite component has no links, and a table without other vectors, or
    without rows, has none at all.  All vectors have one dimension.
    """
    rows = stored(unit_vectors(vectors).withColumn("key", F.sha2("unit", 256)), "unit-vectors")
    units = stored(rows.filter("unit is not null and vec_id is not null").groupBy("key").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit")), "distinct-vectors")
    groups = linked_groups(units, similarity)
    sizes = groups.groupBy("grp").agg(F.count(F.lit(1)).alias("n"))
    dealt = deal_blocks(groups.join(sizes, "grp"), 500).join(units.select("node", "copies", "unit"), "node")
    counted = stored(_count_links(dealt, similarity, groups.count()), "vector-links")
    components = connected_components(counted.filter("b is not null").select("a", "b"))
    links = counted.filter("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("links"))
    found = units.select("key", "node", "copies").join(links, "node", "left").join(components, "node", "left")
    return (rows.select("vec_id", "key").join(found, "key", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "node", "vec_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all rows of the embeddings table at cosine 0.95."""
    return link_vectors(read_table(spark, root, "embeddings"))
