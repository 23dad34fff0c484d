"""Approximate nearest neighbours by a graph that improves itself.

Every vector keeps a short list of near vectors.  Neighbours of neighbours are often
neighbours, so in each round all vectors that share a neighbour are compared, and the
lists take in what is nearer than before.  The first lists come from a few random
orderings that put similar vectors side by side.  A search starts at some vectors and
walks along the graph to whatever is nearest, until nothing nearer is in reach.

How well a graph leads to the nearest depends on the number of vectors and on their
structure: among very many vectors without any, no short list leads there.  So some
queries are also compared with every vector.  If the searches missed too many of their
nearest, all queries are compared with all vectors, block by block, for whatever is nearer
than what the search found.  Rounds and breadth needn't grow with the table, then.

The graph is built on vectors of one byte for each component; results are measured on
the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.llm.common import Scratch

#: Vectors compared with one another when the first lists are made.
_SIDE_BY_SIDE = 256


@dataclass(frozen=True)
class Settings:
    """How much the graph and the searches look at.

    The graph is improved until a round renews less than ``settled`` of its edges, for
    ``rounds`` at most.  Searches list ``breadth`` nodes.  If ``checked`` queries found less
    than ``recall`` of their nearest, blocks of ``query_block`` queries and ``node_block``
    nodes are compared.
    """

    neighbours: int = 16
    orderings: int = 4
    settled: float = 0.05
    rounds: int = 4
    breadth: int = 60
    entries: int = 512
    recall: float = 0.95
    checked: int = 400
    query_block: int = 16_384
    node_block: int = 65_536


def _matrix(codes: pd.Series) -> np.ndarray:
    """One-byte vectors as rows of length 1."""
    rows = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1).astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@F.pandas_udf(T.BinaryType())
def _code(vectors: pd.Series) -> pd.Series:
    rows = np.stack(vectors).astype(np.float64)
    rows *= 127 / np.abs(rows).max(axis=1, keepdims=True)
    return pd.Series([r.tobytes() for r in np.round(rows).astype(np.int8)], dtype=object)


@F.pandas_udf(T.DoubleType())
def _cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    x, y = np.stack(a).astype(np.float64), np.stack(b).astype(np.float64)
    x, y = x / np.abs(x).max(axis=1, keepdims=True), y / np.abs(y).max(axis=1, keepdims=True)
    return pd.Series((x * y).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1))))


def distinct_vectors(vectors: DataFrame, id_column: str, vector_column: str, ids_each: int) -> DataFrame:
    """``node`` (smallest id), ``vector``, ``members`` (the ``ids_each`` smallest ids) for each distinct vector.

    Leaves out null vectors, those of only zeros, those with a null, infinite or NaN
    component, and those whose length isn't the most common one.
    """
    usable = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).filter(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    usable = usable.filter(F.size("vector") == (length["n"] if length else 0))
    place = F.row_number().over(W.partitionBy("vector").orderBy("id"))
    return usable.withColumn("_place", place).filter(F.col("_place") <= ids_each).groupBy("vector") \
        .agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("members"))


def _nearest(edges: DataFrame, n: int) -> DataFrame:
    """The ``n`` nearest ``b`` of each ``a``; an edge that was there before isn't ``new``."""
    once = edges.groupBy("a", "b").agg(F.max("near").alias("near"), F.min("new").alias("new"))
    order = W.partitionBy("a").orderBy(F.desc("near"), "b")
    return once.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= n).drop("_place")


def _first_lists(nodes: DataFrame, s: Settings) -> DataFrame:
    """Edges between vectors that lie side by side in random orderings."""

    @F.pandas_udf("array<long>")
    def orderings(codes: pd.Series) -> pd.Series:
        rows = _matrix(codes)
        planes = np.random.default_rng(0).standard_normal((rows.shape[1], s.orderings * 32))
        bits = (rows @ planes > 0).reshape(len(rows), s.orderings, 32)
        return pd.Series(list(bits @ (1 << np.arange(32)[::-1])), dtype=object)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby("ordering"):
                for start in range(0, len(rows), _SIDE_BY_SIDE):
                    part = rows.iloc[start:start + _SIDE_BY_SIDE]
                    if len(part) < 2:
                        continue
                    codes, ids = _matrix(part["code"]), part["node"].to_numpy()
                    near = codes @ codes.T
                    np.fill_diagonal(near, -2)
                    n = min(s.neighbours, len(ids) - 1)
                    best = np.argpartition(-near, n - 1, axis=1)[:, :n]
                    yield pd.DataFrame({"a": np.repeat(ids, n), "b": ids[best].ravel(),
                                        "near": np.take_along_axis(near, best, axis=1).ravel(), "new": True})

    placed = nodes.select("node", "code", F.posexplode(orderings("code")).alias("ordering", "place"))
    return placed.repartitionByRange("ordering", "place", "node").sortWithinPartitions("ordering", "place", "node") \
        .mapInPandas(compare, "a long, b long, near float, new boolean")


def _compare_lists(lists: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compares the vectors of each list; returns pairs nearer than what the first one has so far."""
    for batch in lists:
        found = []
        for ids, codes, new, worst in zip(batch["ids"], batch["codes"], batch["new"], batch["worst"], strict=True):
            rows = _matrix(codes)
            near = rows @ rows.T
            better = (near > np.asarray(worst)[:, None]) & (np.asarray(new)[:, None] | np.asarray(new))
            np.fill_diagonal(better, False)
            a, b = np.nonzero(better)
            ids = np.asarray(ids)
            found.append((ids[a], ids[b], near[a, b]))
        if found:
            a, b, near = map(np.concatenate, zip(*found, strict=True))
            yield pd.DataFrame({"a": a, "b": b, "near": near, "new": True}).drop_duplicates(["a", "b"])


def build_graph(nodes: DataFrame, s: Settings, scratch: Scratch) -> DataFrame:
    """Edges (``a``, ``b``, ``near``, ``new``) from each of ``nodes`` (``node``, ``code``) to near ones."""
    graph = scratch.store("graph0", _nearest(_first_lists(nodes, s), s.neighbours))
    for step in count(1):
        worst = graph.groupBy("a").agg(F.min("near").alias("worst"), F.count("*").alias("_n")) \
            .select(F.col("a").alias("member"), F.when(F.col("_n") >= s.neighbours, F.col("worst")).otherwise(-2.0)
                    .cast("float").alias("worst"))
        back = W.partitionBy("b").orderBy(F.desc("near"), "a")
        reverse = graph.withColumn("_place", F.row_number().over(back)).filter(F.col("_place") <= s.neighbours)
        lists = graph.select(F.col("a").alias("owner"), F.col("b").alias("member"), "new") \
            .union(reverse.select("b", "a", "new")).groupBy("owner", "member").agg(F.max("new").alias("new"))
        described = nodes.withColumnRenamed("node", "member").join(worst, "member", "left") \
            .withColumn("worst", F.coalesce("worst", F.lit(-2.0).cast("float")))
        gathered = lists.join(described, "member").groupBy("owner") \
            .agg(F.collect_list(F.struct("member", "code", "new", "worst")).alias("_m")) \
            .filter(F.exists("_m", lambda m: m["new"])) \
            .select(F.col("_m.member").alias("ids"), F.col("_m.code").alias("codes"),
                    F.col("_m.new").alias("new"), F.col("_m.worst").alias("worst"))
        found = gathered.mapInPandas(_compare_lists, "a long, b long, near float, new boolean")
        graph = scratch.store(f"graph{step}", _nearest(
            graph.withColumn("new", F.lit(False)).union(found), s.neighbours))
        scratch.drop(f"graph{step - 1}")
        if step >= s.rounds or (graph.agg(F.avg(F.col("new").cast("int"))).first()[0] or 0) < s.settled:
            return graph


def _measure_edges(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each followed node, those of its neighbours that are nearer to the query than ``worst``."""
    for batch in rows:
        out = []
        for own, worst, ids, codes in zip(batch["code"], batch["worst"], batch["ids"], batch["codes"], strict=True):
            near = _matrix(codes) @ _matrix(pd.Series([own]))[0]
            better = near > worst
            out.append((np.asarray(ids)[better], near[better]))
        yield pd.DataFrame({"query": batch["query"], "ids": [x for x, _ in out], "near": [x for _, x in out]})


def _merge_found(breadth: int):
    """Adds what a step found to the list of each query and keeps its ``breadth`` nearest."""

    def merge(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            lists = []
            for row in batch.itertuples(index=False):
                # what is listed already comes first, so that it stays marked as followed
                more = row.more is not None
                ids = np.concatenate([row.ids, *(x["ids"] for x in row.more)] if more else [row.ids]).astype(np.int64)
                near = np.concatenate([row.near, *(x["near"] for x in row.more)] if more else [row.near]) \
                    .astype(np.float32)
                followed = np.zeros(len(ids), bool)
                followed[:len(row.ids)] = row.followed
                ids, first = np.unique(ids, return_index=True)
                best = np.lexsort((ids, -near[first]))[:breadth]
                lists.append((ids[best], near[first][best], followed[first][best]))
            ids, near, followed = zip(*lists, strict=True) if lists else ((), (), ())
            yield pd.DataFrame({"query": batch["query"], "code": batch["code"], "ids": ids, "near": near,
                                "followed": followed})

    return merge


def _nearest_of_some(queries: DataFrame, nodes: DataFrame, k: int, s: Settings) -> DataFrame:
    """``query``, ``n`` and ``least`` for ``s.checked`` queries: how near the ``n`` (at most ``k``) nearest others are.

    Compares each of these queries with every node.
    """
    some = queries.orderBy(F.xxhash64("query"), "query").limit(s.checked).toPandas()
    ids, rows = some["query"].to_numpy(np.int64), _matrix(some["code"]) if len(some) else None

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            others = batch["node"].to_numpy()
            near = np.where(ids[:, None] == others, np.float32(-2), rows @ _matrix(batch["code"]).T)
            best = -np.partition(-near, min(k, len(others)) - 1, axis=1)[:, :k]
            found = pd.DataFrame({"query": np.repeat(ids, best.shape[1]), "near": best.ravel()})
            yield found[found["near"] > -2]

    found = nodes.mapInPandas(compare, "query long, near float") if len(some) else \
        nodes.select(F.col("node").alias("query"), F.lit(0.0).cast("float").alias("near")).limit(0)
    place = F.row_number().over(W.partitionBy("query").orderBy(F.desc("near")))
    return found.withColumn("_place", place).filter(F.col("_place") <= k) \
        .groupBy("query").agg(F.count("*").alias("n"), F.min("near").alias("least"))


def _recall(seen: DataFrame, nearest: DataFrame) -> float:
    """The share of the ``nearest`` that the lists of their queries hold; equally near nodes count alike."""
    # a query lists itself too; products of the same vectors may differ in the last digits
    hits = F.size(F.filter("near", lambda x: x >= F.col("least") - 1e-5)) - 1
    return seen.join(F.broadcast(nearest), "query").agg(F.sum(F.least(hits, "n")) / F.sum("n")).first()[0] or 0.0


def _nearer_than_found(seen: DataFrame, nodes: DataFrame, size: int, k: int, s: Settings) -> DataFrame:
    """``query`` and ``node`` for the nearest of all ``nodes``, given what a search has ``seen``.

    A task compares one block of queries with one block of nodes and returns only what is as
    near as the query's ``k`` nearest so far.
    """
    # one-byte vectors misplace near ties: more than k go on to be measured exactly
    most, slack = 4 * k, 0.01

    def compare(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query": pd.Series(dtype="int64"), "node": pd.Series(dtype="int64"),
                               "near": pd.Series(dtype="float32")})]
        if len(asked) and len(others):
            rows, codes = _matrix(asked["code"]), _matrix(others["code"]).T
            ids, nodes, least = asked["query"].to_numpy(), others["node"].to_numpy(), asked["least"].to_numpy(np.float32)
            for start in range(0, len(ids), _SIDE_BY_SIDE):
                near = rows[start:start + _SIDE_BY_SIDE] @ codes
                a, b = np.nonzero(near >= least[start:start + _SIDE_BY_SIDE, None] - slack)
                part = pd.DataFrame({"query": ids[start + a], "node": nodes[b], "near": near[a, b]})
                found.append(part.sort_values("near", ascending=False).groupby("query").head(most))
        return pd.concat(found)

    query_blocks, node_blocks = -(-seen.count() // s.query_block) or 1, -(-size // s.node_block) or 1
    asked = seen.select("query", "code", F.coalesce(F.get("near", F.lit(k)), F.lit(-2.0)).alias("least"),
                        F.pmod(F.xxhash64("query"), F.lit(query_blocks)).cast("int").alias("qb"),
                        F.explode(F.sequence(F.lit(0), F.lit(node_blocks - 1))).alias("nb"))
    others = nodes.select("node", "code", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("qb"),
                          F.pmod(F.xxhash64("node"), F.lit(node_blocks)).cast("int").alias("nb"))
    found = asked.groupBy("qb", "nb").cogroup(others.groupBy("qb", "nb")) \
        .applyInPandas(compare, "query long, node long, near float")
    place = F.row_number().over(W.partitionBy("query").orderBy(F.desc("near"), "node"))
    return found.withColumn("_place", place).filter(F.col("_place") <= most + 1).select("query", "node")


def search_graph(queries: DataFrame, nodes: DataFrame, graph: DataFrame, k: int, s: Settings,
                 scratch: Scratch) -> DataFrame:
    """``query`` and ``node`` for the nearest nodes that a walk finds for each of ``queries`` (``query``, ``code``).

    The walk starts at the nearest of ``s.entries`` nodes and at the query's own node,
    if it has one.  Each step follows the edges of the nearest nodes not yet followed,
    until all listed nodes are.  A query is one row that lists its ``s.breadth`` nearest
    nodes, nearest first.  If too few of the ``k`` nearest are found, what is nearer is
    looked up among all nodes.
    """
    breadth = max(s.breadth, k + 1)
    entries = nodes.orderBy(F.xxhash64("node"), "node").limit(s.entries).toPandas()
    ids, rows = entries["node"].to_numpy(np.int64), _matrix(entries["code"]) if len(entries) else None

    @F.pandas_udf("ids array<long>, near array<float>")
    def nearest_entries(own: pd.Series, codes: pd.Series) -> pd.DataFrame:
        near = _matrix(codes) @ rows.T
        best = np.argsort(-near, axis=1, kind="stable")[:, :max(1, s.breadth // 5)]
        lists = []
        for query, b, n in zip(own, best, near, strict=True):
            others = b[ids[b] != query]
            lists.append((np.append(query, ids[others]), np.append(np.float32(1), n[others])))
        return pd.DataFrame(lists, columns=["ids", "near"])

    edges = graph.select("a", "b").union(graph.select("b", "a")).distinct()
    place = F.row_number().over(W.partitionBy("a").orderBy(F.xxhash64("a", "b")))
    edges = edges.withColumn("_place", place).filter(F.col("_place") <= 4 * s.neighbours)
    edges = scratch.store("edges", edges.select(F.col("a").alias("node"), "b")
                          .join(nodes.select(F.col("node").alias("b"), "code"), "b")
                          .groupBy("node").agg(F.collect_list(F.struct("b", "code")).alias("_e"))
                          .select("node", F.col("_e.b").alias("ids"), F.col("_e.code").alias("codes")))
    state = "query long, code binary, ids array<long>, near array<float>, followed array<boolean>"
    seen = scratch.store("seen0", queries.withColumn("_s", nearest_entries("query", "code"))
                         .select("query", "code", "_s.ids", "_s.near",
                                 F.transform("_s.ids", lambda _: F.lit(False)).alias("followed")))
    size = nodes.count()
    nearest = scratch.store("nearest", _nearest_of_some(queries, nodes, k, s))
    for step in count(1):
        # lists are sorted from the first step on, so that the first open places are the nearest
        turn = F.slice(F.filter(F.transform("followed", lambda f, i: F.when(~f, i)), lambda i: i.isNotNull()),
                       1, max(1, breadth // 5))
        marked = seen.withColumn("_turn", turn)
        worst = F.when(F.size("near") >= breadth, F.array_min("near")).otherwise(-2.0).cast("float")
        found = marked.select("query", "code", worst.alias("worst"), F.explode("_turn").alias("_i"), "ids") \
            .select("query", "code", "worst", F.get("ids", "_i").alias("node")).join(edges, "node") \
            .select("query", "code", "worst", "ids", "codes") \
            .mapInPandas(_measure_edges, "query long, ids array<long>, near array<float>") \
            .filter(F.size("ids") > 0).groupBy("query") \
            .agg(F.collect_list(F.struct("ids", "near")).alias("more"))
        merged = marked.withColumn("followed", F.transform(
            "followed", lambda f, i: f | (i <= F.coalesce(F.array_max("_turn"), F.lit(-1))))) \
            .drop("_turn").join(found, "query", "left")
        seen = scratch.store(f"seen{step}", merged.mapInPandas(_merge_found(breadth), state))
        scratch.drop(f"seen{step - 1}")
        if seen.filter(F.exists("followed", lambda f: ~f)).isEmpty():
            if breadth >= size or _recall(seen, nearest) >= s.recall:
                return seen.select("query", F.explode("ids").alias("node"))
            return scratch.store("nearer", _nearer_than_found(seen, nodes, size, k, s))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding", settings: Settings = Settings()) -> DataFrame:
    """The ``k`` nearest other rows found for each row that ``is_query`` (a condition on the id) selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double
    precision; ties go to the smaller id.  With fewer than ``k`` others, all are
    returned.  Unusable vectors take no part (see ``distinct_vectors``).  Equal vectors
    are one node of the graph, so any number of copies costs no more than one.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    exact = scratch.store("exact", distinct_vectors(vectors, id_column, vector_column, k + 1))
    nodes = scratch.store("nodes", exact.select("node", _code("vector").alias("code")))
    graph = build_graph(nodes, settings, scratch)
    asked = scratch.store("asked", vectors.filter(is_query).select(F.col(id_column).alias("query_id"),
                                                                   F.col(vector_column).alias("vector"))
                          .join(exact.select("vector", F.col("node").alias("query")), "vector"))
    queries = scratch.store("queries", asked.select("query").distinct()
                            .join(nodes.withColumnRenamed("node", "query"), "query"))
    found = search_graph(queries, nodes, graph, k, settings, scratch)
    scored = found.join(exact, "node").join(exact.select(F.col("node").alias("query"), F.col("vector").alias("_own")),
                                            "query") \
        .select("query", _cosine("vector", "_own").alias("score"), F.explode("members").alias("vec_id"))
    # k + 1 for each distinct query vector, as a query isn't its own neighbour
    near = scored.withColumn("_place", F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "vec_id"))) \
        .filter(F.col("_place") <= k + 1).groupBy("query") \
        .agg(F.array_sort(F.collect_list(F.struct("_place", "vec_id", "score"))).alias("_near"))
    others = F.slice(F.filter("_near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return asked.select("query_id", "query").join(near, "query") \
        .select("query_id", F.posexplode(others).alias("_rank", "_x")) \
        .select("query_id", (F.col("_rank") + 1).alias("rank"), "_x.vec_id", "_x.score")
