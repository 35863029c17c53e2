"""Near-duplicate embeddings, found with hierarchical navigable small-world graphs."""

from __future__ import annotations

import pickle
from heapq import heappop, heappush, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm.components import connected_components
from starsight.llm.storage import read_table, stored

COSINE = 0.93
# Vectors in one graph at most, about.
SHARD = 8192
# Links of a node on the upper layers (twice as many on the lowest), and the beam with which it is placed.
LINKS, BEAM = 12, 40
# Queries of either kind that an audit looks at, and the share of a query's links that must be found on average.
AUDITED, RECALL = 300, 0.99
LAST = (1 << 63) - 1


class SmallWorld:
    """A navigable small-world graph over unit ``vectors``, in layers that thin out upward."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        heights = -np.log(np.random.default_rng(1).random(len(vectors))) / np.log(LINKS)
        self.layers: list[dict[int, np.ndarray]] = []
        self.entry = 0
        for node, height in enumerate(heights.astype(int)):
            self._insert(node, int(height))

    def _insert(self, node: int, height: int) -> None:
        query, start = self.vectors[node], [self.entry]
        for level in range(len(self.layers) - 1, -1, -1):
            near = self._beam(query, start, BEAM if level <= height else 1, level)
            start = [n for _, n in near]
            if level <= height:
                self._link(node, start, level)
        while len(self.layers) <= height:
            self.layers.append({node: np.zeros(0, np.int32)})
            self.entry = node

    def _link(self, node: int, near: list[int], level: int) -> None:
        layer, most = self.layers[level], LINKS * (1 + (level == 0))
        layer[node] = self._spread(node, np.array(near, np.int32), LINKS)
        for other in layer[node].tolist():
            links = np.append(layer[other], np.int32(node))
            layer[other] = links if len(links) <= most else self._spread(other, links, most)

    def _spread(self, node: int, near: np.ndarray, most: int) -> np.ndarray:
        """The closest of ``near`` that are closer to ``node`` than to one chosen before, then the closest of the rest."""
        close = self.vectors[near] @ self.vectors[node]
        near = near[np.argsort(-close)]
        close = np.sort(close)[::-1]
        between = self.vectors[near] @ self.vectors[near].T
        covered, chosen = np.zeros(len(near), bool), []
        for i in range(len(near)):
            if not covered[i]:
                chosen.append(i)
                if len(chosen) == most:
                    break
                covered |= between[i] > close
        rest = np.setdiff1d(np.arange(len(near)), chosen)[: most - len(chosen)]
        return near[np.concatenate([chosen, rest]).astype(int)]

    def _beam(self, query: np.ndarray, start: list[int], width: int, level: int) -> list[tuple[float, int]]:
        """The ``width`` closest nodes that a best-first walk over one layer finds, closest first."""
        layer, vectors = self.layers[level], self.vectors
        seen = set(start)
        found = sorted(zip((vectors[start] @ query).tolist(), start))[-width:]
        waiting = [(-close, node) for close, node in reversed(found)]
        while waiting:
            close, node = heappop(waiting)
            if -close < found[0][0] and len(found) >= width:
                break
            new = [n for n in layer[node].tolist() if n not in seen]
            if not new:
                continue
            seen.update(new)
            for near, other in zip((vectors[new] @ query).tolist(), new):
                if len(found) < width:
                    heappush(found, (near, other))
                elif near > found[0][0]:
                    heapreplace(found, (near, other))
                else:
                    continue
                heappush(waiting, (-near, other))
        return sorted(found, reverse=True)

    def within(self, query: np.ndarray, cosine: float, width: int) -> np.ndarray:
        """Nodes at ``cosine`` or more from ``query``: those in the beam, and all that lead on from them."""
        start = [self.entry]
        for level in range(len(self.layers) - 1, 0, -1):
            start = [self._beam(query, start, 1, level)[0][1]]
        hits = np.array([n for close, n in self._beam(query, start, width, 0) if close >= cosine], np.int32)
        if not len(hits):
            return hits
        seen = np.zeros(len(self.vectors), bool)
        seen[hits] = True
        found = [hits]
        while len(hits):
            onward = np.unique(np.concatenate([self.layers[0][n] for n in hits.tolist()]))
            onward = onward[~seen[onward]]
            seen[onward] = True
            hits = onward[self.vectors[onward] @ query >= cosine]
            found.append(hits)
        return np.concatenate(found)


def _audit(graph: SmallWorld, queries: np.ndarray, cosine: float) -> list[tuple[np.ndarray, int]]:
    """Queries that have links, each with its number of hits by brute force.

    They are a fixed number of ``queries``, and as many made up from the graph's vectors, turned almost as far away
    as a link allows: so there is something to find even where links are rare. One of each neighbourhood
    counts, so that a large one hides no others.
    """
    random = np.random.default_rng(2)
    asked = queries[random.permutation(len(queries))[:AUDITED]]
    near = graph.vectors[random.permutation(len(graph.vectors))[:AUDITED]]
    aside = random.normal(size=near.shape)
    aside -= (aside * near).sum(axis=1)[:, None] * near
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-300)[:, None]
    turned = cosine + (1 - cosine) / 10
    found: dict[int, tuple[np.ndarray, int]] = {}
    own = np.array_equal(graph.vectors, queries)
    for some, least in ((asked, 1 + own), (turned * near + np.sqrt(1 - turned**2) * aside, 1)):
        linked = some @ graph.vectors.T >= cosine
        hits = linked.sum(axis=1)
        for i in np.flatnonzero(hits >= least):
            found.setdefault(int(linked[i].argmax()), (some[i], int(hits[i])))
    return list(found.values())


def audited_search(graph: SmallWorld, queries: np.ndarray, cosine: float) -> list[np.ndarray]:
    """For each query the nodes within ``cosine``, with a beam that widens until an audit finds enough of each query's."""
    audited = _audit(graph, queries, cosine)
    width = BEAM
    while width < len(graph.vectors):
        if sum(len(graph.within(query, cosine, width)) / hits for query, hits in audited) >= RECALL * len(audited):
            return [graph.within(query, cosine, width) for query in queries]
        width *= 2
    return [np.flatnonzero(graph.vectors @ query >= cosine) for query in queries]


def _units(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length one."""
    values = np.stack(vectors)
    return values / np.linalg.norm(values, axis=1)[:, None]


def _distinct(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``vectors`` in order of appearance, and the place of each vector among them."""
    _, first, of = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    order = np.argsort(first)
    return vectors[first[order]], np.argsort(order)[of.ravel()]


def _graph(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values("node")
    vectors, of = _distinct(_units(frame["vector"]))
    out = frame[["label", "size", "shard", "shards"]].head(1)
    return out.assign(graph=[pickle.dumps((frame["node"].to_numpy(), of, SmallWorld(vectors)), 5)])


def embedding_links(vectors: DataFrame, cosine: float = COSINE) -> tuple[DataFrame, DataFrame]:
    """Links between ``vectors`` (``node, label, vector``) of equal label at ``cosine`` or more.

    Returns ``(node, n_links)``, and links ``(a, b)`` that connect all nodes that are connected.
    Each label's vectors are dealt to graphs of bounded size, and each block of vectors
    looks for its neighbours in every graph of its label.
    """
    vectors = vectors.withColumn("size", F.size("vector"))
    shards = vectors.groupBy("label", "size").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    dealt = vectors.join(shards, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")).cast("int"))
    dealt = stored(dealt, "vectors")
    shard = ["label", "size", "shard"]
    label = vectors.schema["label"].dataType.simpleString()
    graphs = stored(dealt.groupBy(shard).applyInPandas(_graph, f"label {label}, size int, shard int, shards int, graph binary"), "graphs")
    every = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))

    def search(graph: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        members, of_member, world = pickle.loads(graph["graph"].iat[0])
        block = block.sort_values("node")
        queries, of_query = _distinct(_units(block["vector"]))
        own, copies = np.array_equal(members, block["node"]), np.bincount(of_member)
        # Vectors of the graph come first; those of another block follow.
        after = 0 if own else len(copies)
        counts, group = np.zeros(len(copies) + (0 if own else len(queries)), np.int64), np.arange(len(copies) + (0 if own else len(queries)))
        for query, hits in enumerate(audited_search(world, queries, cosine)):
            hits = np.union1d(hits, [query] if own else []).astype(int)
            counts[after + query] = copies[hits].sum() - own
            joined = np.unique(group[np.append(hits, after + query)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
        nodes, of = (members, of_member) if own else (np.append(members, block["node"]), np.append(of_member, after + of_query))
        out = pd.DataFrame({"node": nodes, "n_links": counts[of], "first": nodes})
        out["first"] = out.groupby(group[of])["first"].transform("min")
        return out[(out["n_links"] > 0) | (out["first"] != out["node"])]

    blocks = dealt.withColumnRenamed("shard", "block").withColumn("shard", every)
    at = [*shard, "block"]
    pairs = graphs.withColumn("block", every).groupBy(at).cogroup(blocks.groupBy(at)).applyInPandas(search, "node long, n_links long, first long")
    found = stored(pairs, "neighbours")
    return found.groupBy("node").agg(F.sum("n_links").alias("n_links")), found.select(F.col("node").alias("a"), F.col("first").alias("b"))


def similar_embeddings(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Every row of ``embeddings`` (``vec_id, embedding, label``) with its links and its group.

    Vectors are linked if their labels are equal and not NULL and their cosine is at least
    ``cosine``, in double precision. A NULL or zero vector, or one with a NULL, infinite or
    undefined component, has no link; nor have vectors of different lengths.

    Returns ``(vec_id, n_links, component_id, kept)``: how many other vectors are linked, the
    smallest ``vec_id`` that links reach, and whether that is the row's own. Rows with
    the same ``vec_id`` count as one vector, the one with the smallest label and components.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x))
    # A NULL or undefined component makes the length NULL or undefined too.
    usable = F.col("length").between(5e-324, 1.8e154) & F.col("label").isNotNull()
    vectors = (
        embeddings.groupBy(F.coalesce("vec_id", F.lit(LAST)).alias("node"))
        .agg(F.min(F.struct("label", values.alias("values"))).alias("one"))
        .select("node", "one.label", "one.values")
        .withColumn("length", length)
        .where(usable)
        .select("node", "label", F.col("values").alias("vector"))
    )
    counts, links = embedding_links(vectors, cosine)
    found = counts.join(connected_components(links), "node", "left")
    out = embeddings.select("vec_id").join(found, F.coalesce("vec_id", F.lit(LAST)) == F.col("node"), "left")
    group = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), group.alias("component_id"), group.eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of every row of the ``embeddings`` table in ``folder``."""
    return similar_embeddings(read_table(spark, folder, "embeddings"))
