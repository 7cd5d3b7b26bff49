"""Nearest neighbours by inner product through balanced posting lists.

Vectors get one more component that makes them equally long, which turns the largest inner product into the
smallest distance. Centroids fitted on a bounded sample head the posting lists; a vector near a boundary stands in
several lists. A query walks a neighbour graph of the centroids, held in each task's memory, and opens the lists whose
centroid is not much farther than the nearest one, up to a share of all lists. Long lists are cut into parts, so no task gets a whole crowded list.
Equal vectors are one entry, which carries as many of their smallest ids as a result can show.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.components import stored

SAMPLE = 20_000        # vectors the centroids are fitted on
LIST_SIZE = 128        # vectors for each centroid, as far as the sample allows
PART_SIZE = 4096       # vectors of a list compared in one task
TURNS = 8
REPLICAS = 4           # lists that a boundary vector can stand in
BOUNDARY = 1.10        # distance over the nearest one's, for storing
OPENED = 64            # lists that a query can open, where there are few
OPENED_SHARE = 0.1     # share of the lists that a query can open, where there are many
REACH = 1.2            # distance over the nearest one's, for searching
LEAST_OPENED = 16      # lists opened in any case
LINKS = 16             # neighbours of a centroid in the graph


def _squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum((points ** 2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids ** 2).sum(1), 0)


def fit_centroids(points: np.ndarray, count: int) -> np.ndarray:
    """k-means; a list without vectors restarts at a vector of the fullest list."""
    random = np.random.default_rng(1)
    centroids = points[random.choice(len(points), count, replace=False)]
    for _ in range(TURNS):
        nearest = np.concatenate([_squared(part, centroids).argmin(1) for part in np.array_split(points, len(points) // 4096 + 1)])
        sizes = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = sums / np.maximum(sizes, 1)[:, None]
        for empty in np.flatnonzero(sizes == 0):
            centroids[empty] = points[random.choice(np.flatnonzero(nearest == sizes.argmax()))]
    return centroids


def lists_holding(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists that each point stands in, as pairs of point and list."""
    distance = np.sqrt(_squared(points, centroids))
    near = np.argsort(distance, axis=1)[:, :REPLICAS]
    reach = np.take_along_axis(distance, near, 1)
    row, column = np.nonzero(reach <= reach[:, :1] * BOUNDARY)
    return row, near[row, column]


class CentroidGraph:
    """The centroids, each linked with its nearest ones and with a few far ones."""

    def __init__(self, centroids: np.ndarray, sizes: np.ndarray, least: int):
        self.centroids, self.sizes, self.least = centroids, sizes, least
        self.opened = max(OPENED, int(len(centroids) * OPENED_SHARE))
        distances = _squared(centroids, centroids)
        near = np.argsort(distances, axis=1)[:, 1:LINKS + 1]
        far = np.random.default_rng(2).integers(0, len(centroids), (len(centroids), 4))
        links = [set(row) for row in np.hstack((near, far)).tolist()]
        for centroid, row in enumerate(near.tolist()):
            for other in row:
                links[other].add(centroid)
        self.links = [np.array(sorted(row), np.int64) for row in links]
        self.entries = np.unique(np.linspace(0, len(centroids) - 1, 8).astype(int))

    def search(self, query: np.ndarray) -> np.ndarray:
        """The lists that a query opens, by a best-first walk that keeps the ``opened`` nearest centroids.

        Lists far beyond the nearest one stay closed, unless the nearer ones hold fewer than ``least`` entries.
        """
        seen = np.zeros(len(self.centroids), bool)
        kept: list[tuple[float, int]] = []
        ahead: list[tuple[float, int]] = []

        def visit(places: np.ndarray) -> None:
            places = places[~seen[places]]
            seen[places] = True
            for distance, place in zip(((self.centroids[places] - query) ** 2).sum(1).tolist(), places.tolist()):
                if len(kept) < self.opened or distance < -kept[0][0]:
                    heapq.heappush(ahead, (distance, place))
                    heapq.heappush(kept, (-distance, place))
                    if len(kept) > self.opened:
                        heapq.heappop(kept)

        visit(self.entries)
        while ahead:
            distance, place = heapq.heappop(ahead)
            if len(kept) == self.opened and distance > -kept[0][0]:
                break
            visit(self.links[place])
        order = np.array([place for _, place in sorted(kept, reverse=True)])
        if self.sizes[order].sum() < self.least:
            order = np.argsort(((self.centroids - query) ** 2).sum(1), kind="stable")
        distances = ((self.centroids[order] - query) ** 2).sum(1)
        enough = int(np.searchsorted(np.cumsum(self.sizes[order]), self.least)) + 1
        return order[:max(enough, LEAST_OPENED, int((distances <= distances[0] * REACH ** 2).sum()))]


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists have one length as a float64 matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _stretched(vectors: np.ndarray, longest: float) -> np.ndarray:
    return np.hstack((vectors, np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1, keepdims=True), 0))))


def _best_in_part(top: int):
    """The function from a list part's vectors and the visiting queries to each query's best entries."""
    def run(table: pa.Table) -> pa.Table:
        visiting = table.column("query").to_numpy(zero_copy_only=False).astype(bool)
        names, vectors = table.column("entry").to_numpy(), _matrix(table.column("vector"))
        queries, stock = np.flatnonzero(visiting), np.flatnonzero(~visiting)
        found = [[], [], []]
        for part in np.array_split(queries, len(queries) // 1024 + 1):
            if not len(part) or not len(stock):
                continue
            scores = vectors[part] @ vectors[stock].T
            least = -np.partition(-scores, min(top, len(stock)) - 1, axis=1)[:, min(top, len(stock)) - 1]
            row, column = np.nonzero(scores >= least[:, None])
            found[0].append(names[part[row]])
            found[1].append(names[stock[column]])
            found[2].append((vectors[part[row]] * vectors[stock[column]]).sum(1))
        joined = [np.concatenate(each) if each else np.zeros(0) for each in found]
        return pa.table({"seeker": pa.array(joined[0], pa.int64()), "entry": pa.array(joined[1], pa.int64()),
                         "score": pa.array(joined[2], pa.float64())})
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, top: int = 20, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """Each query's ``top`` nearest other rows: ``query_id``, ``rank`` from 1, the neighbour's ``key`` and ``score``.

    The score is the inner product in double precision; ties go to the smaller key. Rows whose key is null or whose
    vector is null, all zeros or has a null or non-finite component take no part, nor do vectors of another length
    than the most frequent one. Repeated rows count once.
    """
    spark = vectors.sparkSession
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(vector, lambda x: x != 0)
    rows = (vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & sound)
            .select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
            .withColumn("same", F.xxhash64("vector")))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    out = f"query_id bigint, rank int, {key} bigint, score double"
    if lengths is None:
        return spark.createDataFrame([], out)
    rows = rows.where(F.size("vector") == lengths["length"])
    longest = rows.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0]

    place = F.row_number().over(Window.partitionBy("same").orderBy("id"))
    entries = stored(rows.select("id", "vector", "same").distinct().withColumn("place", place).where(F.col("place") <= top + 1)
                     .groupBy("same").agg(F.min_by("vector", "id").alias("vector"), F.collect_list("id").alias("ids"))
                     .withColumnRenamed("same", "entry"))
    count = entries.count()
    chance = F.pmod(F.xxhash64("entry", F.lit(3)), F.lit(1 << 30)) < min(1.0, SAMPLE / count) * (1 << 30)
    points = _stretched(_matrix(entries.where(chance).select("vector").toArrow().column(0)), longest)
    if not len(points):
        points = _stretched(_matrix(entries.select("vector").limit(1).toArrow().column(0)), longest)
    centroids = fit_centroids(points, max(1, min(count // LIST_SIZE, len(points) // 8)))

    def store(batches):
        for batch in batches:
            row, place = lists_holding(_stretched(_matrix(batch.column(1)), longest), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(place)], names=["entry", "list"])

    def ask(batches):
        graph = CentroidGraph(centroids, sizes, (top + 1) * REPLICAS)
        for batch in batches:
            vectors = _matrix(batch.column(1))
            opened = [graph.search(query) for query in np.hstack((vectors, np.zeros((len(vectors), 1))))]
            row = np.repeat(np.arange(len(opened)), [len(each) for each in opened])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(np.concatenate(opened) if opened else [], pa.int64())],
                                             names=["entry", "list"])

    spread = entries.select("entry", "vector").repartition("entry")
    stock = stored(spread.mapInArrow(store, "entry bigint, list bigint"))
    parts = stock.groupBy("list").agg(F.ceil(F.count("*") / PART_SIZE).alias("parts"))
    sizes = np.zeros(len(centroids), np.int64)
    for row in stock.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    seekers = rows.where("asks").select("id", F.col("same").alias("entry")).distinct()
    asking = spread.join(seekers.select("entry").distinct(), "entry")
    stocked = stock.join(parts, "list").select("entry", "list", F.pmod("entry", "parts").alias("part"), F.lit(False).alias("query"))
    visits = (asking.mapInArrow(ask, "entry bigint, list bigint").join(parts, "list").select(
        "entry", "list", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), F.lit(True).alias("query")))
    best = (stocked.unionByName(visits).join(entries.select("entry", "vector"), "entry")
            .groupBy("list", "part").applyInArrow(_best_in_part(top + 1), "seeker bigint, entry bigint, score double")
            .groupBy("seeker", "entry").agg(F.max("score").alias("score")))
    order = Window.partitionBy("seeker").orderBy(F.desc("score"), "id")
    ranked = (best.join(entries.select("entry", "ids"), "entry").select("seeker", "score", F.explode("ids").alias("id"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= top + 1)
              .groupBy("seeker").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("found")))
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, top)
    return (seekers.select(F.col("id").alias("query_id"), F.col("entry").alias("seeker")).join(ranked, "seeker")
            .select("query_id", F.posexplode(others).alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias(key), "hit.score"))
