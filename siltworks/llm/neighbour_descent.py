"""A graph of each vector's nearest neighbours by cosine, refined by NN-descent (Dong, Charikar and Li, 2011).

Random projection trees give every vector its first neighbours. Then, again and again, each vector introduces those
on its list to each other and to some that list it, since a neighbour's neighbour is likely to be a neighbour. A list
whose entries all reach the threshold doubles in length, so it never hides a link until it is `max_neighbours` long.

Vectors travel to these meetings as codes of one byte per dimension. How far a code can be from its vector is known, so
codes decide nearly all pairs for certain. Those too close to the threshold to call meet again with exact vectors.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltworks.llm import batches
from siltworks.llm.batches import Batches, Columns
from siltworks.llm.components import local_roots
from siltworks.llm.link_audit import LinkAudit, compute_recalls
from siltworks.llm.vectors import Directions
from siltworks.runtime import materialize

logger = logging.getLogger(__name__)

_CANDIDATES_SCHEMA = "id long, neighbours array<long>, cosines array<double>, anchors array<long>, retrials array<long>"
_TREE_DEPTH = 62
_COSINE_SENTINEL = -2.0


@dataclass(frozen=True)
class DescentSettings:
    """Lists start with `neighbours` entries, from `trees` trees whose leaves hold `leaf_size` vectors.

    Refining stops once an iteration adds at most `settled_share` to the links, which are the entries of at least
    `threshold`. An audit compares `audit_size` vectors with all, and more until `audit_sparse` of them have links but
    fewer than `neighbours`. While recall on any kind of audited vector is below `target_recall`, twice as many new
    trees are grown and refining goes on. Only a given `max_attempts` ends that early.
    """

    threshold: float = 0.9
    neighbours: int = 8
    max_neighbours: int = 128
    trees: int = 12
    leaf_size: int = 512
    settled_share: float = 0.001
    max_iterations: int = 8
    audit_size: int = 2000
    target_recall: float = 0.98
    max_attempts: int | None = None
    seed: int = 0
    audit_sparse: int = 200

    def __post_init__(self) -> None:
        if self.max_attempts is None and (
            self.target_recall > 1 or self.trees < 1 or self.leaf_size < 2
        ):
            raise ValueError(
                "These settings can never reach target_recall, so they need max_attempts."
            )


@dataclass(frozen=True)
class NeighbourGraph:
    """`lists` has per `id` its `neighbours` and their `cosines`, best first, of which the first `links` are links.

    Its `anchors` are vectors that it is known to reach by links. They keep every link found in force for connecting
    components, even one that two full lists had no room for. A vector without any neighbour has no row.
    Cosines may be those of codes, but always lie on the same side of the threshold as the exact ones.
    `counted` holds the final `n_links` of each `id`, on which `recall` was audited.
    """

    lists: DataFrame
    counted: DataFrame
    recall: float


def _link_counts(lists: DataFrame) -> DataFrame:
    return lists.select("id", F.col("links").alias("n_links"))


def build_graph(
    points: DataFrame,
    dimensions: int,
    descent: DescentSettings = DescentSettings(),
    count_links: Callable[[DataFrame], DataFrame] = _link_counts,
) -> NeighbourGraph:
    """The graph of a stored table of distinct `id`s, each with a finite `vector` that is not zero.

    `count_links` turns the lists into each id's `n_links` to other points, and may add links that no list holds.
    If it is given, the points need a column `copies`, and a link counts once for each copy of the partner.
    """

    def encode(rows: Batches) -> Iterable[Columns]:
        return (
            (batch["id"], Directions.of(batch["vector"], dimensions).codes())
            for batch in rows
        )

    weighted = (
        points.withColumn("copies", F.lit(1)) if count_links is _link_counts else points
    )
    points = points.select("id", "vector")
    codes, _ = materialize(batches.map_batches(points, encode, "id long, code binary"))
    builder = _GraphBuilder(dimensions, descent)
    audit = LinkAudit(
        dimensions, descent.threshold, descent.neighbours, descent.max_neighbours
    )
    audited = audit.draw(
        weighted, descent.audit_size, descent.audit_sparse, descent.seed
    )
    lists, trees = None, range(descent.trees)
    for _ in islice(count(), descent.max_attempts):
        lists, links = builder.improve(lists, builder.leaf_offers(codes, trees), points)
        for _ in range(descent.max_iterations):
            before, (lists, links) = links, builder.improve(
                lists, builder.introductions(codes, lists), points
            )
            if links - before <= descent.settled_share * links:
                break
        counted = count_links(lists)
        recall, worst = compute_recalls(audited, counted)
        if count_links is _link_counts:
            # No number of trees makes lists alone hold all links of a dense vector.
            _, worst = compute_recalls(audited.filter("NOT kind.is_dense"), counted)
        if worst >= descent.target_recall:
            break
        trees = range(trees.stop, trees.stop + 2 * len(trees))
    else:
        logger.warning(
            "Recall on one kind of vector is %.3f, short of %s.",
            worst,
            descent.target_recall,
        )
    return NeighbourGraph(lists, counted, recall)


@dataclass(frozen=True)
class _GraphBuilder:
    dimensions: int
    descent: DescentSettings

    def leaf_offers(self, codes: DataFrame, trees: range) -> DataFrame:
        """Compare the vectors within each leaf.

        Sorting by the sides taken of a tree's hyperplanes lists its leaves from left to right. Cutting that order
        into equal runs bounds every leaf, however many vectors point the same way.
        """

        def descend(rows: Batches) -> Iterator[Columns]:
            for batch in rows:
                vectors = Directions.of_codes(batch["code"], self.dimensions).vectors
                for tree in trees:
                    random = np.random.default_rng([self.descent.seed, tree])
                    sides = (
                        vectors @ random.normal(size=(self.dimensions, _TREE_DEPTH)) > 0
                    )
                    paths = sides @ (1 << np.arange(_TREE_DEPTH))
                    yield np.full(batch.num_rows, tree), paths, batch["id"], batch[
                        "code"
                    ]

        def compare(rows: Batches) -> Iterator[Columns]:
            for batch, offsets in batches.rebatch_by_group(
                self._number_leaves(rows), "tree", "leaf"
            ):
                yield self._compare_groups(
                    batch, offsets, np.full(batch.num_rows, _COSINE_SENTINEL)
                )

        placed = batches.map_batches(
            codes, descend, "tree long, path long, id long, code binary"
        )
        ordered = placed.repartitionByRange("tree", "path", "id").sortWithinPartitions(
            "tree", "path", "id"
        )
        return batches.map_batches(ordered, compare, _CANDIDATES_SCHEMA)

    def introductions(self, codes: DataFrame, lists: DataFrame) -> DataFrame:
        """Compare, for each host, its neighbours and the closest vectors that list it.

        A hub visits only its `max_neighbours` closest hosts, and a full list of links makes no introductions.
        """
        open_lists = lists.filter(F.col("links") < self.descent.max_neighbours)
        edges = open_lists.select(
            "id",
            F.inline(F.arrays_zip("neighbours", "cosines")).alias(
                "neighbour", "cosine"
            ),
        )
        closeness = F.row_number().over(
            Window.partitionBy("neighbour").orderBy(F.desc("cosine"), "id")
        )
        ranked = edges.withColumn("rank", closeness).filter(
            F.col("rank") <= self.descent.max_neighbours
        )
        return_visit = f"IF(rank <= {self.descent.neighbours}, neighbour, NULL), id"
        visits = ranked.selectExpr(
            f"stack(2, id, neighbour, {return_visit}) AS (host, id)"
        ).dropna()
        visitors = visits.groupBy("id").agg(F.collect_set("host").alias("hosts"))
        described = visitors.join(lists.select("id", "bar"), "id").join(codes, "id")
        return self._meet(
            described.selectExpr(
                "explode(array_append(hosts, id)) AS host", "id", "bar", "code"
            )
        )

    def improve(
        self, lists: DataFrame | None, offers: DataFrame, points: DataFrame
    ) -> tuple[DataFrame, int]:
        """The stored lists after taking the best offers and holding their retrials, and their number of links."""
        lists, figures = self._merge(lists, offers)
        if figures["retrials"]:
            summoned = lists.filter("size(retrials) > 0").join(points, "id")
            verdicts = self._meet(
                summoned.selectExpr("explode(retrials) AS host", "id", "bar", "vector")
            )
            lists, figures = self._merge(lists, verdicts)
        return lists.drop("retrials"), figures["links"]

    def _meet(self, gathered: DataFrame) -> DataFrame:
        """The offers from comparing the rows of each `host`."""

        def compare(rows: Batches) -> Iterator[Columns]:
            for batch, offsets in batches.rebatch_by_group(rows, "host"):
                yield self._compare_groups(batch, offsets, batch["bar"].to_numpy())

        return batches.map_batches(
            gathered.repartition("host").sortWithinPartitions("host", "id"),
            compare,
            _CANDIDATES_SCHEMA,
        )

    def _merge(
        self, lists: DataFrame | None, offers: DataFrame
    ) -> tuple[DataFrame, dict[str, int]]:
        if lists is not None:
            offers = offers.unionByName(
                lists.withColumn("retrials", F.array()).select(offers.columns)
            )

        def choose(rows: Batches) -> Iterable[Columns]:
            return (
                self._best_entries(*groups)
                for groups in batches.rebatch_by_group(rows, "id")
            )

        by_id = offers.repartition("id").sortWithinPartitions("id")
        merged = batches.map_batches(
            by_id, choose, f"{_CANDIDATES_SCHEMA}, links long, bar double"
        )
        return materialize(
            merged,
            links=F.expr("coalesce(sum(links), 0)"),
            retrials=F.count_if(F.size("retrials") > 0),
        )

    def _number_leaves(self, rows: Batches) -> Batches:
        seen = 0
        for batch in rows:
            yield batch.append_column(
                "leaf",
                pa.array((seen + np.arange(batch.num_rows)) // self.descent.leaf_size),
            )
            seen += batch.num_rows

    def _compare_groups(
        self, batch: pa.RecordBatch, offsets: np.ndarray, bars: np.ndarray
    ) -> Columns:
        """Offer each member the others of its group that could enter its list, for which they must reach its `bar`.

        Members have a `code` or an exact `vector`. Pairs that codes cannot decide are sent to a retrial instead.
        """
        if is_coded := "code" in batch.column_names:
            directions = Directions.of_codes(batch["code"], self.dimensions)
        else:
            directions = Directions.of(batch["vector"], self.dimensions)
        ids = batch["id"].to_numpy()
        errors = directions.rounding_angles() if is_coded else None
        anchors = ids.copy()
        retrials = np.zeros(len(ids), np.int64)
        offers = []
        for start, stop in pairwise(offsets.tolist()):
            group = directions[start:stop]
            cosines = group.cosines(group)
            np.fill_diagonal(cosines, -np.inf)
            if (
                is_coded
                and (
                    doubtful := _borderline_pairs(
                        cosines, errors[start:stop], self.descent.threshold
                    )
                ).size
            ):
                cosines[*doubtful] = -np.inf
                retrials[start:stop] = _recheck_keys(ids[start:stop], doubtful)
            takers, offered = np.nonzero(
                cosines >= self._raised_bars(cosines, bars[start:stop])[:, None]
            )
            offers.append(
                (start + takers, ids[start + offered], cosines[takers, offered])
            )
            if (linked := cosines >= self.descent.threshold).any():
                in_order, places = np.unique(ids[start:stop], return_inverse=True)
                anchors[start:stop] = in_order[
                    local_roots(stop - start, *places[np.array(linked.nonzero())])
                ][places]
        takers, neighbours, cosines = map(np.concatenate, zip(*offers))
        concerned = np.union1d(takers, np.flatnonzero(retrials))
        borders = np.append(np.searchsorted(takers, concerned), len(takers))
        return (
            ids[concerned],
            batches.to_lists(neighbours, borders),
            batches.to_lists(cosines, borders),
            batches.matrix_to_lists(anchors[concerned, None]),
            batches.to_lists(
                retrials[retrials != 0],
                batches.sizes_to_offsets(retrials[concerned] != 0),
            ),
        )

    def _raised_bars(self, cosines: np.ndarray, bars: np.ndarray) -> np.ndarray:
        """Of one group a member needs its few closest, and as many links as a list can hold."""
        if len(cosines) <= self.descent.neighbours:
            return bars
        best_last = np.sort(cosines, axis=1)
        closest_or_linked = np.minimum(
            best_last[:, -self.descent.neighbours], self.descent.threshold
        )
        return np.maximum.reduce(
            [
                bars,
                closest_or_linked,
                best_last[:, -self.descent.max_neighbours :][:, 0],
            ]
        )

    def _best_entries(self, batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        ids = batch["id"].to_numpy()[offsets[:-1]]
        start_length = self.descent.neighbours
        owners, neighbours, places = _distinct_entries(batch["neighbours"], offsets)
        cosines = batch["cosines"].flatten().to_numpy()[places]
        links = np.bincount(
            owners[cosines >= self.descent.threshold], minlength=len(ids)
        )
        doublings = np.ceil(np.log2(np.maximum((links + 1) / start_length, 1))).astype(
            np.int64
        )
        lengths = np.minimum(start_length << doublings, self.descent.max_neighbours)

        ranks = np.arange(len(owners)) - np.searchsorted(owners, owners)
        best = np.lexsort((-cosines, owners))[ranks < lengths[owners]]
        ends = np.searchsorted(owners[best], np.arange(len(ids) + 1))
        is_full = np.diff(ends) == lengths
        bars = np.full(len(ids), _COSINE_SENTINEL)
        bars[is_full] = cosines[best][ends[1:][is_full] - 1]
        return (
            ids,
            batches.to_lists(neighbours[best], ends),
            batches.to_lists(cosines[best], ends),
            _union_lists(batch["anchors"], offsets),
            _union_lists(batch["retrials"], offsets),
            np.minimum(links, lengths),
            np.minimum(bars, self.descent.threshold),
        )


def _borderline_pairs(
    cosines: np.ndarray, errors: np.ndarray, threshold: float
) -> np.ndarray:
    """Rows and columns of the pairs of codes whose two angles of error could carry them across the threshold."""
    limit = math.acos(threshold)
    pairs = np.array(np.nonzero(cosines >= threshold - 2 * errors.max()))
    if not pairs.size:
        return pairs
    return pairs[
        :,
        np.abs(np.arccos(cosines[*pairs].clip(-1, 1)) - limit)
        <= errors[pairs].sum(axis=0),
    ]


def _recheck_keys(ids: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """For each member 0, or a key that it shares with all to whom doubtful pairs connect it.

    The key follows from their ids, so those that several trees bring together have one retrial.
    """
    keys = np.zeros(len(ids), np.int64)
    roots = local_roots(len(ids), *pairs)
    for members in (roots == root for root in np.unique(roots[pairs[0]])):
        keys[members] = xxhash.xxh3_64_intdigest(np.unique(ids[members])) >> 1 | 1
    return keys


def _union_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """One list of distinct values for each group of lists."""
    groups, values, _ = _distinct_entries(lists, offsets)
    return batches.to_lists(values, np.searchsorted(groups, np.arange(len(offsets))))


def _distinct_entries(
    lists: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values in each group of lists, in order: their groups, themselves, and their flat places."""
    values, list_offsets = batches.from_lists(lists)
    groups = batches.offsets_to_parent_indices(list_offsets[offsets])
    order = np.lexsort((values, groups))
    places = order[batches.run_starts(groups[order], values[order])]
    return groups[places], values[places], places
