"""Near-duplicate detection: MinHash LSH generates candidates, odd sketches filter them, and exact Jaccard verifies them.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Each document is compared by sketch with the first document of each of its LSH buckets, and verified against the
   closest one. This takes linear time and connects most of a near-duplicate cluster, regardless of its size.
3. If a bucket still spans several components, all members outside the largest one are compared with all other
   members, in tiles. Bucket sizes are therefore never capped, and pairs that are already connected are skipped.

Boilerplate skews a few buckets, which receive a fixed fraction of the corpus. Before such an oversized bucket is tiled,
members with too many unique shingles to reach the threshold with any other member are pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltworks.errors import ConfigurationError
from siltworks.functions.columns import column
from siltworks.llm import batches
from siltworks.llm.batches import Arrays, Batches, Columns
from siltworks.llm.components import (
    connected_components,
    local_roots,
    tree_roots,
    with_root,
)
from siltworks.llm.minhash import (
    SIGNATURE_TYPE,
    Sets,
    MinHasher,
    pairwise_hamming_distances,
)
from siltworks.llm.tiles import TILE_KEYS, Tile, deal_into_tiles, map_tiles
from siltworks.runtime import materialize

# Maximum number of ids to broadcast when looking up their texts. Above this limit, the corpus is shuffled.
MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class Similarity:
    """Settings for linking documents whose Jaccard similarity over `shingle_words`-word shingles reaches `threshold`.

    Sketches reject a pair only if their estimate is `error_margin` standard errors below the threshold. Each block of
    a tile holds about `block_documents` documents, or fewer if they total more than `block_shingles` shingles. A bucket
    is oversized if it has more than `crowded_blocks` probe blocks; this setting does not affect the results.

    A lower threshold needs more or shorter bands. Raises `ConfigurationError` if the probability that a pair at the
    threshold shares no band exceeds `max_miss_chance`.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    sketcher: MinHasher = MinHasher()
    error_margin: float = 4.5
    block_documents: int = 256
    block_shingles: int = 500_000
    crowded_blocks: int = 32
    max_miss_chance: float = 0.001

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ConfigurationError(
                "A similarity threshold lies above 0 and is 1 at most."
            )
        if (
            miss_rate := self.sketcher.miss_chance(self.threshold)
        ) > self.max_miss_chance:
            raise ConfigurationError(
                f"{miss_rate:.1%} of the pairs at {self.threshold} would be missed; use more or shorter bands."
            )

    @property
    def most_differing_bits(self) -> int:
        lower_bound = self.threshold - self.error_margin * self.sketcher.standard_error(
            self.threshold
        )
        return int(
            np.flatnonzero(
                self.sketcher.similarity(np.arange(self.sketcher.bits + 1))
                >= lower_bound
            )[-1]
        )

    def is_reached[Counts: (np.ndarray, Column)](
        self, overlap: Counts, size_sums: Counts
    ) -> Counts:
        """Check the Jaccard threshold using integer arithmetic, so that a pair exactly at the threshold matches."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return overlap * ratio.denominator >= (size_sums - overlap) * ratio.numerator


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return `n_shingles`, `component_id` and `kept` for each id.

    `component_id` is the smallest id in the connected component, and `kept` is true for that id.

    Texts are read in full and split on ASCII whitespace. A text shorter than one shingle counts as a single shingle;
    a null or blank text has no shingles and matches nothing. Rows with a null id are dropped. Ids should be unique:
    rows that share an id collapse into one row with their largest shingle count and smallest component id.
    Empty input returns an empty result, and other columns are ignored.
    """
    texts = docs.select(
        column(key).cast("long").alias("id"), column(text).alias("text")
    ).filter("id IS NOT NULL")
    signatures = _minhash_signatures(texts, similarity)
    agg_exprs = (
        F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    )
    distinct_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("id"), *agg_exprs)
    )
    originals, _ = materialize(distinct_sets)

    members = _bucket_members(originals)
    components = tree_roots(
        _link_to_bucket_first(members, originals, texts, similarity)
    )
    tiled_df = _multi_component_tiles(
        with_root(members, "id", components, "component"), originals, texts, similarity
    )
    components = connected_components(
        _links_within_tiles(tiled_df, texts, similarity), known=components
    )

    mapped = signatures.join(
        originals.select("fingerprint", F.col("id").alias("original")),
        "fingerprint",
        "left",
    )
    labelled = with_root(
        mapped.withColumn("original", F.coalesce("original", "id")),
        "original",
        components,
        "root",
    )
    result = labelled.groupBy("id").agg(
        F.max("n_shingles").alias("n_shingles"), F.min("root").alias("component_id")
    )
    return result.withColumn("kept", F.expr("id = component_id")).withColumnRenamed(
        "id", key
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row, with all its columns, for each id that `find_near_duplicates` keeps."""
    kept_ids = (
        find_near_duplicates(docs, similarity, key, text)
        .filter("kept")
        .select(column(key))
    )
    return (
        docs.join(kept_ids, key, "semi")
        .dropDuplicates([key])
        .select(*map(column, docs.columns))
    )


def _minhash_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def compute_signatures(arrays: Arrays) -> Arrays:
        return (
            similarity.sketcher.summarize(
                Sets.of_shingles(chunk, similarity.shingle_words)
            )
            for chunk in arrays
        )

    signature = batches.map_texts(
        texts.sparkSession, "text", compute_signatures, SIGNATURE_TYPE
    )
    return materialize(
        texts.select("id", signature.alias("summary")).select("id", "summary.*")
    )[0]


def _bucket_members(originals: DataFrame) -> DataFrame:
    """Return the members of each LSH bucket (`group`) with multiple documents, along with its smallest id (`first`)."""
    banded = originals.select(F.explode("bands").alias("group"), "id", "n_shingles")
    buckets = banded.groupBy("group").agg(
        F.min("id").alias("first"), F.count("*").alias("size")
    )
    # Materialize first: Spark only applies skew join optimization when both sides are plain tables.
    shared_buckets, _ = materialize(buckets.filter("size > 1").drop("size"))
    return materialize(banded.join(shared_buckets, "group"))[0]


def _link_to_bucket_first(
    members: DataFrame, originals: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return at most one verified link from each `node` to a parent (`root`) with a smaller id."""
    sketches = originals.select("id", "sketch")
    pairs = members.filter("id > first").select("id", "first").distinct()
    with_sketches = pairs.join(sketches, "id").join(
        sketches.toDF("first", "first_sketch"), "first"
    )
    xors = (
        F.col("sketch")[i].bitwiseXOR(F.col("first_sketch")[i])
        for i in range(similarity.sketcher.bits // 64)
    )
    candidates = with_sketches.withColumn("distance", sum(map(F.bit_count, xors)))
    candidates = candidates.filter(F.col("distance") <= similarity.most_differing_bits)
    closest, metrics = materialize(
        candidates.groupBy("id").agg(
            F.expr("min(struct(distance, first)).first AS first")
        )
    )

    def verify_pairs(batch_iter: Batches) -> Iterator[Columns]:
        for chunk in (
            batch[s]
            for batch in batch_iter
            for s in batches.text_chunk_slices(batch["text"], batch["other"])
        ):
            encoded = pa.concat_arrays(
                [chunk["text"], chunk["other"]]
            ).dictionary_encode()
            sets = Sets.of_shingles(encoded.dictionary, similarity.shingle_words)
            left, right = encoded.indices.to_numpy().reshape(2, -1)
            common = (
                np.intersect1d(sets.members(a), sets.members(b), assume_unique=True)
                for a, b in zip(left, right)
            )
            linked = similarity.is_reached(
                np.fromiter(map(len, common), np.int64),
                sets.sizes[left] + sets.sizes[right],
            )
            yield chunk["id"].filter(linked), chunk["first"].filter(linked)

    pair_texts = _lookup_texts(
        texts,
        closest.select(F.explode(F.array("id", "first")).alias("id")),
        2 * metrics["rows"],
    )
    with_texts = closest.join(pair_texts, "id").join(
        pair_texts.toDF("first", "other"), "first"
    )
    return batches.map_batches(with_texts, verify_pairs, "node long, root long")


def _multi_component_buckets(
    members: DataFrame, similarity: Similarity
) -> tuple[DataFrame, bool]:
    """Return multi-component buckets with their `largest` component and block counts, and whether any is oversized."""
    load = F.greatest(
        F.col("n_shingles") / similarity.block_shingles,
        F.lit(1 / similarity.block_documents),
    )
    loads = members.groupBy("group", "component").agg(F.sum(load).alias("load"))
    buckets = loads.groupBy("group").agg(
        F.count("*").alias("components"),
        F.max_by("component", "load").alias("largest"),
        F.ceil(F.sum("load") - F.max("load")).alias("probe_blocks"),
        F.ceil(F.max("load")).alias("other_blocks"),
    )
    flagged = buckets.filter("components > 1").withColumn(
        "is_crowded", F.col("probe_blocks") > similarity.crowded_blocks
    )
    result, metrics = materialize(flagged, crowded=F.count_if("is_crowded"))
    return result, metrics["crowded"] > 0


def _prune_large_buckets(
    members: DataFrame, crowded: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop members of oversized buckets that share too few shingles with the other documents in those buckets."""

    def explode_shingles(batch_iter: Batches) -> Iterator[Columns]:
        for chunk in (
            batch[s]
            for batch in batch_iter
            for s in batches.text_chunk_slices(batch["text"])
        ):
            sets = Sets.of_shingles(chunk["text"], similarity.shingle_words)
            yield sets.values.view(np.int64), np.repeat(
                chunk["id"].to_numpy(), sets.sizes
            )

    flagged = members.join(crowded.select("group", "is_crowded"), "group", "left")
    ids, metrics = materialize(flagged.filter("is_crowded").select("id").distinct())
    shingles = batches.map_batches(
        _lookup_texts(texts, ids, metrics["rows"]),
        explode_shingles,
        "shingle long, id long",
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("id").alias("id"), F.count("*").alias("holders")
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("id")
        .agg(F.count("*").alias("own"))
    )
    # Upper bound on similarity: a document's best possible match consists of exactly its shared shingles.
    max_overlap = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    can_match = F.isnull("is_crowded") | similarity.is_reached(
        max_overlap, F.col("n_shingles") + max_overlap
    )
    return materialize(
        flagged.join(unique_counts, "id", "left")
        .filter(can_match)
        .select(members.columns)
    )[0]


def _multi_component_tiles(
    members: DataFrame, originals: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Split multi-component buckets into tiles, with each member's sketch and its `earlier` multi-component buckets."""
    buckets, has_oversized = _multi_component_buckets(members, similarity)
    if has_oversized:
        members = _prune_large_buckets(
            members, buckets.filter("is_crowded"), texts, similarity
        )
        buckets, _ = _multi_component_buckets(members, similarity)
    preceding_window = (
        Window.partitionBy("id")
        .orderBy("group")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    enriched = members.join(buckets, "group").join(
        originals.select("id", "sketch"), "id"
    )
    enriched = enriched.withColumn(
        "earlier", F.collect_list("group").over(preceding_window)
    )
    tiled_df = deal_into_tiles(enriched, F.expr("component != largest"))
    return tiled_df.select(
        *TILE_KEYS, "block", "id", "component", "n_shingles", "sketch", "earlier"
    )


def _links_within_tiles(
    tiled_df: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return enough verified links to connect all components that have a matching pair within a tile."""
    output_cols = [*TILE_KEYS, "block", "id", "component"]
    max_distance = similarity.most_differing_bits

    def prefilter(batch: pa.RecordBatch, tiles: list[Tile]) -> Columns:
        """Keep the members of pairs that pass the sketch filter. A pair counts only in its first shared bucket."""
        components = batch["component"].to_numpy()
        sizes = batch["n_shingles"].to_numpy()
        sketches = batches.lists_to_matrix(
            batch["sketch"], similarity.sketcher.bits // 64
        )
        earlier_buckets = Sets(*batches.from_lists(batch["earlier"]))
        is_candidate = np.zeros(batch.num_rows, bool)
        for probes, partners in tiles:
            pair_mask = (
                pairwise_hamming_distances(sketches[probes], sketches[partners])
                <= max_distance
            )
            pair_mask &= components[probes, None] != components[partners]
            if pair_mask.any():
                max_overlap = np.minimum(sizes[probes, None], sizes[partners])
                pair_mask &= similarity.is_reached(
                    max_overlap, sizes[probes, None] + sizes[partners]
                )
                pair_mask &= (
                    earlier_buckets.part(probes).intersection_sizes(
                        earlier_buckets.part(partners)
                    )
                    == 0
                )
                is_candidate[probes] |= pair_mask.any(axis=1)
                is_candidate[partners] |= pair_mask.any(axis=0)
        return batch.select(output_cols).filter(is_candidate).columns

    def verify_pairs(batch: pa.RecordBatch, tiles: list[Tile]) -> Columns:
        components, inverse = np.unique(
            batch["component"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(components))
        for probes, partners in tiles:
            left = Sets.of_shingles(batch["text"][probes], similarity.shingle_words)
            right = (
                left
                if partners == probes
                else Sets.of_shingles(batch["text"][partners], similarity.shingle_words)
            )
            linked = similarity.is_reached(
                left.intersection_sizes(right), left.sizes[:, None] + right.sizes
            )
            src, dst = (
                roots[inverse[side][rows]]
                for side, rows in zip((probes, partners), linked.nonzero())
            )
            roots = local_roots(len(roots), src, dst)[roots]
        return components, components[roots]

    candidates, metrics = materialize(
        map_tiles(tiled_df, prefilter, ", ".join(f"`{c}` long" for c in output_cols))
    )
    candidate_texts = _lookup_texts(texts, candidates.select("id"), metrics["rows"])
    return map_tiles(
        candidates.join(candidate_texts, "id"), verify_pairs, "node long, root long"
    )


def _lookup_texts(texts: DataFrame, ids: DataFrame, id_count: int) -> DataFrame:
    """Return one text for each id in `ids`."""
    lookup_ids = F.broadcast(ids) if id_count <= MAX_BROADCAST_IDS else ids
    matched = (
        texts.join(lookup_ids, "id", "semi")
        .groupBy("id")
        .agg(F.max(batches.sanitize_text("text")).alias("text"))
    )
    return materialize(matched)[0]
