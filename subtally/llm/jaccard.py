"""Near-duplicate document clustering using an exact Jaccard self-join on parity sketches.

1. Deduplicate documents with identical shingle sets.
2. Split each sketch into blocks per size band, and find the blocks shared by multiple documents in one shuffle.
3. Prefix filter: keep each document's rarest blocks, one more than can differ in a matching document. By the
   pigeonhole principle, matching documents retain a common block. Most documents retain no shared block, and
   boilerplate is never among the rarest.
4. Compare each remaining document with its most representative neighbour, which resolves a large cluster of
   near-duplicates in linear time.
5. Group unconnected documents that still share a block into tiles of bounded size. Within each tile, prefilter
   pairs by Hamming distance, verify them on their shingle sets, and emit only a spanning forest of the edges.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from subtally.llm.hashing import find_run_starts
from subtally.llm.parity import ParitySketcher
from subtally.llm.rows import filter_by_ids
from subtally.llm.tasks import (
    Rows,
    batch_by_weight,
    map_partitions_to_rows,
    map_partitions_to_batches,
)
from subtally.operators.graphs import connected_components
from subtally.operators.joins import join_dimension
from subtally.sources.scratch import materialize

# Per-task memory limits: block keys buffered during packing, and shingles represented by one bucket of keys.
_KEYS_PER_BATCH = 1_000_000
_SHINGLES_PER_BUCKET = 2_000_000
# Above this many buckets, a task processes several buckets sequentially.
_MAX_TASKS = 100_000
# Fixed overhead added to each document's shingle count, so the number of tiny documents per tile is also bounded.
_DOCUMENT_WEIGHT = 128


def find_jaccard_components(
    docs: DataFrame, words: int = 5, percent: int = 75, chunk_shingles: int = 250_000
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text).

    Each document is represented by its distinct shingles of `words` words, or by its whole text if that is shorter.
    Shingles are compared by 64-bit hash. Two documents match if their Jaccard similarity is at least `percent`, and
    component_id is the smallest doc_id in the connected component. A tile holds at most about twice `chunk_shingles`.

    A null or blank text has no shingles and forms a singleton component. Each id must identify a single text, and
    duplicate input rows produce duplicate output rows. A row with a null id matches nothing and has a null
    component_id.
    """
    sketcher = ParitySketcher(words, percent)
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    profiles = materialize(_build_shingle_profiles(texts, sketcher))
    duplicates = materialize(_find_exact_duplicates(profiles))

    deduped_texts = filter_by_ids(
        texts.filter(isnotnull("doc_id")), duplicates.select("doc_id"), "left_anti"
    )
    buckets = (
        profiles.agg(F.sum("n_shingles")).first()[0] or 0
    ) // _SHINGLES_PER_BUCKET + 1
    blocks = materialize(
        _select_prefix_blocks(
            materialize(_find_shared_blocks(deduped_texts, sketcher, buckets)), profiles
        )
    )

    leaders = materialize(_leaders(blocks))
    candidates = materialize(
        _assign_centres(
            filter_by_ids(texts, leaders.select("doc_id"), "left_semi"), leaders
        )
    )
    anchors = materialize(_assign_anchors(candidates, sketcher))
    tiles = _assign_tiles(blocks, _assign_chunks(anchors, chunk_shingles))
    edges = anchors.select("doc_id", "anchor").union(
        _find_tile_edges(tiles.join(candidates, "doc_id"), sketcher)
    )

    nodes = profiles.join(duplicates, "doc_id", "left").withColumn(
        "node", coalesce("original", "doc_id")
    )
    components = join_dimension(
        nodes, connected_components(edges), "node", "left", spread_by="doc_id"
    )
    return components.select(
        "doc_id", "n_shingles", coalesce("component", "node").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep one row per component, the one with the smallest doc_id. All rows with a null id are kept."""
    components = find_jaccard_components(docs, words, percent).filter(
        isnotnull("doc_id")
    )
    id_counts = components.groupBy(
        "doc_id", (col("doc_id") == col("component_id")).alias("stays")
    ).count()
    duplicates = materialize(id_counts.filter(~col("stays") | (col("count") > 1)))
    unique_docs = filter_by_ids(docs, duplicates.select("doc_id"), "left_anti")
    repeated_ids = duplicates.filter("stays").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(docs, repeated_ids, "left_semi").dropDuplicates(["doc_id"])
    )


def _build_shingle_profiles(texts: DataFrame, sketcher: ParitySketcher) -> DataFrame:
    """Compute each shingle set's size, digest, maximum distance to a match, and even- and odd-band block counts."""

    def profile_partition(rows: Rows) -> Iterator[tuple]:
        for doc_id, text in rows:
            shingles = sketcher.shingles(text)
            n_blocks = [0, 0]
            for band in sketcher.bands(len(shingles)):
                n_blocks[band % 2] = len(sketcher.block_keys(shingles, band))
            yield doc_id, len(shingles), xxh3_128_digest(
                shingles
            ), sketcher.max_distance(len(shingles)), n_blocks

    schema = "doc_id long, n_shingles long, digest binary, max_distance long, n_blocks array<long>"
    return map_partitions_to_rows(texts, profile_partition, schema)


def _find_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Return (doc_id, original) for each document with the same shingle set as a document with a smaller id."""
    digests = profiles.filter(col("n_shingles") > 0).select("doc_id", "digest")
    originals = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("doc_id").alias("holders")
    )
    matched = join_dimension(
        digests,
        originals.filter(col("holders") > 1),
        "digest",
        "inner",
        spread_by="doc_id",
    )
    return (
        matched.filter(col("doc_id") != col("original"))
        .select("doc_id", "original")
        .distinct()
    )


def _find_shared_blocks(
    texts: DataFrame, sketcher: ParitySketcher, buckets: int
) -> DataFrame:
    """Return (doc_id, block) for the blocks that occur more than once in the corpus.

    This is the only shuffle that grows with the number of shingles, so blocks are packed into arrays and identified
    by their bucket plus a 32-bit fingerprint. A collision only adds a false-positive candidate.
    """
    buckets = max(buckets, 4 * texts.sparkSession.sparkContext.defaultParallelism)

    def iter_sketches(rows: Rows) -> Iterator[tuple[int, np.ndarray]]:
        for doc_id, text in rows:
            shingles = sketcher.shingles(text)
            yield from (
                (doc_id, sketcher.block_keys(shingles, band))
                for band in sketcher.bands(len(shingles))
            )

    def pack_partition(rows: Rows) -> Iterator[tuple]:
        for batch in batch_by_weight(
            iter_sketches(rows), lambda sketch: len(sketch[1]) + 16, _KEYS_PER_BATCH
        ):
            yield from _pack_blocks_by_bucket(batch, buckets)

    packets = map_partitions_to_rows(
        texts, pack_partition, "bucket int, names binary, owners binary, known binary"
    )
    n_partitions = min(buckets, _MAX_TASKS)
    by_bucket = packets.repartitionById(
        n_partitions, col("bucket") % n_partitions
    ).sortWithinPartitions("bucket")
    return map_partitions_to_batches(
        by_bucket, _find_repeated_blocks, "doc_id long, block long"
    )


def _pack_blocks_by_bucket(
    sketches: Sequence[tuple[int, np.ndarray]], buckets: int
) -> Iterator[tuple]:
    """Pack a batch of (doc_id, block keys) into one row per non-empty bucket.

    A block that repeats within the batch is sent to its bucket once, without a doc_id, after the blocks that have
    one. Its (doc_id, block) postings are already known to be shared, so they go in the `known` column and are
    distributed evenly across all buckets to avoid skew from hot blocks.
    """
    doc_ids, key_sets = zip(*sketches, strict=True)
    keys = np.concatenate(key_sets)
    blocks = ((keys >> 32) % buckets << 32 | keys & 0xFFFFFFFF).astype(np.int64)
    postings = np.column_stack(
        [np.repeat(doc_ids, [len(doc_keys) for doc_keys in key_sets]), blocks]
    )
    is_repeated = _is_repeated(blocks)

    singletons = postings[~is_repeated]
    repeated = np.unique(blocks[is_repeated])
    shared = postings[is_repeated]
    singletons = singletons[np.argsort(singletons[:, 1] >> 32, kind="stable")]
    with_ids = _group_by_bucket(singletons, singletons[:, 1] >> 32)
    without_ids = _group_by_bucket(repeated, repeated >> 32)
    # Vary the starting bucket per batch, since a batch may have fewer shared postings than there are buckets.
    splits = np.array_split(shared, min(buckets, len(shared))) if len(shared) else []
    known_shared = {
        bucket % buckets: split for bucket, split in enumerate(splits, int(keys.sum()))
    }
    for bucket in sorted({*with_ids, *without_ids, *known_shared}):
        fingerprints = np.concatenate(
            [with_ids[bucket][:, 1], without_ids[bucket]]
        ).astype(np.uint32)
        yield bucket, fingerprints.tobytes(), with_ids[bucket][
            :, 0
        ].tobytes(), known_shared.get(bucket, shared[:0]).tobytes()


def _group_by_bucket(rows: np.ndarray, buckets: np.ndarray) -> Mapping[int, np.ndarray]:
    """Group `rows` by `buckets`, which must be sorted. Missing buckets map to an empty array."""
    starts = find_run_starts(buckets)
    return defaultdict(
        lambda: rows[:0],
        zip(buckets[starts].tolist(), np.split(rows, starts)[1:], strict=True),
    )


def _find_repeated_blocks(packets: Rows) -> Iterator[Sequence[np.ndarray]]:
    """Yield (doc_ids, blocks) arrays for the repeated blocks. `packets` must be sorted by bucket."""
    for bucket, group in groupby(packets, itemgetter(0)):
        with_ids, without_ids, id_buffer, known_shared = (bytearray() for _ in range(4))
        for _, fingerprints, packet_ids, packet_shared in group:
            with_ids += fingerprints[: len(packet_ids) // 2]
            without_ids += fingerprints[len(packet_ids) // 2 :]
            id_buffer += packet_ids
            known_shared += packet_shared
        fingerprints = np.frombuffer(with_ids + without_ids, np.uint32)
        doc_ids = np.frombuffer(id_buffer, np.int64)
        repeated_indices = np.flatnonzero(_is_repeated(fingerprints)[: len(doc_ids)])
        yield doc_ids[repeated_indices], fingerprints[repeated_indices].astype(
            np.int64
        ) | bucket << 32
        yield np.frombuffer(known_shared, np.int64).reshape(-1, 2).T


def _is_repeated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    run_lengths = np.diff(find_run_starts(values[order]), append=len(values))
    mask = np.empty(len(values), bool)
    mask[order] = np.repeat(run_lengths > 1, run_lengths)
    return mask


def _select_prefix_blocks(shared_blocks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return (doc_id, block, typicality) for the shared blocks among each sketch's `max_distance` + 1 rarest.

    All documents use the same block ordering, so two matching documents both retain their rarest common block.
    """
    block_counts = shared_blocks.groupBy("block").agg(count("*").alias("holders"))
    limits = profiles.groupBy("doc_id").agg(
        *(F.max(name).alias(name) for name in ("max_distance", "n_blocks"))
    )
    with_counts = join_dimension(
        shared_blocks, block_counts, "block", "inner", spread_by="doc_id"
    ).join(limits, "doc_id")

    band_parity = (col("block") % 2).cast("int")
    sketch_window = Window.partitionBy("doc_id", "side").orderBy(
        desc("holders"), "block"
    )
    unbounded_window = sketch_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = with_counts.withColumns(
        {"side": band_parity, "n_blocks": get("n_blocks", band_parity)}
    ).select(
        "doc_id",
        "block",
        (
            F.sum(log("holders")).over(unbounded_window) / greatest("n_blocks", lit(1))
        ).alias("typicality"),
        (
            col("n_blocks") - row_number().over(sketch_window) <= col("max_distance")
        ).alias("is_rare"),
    )
    return ranked.filter("is_rare").drop("is_rare")


def _leaders(blocks: DataFrame) -> DataFrame:
    """Return (doc_id, leader) for each candidate.

    The leader has the highest typicality among the documents that share a block with the candidate, itself included.
    """
    best = F.max(struct("typicality", "doc_id")).alias("best")
    block_leaders = (
        blocks.groupBy("block")
        .agg(best, count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    with_leaders = join_dimension(
        blocks.select("doc_id", "block"),
        block_leaders,
        "block",
        "inner",
        spread_by="doc_id",
    )
    return with_leaders.groupBy("doc_id").agg(F.max("best")["doc_id"].alias("leader"))


def _assign_centres(texts: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return (doc_id, text, centre). The centre is the leader's leader, which most documents in a cluster share."""
    centres = join_dimension(
        leaders, leaders.toDF("leader", "centre"), "leader", "inner", spread_by="doc_id"
    )
    return (
        texts.dropDuplicates(["doc_id"])
        .join(centres, "doc_id")
        .select("doc_id", "text", "centre")
    )


def _assign_anchors(candidates: DataFrame, sketcher: ParitySketcher) -> DataFrame:
    """Return (doc_id, centre, anchor, weight). The anchor is the centre if the document matches it, else its own id."""

    def compare_to_centres(rows: Rows) -> Iterator[tuple]:
        get_shingles = lru_cache(maxsize=2)(sketcher.shingles)
        for doc_id, text, centre, centre_text in rows:
            doc_shingles = get_shingles(text)
            is_match = doc_id == centre or sketcher.are_linked(
                doc_shingles, get_shingles(centre_text)
            )
            yield doc_id, centre, centre if is_match else doc_id, len(
                doc_shingles
            ) + _DOCUMENT_WEIGHT

    centres = candidates.select(
        col("doc_id").alias("centre"), col("text").alias("centre_text")
    )
    pairs = join_dimension(candidates, centres, "centre", "inner", spread_by="doc_id")
    schema = "doc_id long, centre long, anchor long, weight long"
    return map_partitions_to_rows(
        pairs.select("doc_id", "text", "centre", "centre_text"),
        compare_to_centres,
        schema,
    )


def _assign_chunks(anchors: DataFrame, chunk_shingles: int) -> DataFrame:
    """Split each centre's documents into chunks of bounded weight, separating matches from non-matches.

    `backing` is the total weight of the documents known to be connected through the row's anchor.
    """
    is_match = col("anchor") == col("centre")
    with_cells = anchors.withColumn("cell", xxhash64("centre", is_match))
    cell_weights = with_cells.groupBy("cell").agg(F.sum("weight").alias("cell_weight"))
    salt = pmod(xxhash64("doc_id"), ceil(col("cell_weight") / chunk_shingles))
    return join_dimension(
        with_cells, cell_weights, "cell", "inner", spread_by="doc_id"
    ).select(
        "doc_id",
        "anchor",
        xxhash64("cell", salt).alias("chunk"),
        when(is_match, col("cell_weight")).otherwise(col("weight")).alias("backing"),
    )


def _assign_tiles(blocks: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return (doc_id, anchor, tile), where a tile is a pair of chunks to compare.

    A document is paired with every chunk in which it shares a block with a document that has a different anchor.

    A block's core consists of its documents whose anchor has the highest `backing`. These are already connected, so
    they are paired only with non-core documents, which avoids self-joining a large cluster of near-duplicates.
    """
    postings = materialize(blocks.select("doc_id", "block").join(chunks, "doc_id"))
    core_anchor = F.max(struct("backing", "anchor"))["anchor"].alias("core")
    cores = (
        postings.groupBy("block")
        .agg(core_anchor, (F.min("anchor") < F.max("anchor")).alias("is_open"))
        .filter("is_open")
    )
    unresolved = materialize(
        join_dimension(postings, cores, "block", "inner", spread_by="doc_id").select(
            "doc_id",
            "anchor",
            "chunk",
            "block",
            (col("anchor") == col("core")).alias("in_core"),
        )
    )

    block_chunks = unresolved.groupBy("block", col("chunk").alias("host")).agg(
        count("*").alias("holders"),
        array_distinct(array(lit(False), ~bool_and("in_core"))).alias("admits"),
    )
    join_key = struct("block", "in_core").alias("ticket")
    chunk_lookup = block_chunks.withColumn("in_core", explode("admits")).select(
        join_key, "host", "holders"
    )
    probes = unresolved.select("doc_id", "anchor", "chunk", join_key)
    doc_chunk_pairs = join_dimension(
        probes, chunk_lookup, "ticket", "inner", spread_by="doc_id"
    )
    tile = xxhash64(least("chunk", "host"), greatest("chunk", "host")).alias("tile")
    has_other_docs = (col("chunk") != col("host")) | (col("holders") > 1)
    return (
        doc_chunk_pairs.filter(has_other_docs)
        .select("doc_id", "anchor", tile)
        .distinct()
    )


def _find_tile_edges(tiled_docs: DataFrame, sketcher: ParitySketcher) -> DataFrame:
    """Return edges between anchors that form a spanning forest of the matches in each tile."""

    def find_edges(rows: Rows) -> Iterator[tuple]:
        for _, tile_rows in groupby(rows, itemgetter(0)):
            anchors, shingle_sets = zip(
                *((anchor, sketcher.shingles(text)) for _, anchor, text in tile_rows),
                strict=True,
            )
            yield from sketcher.spanning_links(shingle_sets, anchors)

    tiles = (
        tiled_docs.select("tile", "anchor", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return map_partitions_to_rows(tiles, find_edges, "doc_id long, anchor long")
