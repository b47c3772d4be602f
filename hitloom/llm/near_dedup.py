"""Near-duplicate detection using LSH over HyperMinHash sketches, with every match verified on full shingle sets.

Documents with identical shingle sets are deduplicated before any comparison. The rest are hashed into buckets,
one per band of registers, and compared in two passes:

1. Each bucket member is compared with the bucket's leader: the member whose buckets are largest in total, and
   thus the most central of its near-duplicates. This takes linear time and connects nearly all of them.
2. In buckets that still span several components, members outside the largest component are compared with all
   others. If there are many, as when they share a common passage, an exact bound prunes most of them first.

This yields the same connected components as comparing all pairs in every bucket, without shuffling those pairs.
Both passes work on tiles of bounded size. Each tile is first screened using sketches; text is shuffled only
for the resulting candidates, and only edges that merge two components are returned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from hitloom.functions.columns import alias_columns
from hitloom.llm import hyperminhash
from hitloom.llm.batches import limit_arrow_batch_size
from hitloom.llm.components import connected_components
from hitloom.llm.selective_join import join_selected
from hitloom.llm.tile_matching import ANY_BAND, SimilarityConfig, TileMatcher
from hitloom.operators.skew import broadcast_if_small, with_group_aggregates
from hitloom.workspace import materialize, temporary_folder

# A document's weight is its shingle count plus this constant, so blocks of short documents are bounded too.
_BASE_WEIGHT = 1000
_MEMBER = ("bucket", "band", "doc_id", "weight", "component")
_TILE = ("bucket", "band", "row_block", "column_block")


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = 500_000,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is marked ``kept``.
    Shingles are compared by 64-bit hashes. Each task holds two blocks of about ``block_weight`` shingles.

    Only ``doc_id`` and ``text`` are read, and texts are never truncated. Null, empty or blank text has no
    shingles and matches nothing. Rows sharing an id are treated as copies of one document and each produce
    an output row; rows with a null id are dropped. Empty input produces empty output.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        *alias_columns(doc_id="bigint(doc_id)", text="binary(coalesce(text, ''))")
    )
    with temporary_folder(documents.sparkSession, "near-dedup") as folder:
        return materialize(
            _NearDuplicateSearch(
                texts.filter("doc_id IS NOT NULL"), similarity, block_weight, folder
            ).classes()
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document in each cluster from :func:`cluster_near_duplicates`, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id or without words are all kept.
    """
    clusters = cluster_near_duplicates(documents, similarity)
    doc_id = col("doc_id").cast(documents.select("doc_id").schema[0].dataType)
    doc_status = clusters.groupBy(*alias_columns(doc_id=doc_id)).agg(
        *alias_columns(kept=bool_or("kept"), copies=count("*"))
    )
    duplicates = materialize(doc_status.filter("NOT kept OR copies > 1"))
    deduplicated = join_selected(documents, duplicates.select("doc_id"), "anti")
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = join_selected(documents, repeated_ids, "semi")
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(documents.schema.toNullable())


def _deduplicate_rows(rows: DataFrame, repeated_ids: DataFrame) -> DataFrame:
    """Return the distinct rows, shuffling only those whose id is in ``repeated_ids``."""
    return join_selected(rows, repeated_ids, "anti").unionByName(
        join_selected(rows, repeated_ids, "semi").distinct()
    )


class _NearDuplicateSearch:
    """A single near-duplicate search over ``texts``, with intermediate tables materialized in ``folder``."""

    def __init__(
        self,
        texts: DataFrame,
        similarity: SimilarityConfig,
        block_weight: int,
        folder: str,
    ) -> None:
        self._block_weight = block_weight
        self._folder = folder
        self._matcher = TileMatcher(similarity)
        sketch_schema = "doc_id long, n_shingles long, digest binary, registers binary"
        self._sketches = self._store(
            texts.mapInArrow(self._matcher.sketch, sketch_schema), "sketches"
        )
        self._texts, self._worded = texts, self._sketches.filter("n_shingles > 0")
        # Tile sizing assumes one row per id, so duplicate rows must be removed first.
        repeated_ids = self._store(
            self._sketches.groupBy("doc_id")
            .count()
            .filter("count > 1")
            .select("doc_id"),
            "repeated",
        )
        if not repeated_ids.isEmpty():
            self._texts, self._worded = (
                _deduplicate_rows(rows, repeated_ids)
                for rows in (self._texts, self._worded)
            )

    def classes(self) -> DataFrame:
        """Run both comparison passes and return each document's cluster assignment."""
        members = self._store(
            _bucket_members(self._worded, self._matcher.band_width), "members"
        )
        non_leaders = self._store(_non_leader_members(members), "followers")
        edges = self._links(
            _build_leader_tiles(non_leaders, self._block_weight), "leader"
        )
        components = connected_components(edges, f"{self._folder}/first-components")
        mixed = self._store(
            _multi_component_buckets(
                _with_components(non_leaders, components), self._block_weight
            ),
            "mixed",
        )
        if not mixed.isEmpty():
            edges = self._links(
                _build_remaining_tiles(self._without_loners(mixed)), "remaining"
            )
            components = connected_components(
                components.unionByName(edges), f"{self._folder}/components"
            )
        return _assign_clusters(self._sketches, components)

    def _store(self, rows: DataFrame, name: str) -> DataFrame:
        return materialize(rows, f"{self._folder}/{name}")

    def _links(self, tiles: DataFrame, name: str) -> DataFrame:
        matcher = self._matcher
        tiles = self._store(tiles, f"{name}-tiles")
        sketches_by_tile = join_selected(self._worded.drop("digest"), tiles).groupBy(
            *_TILE
        )
        candidates = self._store(
            sketches_by_tile.applyInArrow(
                lambda tile: matcher.screen(tile), tiles.schema
            ),
            name,
        )
        texts_by_tile = join_selected(self._texts, candidates).groupBy(*_TILE)
        return texts_by_tile.applyInArrow(
            lambda tile: matcher.confirm(tile), "node long, component long"
        )

    def _without_loners(self, mixed: DataFrame) -> DataFrame:
        """Prune members that cannot reach the similarity threshold from buckets whose tile count would be quadratic.

        Uses an upper bound on Jaccard similarity. A shingle unique to one document in these buckets (counted in
        ``private``) cannot be in any intersection. The other document of a pair adds to the union at least its
        own unique shingles, and at least its size minus the size of the intersection.
        """
        large_buckets = mixed.filter("other_blocks > 1")
        if large_buckets.isEmpty():
            return mixed
        texts = join_selected(
            self._texts, large_buckets.select("doc_id").distinct(), "semi"
        )
        postings = texts.mapInArrow(
            self._matcher.postings, "doc_id long, shingle long"
        ).groupBy("shingle")
        unique_shingles = postings.agg(
            *alias_columns(doc_id="min(doc_id)", last="max(doc_id)")
        ).filter("doc_id = last")
        with_counts = large_buckets.join(
            unique_shingles.groupBy("doc_id").agg(*alias_columns(private="count(*)")),
            "doc_id",
            "left",
        )
        with_counts = self._store(with_counts.fillna(0, ["private"]), "private")
        size = col("weight") - _BASE_WEIGHT
        with_minima = with_group_aggregates(
            with_counts,
            ["bucket"],
            ["doc_id"],
            alias_columns(fewest="min(private)", smallest=F.min(size)),
        )
        max_overlap = size - col("private")
        candidates = with_minima.filter(
            self._matcher.reaches(
                max_overlap, size + greatest("fewest", col("smallest") - max_overlap)
            )
        )
        pruned = _multi_component_buckets(
            self._store(candidates.select(*_MEMBER), "hopeful"), self._block_weight
        )
        return mixed.filter("other_blocks = 1").unionByName(pruned)


def _bucket_members(sketches: DataFrame, band_width: int) -> DataFrame:
    """Return the distinct shingle sets in each non-singleton LSH bucket, each identified by its smallest ``doc_id``."""
    distinct_sets = sketches.groupBy("digest").agg(
        *alias_columns(
            doc_id=F.min("doc_id"),
            weight=first("n_shingles") + _BASE_WEIGHT,
            registers=first("registers"),
        )
    )
    band_bytes = band_width * hyperminhash.REGISTER_BYTES
    bands = range(hyperminhash.BUCKETS // band_width)
    buckets = array(
        *(
            xxhash64(
                lit(band), substring("registers", 1 + band * band_bytes, band_bytes)
            )
            for band in bands
        )
    )
    entries = distinct_sets.select(
        "doc_id", "weight", posexplode(buckets).alias("band", "bucket")
    )
    totals = alias_columns(bucket_size=count("*"), bucket_weight=F.sum("weight"))
    return with_group_aggregates(
        entries,
        ["bucket"],
        ["doc_id"],
        totals,
        lambda groups: groups.filter("bucket_size > 1"),
    )


def _non_leader_members(members: DataFrame) -> DataFrame:
    """Return each bucket's members except its ``leader``, the member with the largest total size across its buckets."""
    scored_members = members.withColumn(
        "company", F.sum("bucket_size").over(Window.partitionBy("doc_id"))
    )
    leader = F.min(struct(-col("company"), "doc_id"))["doc_id"]
    return with_group_aggregates(
        scored_members, ["bucket"], ["doc_id"], alias_columns(leader=leader)
    ).filter("doc_id != leader")


def _block_id(blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), blocks)


def _build_leader_tiles(non_leaders: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles pairing a leader with a block of its members. Each pair appears once, in its largest shared bucket."""
    pairs = non_leaders.groupBy("leader", "doc_id").agg(
        F.max(struct("bucket_weight", "bucket")).alias("largest")
    )
    block = _block_id(ceil(col("largest.bucket_weight") / block_weight))
    tiles = pairs.select(
        *alias_columns(
            bucket="largest.bucket",
            band=lit(ANY_BAND),
            row_block="0L",
            column_block=block,
        ),
        expr(
            "stack(2, leader, true, false, doc_id, false, true) AS (doc_id, is_row, is_column)"
        ),
    )
    return tiles.distinct().withColumn("component", col("doc_id"))


def _with_components(non_leaders: DataFrame, components: DataFrame) -> DataFrame:
    """Return the non-leaders that share a bucket with another non-leader, labelled with their current ``component``."""
    labels = broadcast_if_small(components.withColumnRenamed("node", "doc_id"))
    labelled_members = non_leaders.filter("bucket_size > 2").join(
        labels, "doc_id", "left"
    )
    return labelled_members.withColumn(
        "component", coalesce("component", "doc_id")
    ).select(*_MEMBER)


def _multi_component_buckets(members: DataFrame, block_weight: int) -> DataFrame:
    """Return members of multi-component buckets, with block counts for the largest component by weight and the rest."""
    component_weights = members.groupBy("bucket", "component").agg(
        *alias_columns(weight=F.sum("weight"))
    )
    layouts = component_weights.groupBy("bucket").agg(
        *alias_columns(
            main=F.max(struct("weight", "component"))["component"],
            main_blocks=ceil(F.max("weight") / block_weight),
            other_blocks=ceil((F.sum("weight") - F.max("weight")) / block_weight),
        )
    )
    mixed_layouts = layouts.filter("other_blocks > 0")
    return with_group_aggregates(
        members,
        ["bucket"],
        ["doc_id"],
        refine=lambda groups: groups.join(mixed_layouts, "bucket"),
    )


def _build_remaining_tiles(mixed: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in each bucket, except pairs within its largest component by weight.

    Members of the other components fill the first blocks. Each of those is paired with itself and every later block.
    """
    other_blocks = col("other_blocks")
    main_blocks = col("main_blocks")
    in_main = col("component") == col("main")
    block = when(in_main, other_blocks + _block_id(main_blocks)).otherwise(
        _block_id(other_blocks)
    )
    partner_blocks = sequence(
        lit(0), when(in_main, other_blocks).otherwise(other_blocks + main_blocks) - 1
    )
    return mixed.select(
        "*", *alias_columns(block=block, partner=explode(partner_blocks))
    ).select(
        "bucket",
        "band",
        "doc_id",
        "component",
        *alias_columns(
            row_block="least(block, partner)", column_block="greatest(block, partner)"
        ),
        *alias_columns(is_row="block <= partner", is_column="block >= partner"),
    )


def _assign_clusters(sketches: DataFrame, components: DataFrame) -> DataFrame:
    """Propagate each distinct shingle set's component id to all documents with that set."""
    non_empty_docs = with_group_aggregates(
        sketches.filter("n_shingles > 0").drop("registers"),
        ["digest"],
        ["doc_id"],
        alias_columns(node=F.min("doc_id")),
        lambda distinct_sets: distinct_sets.join(components, "node", "left"),
    ).selectExpr("doc_id", "n_shingles", "coalesce(component, node) AS component_id")
    empty_docs = sketches.filter("n_shingles = 0").selectExpr(
        "doc_id", "n_shingles", "doc_id AS component_id"
    )
    return non_empty_docs.unionByName(empty_docs).withColumn(
        "kept", col("doc_id") == col("component_id")
    )
