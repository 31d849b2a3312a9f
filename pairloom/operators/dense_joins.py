"""Dense vector joins that partition vectors into learned cells and probe only nearby cells."""

import logging
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions import kernels
from pairloom.functions.columns import suffix_columns, uniform
from pairloom.functions.scores import (
    SCORE_TOLERANCE,
    round_score,
    require_valid_threshold,
)
from pairloom.functions.thinning import thin_links
from pairloom.operators.duplicates import (
    LINK_COLUMNS,
    CrossMatches,
    MatchGraph,
    group_duplicates,
    with_leaders,
)
from pairloom.operators.match_reports import expand_neighbours_to_rows
from pairloom.operators.matrix_joins import (
    layout_for_vectors,
    match_units,
    matrix_cosine_join,
    nearest_in_tiles,
    nearest_neighbours,
    score_blocks,
    score_tiles,
)
from pairloom.operators.vector_groups import Cells
from pairloom.plans.limits import MATRIX_ROWS, MATRIX_VALUES
from pairloom.plans.ordering import top_n_per_group
from pairloom.plans.scratch import materialize, materialize_with_metrics
from pairloom.plans.skew import Tiles, tile_skewed_join

log = logging.getLogger(__name__)

# Up to this many tasks' worth of vectors, brute-force comparison is faster than fitting cells.
MAX_EXHAUSTIVE_TILES = 8
# Probe cells only if that requires at most this fraction of all pairwise comparisons.
MAX_PAIR_FRACTION = 0.6
# Each probe shuffles a copy of the vector, so more than a few probes per vector only pay off if
# they prune nearly all comparisons.
LOW_VISIT_COUNT = 8
LOW_PAIR_FRACTION = 0.05
# Number of queries sampled to estimate the total cost of probing.
ROUTE_SAMPLE_SIZE = 20_000
# A tile returns all its matches at once, so its sides are smaller than other matrices by this factor.
MATCH_TILE_SHRINK = 4
CALIBRATION_QUERIES = 400


def dense_cosine_join(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs ``id_a < id_b`` whose cosine similarity is at least ``threshold``."""
    if _is_small(vectors, vectors.count()):
        return matrix_cosine_join(vectors, threshold)
    return dense_graph(vectors, threshold).pairs()


def dense_graph(
    vectors: DataFrame, threshold: float, thin_to: int | None = None
) -> MatchGraph:
    """Return the matches of ``dense_cosine_join`` as a graph for further analysis.

    With ``thin_to``, each task returns a few links per vector instead of every near-duplicate pair.
    The sparsified graph has the same components, and the same density clusters for up to
    ``thin_to`` neighbours.
    """
    require_valid_threshold(threshold)
    groups = group_duplicates(vectors, ["vector"])
    points = groups.leaders.select("id", "vector")
    tiles = None
    if not _is_small(points, groups.count):
        tiles = _build_boundary_tiles(points, groups.count, threshold)
    if tiles:
        matches = _match_in_tiles(tiles, threshold, thin_to)
    else:
        matches = match_units(*layout_for_vectors(points), threshold, thin_to=thin_to)
    return MatchGraph(groups, with_leaders(matches, groups).select(*LINK_COLUMNS))


def dense_cosine_between(
    left: DataFrame, right: DataFrame, threshold: float
) -> CrossMatches:
    """Return all cosine matches between two vector tables with independent ids."""
    require_valid_threshold(threshold)
    left_groups = group_duplicates(left, ["vector"])
    right_groups = group_duplicates(right, ["vector"])
    queries = left_groups.leaders.select("id", "vector")
    points = right_groups.leaders.select("id", "vector")
    tiles = None
    if not _is_small(points, min(left_groups.count, right_groups.count)):
        cells, indexed_points, tile_rows = _fit_and_assign_cells(
            points, right_groups.count
        )
        routed_queries = queries.withColumn(
            "cells", cells.within(_cosine_to_distance(threshold))
        )
        tiles = _build_visit_tiles_if_cheaper(
            routed_queries,
            left_groups.count,
            indexed_points,
            tile_rows,
            left_groups.count * right_groups.count,
        )

    def find_matches(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        return kernels.matches_between(query_block, index_block, threshold)

    if tiles:
        matches = score_tiles(tiles, find_matches)
    else:
        matches = score_blocks(queries, points, find_matches, MATCH_TILE_SHRINK)
    return CrossMatches(
        left_groups,
        right_groups,
        with_leaders(matches, left_groups, right_groups).select(*LINK_COLUMNS),
    )


def exact_neighbours(vectors: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest other vectors (``partner``) for each ``id``, with rank ``place``."""
    groups = group_duplicates(vectors, ["vector"])
    neighbours = nearest_vectors(groups.leaders, groups.leaders, groups.count, k)
    return expand_neighbours_to_rows(groups, neighbours, k)


def nearest_vectors(
    queries: DataFrame, points: DataFrame, num_points: int, k: int
) -> DataFrame:
    """Return each query's exact ``k`` nearest neighbours among the ``num_points`` rows of ``points``.

    A query first searches its own cell. The k-th neighbour found there sets the search radius, and
    only cells whose boundary lies within that radius can contain a closer neighbour.
    """
    if _is_small(points, num_points):
        return nearest_neighbours(queries, points, k)
    cells, indexed_points, tile_rows = _fit_and_assign_cells(
        points.select("id", "vector"), num_points
    )
    assigned_queries, query_metrics = materialize_with_metrics(
        queries.select("id", "vector", cells.nearest(1).alias("cells"))
    )
    initial_neighbours = materialize(
        nearest_in_tiles(
            _build_visit_tiles(assigned_queries, tile_rows, indexed_points), k
        )
    )
    queries_with_kth = assigned_queries.join(
        initial_neighbours.filter(F.col("place") == k), "id", "left"
    )
    min_score = F.coalesce("score", F.lit(-1.0))
    cells_in_radius = cells.within(_cosine_to_distance(min_score))
    remaining_cells = F.array_except(cells_in_radius, "cells").alias("cells")
    routed_queries = queries_with_kth.select("id", "vector", remaining_cells)
    tiles = _build_visit_tiles_if_cheaper(
        routed_queries,
        query_metrics.rows,
        indexed_points,
        tile_rows,
        query_metrics.rows * num_points,
    )
    if not tiles:
        return nearest_neighbours(
            queries_with_kth.withColumn("floor", min_score), points, k, has_floor=True
        )
    candidates = initial_neighbours.union(nearest_in_tiles(tiles, k))
    return top_n_per_group(
        candidates, ["id"], [round_score("score").desc(), "partner"], k
    )


def approx_neighbours(
    vectors: DataFrame, k: int, recall: float = 0.92, seed: int = 42
) -> DataFrame:
    """Return each vector's approximate ``k`` nearest neighbours, with exact scores.

    Each vector probes only its closest cells. The number of probes needed to reach roughly the
    target ``recall`` is calibrated by running an exact search for a few hundred vectors and
    checking the rank of the cells that contain their true neighbours.
    """
    groups = group_duplicates(vectors, ["vector"])
    points = groups.leaders.select("id", "vector")
    if groups.count < 4:
        return exact_neighbours(vectors, k)

    cells = Cells(points, groups.count, math.isqrt(groups.count), seed)
    sampled_queries = points.filter(
        uniform("id", seed + 1) < CALIBRATION_QUERIES / groups.count
    )
    neighbour_cells = (
        nearest_neighbours(sampled_queries, points, k)
        .join(points.withColumnRenamed("id", "partner"), "partner")
        .select("id", cells.nearest(1)[0].alias("cell"))
        .join(sampled_queries.select("id", cells.nearest().alias("cells")), "id")
    )
    cell_rank = F.expr("array_position(cells, cell)")
    num_probes = neighbour_cells.agg(F.percentile_approx(cell_rank, recall)).first()[0]
    routed_points = materialize(points.withColumn("cells", cells.nearest(num_probes)))
    neighbours = nearest_in_tiles(
        _build_visit_tiles(routed_points, _max_vectors_per_task(points), routed_points),
        k,
    )
    return expand_neighbours_to_rows(groups, neighbours, k)


def _is_small(vectors: DataFrame, num_vectors: int) -> bool:
    return num_vectors <= MAX_EXHAUSTIVE_TILES * MATRIX_ROWS.of(vectors)


def _max_vectors_per_task(points: DataFrame) -> int:
    """Return the maximum number of vectors of this dimension that one task may hold."""
    dimensions = points.select(F.size("vector")).first()[0]
    return max(1, min(MATRIX_ROWS.of(points), MATRIX_VALUES.of(points) // dimensions))


def _cosine_to_distance(cosine: Column | float) -> Column:
    """Return an upper bound on the Euclidean distance between unit vectors with this cosine."""
    return F.sqrt(2 - 2 * (F.lit(cosine) - SCORE_TOLERANCE))


def _fit_cells(points: DataFrame, num_points: int) -> tuple[Cells, int]:
    """Fit cells to ``points`` and return them with the number of rows on each side of a tile."""
    # Size each cell to fill a tile: shuffling a vector to it costs as much as a thousand comparisons.
    tile_rows = max(1, _max_vectors_per_task(points) // MATCH_TILE_SHRINK)
    return Cells(points, num_points, num_points // tile_rows), tile_rows


def _fit_and_assign_cells(
    points: DataFrame, num_points: int
) -> tuple[Cells, DataFrame, int]:
    """Return the fitted cells, the points with their nearest cell in ``cells``, and the tile size."""
    cells, tile_rows = _fit_cells(points, num_points)
    return cells, materialize(points.withColumn("cells", cells.nearest(1))), tile_rows


def _build_boundary_tiles(
    points: DataFrame, num_points: int, threshold: float
) -> Tiles | None:
    """Build tiles for a self-join, or return ``None`` if comparing all pairs is cheaper.

    If two matching vectors lie in different cells, one is within half their distance of the
    boundary between those cells. Each vector therefore only probes cells within half the radius.
    """
    cells, tile_rows = _fit_cells(points, num_points)
    routed_points = materialize(
        points.withColumn("cells", cells.within(_cosine_to_distance(threshold) / 2))
    )
    return _build_visit_tiles_if_cheaper(
        routed_points, num_points, routed_points, tile_rows, math.comb(num_points, 2)
    )


def _match_in_tiles(tiles: Tiles, threshold: float, thin_to: int | None) -> DataFrame:
    """Return the deduplicated matches ``id_a < id_b`` from the tiles of a self-join."""

    def find_matches(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        links = kernels.matches_between(query_block, index_block, threshold)
        if thin_to is None:
            return links
        ids = pa.chunked_array(
            [
                kernels.combine_chunks(query_block["id_a"]),
                kernels.combine_chunks(index_block["id_b"]),
            ]
        )
        return pa.Table.from_batches(
            thin_links(links.to_batches(), ids, thin_to), links.schema
        )

    matches = score_tiles(tiles, find_matches)
    endpoints = [
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
    ]
    return (
        matches.filter("id_a != id_b")
        .groupBy(*endpoints)
        .agg(F.max("score").alias("score"))
    )


def _build_visit_tiles_if_cheaper(
    queries: DataFrame,
    num_queries: int,
    indexed_points: DataFrame,
    tile_rows: int,
    total_pairs: int,
) -> Tiles | None:
    """Call ``_build_visit_tiles``, or return ``None`` if it saves too little to justify the shuffle.

    The cost is estimated from a sample, to avoid exploding long cell lists for a rejected plan.
    """
    sample_fraction = min(1.0, ROUTE_SAMPLE_SIZE / max(1, num_queries))
    sampled_queries = queries.filter(uniform("id", seed=0) < sample_fraction)
    probe_counts = (
        sampled_queries.select(F.explode("cells").alias("cell")).groupBy("cell").count()
    )
    cell_sizes = indexed_points.groupBy(F.col("cells")[0].alias("cell")).agg(
        F.count("*").alias("hosts")
    )
    sample_totals = probe_counts.join(cell_sizes, "cell").selectExpr(
        "sum(count)", "sum(double(count) * hosts)"
    )
    estimated_probes, estimated_pairs = (
        (total or 0) / sample_fraction for total in sample_totals.first()
    )
    max_fraction = (
        MAX_PAIR_FRACTION
        if estimated_probes <= LOW_VISIT_COUNT * num_queries
        else LOW_PAIR_FRACTION
    )
    # In a self-join the all-pairs plan also shuffles copies, so the stricter limit does not apply.
    is_cheaper = (
        estimated_pairs
        <= (MAX_PAIR_FRACTION if queries is indexed_points else max_fraction)
        * total_pairs
    )
    plan = "visiting cells" if is_cheaper else "comparing all pairs"
    log.info("cells leave %d of %d comparisons; %s", estimated_pairs, total_pairs, plan)
    if not is_cheaper:
        return None
    return _build_visit_tiles(
        queries if queries is indexed_points else materialize(queries),
        tile_rows,
        indexed_points,
    )


def _build_visit_tiles(
    queries: DataFrame, tile_rows: int, indexed_points: DataFrame
) -> Tiles:
    """Build tiles pairing the queries that probe a cell (left) with its assigned points (right)."""
    probes = queries.select("id", "vector", F.explode("cells").alias("cell"))
    cell_members = indexed_points.selectExpr("id", "vector", "cells[0] AS cell")
    return tile_skewed_join(
        suffix_columns(probes, "a", "cell"),
        suffix_columns(cell_members, "b", "cell"),
        ["cell"],
        tile_rows,
    )
