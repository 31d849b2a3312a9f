"""NumPy kernels for bounded work units that Spark has already partitioned and shuffled.

A *unit* is an Arrow table of the vectors for one layout key: ``id``, ``vector``, the layout's
``cell``, and ``home``, which flags whether this unit owns the pairs within that cell. Scores are
computed one band of rows at a time, so memory does not grow quadratically with the unit size.

This module imports nothing from the package and is pickled by value with the tasks that use it.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Positions = tuple[np.ndarray, np.ndarray]
# Row indices into two matrices, and the cosine similarities between those rows.
ScoreBlock = tuple[np.ndarray, np.ndarray, np.ndarray]

SCORE_SCALE = 10**9
# Limits on the number of scores and of common-feature values held in memory at once.
SCORES_PER_BAND = 500_000
MAX_DENSE_VALUES = 16_000_000
# A sparse feature is cheaper in a dense matrix product once it occurs in one of this many rows.
COMMON_FEATURE_DIVISOR = 25
# Rare-feature products computed per batch, sized to stay in the CPU cache.
RARE_PRODUCTS_PER_BATCH = 16_000
# Width that sparse vectors are folded to for a cosine upper bound, and its rounding tolerance.
FOLDED_COLUMNS = 256
FOLDING_ERROR = 1e-4
# Dense vectors per side of a matrix product tile, sized to stay in the CPU cache.
SQUARE_ROWS = 512


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert dense vectors to a matrix with L2-normalized rows."""
    matrix = (
        combine_chunks(vectors)
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def iter_row_bands(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Split a ``num_rows`` by ``num_columns`` score matrix into row slices that fit the CPU cache."""
    step = max(1, SCORES_PER_BAND // max(1, num_columns))
    return (
        slice(start, min(start + step, num_rows)) for start in range(0, num_rows, step)
    )


def unit_matches(unit: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
    """Yield the unit's owned pairs, ``id_a < id_b``, with cosine similarity >= ``threshold``."""
    unit = unit.sort_by("id")
    is_sparse = pa.types.is_map(unit["vector"].type)
    for group in (
        map(unit.take, _find_candidate_groups(unit["vector"], threshold))
        if is_sparse
        else [unit]
    ):
        yield from _owned_matches(group, threshold)


def sparse_matches(
    left: pa.Table, right: pa.Table | None, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield matches, ``id_a < id_b``, between two tables of sparse vectors or within ``left``."""
    combined, split = (
        (left, 0) if right is None else (pa.concat_tables([left, right]), len(left))
    )
    combined = combined.combine_chunks()
    ids = combine_chunks(combined["id"])
    rank = pc.rank(ids, tiebreaker="first").to_numpy()
    for group in _find_candidate_groups(combined["vector"], threshold, split):
        group_split = int(np.searchsorted(group, split))
        for band, scores in _sparse_cosines(
            combine_chunks(combined["vector"].take(group)), group_split
        ):
            rows, columns = _threshold_positions(scores, threshold)
            a = group[rows + band.start]
            b = group[columns + max(band.start, group_split)]
            a, b, pair_scores = (
                a[a < b],
                b[a < b],
                scores[rows, columns][a < b].clip(-1, 1),
            )
            if len(pair_scores):
                low, high = np.where(rank[a] < rank[b], [a, b], [b, a])
                columns = [ids.take(low), ids.take(high), pair_scores]
                yield pa.record_batch(columns, ["id_a", "id_b", "score"])


def unit_histogram(unit: pa.Table, bins: int) -> pa.Table:
    """Count the unit's owned pairs in each of ``bins`` equal-width cosine similarity bins."""
    unit = unit.sort_by("cell")
    matrix = to_unit_matrix(unit["vector"])
    is_home = unit["home"].to_numpy()
    cell_starts = np.unique(unit["cell"].to_numpy(), return_index=True)[1]
    # Add a bias column so that the product directly gives each cosine's fractional bin position.
    scaled = np.insert(matrix, 0, 1 + 0.5 / SCORE_SCALE, axis=1) * (bins / 2)
    padded = np.insert(matrix, 0, 1, axis=1)
    counts = np.zeros(bins + 1, dtype=np.int64)
    for start, stop in zip(cell_starts, [*cell_starts[1:], len(matrix)]):
        for row_start in range(start, stop, SQUARE_ROWS // 4):
            row_stop = min(row_start + SQUARE_ROWS // 4, stop)
            band = scaled[row_start:row_stop]
            if is_home[start]:
                counts += _count_per_bin(
                    (band @ padded[row_start:row_stop].T)[
                        np.triu_indices(len(band), 1)
                    ],
                    bins,
                )
            for col_start in range(
                row_stop if is_home[start] else stop, len(matrix), SQUARE_ROWS
            ):
                counts += _count_per_bin(
                    (band @ padded[col_start : col_start + SQUARE_ROWS].T).ravel(), bins
                )
    counts[bins - 1] += counts[bins]
    return pa.table({"bin": np.arange(bins, dtype=np.int32), "pairs": counts[:bins]})


def block_histogram(
    left: pa.Table, right: pa.Table | None, bins: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``unit_histogram`` of the pairs between two cells or within ``left``."""
    unit = left if right is None else pa.concat_tables([left, right])
    is_home = pa.repeat(right is None, len(unit))
    yield from unit_histogram(unit.append_column("home", is_home), bins).to_batches()


def matches_between(left: pa.Table, right: pa.Table, threshold: float) -> pa.Table:
    """Return the ``(id_a, id_b)`` pairs with cosine similarity >= ``threshold``."""
    return _select_pairs(
        left, right, lambda scores: _threshold_positions(scores, threshold), threshold
    )


def nearest(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest neighbors of each ``id_a`` by cosine, excluding self-matches.

    Ties are broken by lowest ``id_b``. If ``left`` has a ``floor_a`` column, only neighbors that
    meet that minimum score are searched for. The result may include a few extra candidates.
    """
    # Select one extra in case the vector is among its own neighbors.
    limit = k + 1
    min_score = left["floor_a"].to_numpy() if "floor_a" in left.column_names else None
    pairs = _select_pairs(
        left,
        right,
        lambda scores: _top_k_positions(scores, min(limit, scores.shape[1])),
        min_score,
    )
    return pairs.filter(pc.not_equal(pairs["id_a"], pairs["id_b"]))


def _count_per_bin(bin_positions: np.ndarray, bins: int) -> np.ndarray:
    """Count cosines in bins 0 to ``bins``, given bin positions shifted up by half a score step."""
    if bins > 255 or 2 * SCORE_SCALE % bins:
        steps = (bin_positions * (2 * SCORE_SCALE / bins)).astype(np.int64)
        return np.bincount(steps * bins // (2 * SCORE_SCALE), minlength=bins + 1)
    # Bin edges fall on whole score steps and a bin id fits in a byte, so count two per uint16.
    bin_ids = bin_positions.astype(np.uint8)
    even_len = len(bin_ids) // 2 * 2
    joint_counts = np.bincount(
        bin_ids[:even_len].view(np.uint16), minlength=256 * (bins + 1)
    )
    joint_counts = joint_counts.reshape(bins + 1, 256)[:, : bins + 1]
    return (
        joint_counts.sum(axis=0)
        + joint_counts.sum(axis=1)
        + np.bincount(bin_ids[even_len:], minlength=bins + 1)
    )


def _owned_matches(unit: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
    ids = combine_chunks(unit["id"])
    cell = unit["cell"].to_numpy()
    is_home = unit["home"].to_numpy()
    for band, scores in _iter_cosine_bands(unit["vector"]):
        rows, columns = _threshold_positions(scores, threshold)
        a, b = rows + band.start, columns + band.start
        is_owned = (a < b) & ((cell[a] != cell[b]) | is_home[a])
        if is_owned.any():
            arrays = [
                ids.take(a[is_owned]),
                ids.take(b[is_owned]),
                scores[rows, columns][is_owned].clip(-1, 1),
            ]
            yield pa.record_batch(arrays, ["id_a", "id_b", "score"])


def _find_candidate_groups(
    vectors: pa.ChunkedArray, threshold: float, split: int = 0
) -> list[np.ndarray]:
    """Return disjoint groups of row indices such that every sparse-vector match is within a group.

    Folding several features into one column, as their L2 norm, gives an upper bound on cosine
    similarity. A low-dimensional product therefore finds the candidate pairs, whose connected
    components form the groups. With ``split``, only matches across that row index are considered.
    """
    num_rows = len(vectors)
    row, feature, value = _normalized_entries(combine_chunks(vectors))
    rank = np.argsort(np.argsort(-np.bincount(feature, value**2)))
    column = np.minimum(rank, FOLDED_COLUMNS // 2 + rank % (FOLDED_COLUMNS // 2))[
        feature
    ]
    squared_norms = np.bincount(
        row * FOLDED_COLUMNS + column, value**2, num_rows * FOLDED_COLUMNS
    )
    folded = np.sqrt(squared_norms).astype(np.float32).reshape(num_rows, FOLDED_COLUMNS)

    labels = np.arange(num_rows)
    for band in iter_row_bands(split or num_rows, num_rows - split):
        col_start = max(band.start, split)
        is_candidate = folded[band] @ folded[col_start:].T >= threshold - FOLDING_ERROR
        for row_index, neighbor_mask in enumerate(is_candidate, band.start):
            neighbor_labels = labels[col_start:][neighbor_mask]
            if (
                labels_to_merge := neighbor_labels[neighbor_labels != labels[row_index]]
            ).size:
                should_merge = np.zeros(num_rows, dtype=bool)
                should_merge[labels_to_merge] = True
                labels[should_merge[labels]] = labels[row_index]

    # Batch small components together to amortize the fixed cost of a matrix product.
    sizes = np.bincount(labels)
    sizes[sizes == 1] = 0
    batch_ids = np.where(sizes > 0, np.cumsum(sizes) // FOLDED_COLUMNS, -1)[labels]
    return [
        np.flatnonzero(batch_ids == batch_id)
        for batch_id in np.unique(batch_ids[batch_ids >= 0])
    ]


def _select_pairs(
    left: pa.Table,
    right: pa.Table,
    selector: Callable[[np.ndarray], Positions],
    min_score: np.ndarray | float | None = None,
) -> pa.Table:
    """Return the pairs that ``selector`` picks from each block of cosine similarities.

    Pairs below ``min_score`` (a scalar or one value per left row) by more than the rounding
    tolerance are dropped.
    """
    empty_result = pa.table(
        {"id_a": left["id_a"][:0], "id_b": right["id_b"][:0], "score": np.empty(0)}
    )
    if not left.num_rows or not right.num_rows:
        return empty_result
    right = right.sort_by("id_b")
    a = to_unit_matrix(left["vector_a"])
    b = to_unit_matrix(right["vector_b"])
    selected = []
    cutoffs = np.broadcast_to(
        -np.inf if min_score is None else min_score - 2 / SCORE_SCALE, len(a)
    )
    for rows_a, rows_b, scores in (
        _full_score_blocks(a, b)
        if min_score is None
        else _candidate_score_blocks(a, b, cutoffs)
    ):
        rows, columns = selector(scores)
        pair_scores = scores[rows, columns]
        mask = pair_scores >= cutoffs[rows_a[rows]]
        selected.append(
            (rows_a[rows[mask]], rows_b[columns[mask]], pair_scores[mask].clip(-1, 1))
        )
    if not selected:
        return empty_result
    rows, columns, scores = map(np.concatenate, zip(*selected))
    pairs = {
        "id_a": left["id_a"].take(rows),
        "id_b": right["id_b"].take(columns),
        "score": scores,
    }
    return pa.table(pairs)


def _full_score_blocks(a: np.ndarray, b: np.ndarray) -> Iterator[ScoreBlock]:
    for band in iter_row_bands(len(a), len(b)):
        yield np.arange(band.start, band.stop), np.arange(len(b)), a[band] @ b.T


def _candidate_score_blocks(
    a: np.ndarray, b: np.ndarray, least: np.ndarray
) -> Iterator[ScoreBlock]:
    """Yield blocks covering every pair that meets ``least``, the minimum cosine per row of ``a``.

    A float32 prefilter, with a rounding tolerance, finds the rows to rescore at full precision.
    """
    a_f32 = a.astype(np.float32)
    b_f32 = b.astype(np.float32)
    cutoffs = (least - (a.shape[1] + 4) * np.finfo(np.float32).eps).astype(np.float32)
    for row_start in range(0, len(a), SQUARE_ROWS):
        band = a_f32[row_start : row_start + SQUARE_ROWS]
        band_cutoffs = cutoffs[row_start : row_start + SQUARE_ROWS]
        for col_start in range(0, len(b), SQUARE_ROWS):
            is_candidate = (
                b_f32[col_start : col_start + SQUARE_ROWS] @ band.T >= band_cutoffs
            )
            rows_b = np.flatnonzero(is_candidate.any(axis=1))
            if rows_b.size:
                rows_a = np.flatnonzero(is_candidate[rows_b].any(axis=0)) + row_start
                yield rows_a, rows_b + col_start, a[rows_a] @ b[rows_b + col_start].T


def _threshold_positions(scores: np.ndarray, threshold: float) -> Positions:
    """Return the positions whose score, rounded to nine decimals, is at least ``threshold``."""
    rows, columns = _nonzero_positions(scores >= threshold - 1 / SCORE_SCALE)
    meets_threshold = (
        np.rint(scores[rows, columns] * SCORE_SCALE) / SCORE_SCALE >= threshold
    )
    return rows[meets_threshold], columns[meets_threshold]


def _top_k_positions(scores: np.ndarray, k: int) -> Positions:
    """Return each row's top ``k`` positions by score, to nine decimals, then by lowest column."""
    # The maxima of a few column chunks give a lower bound that leaves few candidates to sort.
    chunk_starts = np.arange(0, scores.shape[1], max(1, scores.shape[1] // (4 * k)))
    lower_bound = np.sort(np.maximum.reduceat(scores, chunk_starts, axis=1), axis=1)[
        :, [-k]
    ]
    rows, columns = _nonzero_positions(scores >= lower_bound - 1 / SCORE_SCALE)
    order = np.lexsort((-np.rint(scores[rows, columns] * SCORE_SCALE), rows))
    top_k = order[np.searchsorted(rows, np.arange(len(scores)))[:, None] + np.arange(k)]
    return rows[top_k.ravel()], columns[top_k.ravel()]


def _nonzero_positions(mask: np.ndarray) -> Positions:
    """Return the true positions of a sparse mask; much faster than ``np.nonzero`` in 2-D."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _iter_cosine_bands(vectors: pa.ChunkedArray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each band of rows with its cosine similarities to all rows from the band's start on."""
    if pa.types.is_map(vectors.type):
        yield from _sparse_cosines(combine_chunks(vectors))
        return
    matrix = to_unit_matrix(vectors)
    for band in iter_row_bands(len(matrix), len(matrix)):
        yield band, matrix[band] @ matrix[band.start :].T


def _normalized_entries(
    vectors: pa.MapArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors in COO format: row indices, feature indices and values."""
    offsets = vectors.offsets.to_numpy()
    row = np.repeat(np.arange(len(vectors)), np.diff(offsets))
    feature = vectors.keys.dictionary_encode().indices.to_numpy()
    value = vectors.items.to_numpy().astype(np.float64)
    value /= np.maximum.reduceat(np.abs(value), offsets[:-1])[row]
    return row, feature, value / np.sqrt(np.bincount(row, value**2))[row]


def _sparse_cosines(
    vectors: pa.MapArray, split: int = 0
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the cosine similarities of sparse vectors, one band of rows at a time.

    Common features use a dense matrix product; rare features add their few products individually.
    With ``split``, the bands cover the rows before it, and the columns are the remaining rows.
    """
    num_rows = len(vectors)
    row, feature, value = _normalized_entries(vectors)
    feature_counts = np.bincount(feature)
    common = np.argsort(-feature_counts)[: MAX_DENSE_VALUES // num_rows]
    common = common[feature_counts[common] * COMMON_FEATURE_DIVISOR > num_rows]
    column = np.full(len(feature_counts), -1)
    column[common] = np.arange(len(common))
    is_common = column[feature] >= 0
    matrix = np.zeros((num_rows, len(common)))
    matrix[row[is_common], column[feature[is_common]]] = value[is_common]

    rare_index = _RareFeatureIndex(
        row[~is_common], feature[~is_common], value[~is_common], split
    )
    for band in iter_row_bands(split or num_rows, num_rows - split):
        col_start = max(band.start, split)
        scores = matrix[band] @ matrix[col_start:].T
        for a, b, products in rare_index.products(band):
            flat_indices = (a - band.start) * scores.shape[1] + b - col_start
            np.add.at(scores.reshape(-1), flat_indices, products)
        yield band, scores


class _RareFeatureIndex:
    """Inverted index that maps each entry, in row order, to later entries with the same feature.

    With ``split``, only entries in rows at or after that index count as later.
    """

    def __init__(
        self, row: np.ndarray, feature: np.ndarray, value: np.ndarray, split: int
    ) -> None:
        self._row, self._value = row, value
        split_offset = np.searchsorted(row, split)
        postings = np.argsort(feature[split_offset:], kind="stable") + split_offset
        self._other_row = row[postings]
        self._other_value = value[postings]
        feature_counts = np.bincount(
            feature[split_offset:], minlength=feature.max(initial=0) + 1
        )
        posting_ends = np.cumsum(feature_counts)[feature]
        self._next = posting_ends - feature_counts[feature]
        self._next[postings] = np.arange(len(postings)) + 1
        self._later = posting_ends - self._next

    def products(
        self, band: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of (band row, later row, product on one shared feature)."""
        entries = np.arange(*np.searchsorted(self._row, [band.start, band.stop]))
        batch_ids = np.cumsum(self._later[entries]) // RARE_PRODUCTS_PER_BATCH
        for batch in np.split(entries, np.flatnonzero(np.diff(batch_ids)) + 1):
            pair_counts = self._later[batch]
            posting_indices = np.repeat(
                self._next[batch] - np.cumsum(pair_counts) + pair_counts, pair_counts
            )
            posting_indices += np.arange(len(posting_indices))
            products = (
                np.repeat(self._value[batch], pair_counts)
                * self._other_value[posting_indices]
            )
            yield np.repeat(self._row[batch], pair_counts), self._other_row[
                posting_indices
            ], products
