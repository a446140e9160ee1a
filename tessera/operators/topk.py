"""Exact all-pairs top-k between two tables of vectors, computed block by block.

Nearest neighbours, leave-one-out voting, similar items and top-N recommendations all need,
for every row of a *left* table, the best ``k`` rows of a *right* table under some score. A
plain ``crossJoin`` followed by a ranking window materialises and sorts every pair, which
costs ``|left| x |right|`` rows through a row-by-row sort. This operator instead:

1. hashes each side into blocks of bounded size (``collect_list`` per block, so no group is
   larger than ``block_rows`` in expectation, whatever the key distribution);
2. pairs left blocks with right blocks -- a broadcast nested-loop join when the right side's
   size, counted beforehand, is under ``broadcast_bytes``, otherwise a cartesian product;
3. scores each block pair with vectorised NumPy inside ``mapInArrow`` and keeps a local top-k
   per left row. Short vectors are first sorted into boxes of near ones. A box whose best
   possible score is worse than the ``k`` found already is never scored, so the work grows far
   slower than the number of pairs, and the result stays exact;
4. when the right side spans several blocks, merges the local lists with a ranking window
   over at most ``k x blocks`` candidates per left row (a ``WindowGroupLimit`` plan).

Short vectors that fill several blocks are not hashed but cut into cells of near vectors, or of
vectors of like length where a dot product depends on it. Every left row is searched in one cell
first. The ``k`` rows found there tell which other cells can hold better ones, mostly none, and only
those are searched as well. So the work grows about as fast as the tables, not as their product.

A full ranking (``k=None``) under a broadcast right side needs no merge: each task puts the
right blocks together and ranks slices of its left rows against all of them. So ranked pairs
are never shuffled.

Ordering is exact and deterministic: scores are rounded to ``decimals`` places before they
are compared, equal rounded scores are ordered by the right table's key columns, and null
scores (missing or malformed vectors, zero-norm vectors) sort after every real score.
"""

from __future__ import annotations

import math
import sys
import warnings
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import checkpoint_root

# The block kernel runs in Python workers; ship this module's helpers with it by value so
# executors need only NumPy and PyArrow, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

METRICS = ("dot", "sqdist")
# Scores that a full ranking sorts at once; each takes about 60 bytes on the way.
RANKED_CELLS = 1 << 21
# Vectors of up to so many values are searched by boxes; longer ones are too far apart for that.
BOXED_DIMS = 32
BOX_ROWS = 32
GROUP_ROWS = 32
BLOCK_BYTES = 16 * 1024 * 1024
# Rows of a cell, and rows drawn to place the cuts between cells.
CELL_ROWS = 1 << 16
CUT_ROWS = 100_000


def _vector_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """(n, dim) float64 matrix from a list<double> Arrow array; malformed rows become NaN."""
    n = len(vectors)
    if n == 0:
        return np.zeros((0, dim))
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    if vectors.null_count == 0 and np.all(lengths == dim):
        return flat.reshape(n, dim)
    out = np.full((n, dim), np.nan)
    offsets = vectors.offsets.to_numpy()
    for i in range(n):
        if vectors[i].is_valid and lengths[i] >= dim:
            out[i] = flat[offsets[i] - offsets[0]: offsets[i] - offsets[0] + dim]
    return out


def _scores(lm: np.ndarray, rm: np.ndarray, metric: str, dtype: str = "float64") -> np.ndarray:
    if dtype != "float64":
        lm, rm = lm.astype(dtype), rm.astype(dtype)
        if metric == "dot":
            return (lm @ rm.T).astype(np.float64)
        ln = (lm * lm).sum(axis=1)
        rn = (rm * rm).sum(axis=1)
        return (ln[:, None] + rn[None, :] - 2 * (lm @ rm.T)).astype(np.float64)
    if metric == "dot":
        return lm @ rm.T
    integral = (np.isfinite(lm).all() and np.isfinite(rm).all()
                and np.array_equal(lm, np.round(lm)) and np.array_equal(rm, np.round(rm))
                and max(np.abs(lm).max(initial=0), np.abs(rm).max(initial=0)) < 2 ** 20)
    if integral:
        # Integer-valued vectors: the expanded form is exact in float64 and runs as a GEMM.
        ln = (lm * lm).sum(axis=1)
        rn = (rm * rm).sum(axis=1)
        return ln[:, None] + rn[None, :] - 2.0 * (lm @ rm.T)
    # General case: accumulate squared differences dimension by dimension, in order.
    out = np.zeros((lm.shape[0], rm.shape[0]))
    for d in range(lm.shape[1]):
        diff = lm[:, d, None] - rm[None, :, d]
        out += diff * diff
    return out


def _pool(m: np.ndarray, height: int, width: int, cell: int) -> np.ndarray:
    n = m.shape[0]
    blocks = m.reshape(n, height // cell, cell, width // cell, cell)
    return blocks.sum(axis=(2, 4)).reshape(n, -1)


def _rank_block(key: np.ndarray, k_rows: np.ndarray | None, k: int | None):
    """Rows, columns and 1-based ranks of the k smallest keys per row (NaN = excluded).

    Equal keys are ordered by column index, which is the right side's key order.
    """
    nl, nr = key.shape
    if nl == 0 or nr == 0:
        e = np.zeros(0, dtype=np.int64)
        return e, e, e
    kmax = nr if k is None and k_rows is None else int(
        min(nr, k_rows.max() if k_rows is not None else k))
    if kmax <= 0:
        e = np.zeros(0, dtype=np.int64)
        return e, e, e
    if kmax >= nr:
        order = np.argsort(key, axis=1, kind="stable")
        rows = np.repeat(np.arange(nl), nr)
        cols = order.ravel()
    else:
        part = np.argpartition(key, kmax - 1, axis=1)[:, :kmax]
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", RuntimeWarning)
            thr = np.nanmax(np.take_along_axis(key, part, axis=1), axis=1)
        rows, cols = np.nonzero(key <= thr[:, None])
        vals = key[rows, cols]
        order = np.lexsort((cols, vals, rows))
        rows, cols = rows[order], cols[order]
    keep = ~np.isnan(key[rows, cols])
    rows, cols = rows[keep], cols[keep]
    starts = np.searchsorted(rows, rows, side="left")
    rank = np.arange(len(rows)) - starts + 1
    limit = k_rows[rows] if k_rows is not None else (np.full(len(rows), kmax))
    keep = rank <= limit
    return rows[keep], cols[keep], rank[keep]


def _near_rows(m: np.ndarray, rows: np.ndarray, size: int) -> list[np.ndarray]:
    """``rows`` of ``m`` halved along their widest dimension until no part exceeds ``size``."""
    parts, left = [], [rows] if len(rows) else []
    while left:
        rows = left.pop()
        if len(rows) <= size:
            parts.append(rows)
            continue
        values = m[rows]
        values = values[:, np.argmax(np.ptp(values, axis=0))]
        order = np.argpartition(values, len(rows) // 2)
        left += [rows[order[len(rows) // 2:]], rows[order[:len(rows) // 2]]]
    return parts


class _Boxes:
    """Bounds of groups of vectors: how good a score any vector of a group can have at best."""

    def __init__(self, low: np.ndarray, high: np.ndarray, radius: np.ndarray, norm: np.ndarray):
        self.low, self.high, self.radius, self.norm = low, high, radius, norm  # the last two from the middle and from zero
        self.middle = (low + high) / 2

    @classmethod
    def around(cls, m: np.ndarray, groups: list[np.ndarray]) -> _Boxes:
        rows, first = np.concatenate(groups), np.cumsum([0] + [len(group) for group in groups[:-1]])
        values = m[rows]
        low, high = np.minimum.reduceat(values, first), np.maximum.reduceat(values, first)
        middle = np.repeat((low + high) / 2, [len(group) for group in groups], axis=0)
        longest = lambda x: np.sqrt(np.maximum.reduceat((x * x).sum(axis=1), first))
        return cls(low, high, longest(values - middle), longest(values))

    def least_key(self, lm: np.ndarray, metric: str, rank_on_sqrt: bool) -> np.ndarray:
        """The smallest key that each left row could have with any vector of each group."""
        if metric == "dot":
            corner = np.maximum(lm, 0) @ self.high.T + np.minimum(lm, 0) @ self.low.T
            # The best vector of length ``norm`` points along the left row; the group is at least ``gap`` away from it.
            size = np.sqrt((lm * lm).sum(axis=1))[:, None]
            norm = np.maximum(self.norm, 1e-150)
            along = (lm / np.maximum(size, 1e-150)) @ self.middle.T
            apart = norm * norm + (self.middle * self.middle).sum(axis=1) - 2 * norm * along
            gap = np.maximum(np.sqrt(np.maximum(apart, 0)) - self.radius, 0)
            return -np.minimum(corner, size * (norm - gap * gap / (2 * norm)))
        out = np.zeros((len(lm), len(self.low)))
        for d in range(lm.shape[1]):
            x = lm[:, d, None]
            gap = np.maximum(np.maximum(self.low[None, :, d] - x, x - self.high[None, :, d]), 0)
            out += gap * gap
        return np.sqrt(out) if rank_on_sqrt else out


def _room(lm: np.ndarray, rm: np.ndarray, decimals: int) -> float:
    """Room for rounding: of keys to ``decimals`` places, and of sums in floating point."""
    scale = max(np.abs(m[np.isfinite(m)]).max(initial=0) for m in (lm, rm))
    return 2 * 10.0 ** -decimals + 1e-12 * (1 + lm.shape[1] * scale * scale)


def _within_reach(lm: np.ndarray, rm: np.ndarray, limits: np.ndarray, keys, metric: str, decimals: int,
                  rank_on_sqrt: bool, reach: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of left rows, each with all right rows that can be among a row's first ``limits``.

    ``keys(rows, columns)`` gives exact keys, NaN where a pair is excluded. ``reach`` holds for every left
    row a key that its first ``limits`` surely don't exceed; where it is infinite, the one found here is put in.
    """
    reach = np.full(len(lm), np.inf) if reach is None else reach
    odd = np.flatnonzero(~np.isfinite(rm).all(axis=1))
    boxes = _near_rows(rm, np.flatnonzero(np.isfinite(rm).all(axis=1)), BOX_ROWS)
    plain = np.isfinite(lm).all(axis=1)
    wanted = limits > 0
    everything = np.arange(len(rm))
    if not boxes:
        yield np.flatnonzero(wanted), everything
        return
    for rows in np.array_split(np.flatnonzero(wanted & ~plain), max(1, np.count_nonzero(wanted & ~plain) // GROUP_ROWS)):
        yield rows, everything
    bounds = _Boxes.around(rm, boxes)
    fewest = min(len(box) for box in boxes)
    room = _room(lm, rm, decimals)
    for rows in _near_rows(lm, np.flatnonzero(wanted & plain), GROUP_ROWS):
        least = bounds.least_key(lm[rows], metric, rank_on_sqrt)
        limit = limits[rows]
        first = 1 + math.ceil((limit.max() + 1) / fewest)
        while np.isinf(reach[rows]).any():
            first = min(first, len(boxes))
            tried = np.unique(np.argpartition(least, first - 1, axis=1)[:, :first])
            columns = np.concatenate([boxes[b] for b in tried])
            step = max(1, RANKED_CELLS // len(columns))
            for start in range(0, len(rows), step):
                some = slice(start, start + step)
                places = np.minimum(limit[some], len(columns)) - 1
                found = np.partition(keys(rows[some], columns), np.unique(places), axis=1)
                found = found[np.arange(len(places)), places]
                found = np.where(np.isnan(found) | (limit[some] > len(columns)), np.inf, found)
                reach[rows[some]] = np.minimum(reach[rows[some]], found)
            if first == len(boxes):
                break
            first *= 4  # too many of the tried pairs are excluded
        near = np.flatnonzero((least <= reach[rows][:, None] + room).any(axis=0))
        yield rows, np.sort(np.concatenate([odd, *(boxes[b] for b in near)]))


def _cells(vector: Column, drawn: np.ndarray, rows: int, first: int = 0) -> tuple[Column, int]:
    """The number of a vector's cell, from ``first``, and the next free number.

    Cuts halve the ``drawn`` vectors along their widest dimension until at most ``rows`` are left.
    """
    widest = int(np.argmax(np.ptp(drawn, axis=0))) if len(drawn) else 0
    values = np.sort(drawn[:, widest])
    if len(drawn) <= max(rows, 1) or values[0] == values[-1]:
        return F.lit(first), first + 1
    cut = values[(len(values) - 1) // 2]
    cut = cut if cut < values[-1] else values[values < cut][-1]
    low = drawn[:, widest] <= cut
    below, following = _cells(vector, drawn[low], rows, first)
    above, following = _cells(vector, drawn[~low], rows, following)
    return F.when(F.get(vector, widest) <= float(cut), below).otherwise(above), following


def _excluded(left: pa.Array, right: pa.Array):
    """A function that tells for left rows and right columns which pairs are excluded.

    Those are the pairs of equal values or, where ``left`` holds lists, of a value in the list.
    """
    if not pa.types.is_list(left.type) and not pa.types.is_large_list(left.type):
        lx, rx = left.to_numpy(zero_copy_only=False), right.to_numpy(zero_copy_only=False)
        if lx.dtype == object or rx.dtype == object:
            values = pa.concat_arrays([left.cast(pa.string()), right.cast(pa.string())])
            codes = values.dictionary_encode(null_encoding="encode").indices.to_numpy()
            lx, rx = codes[: len(lx)], codes[len(lx):]
        return lambda rows, columns: lx[rows] == rx[columns]
    listed = left.flatten().cast(right.type)
    codes = pa.concat_arrays([right, listed]).dictionary_encode(null_encoding="encode").indices.to_numpy().astype(np.int64)
    rx, listed = codes[: len(right)], codes[len(right):]
    n = rx.max(initial=0) + 1
    row = np.repeat(np.arange(len(left)), pc.fill_null(pc.list_value_length(left), 0).to_numpy(zero_copy_only=False))
    pairs = np.append(np.sort((row * n + listed)[listed < n]), -1)

    def excluded(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        wanted = rows * n + rx[columns]
        return pairs[np.searchsorted(pairs[:-1], wanted)] == wanted
    return excluded


def _exact_rescore(lm, rm, rows, cols, metric, decimals, rank_on_sqrt):
    """Exact float64 scores and keys for candidate pairs (rows[i], cols[i])."""
    a, b = lm[rows], rm[cols]
    if metric == "dot":
        score = np.einsum("ij,ij->i", a, b)
        key = -np.round(score, decimals) + 0.0
    else:
        d = a - b
        score = np.zeros(len(rows))
        for j in range(a.shape[1]):
            score += d[:, j] * d[:, j]
        key = np.round(np.sqrt(score) if rank_on_sqrt else score, decimals) + 0.0
    return score, np.where(np.isnan(key), np.inf, key)


def _rerank(rows, cols, key, limit):
    order = np.lexsort((cols, key, rows))
    rows, cols = rows[order], cols[order]
    starts = np.searchsorted(rows, rows, side="left")
    rank = np.arange(len(rows)) - starts + 1
    keep = rank <= limit[rows]
    return order[keep], rank[keep]


def top_k_pairs(left: DataFrame, right: DataFrame, *, left_keys: Sequence[str],
                right_keys: Sequence[str], left_vec: str, right_vec: str, dim: int,
                metric: str = "dot", k: int | None = 10, k_col: str | None = None,
                decimals: int = 12, rank_on_sqrt: bool = False,
                exclude: tuple[str, str] | None = None, block_rows: int | None = None,
                broadcast_bytes: int = 128 * 1024 * 1024, dtype: str = "float64",
                pool: tuple[int, int, int] | None = None, shortlist: int | None = None,
                first: int | None = None) -> DataFrame:
    """For every left row, the best ``k`` right rows.

    ``metric='dot'`` ranks by dot product, highest first; ``metric='sqdist'`` by squared
    Euclidean distance, smallest first (``rank_on_sqrt`` compares rounded distances instead of
    rounded squared distances). ``k=None`` ranks every right row, of which ``first`` may ask for
    the first ranks only; ``k_col`` names a left column holding a per-row k. ``exclude=(left_col, right_col)``
    drops pairs whose values are equal; a left column of arrays drops the pairs whose right value is in the array.

    Approximate screening: with ``dtype='float32'`` and/or ``pool=(height, width, cell)``
    (sum-pooling row-major images into ``cell x cell`` blocks) the kernel first shortlists
    ``shortlist`` candidates per left row on the cheaper representation, then scores only
    those exactly in double precision and keeps the best ``k``. Reported scores are always
    exact; only the membership of the list is approximate.

    Returns ``left_keys + right_keys + [score, sort_key, rank]`` where ``score`` is the
    unrounded dot product or squared distance and ``sort_key`` the rounded value ranked on.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    left_keys, right_keys = list(left_keys), list(right_keys)
    clash = set(left_keys) & set(right_keys)
    if clash:
        raise ValueError(f"left and right key names must differ: {sorted(clash)}")
    screening = dtype != "float64" or pool is not None
    if screening and (k is None or k_col is not None):
        raise ValueError("approximate screening needs a fixed k")
    shortlist = max(shortlist or 0, k or 0) if screening else None
    spark = left.sparkSession
    parallelism = spark.sparkContext.defaultParallelism

    lcols = left_keys + ([k_col] if k_col else []) + ([exclude[0]] if exclude and exclude[0] not in left_keys else [])
    rcols = right_keys + ([exclude[1]] if exclude and exclude[1] not in right_keys else [])
    # Both inputs are materialised once in the shared checkpoint folder: they are sized,
    # then packed, and this keeps their (often expensive) lineage from running twice.
    checkpoint_root(spark)
    lsel = left.select(*lcols, F.col(left_vec).cast("array<double>").alias("_vec")).checkpoint(eager=True)
    rsel = right.select(*rcols, F.col(right_vec).cast("array<double>").alias("_vec")).checkpoint(eager=True)

    n_left, n_right = lsel.count(), rsel.count()
    out_fields = ([lsel.schema[c] for c in left_keys] + [rsel.schema[c] for c in right_keys] + [
        T.StructField("score", T.DoubleType()), T.StructField("sort_key", T.DoubleType()),
        T.StructField("rank", T.IntegerType())])
    out_schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in out_fields])
    if n_left == 0 or n_right == 0:
        return spark.createDataFrame([], out_schema)

    row_bytes = 8 * dim + 48
    if block_rows is None:
        block_rows = max(256, BLOCK_BYTES // row_bytes)
    left_bytes, right_bytes = n_left * row_bytes, n_right * row_bytes
    # Stream the larger side and broadcast the other when its size is under the limit; the
    # streamed side is cut into enough blocks to keep every core busy. When neither side fits,
    # block pairs come from a cartesian product of the two block tables.
    right_fits, left_fits = right_bytes <= broadcast_bytes, left_bytes <= broadcast_bytes
    stream_left = right_fits and (4 * n_left >= n_right or not left_fits)
    complete = k is None and k_col is None
    if not right_fits and not left_fits or complete and right_fits:
        stream_left = True
    broadcast_other = right_fits if stream_left else left_fits
    min_rows = 64

    def n_blocks(n: int, streamed: bool) -> int:
        base = math.ceil(n / block_rows)
        if streamed and broadcast_other:
            base = max(base, min(math.ceil(n / min_rows), 4 * parallelism))
        return max(1, base)

    n_lb, n_rb = n_blocks(n_left, stream_left), n_blocks(n_right, not stream_left)

    lpack = (lsel.groupBy((F.pmod(F.xxhash64(*left_keys), F.lit(n_lb))).alias("_lb"))
             .agg(F.collect_list(F.struct(*lcols, "_vec")).alias("_l")))
    right_block = F.pmod(F.xxhash64(*right_keys), F.lit(n_rb)).alias("_rb")
    rpack = (rsel.groupBy(right_block)
             .agg(F.collect_list(F.struct(*rcols, "_vec")).alias("_r")))
    lpack = lpack.select("_lb", *[F.col(f"_l.{c}").alias(f"l__{c}") for c in lcols + ["_vec"]])
    rpack = rpack.select("_rb", *[F.col(f"_r.{c}").alias(f"r__{c}") for c in rcols + ["_vec"]])
    if broadcast_other and stream_left:
        pairs = lpack.repartition(min(n_lb, 4 * parallelism), "_lb").crossJoin(F.broadcast(rpack))
    elif broadcast_other:
        pairs = F.broadcast(lpack).crossJoin(rpack.repartition(min(n_rb, 4 * parallelism), "_rb"))
    else:
        pairs = lpack.crossJoin(rpack)

    together = complete and broadcast_other and stream_left and n_rb > 1
    n_right_blocks = rsel.select(right_block).distinct().count() if together else n_rb  # some may be empty
    boxed = not complete and pool is None and dim <= BOXED_DIMS

    def in_key_order(parts: list[dict]) -> dict:
        """Right rows of several blocks, sorted by key, so that a row's position is its tie order."""
        rows = pa.table({c: pa.chunked_array([part[c] for part in parts]) for c in parts[0]})
        rows = rows.take(pc.sort_indices(rows, [(c, "ascending") for c in right_keys], null_placement="at_start"))
        return {c: pa.concat_arrays(rows[c].chunks) for c in rows.column_names}

    def block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, dict]]:
        """Columns of a left and a right block; of all right blocks ``together`` in a full ranking."""
        waiting: dict[int, list[dict]] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                left_side, right_side = ({name[3:]: column[i].values for name, column in zip(batch.schema.names, batch.columns)
                                          if name.startswith(side)} for side in ("l__", "r__"))
                parts = waiting.setdefault(batch["_lb"][i].as_py(), [])
                parts.append(right_side)
                if not together or len(parts) == n_right_blocks:
                    del waiting[batch["_lb"][i].as_py()]
                    yield left_side, in_key_order(parts)
        if waiting:
            raise RuntimeError("a left block did not meet every right block in one task")

    def search(left_side: dict, right_side: dict, reach: np.ndarray | None = None) -> Iterator[tuple]:
        """Rows, columns, ranks, scores and keys of the best pairs of two blocks, by groups of left rows."""
        lm, rm = _vector_matrix(left_side["_vec"], dim), _vector_matrix(right_side["_vec"], dim)
        ls, rs = (_pool(lm, *pool), _pool(rm, *pool)) if pool else (lm, rm)
        excluded = _excluded(left_side[exclude[0]], right_side[exclude[1]]) if exclude else None
        limits = np.full(len(lm), len(rm) if k is None else k)
        if k_col:
            limits = left_side[k_col].to_numpy(zero_copy_only=False)
            limits = np.nan_to_num(limits.astype(np.float64), nan=0).astype(np.int64)

        def scored(rows: np.ndarray, columns: np.ndarray, a: np.ndarray = lm, b: np.ndarray = rm, dtype: str = "float64"):
            with np.errstate(invalid="ignore", over="ignore"):
                score = _scores(a[rows], b[columns], metric, dtype)
                key = -score if metric == "dot" else np.sqrt(score) if rank_on_sqrt else score
                key = np.round(key, decimals) + 0.0
            key[np.isnan(key)] = np.inf
            if excluded:
                key[excluded(rows[:, None], columns[None, :])] = np.nan
            return score, key

        def ranked(rows: np.ndarray, columns: np.ndarray):
            score, key = scored(rows, columns, ls, rs, dtype)
            if not screening:
                at, to, rank = _rank_block(key, limits[rows] if k_col else None, k)
                return rows[at], columns[to], rank, score[at, to], key[at, to]
            at, to, _ = _rank_block(key, None, shortlist)
            with np.errstate(invalid="ignore", over="ignore"):
                score, key = _exact_rescore(lm[rows], rm[columns], at, to, metric, decimals, rank_on_sqrt)
            keep, rank = _rerank(at, to, key, np.full(len(rows), k))
            return rows[at[keep]], columns[to[keep]], rank, score[keep], key[keep]

        def ranked_within(rows: np.ndarray, columns: np.ndarray):
            """Like ``ranked``, but only pairs within ``reach`` are rounded and sorted."""
            score = _scores(lm[rows], rm[columns], metric)
            key = -score if metric == "dot" else np.sqrt(score) if rank_on_sqrt else score
            at, to = np.nonzero(key <= reach[rows][:, None] + room)
            if excluded:
                keep = ~excluded(rows[at], columns[to])
                at, to = at[keep], to[keep]
            key = np.round(key[at, to], decimals) + 0.0
            keep, rank = _rerank(at, to, key, limits[rows])
            at, to = at[keep], to[keep]
            return rows[at], columns[to], rank, score[at, to], key[keep]

        groups = [(np.arange(len(lm)), np.arange(len(rm)))]
        reach = np.full(len(lm), np.inf) if reach is None else reach
        room = _room(lm, rm, decimals)
        if boxed and len(rm) > BOX_ROWS:
            groups = _within_reach(lm, rm, limits, lambda rows, columns: scored(rows, columns)[1], metric, decimals, rank_on_sqrt, reach)
        for rows, columns in groups:
            step = max(1, RANKED_CELLS // max(len(columns), 1))
            for start in range(0, len(rows), step):
                some = rows[start:start + step]
                quick = not screening and np.isfinite(reach[some]).all() and np.isfinite(lm[some]).all()
                yield (ranked_within if quick else ranked)(some, columns)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left_side, right_side in block_pairs(batches):
            found, n_found = [], 0
            for values in search(left_side, right_side):
                found.append(tuple(column[values[2] <= first] for column in values) if first else values)
                n_found += len(found[-1][0])
                if n_found > RANKED_CELLS // 4:
                    yield listed(left_side, right_side, found)
                    found, n_found = [], 0
            if n_found:
                yield listed(left_side, right_side, found)

    def cell_kernel(blocks: np.ndarray, bounds: _Boxes | None):
        """Search left rows in one cell; ``_open`` names the other ``blocks`` that can hold better rows."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    left_side, right_side = ({name[3:]: column[i].values for name, column in zip(batch.schema.names, batch.columns)
                                              if name.startswith(side)} for side in ("l__", "r__"))
                    right_side = in_key_order([right_side])
                    reach = left_side["_reach"].to_numpy(zero_copy_only=False).copy()
                    n = len(reach)
                    rows, columns, rank, score, key = (np.concatenate(values) for values in zip(*search(left_side, right_side, reach)))
                    full = rank == k
                    reach[rows[full]] = np.minimum(reach[rows[full]], key[full])
                    order = np.lexsort((rank, rows))
                    ends = np.append(0, np.cumsum(np.bincount(rows, minlength=n))).astype(np.int32)
                    found = [right_side[c].take(pa.array(columns[order])) for c in right_keys]
                    found += [pa.array(score[order], pa.float64(), mask=np.isnan(score[order])), pa.array(key[order], pa.float64(), mask=key[order] == np.inf)]
                    found = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(found, names=right_keys + ["score", "sort_key"]))
                    to, n_open = np.zeros(0, np.int32), np.zeros(n, np.int64)
                    if bounds is not None:
                        lm = _vector_matrix(left_side["_vec"], dim)
                        room = _room(lm, np.concatenate([bounds.low, bounds.high]), decimals)
                        reached = []
                        for start in range(0, n, 1 + RANKED_CELLS // len(blocks)):
                            some = slice(start, start + 1 + RANKED_CELLS // len(blocks))
                            with np.errstate(invalid="ignore", over="ignore"):
                                near = (bounds.least_key(lm[some], metric, rank_on_sqrt) <= reach[some, None] + room) | np.isinf(reach[some, None])
                            near[:, blocks == batch["_rb"][i].as_py()] = False
                            n_open[some] = near.sum(axis=1)
                            reached.append(blocks[np.nonzero(near)[1]])
                        to = np.concatenate(reached)
                    # What is needed to search on is kept only where the search goes on.
                    going_on = pa.array(np.arange(n), mask=n_open == 0)
                    arrays = [left_side[c] if c in left_keys + ["_row"] else left_side[c].take(going_on) for c in carried]
                    out = pa.record_batch([*arrays, pa.array(reach), found, pa.ListArray.from_arrays(
                        pa.array(np.append(0, np.cumsum(n_open)).astype(np.int32)), pa.array(to.astype(np.int32)))], [*carried, "_reach", "_found", "_open"])
                    for start in range(0, n, 10_000):
                        yield out.slice(start, 10_000)
        return run

    def cell_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The block, bounds, radius and norm of every packed block; a block without real vectors is far from all."""
        for batch in batches:
            for i in range(batch.num_rows):
                m = _vector_matrix(batch["r___vec"][i].values, dim)
                m = m[np.isfinite(m).all(axis=1)]
                box = _Boxes.around(m, [np.arange(len(m))]) if len(m) else None
                values = np.concatenate([box.low[0], box.high[0], box.radius, box.norm]) if box else np.full(2 * dim + 2, np.nan)
                yield pa.record_batch([batch["_rb"].slice(i, 1), pa.array([values])], ["_rb", "bounds"])

    carried = [*lcols, "_row", "_vec"]

    def by_cells() -> DataFrame:
        cell_rows = min(block_rows, CELL_ROWS)
        rows = rsel
        if not exclude or not isinstance(lsel.schema[exclude[0]].dataType, T.ArrayType):
            # Of equal vectors only the first by key can be among the best.
            nth = lambda *columns: F.row_number().over(Window.partitionBy(*columns).orderBy(*right_keys))
            if exclude:
                rows = rows.withColumn("_nth", nth("_vec", exclude[1])).where(F.col("_nth") <= k)
            rows = rows.withColumn("_nth", nth("_vec")).where(F.col("_nth") <= (2 * k if exclude else k)).drop("_nth").checkpoint()
        n_rows = rows.count()
        drawn = rows.where(F.pmod(F.xxhash64(*right_keys), F.lit(math.ceil(n_rows / CUT_ROWS))) == 0).select("_vec").limit(2 * CUT_ROWS)
        drawn = _vector_matrix(pa.concat_arrays([pa.array([], pa.list_(pa.float64())), *(c.cast(pa.list_(pa.float64())) for c in drawn.toArrow()["_vec"].chunks)]), dim)
        drawn = drawn[np.isfinite(drawn).all(axis=1)]
        vector, norm = F.col("_vec"), np.sqrt((drawn * drawn).sum(axis=1))
        by_length = metric == "dot" and len(drawn) > 0 and np.quantile(norm, 0.1) < 0.9 * np.quantile(norm, 0.9)
        if by_length:
            vector, drawn = F.array(F.sqrt(sum((F.get("_vec", i) * F.get("_vec", i) for i in range(dim)), F.lit(0.0)))), norm[:, None]
        cell, n_cells = _cells(vector, drawn, len(drawn) * cell_rows // n_rows)
        sizes = {row["_cell"]: row["count"] for row in rows.groupBy(cell.alias("_cell")).count().collect()}
        parts = [max(1, math.ceil(sizes.get(c, 0) / (2 * cell_rows))) for c in range(n_cells)]
        starts = [sum(parts[:c]) for c in range(n_cells)]
        block = F.get(F.lit(starts), cell) + F.pmod(F.xxhash64(*right_keys), F.get(F.lit(parts), cell)).cast("int")
        packed = rows.groupBy(block.alias("_rb")).agg(F.collect_list(F.struct(*rcols, "_vec")).alias("_r"))
        packed = packed.select("_rb", *[F.col(f"_r.{c}").alias(f"r__{c}") for c in rcols + ["_vec"]]).checkpoint()
        found = sorted(packed.mapInArrow(cell_bounds, "_rb int, bounds array<double>").collect())
        blocks, bounds = np.array([row["_rb"] for row in found]), np.array([row["bounds"] for row in found], dtype=float)
        bounds = _Boxes(bounds[:, :dim], bounds[:, dim:2 * dim], bounds[:, -2], bounds[:, -1])
        if by_length:
            home = F.lit(int(blocks[np.nanargmax(bounds.norm)]))
        else:
            home = F.get(F.lit([int(blocks[min(np.searchsorted(blocks, start), len(blocks) - 1)]) for start in starts]), cell)
        left_rows = min(cell_rows, max(min_rows, math.ceil(n_left / (4 * parallelism))), max(min_rows, RANKED_CELLS // k))
        kinds = {f.name: f.dataType for f in lsel.schema.fields} | {"_row": T.LongType(), "_reach": T.DoubleType(), "_open": T.ArrayType(T.IntegerType())}
        kinds["_found"] = T.ArrayType(T.StructType([T.StructField(f.name, f.dataType) for f in out_fields[len(left_keys):-1]]))
        near_schema = T.StructType([T.StructField(c, kinds[c]) for c in [*carried, "_reach", "_found", "_open"]])

        def searched(left: DataFrame, bounds: _Boxes | None) -> DataFrame:
            """Every left row searched in its block ``_rb``; many rows of one block are dealt to several tasks."""
            counts = {row["_rb"]: row["count"] for row in left.groupBy("_rb").count().collect()}
            shares = [math.ceil(counts.get(b, 0) / left_rows) for b in range(int(blocks[-1]) + 1)]
            share = F.get(F.lit(shares), F.col("_rb"))
            deal = lambda df: df.repartition(max(1, sum(shares)), "_rb", "_share")
            left = deal(left.withColumn("_share", F.pmod(F.xxhash64("_row"), share).cast("int")))
            left = left.groupBy("_rb", "_share").agg(F.collect_list(F.struct(*carried, "_reach")).alias("_l"))
            left = left.select("_rb", "_share", *[F.col(f"_l.{c}").alias(f"l__{c}") for c in [*carried, "_reach"]])
            right = deal(packed.where(share > 0).withColumn("_share", F.explode(F.sequence(F.lit(0), share - 1))))
            return left.join(right, ["_rb", "_share"]).mapInArrow(cell_kernel(blocks, bounds), near_schema)

        left = lsel.withColumn("_row", F.monotonically_increasing_id()).withColumn("_reach", F.lit(math.inf)).withColumn("_rb", home)
        near = searched(left, bounds).checkpoint()
        lists = lambda df: df.select("_row", *left_keys, F.posexplode("_found")).select("_row", *left_keys, "col.*", (F.col("pos") + 1).alias("rank"))
        going_on = near.where(F.size("_open") > 0)
        more = searched(going_on.select(*carried, "_reach", F.explode("_open").alias("_rb")), None)
        order = Window.partitionBy("_row").orderBy(F.col("sort_key").asc_nulls_last(), *[F.col(c).asc() for c in right_keys])
        merged = lists(going_on).unionByName(lists(more)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        return lists(near.where(F.size("_open") == 0)).unionByName(merged)

    def listed(left_side: dict, right_side: dict, found: list[tuple]) -> pa.RecordBatch:
        rows, columns, rank, score, key = (np.concatenate(values) for values in zip(*found))
        arrays = [left_side[c].take(pa.array(rows)) for c in left_keys] + [right_side[c].take(pa.array(columns)) for c in right_keys]
        arrays += [pa.array(score, type=pa.float64(), mask=np.isnan(score)), pa.array(key, type=pa.float64(), mask=key == np.inf),
                   pa.array(rank.astype(np.int32), type=pa.int32())]
        return pa.RecordBatch.from_arrays(arrays, names=out_schema.fieldNames())

    if boxed and not k_col and n_right > block_rows:
        return by_cells().select(*out_schema.fieldNames())
    local = pairs.mapInArrow(kernel, out_schema)
    if n_rb == 1 or together:
        return local
    w = Window.partitionBy(*left_keys).orderBy(
        F.col("sort_key").asc_nulls_last(), *[F.col(c).asc() for c in right_keys])
    merged = local.withColumn("rank", F.row_number().over(w))
    if k_col:
        limits = left.select(*left_keys, F.col(k_col).alias("_k"))
        merged = merged.join(limits, left_keys).filter(F.col("rank") <= F.col("_k")).drop("_k")
    elif k is not None or first:
        merged = merged.filter(F.col("rank") <= (k or first))
    return merged.select(*out_schema.fieldNames())
