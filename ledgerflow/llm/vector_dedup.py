"""Group near-duplicate vectors by lattice hashing.

Random projections bring a vector down to eight dimensions, where the E8 lattice
packs points most densely; the nearest lattice point names the vector's cell.
Every table has its own projections.  A vector is stored in its own cell and
also shown to the neighbouring cells it lies almost as close to.  Vectors that
meet in a cell are compared by their exact cosine.

Copies of a vector are one node with a count, so a large group of copies costs
one comparison.  A crowded cell is split into parts, and every two parts meet in
a task of their own.  A pair that meets several times counts only at the first
meeting, which both vectors' cells tell, so no list of pairs is ever collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_text import mix
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.storage import written
from ledgerflow.llm.vectors import vector_matrix
from ledgerflow.operators.joins import lookup

MIN_COSINE = 0.9
TABLES = 2
# Lattice units per unit of distance along each projection; finer cells are smaller and miss more.
FINENESS = 0.375
# A cell is shown a vector whose squared distance exceeds that to its own cell by no more than this.
REACH = 0.2
PART_SIZE = 1 << 15
COMPARED_AT_ONCE = 2048
SEED = 8


@lru_cache(maxsize=1)
def shortest_vectors() -> np.ndarray:
    """Steps to the 240 nearest neighbours of an E8 lattice point: two components
    of one, or eight halves with an even number of minus signs."""
    steps = []
    for places in combinations(range(8), 2):
        for signs in product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[list(places)] = signs
            steps.append(step)
    steps += [np.array(half) for half in product((0.5, -0.5), repeat=8) if half.count(-0.5) % 2 == 0]
    return np.array(steps)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum."""
    whole = np.rint(points)
    rest = points - whole
    odd = np.flatnonzero(whole.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    whole[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return whole


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each point of eight dimensions."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


@lru_cache(maxsize=4)
def _directions(width: int, fineness: float, tables: int) -> np.ndarray:
    """The projections of each table; those of shorter vectors are the first rows of those of longer ones."""
    return np.random.default_rng(SEED).normal(0, fineness, size=(width, tables, 8)).transpose(1, 0, 2)


def _unit(matrix: np.ndarray) -> np.ndarray:
    """Vectors of length one; NaN for those without a direction."""
    with np.errstate(all="ignore"):
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def locate(units: np.ndarray, table: int, fineness: float, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """The lattice cell of each unit vector, and where in the cell it lies."""
    points = units @ _directions(units.shape[1], fineness, tables)[table]
    cells = nearest_lattice_points(points)
    return cells, points - cells


def _cell_names(cells: np.ndarray) -> np.ndarray:
    """A 64-bit name per cell; cells that share one are only compared in vain."""
    name = np.zeros(len(cells), dtype=np.uint64)
    for column in np.rint(2 * cells).astype(np.int64).T:
        name = mix(name + column.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    return name.view(np.int64)


def _shown(rest: np.ndarray, step: np.ndarray, reach: float) -> np.ndarray:
    """Whether vectors lying at ``rest`` in their cells are shown to the cells ``step`` away."""
    near = np.abs((step * step).sum(axis=1) - 2) < 0.1
    return near & (2 - 2 * (rest * step).sum(axis=1) <= reach)


def _digests(matrix: np.ndarray) -> np.ndarray:
    """A 64-bit name per vector, equal for equal vectors, whether or not they end in zeros."""
    place = mix(np.arange(1, matrix.shape[1] + 1, dtype=np.uint64))
    parts = np.where(matrix == 0, np.uint64(0), mix(np.ascontiguousarray(matrix).view(np.uint64) ^ place))
    return mix(parts.sum(axis=1, dtype=np.uint64)).view(np.int64)


def _name_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's id and the name of its vector; none for vectors without a direction."""
    for batch in batches:
        matrix = vector_matrix(batch.column(1))
        usable = np.isfinite(_unit(matrix)).all(axis=1)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_digests(matrix), mask=~usable)], names=["id", "node"])


def _deal(tables: int, fineness: float, reach: float, with_vectors: bool):
    """Rows of each table's cells: those stored there and those shown to it.

    Copies within a batch become one row.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = vector_matrix(batch.column(0))
            units = _unit(matrix)
            usable = np.flatnonzero(np.isfinite(units).all(axis=1))
            node, first, copies = np.unique(_digests(matrix[usable]), return_index=True, return_counts=True)
            vectors = batch.column(0).take(pa.array(usable[first]))
            for table in range(tables):
                cells, rest = locate(units[usable[first]], table, fineness, tables)
                row, step = np.nonzero(2 - 2 * (rest @ shortest_vectors().T) <= reach)
                cell = _cell_names(np.concatenate([cells, cells[row] + shortest_vectors()[step]]))
                row = np.concatenate([np.arange(len(node)), row])
                stored = np.arange(len(row)) < len(node)
                columns = [pa.array(np.full(len(row), table, dtype=np.int32)), pa.array(cell), pa.array(node[row])]
                names = ["table", "cell", "node"]
                if with_vectors:
                    columns += [pa.array(stored), pa.array(copies[row]), vectors.take(pa.array(row))]
                    names += ["stored", "copies", "vector"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return deal


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked places the same root, the smallest place linked to them."""
    while len(a):
        low = np.minimum(root[a], root[b])
        for side in (a, b):
            np.minimum.at(root, root[side], low)
        while (root[root] != root).any():
            root[:] = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]


class Cell:
    """The vectors that meet in one cell, or in two parts of a crowded one."""

    def __init__(self, rows: pa.Table, tables: int, fineness: float, reach: float, min_cosine: float):
        node = rows.column("node").to_numpy()
        self.node, first, inverse = np.unique(node, return_index=True, return_inverse=True)
        self.copies = np.bincount(inverse, weights=rows.column("copies").to_numpy()).astype(np.int64)
        first = pa.array(first)
        self.stored = rows.column("stored").take(first).to_numpy()
        self.part = rows.column("own").take(first).to_numpy()
        self.units = _unit(vector_matrix(rows.column("vector").take(first)))
        self.table = rows.column("table")[0].as_py()
        self.within_part = rows.column("two_parts")[0].as_py() % (rows.column("parts")[0].as_py() + 1) == 0
        self.places = [locate(self.units, table, fineness, tables) for table in range(self.table + 1)]
        self.reach, self.min_cosine = reach, min_cosine

    def _first_meeting(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether pairs of a stored vector ``a`` and any vector ``b`` meet here and nowhere before."""
        first = np.ones(len(a), dtype=bool)
        for table, (cells, rest) in enumerate(self.places):
            step = cells[b] - cells[a]
            same = ~step.any(axis=1)
            a_shown, b_shown = _shown(rest[a], step, self.reach), _shown(rest[b], -step, self.reach)
            if table < self.table:
                first &= ~(same | a_shown | b_shown)
            else:  # if each is shown to the other's cell, the cell of the smaller one counts
                first &= np.where(self.stored[b], same & (a < b), b_shown & (~a_shown | (a < b)))
        return first

    def compare(self) -> tuple[np.ndarray, np.ndarray]:
        """How many vectors each node is linked to here, and a linked node that ties it to its group."""
        links = np.zeros(len(self.node), dtype=np.int64)
        root = np.arange(len(self.node))
        if self.table == 0 and self.within_part:
            links += np.where(self.stored, self.copies - 1, 0)
        narrow = self.units.astype(np.float32)
        stored = np.flatnonzero(self.stored)
        for i in range(0, len(stored), COMPARED_AT_ONCE):
            some = stored[i : i + COMPARED_AT_ONCE]
            for j in range(0, len(self.node), COMPARED_AT_ONCE):
                a, b = np.nonzero(narrow[some] @ narrow[j : j + COMPARED_AT_ONCE].T >= self.min_cosine - 1e-4)
                a, b = some[a], j + b
                meet = (a != b) & ((self.part[a] == self.part[b]) == self.within_part)
                a, b = a[meet], b[meet]
                for k in range(0, len(a), 1 << 18):  # bounds the vectors held for exact checks
                    c, d = a[k : k + (1 << 18)], b[k : k + (1 << 18)]
                    linked = np.einsum("ij,ij->i", self.units[c], self.units[d]) >= self.min_cosine
                    c, d = c[linked], d[linked]
                    new = self._first_meeting(c, d)
                    c, d = c[new], d[new]
                    links += np.bincount(c, self.copies[d], len(links)).astype(np.int64)
                    links += np.bincount(d, self.copies[c], len(links)).astype(np.int64)
                    _join_roots(root, c, d)
        return links, self.node[root]


def _compare_cells(tables: int, fineness: float, reach: float, min_cosine: float):
    """Link counts and links of the nodes of each cell; rows arrive sorted by cell."""
    keys = ["table", "cell", "two_parts"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            cell = Cell(pa.Table.from_batches(rows), tables, fineness, reach, min_cosine)
            links, root = cell.compare()
            found = np.flatnonzero(links)
            return pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (cell.node, links, root)], names=["node", "links", "root"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.stack([batch.column(name).to_numpy() for name in keys])
            cuts = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for begin, end in zip(cuts, cuts[1:]):
                part = batch.slice(begin, end - begin)
                if held and any(held[0].column(name)[0] != part.column(name)[0] for name in keys):
                    yield result(held)
                    held = []
                held.append(part)
        if held:
            yield result(held)

    return compare


def group_near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = MIN_COSINE,
    tables: int = TABLES,
    fineness: float = FINENESS,
    reach: float = REACH,
) -> DataFrame:
    """Each vector's number of near duplicates and its group.

    Two vectors are linked when they meet in a cell and their cosine, in double
    precision, is at least ``min_cosine``.  With the given settings more than nine
    of ten pairs at a cosine of exactly 0.9 meet, and nearly all closer ones.
    Collections of many millions of vectors need finer cells and more tables.

    Returns per row ``id``, ``n_links`` (other vectors linked directly, copies
    included), ``component_id`` (the smallest id reachable by links) and ``kept``
    (whether that is the row's own id).  Vectors that are NULL, empty or zero, or
    hold NULL or non-finite components, link with nothing.  Rows with a NULL id are
    never the smallest.  Shorter vectors end in zeros.
    """
    rows = vectors.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
    named = written(rows.mapInArrow(_name_vectors, "id bigint, node bigint"), "vectors")

    # Cells crowded enough to split: at most one for every PART_SIZE rows dealt.
    schema = "table int, cell bigint, node bigint"
    only_vectors = rows.select("vector")
    counts = only_vectors.mapInArrow(_deal(tables, fineness, reach, False), schema).groupBy("table", "cell").count()
    crowded = counts.filter(F.col("count") > PART_SIZE)
    crowded = written(crowded.select("table", "cell", F.ceil(F.col("count") / PART_SIZE).cast("int").alias("parts")), "cells")
    schema += f", stored boolean, copies bigint, vector {rows.schema['vector'].dataType.simpleString()}"
    dealt = only_vectors.mapInArrow(_deal(tables, fineness, reach, True), schema)
    dealt = dealt.join(F.broadcast(crowded), ["table", "cell"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod("node", "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    two_parts = F.least("own", "other") * F.col("parts") + F.greatest("own", "other")
    keys = ["table", "cell", "two_parts"]
    dealt = dealt.withColumn("two_parts", two_parts).drop("other")
    met = dealt.repartition(*keys).sortWithinPartitions(*keys)
    met = met.mapInArrow(_compare_cells(tables, fineness, reach, min_cosine), "node bigint, links bigint, root bigint")
    met = written(met, "links")

    roots = connected_components(met.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = met.groupBy("node").agg(F.sum("links").alias("n_links"))
    grouped = counted.join(roots, "node", "left").select("node", "n_links", F.coalesce("root", "node").alias("root"))
    # The smallest id of each node that has links, then of each group.
    first = named.filter("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("first_id"))
    grouped = written(grouped.join(first, "node"), "groups")
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    grouped = grouped.join(smallest, "root").select(F.col("node").alias("linked"), "n_links", "component_id")
    result = lookup(named, grouped, "node", "linked")
    component = F.when(F.col("linked").isNull(), F.col("id")).otherwise(F.col("component_id"))
    result = result.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)))
