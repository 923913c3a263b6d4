"""Exact grid-based 2D DBSCAN that avoids pairwise point comparisons in dense regions.

Grid cells are small enough that all points in a cell are neighbours (Gan and Tao, SIGMOD 2015).
A cell with at least ``min_points`` points is *dense*: all its points are core points, and a
constant-size bounding box record represents them regardless of their number. Neighbours are counted
only for locations in the remaining *sparse* cells. These hold few points each, so the number of
comparisons per point is bounded. Clusters are the connected components of the resulting cell graph.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from holdfast.functions.sql import array, case_when, literal, quote
from holdfast.operators.components import connected_components
from holdfast.operators.frames import union_by_name, derive, project, summarize
from holdfast.operators.joins import join_lookup
from holdfast.scratch import checkpoint
from holdfast.session import run_concurrently

CLUSTER = "dbscan_cluster"
NOISE = -1
RADIUS = 0.8
MIN_POINTS = 25

# This makes a cell's diagonal 0.94 times the radius, and neighbours at most two cells apart.
_CELLS_PER_RADIUS = 1.5
# A cell's ID is column * _CELL_COLUMN_STRIDE + row, so neighbouring cells are at fixed offsets.
_CELL_COLUMN_STRIDE = 2**32
_NEIGHBOUR_OFFSETS = [
    column * _CELL_COLUMN_STRIDE + row
    for column, row in product(range(-2, 3), repeat=2)
]

# Boxes are split eight ways along each axis, down to the limit of double precision.
_SPLIT_FACTOR = 8
_MAX_SPLIT_LEVEL = 17

# Aggregate expression for a group's bounding box and the extreme point on each of its four sides.
_BOUNDING_BOX = (
    "struct(min(x) AS west, max(x) AS east, min(y) AS south, max(y) AS north, array("
    "struct(min(x) AS x, min_by(y, x) AS y), struct(max(x) AS x, max_by(y, x) AS y), "
    "struct(min_by(x, y) AS x, min(y) AS y), struct(max_by(x, y) AS x, max(y) AS y)) AS outermost)"
)


@dataclass(frozen=True)
class _Grid:
    """Grid index of materialized ``points`` (cell, x, y) and ``cells`` (cell, box, is_dense), with row counts."""

    radius: float
    min_points: int
    points: DataFrame
    cells: DataFrame
    cell_count: int
    sparse_points: int

    @classmethod
    def of(cls, points: DataFrame, radius: float, min_points: int) -> "_Grid":
        cells = checkpoint(
            summarize(
                points,
                ["cell"],
                size="count(*)",
                is_dense=f"count(*) >= {min_points}",
                box=_BOUNDING_BOX,
            )
        )
        counts = summarize(
            cells,
            cells="count(*)",
            sparse_points="coalesce(sum(IF(is_dense, 0, size)), 0)",
        )
        return cls(radius, min_points, points, cells, *counts.first())

    def is_near(self, dx: str, dy: str) -> str:
        return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy})) <= {literal(self.radius)}"


def dbscan(
    df: DataFrame, x: str, y: str, radius: float = RADIUS, min_points: int = MIN_POINTS
) -> DataFrame:
    """Add ``point_kind`` and ``dbscan_cluster`` to rows with finite coordinates.

    A core point has at least ``min_points`` points within the radius, including itself and duplicates.
    A border point is a non-core neighbour of a core point. All other points are noise, with cluster -1.
    Clusters are numbered from 0. The result is independent of row order and partitioning.
    """
    grid_col, grid_row = (
        f"bigint(int(floor({_to_cell_units(quote(axis), radius)})))" for axis in (x, y)
    )
    indexed_df = checkpoint(
        derive(df, _cell=f"{grid_col} * {_CELL_COLUMN_STRIDE} + {grid_row}")
    )
    grid = _Grid.of(
        project(indexed_df, cell="_cell", x=quote(x), y=quote(y)), radius, min_points
    )
    sparse_points, dense_pairs = run_concurrently(
        df.sparkSession,
        [lambda: _classify_sparse_points(grid), lambda: _find_dense_cell_pairs(grid)],
    )
    clusters = _cluster_core_cells(grid, sparse_points, dense_pairs)

    # If a cell contains a core point, all its points belong to that cell's cluster. Other border points
    # are assigned the cluster of the lowest-ID cell with a core point within their radius.
    cell_clusters = project(clusters, _cell="node", _of_cell="component")
    border_clusters = project(
        derive(sparse_points.filter("NOT is_core"), node="array_min(core_cells)").join(
            clusters, "node"
        ),
        **{x: "x", y: "y"},
        _of_border="component",
    )
    labelled_df = join_lookup(
        indexed_df, border_clusters, [x, y], grid.sparse_points, "left"
    )
    labelled_df = join_lookup(
        labelled_df, cell_clusters, ["_cell"], grid.cell_count, "left"
    )
    return project(
        labelled_df,
        *df.columns,
        point_kind=case_when(
            [("_of_border IS NOT NULL", "border"), ("_of_cell IS NOT NULL", "core")],
            "noise",
        ),
        **{CLUSTER: f"int(coalesce(_of_cell, _of_border, {NOISE}))"},
    )


def _to_cell_units(coordinate: str, radius: float) -> str:
    return f"{coordinate} / {literal(radius / _CELLS_PER_RADIUS)}"


def _classify_sparse_points(grid: _Grid) -> DataFrame:
    """Return the distinct non-noise points in sparse cells, with ``is_core`` and their neighbouring ``core_cells``."""
    neighbour_cell_expr = f"explode({array(f'cell + {literal(offset)}' for offset in _NEIGHBOUR_OFFSETS)})"
    # Most points are in the interior of dense regions, so filter them out before the shuffle.
    neighbour_cells = project(
        grid.cells.filter("NOT is_dense"), cell=neighbour_cell_expr
    )
    candidate_cells = project(grid.cells, "cell", "is_dense").join(
        neighbour_cells, "cell", "semi"
    )
    points = join_lookup(grid.points, candidate_cells, ["cell"], grid.cell_count)
    locations = summarize(points, ["cell", "is_dense", "x", "y"], copies="count(*)")
    query_points = project(
        locations.filter("NOT is_dense"),
        site_cell="cell",
        site_x="x",
        site_y="y",
        cell=neighbour_cell_expr,
    )
    candidate_pairs = join_lookup(
        locations, query_points, ["cell"], grid.sparse_points * len(_NEIGHBOUR_OFFSETS)
    )

    # Aggregate the neighbours in each dense cell to one count, which bounds the rows per query point.
    query_cols = ["site_cell", "site_x", "site_y"]
    neighbours = derive(
        candidate_pairs.filter(grid.is_near("x - site_x", "y - site_y")),
        x="IF(is_dense, 0, x)",
        y="IF(is_dense, 0, y)",
    )
    neighbours = summarize(
        neighbours, [*query_cols, "cell", "is_dense", "x", "y"], points="sum(copies)"
    )
    neighbours = checkpoint(
        derive(
            neighbours,
            is_core=f"sum(points) OVER (PARTITION BY site_x, site_y) >= {grid.min_points}",
        )
    )

    core_points = project(
        neighbours.filter("is_core"), x="site_x", y="site_y"
    ).distinct()
    core_neighbours = union_by_name(
        [
            neighbours.filter("is_dense"),
            neighbours.filter("NOT is_dense").join(core_points, ["x", "y"], "semi"),
        ]
    )
    classified_points = summarize(
        core_neighbours, [*query_cols, "is_core"], core_cells="collect_set(cell)"
    )
    return checkpoint(
        project(
            classified_points,
            "is_core",
            "core_cells",
            cell="site_cell",
            x="site_x",
            y="site_y",
        )
    )


def _find_dense_cell_pairs(grid: _Grid) -> DataFrame:
    """Pair each dense cell ``a`` with its higher-ID dense neighbours ``b`` (at most 12) and classify the pairs."""
    dense_cells = derive(grid.cells.filter("is_dense"), whole="array(0L, 0L)")
    forward_neighbours = array(
        f"cell + {offset}" for offset in _NEIGHBOUR_OFFSETS if offset > 0
    )
    left_cells = project(
        dense_cells,
        a="cell",
        a_box="box",
        a_part="whole",
        b=f"explode({forward_neighbours})",
    )
    return _classify_box_pairs(
        grid,
        left_cells.join(
            project(dense_cells, b="cell", b_box="box", b_part="whole"), "b"
        ),
    )


def _classify_box_pairs(grid: _Grid, pairs: DataFrame) -> DataFrame:
    """Drop box pairs farther apart than the radius. The rest are either confirmed as ``linked`` or unresolved."""
    dx = "greatest(a_box.west - b_box.east, b_box.west - a_box.east, 0)"
    dy = "greatest(a_box.south - b_box.north, b_box.south - a_box.north, 0)"
    is_linked = f"exists(a_box.outermost, p -> exists(b_box.outermost, q -> {grid.is_near('p.x - q.x', 'p.y - q.y')}))"
    return checkpoint(
        project(
            pairs.filter(grid.is_near(dx, dy)),
            "a",
            "a_part",
            "b",
            "b_part",
            linked=is_linked,
        )
    )


def _cluster_core_cells(
    grid: _Grid, sparse_points: DataFrame, dense_pairs: DataFrame
) -> DataFrame:
    """Return the ``component`` of each cell (``node``) that contains a core point."""
    edges = [
        project(grid.cells.filter("is_dense"), a="cell", b="cell"),
        project(
            sparse_points.filter("is_core"), a="cell", b="explode(core_cells)"
        ).distinct(),
        project(dense_pairs.filter("linked"), "a", "b"),
    ]
    components = connected_components(union_by_name(edges))

    # An unresolved pair only needs refining if its cells are in different components.
    unresolved_pairs = dense_pairs.filter("NOT linked")
    for side in ("a", "b"):
        unresolved_pairs = unresolved_pairs.join(
            project(components, **{side: "node", f"{side}_component": "component"}),
            side,
        )
    unresolved_pairs = checkpoint(unresolved_pairs.filter("a_component != b_component"))

    refined_edges = []
    for level in range(1, _MAX_SPLIT_LEVEL + 1):
        if unresolved_pairs.isEmpty():
            break
        refined_pairs = _classify_box_pairs(
            grid, _split_boxes(grid, unresolved_pairs, level)
        )
        refined_edges.append(
            project(refined_pairs.filter("linked"), "a", "b").distinct()
        )
        unresolved_pairs = refined_pairs.join(refined_edges[-1], ["a", "b"], "anti")
    return (
        connected_components(union_by_name([*edges, *refined_edges]))
        if refined_edges
        else components
    )


def _split_boxes(grid: _Grid, pairs: DataFrame, level: int) -> DataFrame:
    """Expand each pair of boxes into all pairs of their non-empty sub-boxes."""
    candidate_cells = project(pairs, cell="explode(array(a, b))").distinct()
    points = join_lookup(
        grid.points, candidate_cells, ["cell"], grid.cell_count, "semi"
    )
    cell_coords = (_to_cell_units(axis, grid.radius) for axis in "xy")
    sub_box_index = array(
        f"floor(({coord} - floor({coord})) * {_SPLIT_FACTOR**level})"
        for coord in cell_coords
    )
    boxes = summarize(
        derive(points, part=sub_box_index), ["cell", "part"], box=_BOUNDING_BOX
    )
    parent_index = f"array(part[0] div {_SPLIT_FACTOR}, part[1] div {_SPLIT_FACTOR})"
    for side in ("a", "b"):
        sub_boxes = project(
            boxes,
            "part",
            **{side: "cell", f"{side}_part": parent_index, f"{side}_box": "box"},
        )
        pairs = (
            pairs.join(sub_boxes, [side, f"{side}_part"])
            .drop(f"{side}_part")
            .withColumnRenamed("part", f"{side}_part")
        )
    return pairs
