"""Exact k-nearest-neighbour search over low-dimensional integer points, using a grid index.

The grid has cells of width 1, 2, 4 and so on. For each point, the smallest enclosing cell with
enough other points gives an upper bound on the search radius. The point is then joined only to the
cells that intersect this bounding ball, at the level whose cells are about as wide as the ball.
Dense and sparse regions thus get similar numbers of candidates, and all steps are equi-joins.

Each point is exploded into levels, cells and candidates, a fan-out that Spark's size estimates
miss. Rows are therefore repartitioned around these steps, and no join side is broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.operators.frames import aggregate, project
from chalkline.operators.joins import join_lookup
from chalkline.storage.scratch import settle

_POINT_KEYS = ["realm", "point"]
_CELL_KEYS = ["realm", "level", "cell"]
# Points sampled from each cell per requested neighbour. Affects the radius bound, never the result.
_NUM_WITNESSES = 8


def find_nearest_neighbours(
    df: DataFrame,
    group_expr: str,
    id_cols: Sequence[str],
    coordinates: Sequence[str],
    k: int,
) -> DataFrame:
    """Pair each row with its `k` nearest neighbours with the same `group_expr`, or all if fewer.

    Adds `neighbour` (its row as a struct), a 1-based `rank` and the exact `squared_distance`.
    `id_cols` must be unique and break ties. Rows with a null coordinate are excluded.
    `df` is read twice.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    fields = ", ".join(
        [*id_cols, *(name for name in df.columns if name not in id_cols)]
    )
    point_expr = (
        f"array({', '.join(f'bigint({coordinate})' for coordinate in coordinates)})"
    )
    points_df = project(
        df, realm=group_expr, point=point_expr, member=f"struct({fields})"
    )
    points_df = points_df.filter("array_size(array_compact(point)) = array_size(point)")
    # Fetch one extra, as a row may match itself. Only the first k + 1 rows at a point can qualify.
    n_nearest = k + 1
    sites = settle(_top_n_per_key(points_df, _POINT_KEYS, "member", n_nearest))
    grid = _MultiLevelGrid(sites, len(coordinates))

    balls_df = settle(grid.enclosing_balls(n_nearest))
    candidates_df = _repartition_by_keys(grid.sites_in(balls_df), _POINT_KEYS)
    nearest_df = _top_n_per_key(
        candidates_df, _POINT_KEYS, "squared_distance, neighbour", n_nearest
    )
    nearest_expr = "sort_array(collect_list(struct(squared_distance, neighbour)))"
    is_self = " AND ".join(f"it.neighbour.{name} <=> member.{name}" for name in id_cols)
    explode_expr = f"posexplode(slice(filter(nearest, it -> NOT ({is_self})), 1, {k})) AS (place, found)"
    pairs_df = project(
        _sort_merge_join(
            points_df,
            aggregate(nearest_df, _POINT_KEYS, nearest=nearest_expr),
            _POINT_KEYS,
        ),
        "*",
        explode_expr,
    )
    return project(pairs_df, "member.*", "found.*", rank="place + 1")


class _MultiLevelGrid:
    """Multi-level grid index over `sites`. A cell at `level` n has width 2**n."""

    def __init__(self, sites: DataFrame, n_axes: int) -> None:
        min_coord, max_coord = sites.selectExpr(
            "min(array_min(point))", "max(array_max(point))"
        ).first()
        self._origin = min_coord or 0
        self._axes = range(n_axes)
        self._top = ((max_coord or 0) - self._origin).bit_length()
        self._wide = (
            "bigint" if n_axes * 4 ** (self._top + 1) < 2**63 else "decimal(18)"
        )
        self._points = _repartition_by_keys(
            sites.filter("place = 1").select(*_POINT_KEYS), _POINT_KEYS
        )
        self._sites = project(
            _repartition_by_keys(sites, _POINT_KEYS),
            "realm",
            site="point",
            neighbour="member",
        )

    def enclosing_balls(self, n_nearest: int) -> DataFrame:
        """Return a squared radius (`reach`) enclosing `n_nearest` sites and its level, per point."""
        levels_expr = f"explode(sequence(0, {self._top}))"
        site_cells_df = self._in_cells(
            project(self._sites, "realm", "site", level=levels_expr), "site"
        )
        sampled_df = _top_n_per_key(
            site_cells_df,
            _CELL_KEYS,
            "xxhash64(site), site",
            _NUM_WITNESSES * n_nearest,
        )
        cells_df = aggregate(sampled_df, _CELL_KEYS, sites="collect_list(site)")
        cells_df = settle(
            cells_df.filter(f"size(sites) >= {n_nearest} OR level = {self._top}")
        )

        point_cells_df = self._in_cells(
            project(self._points, "*", level=levels_expr), "point"
        )
        min_level_df = aggregate(
            _sort_merge_join(point_cells_df, cells_df, _CELL_KEYS, "left_semi"),
            _POINT_KEYS,
            level="min(level)",
        )
        distances_expr = (
            f"sort_array(transform(sites, site -> {self._squared_distance()}))"
        )
        return project(
            _sort_merge_join(
                self._in_cells(min_level_df, "point"), cells_df, _CELL_KEYS
            ).drop("level"),
            *_POINT_KEYS,
            reach=f"array_max(slice({distances_expr}, 1, {n_nearest}))",
            level=f"least(int(round(log2(greatest(reach, 1)) / 2)), {self._top})",
        )

    def sites_in(self, balls_df: DataFrame) -> DataFrame:
        """Pair each point with every `neighbour` in its ball and add their `squared_distance`."""
        probes_df = _repartition_by_keys(balls_df, _POINT_KEYS)
        radius = "ceil(sqrt(reach))"
        for axis in self._axes:
            min_index, max_index = (
                self._index(f"point[{axis}] {sign} {radius}") for sign in "-+"
            )
            probes_df = project(
                probes_df,
                "*",
                **{f"c{axis}": f"explode(sequence({min_index}, {max_index}))"},
            )
        corners = [
            f"(shiftleft(c{axis}, level) + {self._origin})" for axis in self._axes
        ]
        axis_distances = [
            f"greatest({corner} - point[{axis}], point[{axis}] - {corner} - width + 1, 0)"
            for axis, corner in enumerate(corners)
        ]
        cell_expr = f"array({', '.join(f'c{axis}' for axis in self._axes)})"
        probes_df = project(
            probes_df, "*", width="shiftleft(1L, level)", cell=cell_expr
        )
        intersecting_df = probes_df.filter(
            f"{self._sum_of_squares(axis_distances)} <= reach"
        )

        active_levels = [
            level for (level,) in balls_df.select("level").distinct().collect()
        ] or [0]
        levels_expr = f"explode(array({', '.join(map(str, active_levels))}))"
        site_cells_df = self._in_cells(
            project(self._sites, "*", level=levels_expr), "site"
        )
        candidates_df = _sort_merge_join(
            intersecting_df.select(*_CELL_KEYS, "point", "reach"),
            site_cells_df,
            _CELL_KEYS,
            "inner",
        )
        distances_df = project(
            candidates_df, "*", squared_distance=self._squared_distance()
        )
        within_radius_df = distances_df.filter("squared_distance <= reach")
        return within_radius_df.select(*_POINT_KEYS, "squared_distance", "neighbour")

    def _in_cells(self, df: DataFrame, point_col: str) -> DataFrame:
        indexes = ", ".join(self._index(f"{point_col}[{axis}]") for axis in self._axes)
        return project(df, "*", cell=f"array({indexes})")

    def _index(self, coordinate: str) -> str:
        return f"shiftright({coordinate} - ({self._origin}), level)"

    def _squared_distance(self) -> str:
        return self._sum_of_squares(
            [f"site[{axis}] - point[{axis}]" for axis in self._axes]
        )

    def _sum_of_squares(self, exprs: Sequence[str]) -> str:
        cast_exprs = (f"CAST({expr} AS {self._wide})" for expr in exprs)
        return "(" + " + ".join(f"{expr} * {expr}" for expr in cast_exprs) + ")"


def _repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _sort_merge_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    return join_lookup(df, lookup_df.hint("merge"), keys, how)


def _top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the top `n` rows per key, numbered by `place`. Most others are dropped pre-shuffle."""
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return project(df, "*", place=row_number_expr).filter(f"place <= {n}")
