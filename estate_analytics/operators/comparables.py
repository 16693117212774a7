"""The earlier sales most like each sale, as an appraiser picks them.

Sales compare within one city, district and building type.  Each task gets the
sales of one such place and year, with those of the year before, and walks from
each sale to larger and to smaller areas until it has met enough earlier ones.
Where a place and year hold very many sales, they are split by area; each part
then also gets the few sales of the other parts that can matter to it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from decimal import Context

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.dates import roc_to_date
from estate_analytics.functions.numbers import positive_number
from estate_analytics.workspace import materialize

PLACE = ["city_code", "district", "building_state"]
# What is read of each sale, besides its city.
COLUMNS = ["source_file", "line_no", "district", "building_state", "roc_date", "building_area", "unit_price"]
SALE = ["source_file", "line_no", "day", "area", "price"]
# Exact differences of two areas need one digit more than the areas have.
AREA_TYPE = "decimal(37,18)"
YEAR_DAYS = 365
# Up to this many sales of a place and two years are compared in one task.
TOGETHER = 200_000
# A place and year are split into at most this many parts.
MAX_PARTS = 1_000
RESULT = (
    "source_file string, line_no bigint, rank int, comparable_file string, comparable_line bigint, "
    "comparable_price double"
)

# The functions that run in Python workers are shipped by value, so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def comparable_sales(sales: DataFrame, best: int = 5, together: int = TOGETHER) -> DataFrame:
    """For each sale the ``best`` priced sales of the 365 days before it that are closest in area.

    ``sales`` holds every sale once.  Both need a readable date and area and
    equal city, district and building type; only the comparable needs a price.
    Ties in area go to the later date, then the smaller file and line.  Sales
    without a comparable have no row.  Areas are exact up to 18 decimal places.
    """
    dated = sales.select(
        "source_file",
        "line_no",
        *PLACE,
        F.unix_date(roc_to_date("roc_date")).alias("day"),
        positive_number("building_area", AREA_TYPE).alias("area"),
        positive_number("unit_price").alias("price"),
    )
    dated = materialize(dated.dropna(subset=[*PLACE, "day", "area"]), "dated-sales")
    # A sale asks in its own year; with a price it is on offer there and in the next one.
    year = F.floor(F.col("day") / YEAR_DAYS)
    years = F.when(F.col("price").isNull(), F.array(year)).otherwise(F.array(year, year + 1))
    rows = dated.select(*PLACE, *SALE, F.posexplode(years).alias("later", "year"))
    rows = rows.select(*PLACE, "year", *SALE, (F.col("later") == 0).alias("asks"))
    keys = [*PLACE, "year"]
    crowded = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > together)
    crowded = materialize(crowded, "crowded-places")
    if not crowded.isEmpty():
        rows = _split_by_area(rows, crowded, together, best)
        keys = [*keys, "part"]
    return rows.groupBy(*keys).applyInArrow(_closest(best), RESULT)


def _split_by_area(rows: DataFrame, crowded: DataFrame, together: int, best: int) -> DataFrame:
    """``rows`` with a ``part`` of about ``together`` sales, and what each part needs of the others."""
    keys = [*PLACE, "year"]
    size = F.col("area").cast("double")
    shares = [i / MAX_PARTS for i in range(1, MAX_PARTS)]
    cuts = rows.join(F.broadcast(crowded), keys).groupBy(*keys, "n").agg(F.percentile_approx(size, shares).alias("cuts"))
    step = F.greatest(F.lit(1), F.floor(F.lit(MAX_PARTS * together) / F.col("n")))
    cuts = cuts.select(*keys, F.array_distinct(F.filter("cuts", lambda _, i: (i + 1) % step == 0)).alias("cuts"))
    cuts = F.broadcast(materialize(cuts, "area-cuts"))
    part = F.coalesce(F.size(F.filter("cuts", lambda cut: cut < size)), F.lit(0))
    parted = rows.join(cuts, keys, "left").withColumn("part", part)
    offered = parted.filter(F.col("cuts").isNotNull() & F.col("price").isNotNull()).drop("cuts")
    edges = offered.groupBy(*keys, "part").applyInArrow(_edges(best), offered.schema)
    others = F.explode(F.sequence(F.lit(0), F.size("cuts"))).alias("other")
    edges = edges.join(cuts, keys).select(*keys, *SALE, "part", others).filter("part != other")
    edges = edges.select(*keys, *SALE, F.lit(False).alias("asks"), F.col("other").alias("part"))
    return parted.drop("cuts").unionByName(edges)


def _exact(areas: pa.Array) -> np.ndarray:
    """Areas as whole numbers of one small unit: machine integers where they fit, else Python's."""
    try:
        small = areas.cast(pa.decimal128(18, 4))
    except pa.ArrowInvalid:
        exact = Context(prec=60)
        return np.array([int(exact.scaleb(x, 18)) for x in areas.to_pylist()], object)
    return np.frombuffer(small.buffers()[1], np.int64)[::2][small.offset : small.offset + len(small)]


class _Sales:
    """Sales of one task as arrays, and those with a price in order of rising and of falling area."""

    def __init__(self, table: pa.Table):
        self.table = table.combine_chunks()
        column = {name: pa.concat_arrays(self.table[name].chunks) for name in [*SALE, "asks"]}
        files = column["source_file"].dictionary_encode()
        places = np.empty(len(files.dictionary), np.int64)
        places[pc.sort_indices(files.dictionary).to_numpy()] = np.arange(len(places))
        self.file = places[files.indices.to_numpy()]
        self.line = column["line_no"].to_numpy()
        self.day = column["day"].to_numpy().astype(np.int64)
        self.area = _exact(column["area"])
        self.level = np.unique(self.area, return_inverse=True)[1]
        self.asking = np.flatnonzero(column["asks"].to_numpy(zero_copy_only=False))
        offers = np.flatnonzero(column["price"].is_valid().to_numpy(zero_copy_only=False))
        ties = (self.line[offers], self.file[offers], -self.day[offers])
        self.rising = offers[np.lexsort((*ties, self.level[offers]))]
        self.falling = offers[np.lexsort((*ties, -self.level[offers]))]

    def first(self, order: np.ndarray, starts: np.ndarray, days: np.ndarray, best: int) -> np.ndarray:
        """For each start in ``order`` the next ``best`` sales of the year before its day; -1 where none is left."""
        found = np.full((len(starts), best), -1)
        count = np.zeros(len(starts), np.int64)
        at, offered = starts.copy(), self.day[order]
        left, width = np.flatnonzero(at < len(order)), 4 * best
        while len(left):
            for begin in range(0, len(left), (1 << 20) // width):
                mine = left[begin : begin + (1 << 20) // width]
                met = at[mine, None] + np.arange(width)
                before = days[mine, None] - offered[np.minimum(met, len(order) - 1)]
                fits = (met < len(order)) & (before >= 1) & (before <= YEAR_DAYS)
                number = count[mine, None] + fits.cumsum(1)
                row, column = np.nonzero(fits & (number <= best))
                found[mine[row], number[row, column] - 1] = order[met[row, column]]
                count[mine] = number[:, -1]
            at[left] += width
            left = left[(count[left] < best) & (at[left] < len(order))]
            width = min(2 * width, 1 << 14)
        return found


def _closest(best: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        sales = _Sales(table)
        asking, level = sales.asking, sales.level
        # Equal areas are met on the way up only.
        up = np.searchsorted(level[sales.rising], level[asking], "left")
        down = np.searchsorted(-level[sales.falling], -level[asking], "right")
        days = sales.day[asking]
        found = [sales.first(sales.rising, up, days, best), sales.first(sales.falling, down, days, best)]
        found = np.concatenate(found, 1)
        row, column = np.nonzero(found >= 0)
        chosen = found[row, column]
        gap = np.unique(np.abs(sales.area[chosen] - sales.area[asking[row]]), return_inverse=True)[1]
        order = np.lexsort((sales.line[chosen], sales.file[chosen], -sales.day[chosen], gap, row))
        row, chosen = row[order], chosen[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
        row, chosen, rank = (x[rank <= best] for x in (row, chosen, rank))
        asked = sales.table.select(["source_file", "line_no"]).take(pa.array(asking[row]))
        offers = sales.table.select(["source_file", "line_no", "price"]).take(pa.array(chosen))
        columns = [*asked.columns, pa.array(rank.astype(np.int32)), *offers.columns]
        names = ["source_file", "line_no", "rank", "comparable_file", "comparable_line", "comparable_price"]
        return pa.table(columns, names)

    return run


def _edges(best: int) -> Callable[[pa.Table], pa.Table]:
    """Of one part, the sales that can be among the closest to a sale of smaller or larger area."""

    def run(table: pa.Table) -> pa.Table:
        sales = _Sales(table)
        days = table["year"][0].as_py() * YEAR_DAYS + np.arange(YEAR_DAYS)
        ends = [sales.first(order, np.zeros_like(days), days, best) for order in (sales.rising, sales.falling)]
        met = np.unique(np.concatenate(ends))
        return sales.table.take(pa.array(met[met >= 0]))

    return run
