"""Intersection areas of two polygon layers on the EPSG:5070 plane, exactly.

For polygons with straight edges, writing each indicator as a sum over its
edges, ``1_P(x, y) = sum_e s_e [y < e(x)]`` (``s_e`` = +1 for edges running
right-to-left along a shell, -1 the other way, flipped for holes), gives
for any square tile with floor ``y0``

    area(P n Q n tile) = sum_{e in P, f in Q} s_e s_f * integral min(e(x), f(x)) - y0 dx

over the x-range both edges span, with edges clamped to the tile.

Edges are cut at the tiles' sides in both directions, so an edge meets only
edges of the tiles that it passes through.  Edges above a tile add up to
flat pieces along its top: a tile inside a polygon holds one such piece
however many edges the polygon has.  Tiles crowded with edges are cut again
into smaller ones.  The layers are joined by tile; no product is formed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.functions.projection import lonlat_to_albers
from gridrisk.session import materialize

# Largest side of a tile in metres; halving it stays exact in double precision.
TILE_M = 5_000.0
# A tile where more edges of one layer start is cut into smaller tiles.
CROWDED_EDGES = 256
TILE = ["side", "tx", "ty"]
PIECE = ["xa", "ya", "xb", "yb", "s"]


def polygon_edges(vertices: DataFrame, key: str) -> DataFrame:
    """Signed edges on EPSG:5070 of polygons given as vertices (key, part, ring, point, lon, lat).

    Returns key, x1, y1, x2, y2, s (ring orientation and role folded in) and
    ``bottom``, the least y of the edge's ring.
    """
    x, y = lonlat_to_albers(F.col("lon"), F.col("lat"))
    v = vertices.select(key, "part", "ring", "point", x.alias("x"), y.alias("y"))
    w = Window.partitionBy(key, "part", "ring").orderBy("point")
    e = v.select(key, "part", "ring", F.col("x").alias("x1"), F.col("y").alias("y1"),
                 F.lead("x").over(w).alias("x2"), F.lead("y").over(w).alias("y2")).filter(F.col("x2").isNotNull())
    ring_keys = [key, "part", "ring"]
    meta = e.groupBy(*ring_keys).agg(
        F.signum(F.sum(F.col("x1") * F.col("y2") - F.col("x2") * F.col("y1"))).alias("orient"),
        F.min("y1").alias("bottom"))
    role = F.when(F.col("ring") == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    e = e.join(meta.filter(F.col("orient") != 0), ring_keys).filter(F.col("x1") != F.col("x2"))
    s = -F.signum(F.col("x2") - F.col("x1")) * F.col("orient") * role
    return e.select(key, "x1", "y1", "x2", "y2", s.alias("s"), "bottom")


def computed(values: Column) -> Column:
    """The fields of a struct as columns, computed once: Spark repeats plain expressions wherever they are used."""
    return F.inline(F.array(values))


def _clip(pieces: DataFrame, key: str, top: Column | None = None) -> DataFrame:
    """Pieces cut at the sides of tiles of their own ``side``: key, side, tx, ty, bottom, xa, ya, xb, yb, s.

    ``pieces`` holds key, side, PIECE (xa < xb) and ``bottom``, below which
    its ring has no area; pieces keep it, so that cutting them again adds
    nothing there.  No tile reaches above ``top``.
    """
    side = F.col("side")
    slope = (F.col("yb") - F.col("ya")) / (F.col("xb") - F.col("xa"))

    def y_at(x: Column) -> Column:
        return F.when(x == F.col("xa"), F.col("ya")).when(x == F.col("xb"), F.col("yb")).otherwise(
            F.col("ya") + slope * (x - F.col("xa")))

    p = pieces.withColumn("tx", F.explode(F.sequence(F.floor(F.col("xa") / side), F.floor(F.col("xb") / side))))
    xa, xb = F.greatest("xa", F.col("tx") * side), F.least("xb", (F.col("tx") + 1) * side)
    cut = F.struct(xa.alias("xa"), y_at(xa).alias("ya"), xb.alias("xb"), y_at(xb).alias("yb"))
    p = p.select(key, "side", "tx", "s", "bottom", *([] if top is None else [top.alias("top")]),
                 computed(cut)).filter("xb > xa")
    last = F.floor(F.greatest("ya", "yb") / side)
    if top is not None:
        last = F.least(last, F.ceil(F.col("top") / side) - 1)
    first = F.floor(F.col("bottom") / side)
    p = p.withColumn("ty", F.explode(F.sequence(F.least(first, last), last)))

    floor, ceiling = F.col("ty") * side, (F.col("ty") + 1) * side
    rising = F.col("yb") > F.col("ya")

    def x_at(y: Column) -> Column:
        """Where the piece passes height y; its lower or upper end if it does not."""
        x = F.col("xa") + (y - F.col("ya")) * (F.col("xb") - F.col("xa")) / (F.col("yb") - F.col("ya"))
        low, high = F.when(rising, F.col("xa")).otherwise(F.col("xb")), F.when(rising, F.col("xb")).otherwise(F.col("xa"))
        return F.when(y <= F.least("ya", "yb"), low).when(y >= F.greatest("ya", "yb"), high).otherwise(
            F.least(F.greatest(x, F.col("xa")), F.col("xb")))

    def passed(y: Column) -> Column:
        """Like x_at; a level piece counts as above y from its start if it is as high."""
        return F.when(F.col("ya") != F.col("yb"), x_at(y)).when(F.col("ya") >= y, F.col("xa")).otherwise(F.col("xb"))

    own = [key, *TILE, "bottom"]
    p = p.select(*own, *PIECE, computed(F.struct(passed(floor).alias("x0"), passed(ceiling).alias("x1"))))
    up = F.col("yb") >= F.col("ya")
    # From x0 to x1 the piece runs inside the tile, beyond x1 above it.
    a, b = F.when(up, F.col("x0")).otherwise(F.col("x1")), F.when(up, F.col("x1")).otherwise(F.col("x0"))
    inside = p.select(*own, a.alias("x_in"), b.alias("x_out"), *PIECE).filter("x_out > x_in").select(
        *own, F.col("x_in").alias("xa"), F.least(F.greatest(y_at(F.col("x_in")), floor), ceiling).alias("ya"),
        F.col("x_out").alias("xb"), F.least(F.greatest(y_at(F.col("x_out")), floor), ceiling).alias("yb"), "s")
    a, b = F.when(up, F.col("x1")).otherwise(F.col("xa")), F.when(up, F.col("xb")).otherwise(F.col("x1"))
    ends = p.filter(b > a).select(*own, F.inline(F.array(
        F.struct(a.alias("x"), F.col("s").alias("step")), F.struct(b.alias("x"), (-F.col("s")).alias("step")))))
    steps = ends.groupBy(*own, "x").agg(F.sum("step").alias("step")).filter("step != 0")
    w = Window.partitionBy(*own).orderBy("x")
    flat = steps.select(*own, F.col("x").alias("xa"), ceiling.alias("ya"), F.lead("x").over(w).alias("xb"),
                        ceiling.alias("yb"), F.sum("step").over(w).alias("s")).filter("s != 0 and xb is not null")
    return inside.unionByName(flat)


def _pieces(edges: DataFrame, key: str, side: float) -> DataFrame:
    forward = F.col("x1") < F.col("x2")
    ends = [F.when(forward, F.col(a)).otherwise(F.col(b)).alias(name)
            for name, a, b in (("xa", "x1", "x2"), ("ya", "y1", "y2"), ("xb", "x2", "x1"), ("yb", "y2", "y1"))]
    return _clip(edges.select(key, F.lit(side).alias("side"), *ends, "s", "bottom"), key)


def _crowded(left_edges: DataFrame, right_edges: DataFrame, side: float) -> DataFrame:
    """tx, ty, smaller: side of the tiles that take the place of each crowded tile.

    With n edges in a tile, cutting it into about sqrt(n) by sqrt(n) balances
    the pairs saved against the pieces added.
    """
    def counts(edges: DataFrame) -> DataFrame:
        return edges.groupBy(F.floor(F.col("x1") / side).alias("tx"), F.floor(F.col("y1") / side).alias("ty")).agg(
            F.count(F.lit(1)).alias("n")).filter(F.col("n") > CROWDED_EDGES)

    most = counts(left_edges).unionByName(counts(right_edges)).groupBy("tx", "ty").agg(F.max("n").alias("n"))
    return most.select("tx", "ty", (F.lit(side) / F.pow(F.lit(2.0), F.round(F.log2("n") / 2))).alias("smaller"))


def _recut(pieces: DataFrame, key: str, crowded: DataFrame, side: float) -> DataFrame:
    """``pieces`` with those of crowded tiles cut at the smaller tiles' sides."""
    pieces = materialize(pieces)
    floor = F.col("ty") * F.lit(side)
    again = pieces.join(crowded, ["tx", "ty"]).select(
        key, F.col("smaller").alias("side"), *PIECE, F.greatest("bottom", floor).alias("bottom"), (floor + side).alias("top"))
    return pieces.join(crowded, ["tx", "ty"], "left_anti").unionByName(_clip(again, key, F.col("top")))


def tile_side(cell: float) -> float:
    """Side of the tiles for a layer of cells ``cell`` metres wide: a few cells, however fine the grid."""
    return TILE_M / 2.0 ** max(0, round(math.log2(TILE_M / (4 * cell))))


def edge_pairs(left_edges: DataFrame, lkey: str, right_edges: DataFrame, rkey: str, side: float = TILE_M) -> DataFrame:
    """Pieces of the two layers' edges that share a tile and a range of x, side by side."""
    # Edges are read for their tiles' counts and, in each tile, for the pieces inside and above it.
    left_edges, right_edges = materialize(left_edges), materialize(right_edges)
    lp, rp = _pieces(left_edges, lkey, side), _pieces(right_edges, rkey, side)
    crowded = materialize(_crowded(left_edges, right_edges, side))
    if not crowded.isEmpty():
        lp, rp = _recut(lp, lkey, crowded, side), _recut(rp, rkey, crowded, side)
    lp = lp.select(lkey, *TILE, *[F.col(c).alias("l" + c) for c in PIECE])
    rp = rp.select(rkey, *TILE, *[F.col(c).alias("r" + c) for c in PIECE])
    return lp.join(rp, TILE).filter(F.least("lxb", "rxb") > F.greatest("lxa", "rxa"))


def pair_areas(left_edges: DataFrame, lkey: str, right_edges: DataFrame, rkey: str, side: float = TILE_M) -> DataFrame:
    """lkey, rkey, area of every two polygons that come near each other, from their edges (see ``polygon_edges``)."""
    x0, x1 = F.greatest("lxa", "rxa"), F.least("lxb", "rxb")
    floor = F.col("ty") * F.col("side")

    def height(prefix: str, x: Column) -> Column:
        xa, ya, xb, yb = (F.col(prefix + c) for c in PIECE[:4])
        return ya - floor + (yb - ya) * (x - xa) / (xb - xa)

    j = edge_pairs(left_edges, lkey, right_edges, rkey, side).select(
        lkey, rkey, (F.col("ls") * F.col("rs") * (x1 - x0)).alias("dx"),
        height("l", x0).alias("l0"), height("r", x0).alias("r0"), height("l", x1).alias("l1"), height("r", x1).alias("r1"))
    # The mean of min(l, r) is the mean of both less half their mean distance.
    u, v = F.col("l0") - F.col("r0"), F.col("l1") - F.col("r1")
    apart = F.when(u * v >= 0, F.abs(u + v) / 2).otherwise((u * u + v * v) / (F.lit(2.0) * F.abs(u - v)))
    least = (F.col("l0") + F.col("r0") + F.col("l1") + F.col("r1")) / 4 - apart / 2
    return j.groupBy(lkey, rkey).agg(F.sum(F.col("dx") * least).alias("area"))


def intersection_areas(left_vertices: DataFrame, lkey: str, right_vertices: DataFrame, rkey: str) -> DataFrame:
    """lkey, rkey, area (m2 on EPSG:5070) for every pair of polygons that overlap."""
    return pair_areas(polygon_edges(left_vertices, lkey), lkey, polygon_edges(right_vertices, rkey), rkey)
