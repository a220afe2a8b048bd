"""Small builders and brute-force references used by the tests."""

from __future__ import annotations

import datetime as dt
import struct
from collections import deque

import numpy as np

# A Web Mercator grid of 5 km cells near 40 N (made up for the tests).
TRANSFORM = [5000.0, 0.0, -10_000_000.0, 0.0, -5000.0, 5_000_000.0]

TILE_SCHEMA = (
    "source_key string, issue_date date, lead_day int, row0 int, col0 int, width int, grid_width int, "
    "values array<double>, nodata double, transform array<double>, srid int, landed_at timestamp_ntz"
)


def tiles_from_grid(grid: np.ndarray, tile: int = 4, issue=dt.date(2024, 7, 1), lead: int = 1,
                    nodata: float = 255.0, landed=dt.datetime(2024, 7, 1, 6, 0), row_off: int = 0,
                    col_off: int = 0, grid_width: int = 1000):
    """Cut a 2-D level grid (NaN or nodata for empty cells) into tile rows."""
    rows = []
    h, w = grid.shape
    for r0 in range(0, h, tile):
        for c0 in range(0, w, tile):
            part = grid[r0:r0 + tile, c0:c0 + tile]
            rows.append((f"t{r0}_{c0}", issue, lead, row_off + r0, col_off + c0, part.shape[1], grid_width,
                         [float(v) for v in part.ravel()], nodata, TRANSFORM, 3857, landed))
    return rows


def flood_fill(cells: dict[tuple[int, int], int], grid_width: int) -> dict[tuple[int, int], int]:
    """Region id (least row*grid_width+col) of every cell, by breadth-first search."""
    out: dict[tuple[int, int], int] = {}
    for start in sorted(cells):
        if start in out:
            continue
        comp, queue = [start], deque([start])
        out[start] = -1
        while queue:
            r, c = queue.popleft()
            for nb in ((r + 1, c), (r - 1, c), (r, c + 1), (r, c - 1)):
                if nb in cells and nb not in out and cells[nb] == cells[(r, c)]:
                    out[nb] = -1
                    queue.append(nb)
                    comp.append(nb)
        rid = min(r * grid_width + c for r, c in comp)
        for k in comp:
            out[k] = rid
    return out


def wkb_polygon(rings, little: bool = True) -> bytes:
    end = "<" if little else ">"
    out = struct.pack(end + "bII", 1 if little else 0, 3, len(rings))
    for ring in rings:
        out += struct.pack(end + "I", len(ring))
        for x, y in ring:
            out += struct.pack(end + "dd", x, y)
    return out


def wkb_multipolygon(polys, little: bool = True) -> bytes:
    end = "<" if little else ">"
    out = struct.pack(end + "bII", 1 if little else 0, 6, len(polys))
    for rings in polys:
        out += wkb_polygon(rings, little)
    return out


def wkb_point(x: float, y: float) -> bytes:
    return struct.pack("<bIdd", 1, 1, x, y)


def box(x0, y0, x1, y1):
    """Closed counter-clockwise ring of a box."""
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def shoelace(ring) -> float:
    a = 0.0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        a += x1 * y2 - x2 * y1
    return a / 2


def clip_convex(subject, clip):
    """Sutherland-Hodgman: ``subject`` polygon clipped by convex CCW ``clip`` (open rings)."""
    def inside(p, a, b):
        return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]) >= 0

    def cross(p, q, a, b):
        x1, y1, x2, y2, x3, y3, x4, y4 = *p, *q, *a, *b
        den = (x1 - x2) * (y3 - y4) - (y1 - y2) * (x3 - x4)
        t = ((x1 - x3) * (y3 - y4) - (y1 - y3) * (x3 - x4)) / den
        return (x1 + t * (x2 - x1), y1 + t * (y2 - y1))

    out = list(subject)
    for i in range(len(clip)):
        a, b = clip[i], clip[(i + 1) % len(clip)]
        inp, out = out, []
        if not inp:
            break
        s = inp[-1]
        for e in inp:
            if inside(e, a, b):
                if not inside(s, a, b):
                    out.append(cross(s, e, a, b))
                out.append(e)
            elif inside(s, a, b):
                out.append(cross(s, e, a, b))
            s = e
    return out


def polygon_area(open_ring) -> float:
    if len(open_ring) < 3:
        return 0.0
    return shoelace(list(open_ring) + [open_ring[0]])
