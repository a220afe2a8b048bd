"""Property tests of the tile labelling kernel against a flood fill (no Spark needed)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridrisk.operators.labelling import _label_batch

from helpers import flood_fill


@st.composite
def tiles(draw):
    n = draw(st.integers(1, 4))
    out = []
    for i in range(n):
        h = draw(st.integers(1, 9))
        w = draw(st.integers(1, 9))
        vals = draw(st.lists(st.sampled_from([0.0, 1.0, 2.0, 255.0, float("nan")]), min_size=h * w, max_size=h * w))
        out.append((i * 20, i * 7, w, vals))
    return out


@settings(max_examples=60, deadline=None)
@given(tiles())
def test_local_labels_equal_flood_fill(batch_tiles):
    gw = 100
    batch = pa.RecordBatch.from_pydict({
        "row0": pa.array([t[0] for t in batch_tiles], pa.int32()),
        "col0": pa.array([t[1] for t in batch_tiles], pa.int32()),
        "width": pa.array([t[2] for t in batch_tiles], pa.int32()),
        "grid_width": pa.array([gw] * len(batch_tiles), pa.int32()),
        "values": pa.array([t[3] for t in batch_tiles], pa.list_(pa.float64())),
        "nodata": pa.array([255.0] * len(batch_tiles), pa.float64()),
    })
    out = _label_batch(batch)
    comps = out.column("comp").to_pylist()
    parts = out.column("parts").to_pylist()
    for (row0, col0, w, vals), comp, tile_parts in zip(batch_tiles, comps, parts):
        cells = {}
        for i, v in enumerate(vals):
            if not np.isnan(v) and v != 255.0:
                cells[(row0 + i // w, col0 + i % w)] = int(v)
        want = flood_fill(cells, gw)
        got = {(row0 + i // w, col0 + i % w): c for i, c in enumerate(comp) if c is not None}
        assert got == want
        sizes = {}
        for k in want.values():
            sizes[k] = sizes.get(k, 0) + 1
        assert {p["comp"]: p["cells"] for p in tile_parts} == sizes
