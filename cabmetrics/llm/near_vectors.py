"""Near-duplicate embeddings by sorted projection passes.

Each pass gives every vector a code of concatenated one-bit random-projection hashes, taken from the
centre of its label, and sorts all vectors by label and code, so that similar vectors tend to stand
close together. Each is compared with a bounded window of its neighbours, and pairs whose cosine is
high enough connect groups over all passes. A few trial passes tell how crowded each label is, and so
how many passes it needs; where comparing all its vectors costs less than that, it is done. The links of each vector are then counted exactly within its group, in blocks of
bounded size, so that dense groups larger than a window lose none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions.sizing import bounded_broadcast
from cabmetrics.llm.graphs import Parts, connected_components, group_tiles

WINDOW = 32
CODE_BITS = 64
TILE_VECTORS = 2000
MISSED = 1e-4
TRIALS = 4
USUAL_PASSES = 64
PASS_COUNTS = [round(16 * 2 ** (k / 2)) for k in range(17)]


def passes_needed(vectors: int, cosine: float, window: int = WINDOW) -> int:
    """Passes after which a pair at the limit has been missed with a chance of at most ``MISSED``.

    This holds for evenly spread vectors; crowded labels need more, see ``_plan``. A pair meets in a pass when its codes agree on as many leading bits as it takes to thin out the
    sorted vectors to one window.
    """
    bits = max(1.0, math.log2(max(2, vectors / window)))
    meets = (1 - math.acos(cosine) / math.pi) ** bits
    return max(1, math.ceil(math.log(MISSED) / math.log(1 - meets)))


def unit_rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of one length as rows of length 1 in double precision, and which rows are usable.

    Not usable are vectors that are null, empty, all zero, or hold null or non-finite components.
    """
    lists = [None if v is None else np.array(v, np.float64) for v in vectors.to_pylist()]
    width = max((len(v) for v in lists if v is not None), default=0)
    rows = np.zeros((len(lists), width))
    usable = np.zeros(len(lists), bool)
    for i, v in enumerate(lists):
        if v is not None and len(v) and np.isfinite(v).all() and np.abs(v).max() > 0:
            v = v / np.abs(v).max()
            rows[i, : len(v)] = v / math.sqrt(v @ v)
            usable[i] = True
    return rows, usable


def near_vectors(
    table: DataFrame, cosine: float = 0.98, id_column: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns one row per id: ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    id reachable by links, itself included) and ``kept`` (whether that is its own id). Unusable
    vectors (see ``unit_rows``), null labels and vectors of different lengths link with nothing. Of
    rows that share an id, the one with the largest vector counts; rows without an id are left out.
    """
    source = table.select(F.col(id_column).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    ids = source.where("id is not null").select("id").distinct()
    usable = source.where("id is not null and label is not null and vector is not null")

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, good = unit_rows(batch.column("vector"))
            length = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            at = pa.array(np.flatnonzero(good))
            unit = pa.array([rows[i, : int(length[i])].tobytes() for i in np.flatnonzero(good)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(at), batch.column("label").cast(pa.string()).take(at), unit], ["id", "label", "unit"])

    units = usable.mapInArrow(normalize, f"id {source.schema['id'].dataType.simpleString()}, label string, unit binary")
    units = units.groupBy("id").agg(F.max(F.struct("unit", "label")).alias("u")).select("id", "u.label", "u.unit")
    same = units.groupBy("label", "unit").agg(F.min("id").alias("first"), F.count("*").alias("copies")).checkpoint()
    planned = _plan(same, passes_needed(same.count(), cosine), cosine).checkpoint()
    links = _window_links(planned.where("not compare_all"), cosine).unionByName(_all_links(planned.where("compare_all"), cosine))
    groups = connected_components(links)

    members = same.join(bounded_broadcast(groups), same["first"] == groups["node"])
    tiles = group_tiles(members.select("first", "component", "copies", "unit"), ["component"], "first", F.lit(1), TILE_VECTORS)

    def count_links(tile: pa.Table) -> pa.Table:
        width = {len(u) for u in tile.column("unit").to_pylist()}.pop()
        rows = np.frombuffer(b"".join(tile.column("unit").to_pylist()), np.float64).reshape(-1, width // 8)
        block, copies = tile.column("block").to_numpy(), tile.column("copies").to_numpy()
        is_link = rows @ rows.T >= cosine
        np.fill_diagonal(is_link, False)
        if len(np.unique(block)) > 1:
            is_link &= block[:, None] != block  # those of one block meet in a tile of their own
        elif tile.column("tile")[0].as_py()["low"] != tile.column("tile")[0].as_py()["high"]:
            is_link[:] = False
        return pa.table({"first": tile.column("first"), "n": pa.array(is_link @ copies, pa.int64())})

    counted = tiles.groupBy("tile").applyInArrow(count_links, f"first {source.schema['id'].dataType.simpleString()}, n long")
    counted = counted.groupBy("first").agg(F.sum("n").alias("n"))
    by_vector = same.join(counted, "first", "left").join(groups, same["first"] == groups["node"], "left").select(
        "label", "unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")
    )
    labelled = units.join(by_vector, ["label", "unit"]).select("id", "n_links", "component_id")
    component = F.coalesce("component_id", "id")
    return ids.join(labelled, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def _plan(vectors: DataFrame, least: int, cosine: float) -> DataFrame:
    """Add the ``centre`` of each vector's label, its number of ``passes``, and whether to ``compare_all``.

    In trial passes, a pair at the limit meets if its codes agree on one bit more than those of a
    vector and of its unlinked neighbours one window away. From the chance of that follow the passes
    after which at most ``MISSED`` of such pairs are left.
    """
    id_type = vectors.schema["first"].dataType.simpleString()
    group = ["label", "width"]
    vectors = vectors.withColumn("width", F.octet_length("unit"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict = {}
        for batch in batches:
            for label, unit in zip(batch.column("label").to_pylist(), batch.column("unit").to_pylist(), strict=True):
                own = total.setdefault((label, len(unit)), [np.zeros(len(unit) // 8), 0])
                own[0] += np.frombuffer(unit)
                own[1] += 1
        rows = [{"label": label, "width": width, "total": t.tobytes(), "n": n} for (label, width), (t, n) in total.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"label": pa.string(), "width": pa.int32(), "total": pa.binary(), "n": pa.int64()}))

    def mean(parts: pa.Table) -> pa.Table:
        n = sum(parts.column("n").to_pylist())
        centre = sum(np.frombuffer(t) for t in parts.column("total").to_pylist()) / n
        return pa.table({"label": parts.column("label")[:1], "width": parts.column("width")[:1], "centre": pa.array([centre.tobytes()], pa.binary()), "n": pa.array([n], pa.int64())})

    partial = vectors.select("label", "unit").mapInArrow(sums, "label string, width int, total binary, n long")
    centres = partial.groupBy(*group).applyInArrow(mean, "label string, width int, centre binary, n long").checkpoint()
    centred = vectors.join(bounded_broadcast(centres), group)

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depth = shared_bits(pa.Table.from_batches([batch]), cosine)
            at = pa.array(np.flatnonzero(depth >= 0), pa.int64())
            agree = batch.column("agree").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column("id").take(at), pa.array(agree ** (depth + 1)).take(at)], ["first", "meets"])

    trial = _ranked(centred.withColumn("passes", F.lit(TRIALS)), cosine).mapInArrow(chances, f"first {id_type}, meets double")
    meets = trial.groupBy("first").agg(F.avg("meets").alias("meets")).join(vectors.select("first", *group), "first")
    missed = meets.groupBy(*group).agg(F.array(*[F.avg(F.pow(1 - F.col("meets"), F.lit(n))) for n in PASS_COUNTS]).alias("missed"))
    enough = F.array_min(F.transform("missed", lambda m, i: F.when(m <= MISSED, F.element_at(F.array(*map(F.lit, PASS_COUNTS)), i + 1))))
    needed = F.when(F.col("missed").isNull(), least).otherwise(F.greatest(F.lit(least), F.coalesce(enough, F.lit(2 * PASS_COUNTS[-1]))))
    plans = centres.join(missed, group, "left").withColumn("passes", needed.cast("int"))
    plans = plans.withColumn("compare_all", (F.col("passes") > USUAL_PASSES) & (F.col("n") / TILE_VECTORS <= F.col("passes")))
    return vectors.join(bounded_broadcast(plans.select(*group, "centre", "passes", "compare_all").checkpoint()), group)


def shared_bits(rows: pa.Table, cosine: float) -> np.ndarray:
    """The leading bits that each sorted row shares with the unlinked rows one window away, or -1."""
    depth = np.full(len(rows), -1)
    if len(rows) <= WINDOW:
        return depth
    keys = list(zip(rows.column("pass").to_pylist(), rows.column("label").to_pylist(), rows.column("code").to_pylist(), rows.column("unit").to_pylist(), strict=True))
    for i, (one, other) in enumerate(zip(keys[:-WINDOW], keys[WINDOW:], strict=True)):
        if one[:2] == other[:2] and len(one[3]) == len(other[3]) and np.frombuffer(one[3]) @ np.frombuffer(other[3]) < cosine:
            same = CODE_BITS - (int.from_bytes(one[2][4:]) ^ int.from_bytes(other[2][4:])).bit_length()
            depth[i], depth[i + WINDOW] = max(depth[i], same), same
    return depth


def _ranked(vectors: DataFrame, cosine: float) -> DataFrame:
    """Each vector once per pass, sorted by label and code.

    ``agree`` is the chance that a bit is the same for a vector whose cosine with it is at the limit.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, centres, passes = batch.column("unit").to_pylist(), batch.column("centre").to_pylist(), batch.column("passes").to_numpy()
            for size in sorted({len(u) for u in units}):
                own = np.array([i for i, u in enumerate(units) if len(u) == size])
                rows = np.frombuffer(b"".join(units[i] for i in own)).reshape(len(own), -1) - np.frombuffer(b"".join(centres[i] for i in own)).reshape(len(own), -1)
                agree = 1 - np.arccos(np.clip(1 - (1 - cosine) / np.maximum((rows**2).sum(1), 1e-12), -1, 1)) / math.pi
                for p in range(passes[own].max()):
                    some = np.flatnonzero(passes[own] > p)
                    planes = np.random.default_rng([7, p]).standard_normal((size // 8, CODE_BITS))
                    bits = np.packbits(rows[some] @ planes > 0, axis=1)
                    taken = batch.take(pa.array(own[some]))
                    codes = pa.array([size.to_bytes(4, "big") + c.tobytes() for c in bits], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array([p] * len(some), pa.int32()), taken.column("label"), codes, taken.column("first"), taken.column("unit"), pa.array(agree[some])], ["pass", "label", "code", "id", "unit", "agree"])

    id_type = vectors.schema["first"].dataType.simpleString()
    order = ["pass", "label", "code", "id"]
    codes = vectors.select("label", "unit", "first", "centre", "passes").mapInArrow(coded, f"pass int, label string, code binary, id {id_type}, unit binary, agree double")
    return codes.repartitionByRange(*order).sortWithinPartitions(*order)


def _window_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """Pairs of close vectors found among sorted neighbours in any pass; enough to connect all found."""
    id_type = vectors.schema["first"].dataType.simpleString()
    columns = ["pass", "label", "code", "id", "unit"]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within a partition, then its first and last rows, which have neighbours in others."""
        head, tail, seen = None, None, 0
        for batch in batches:
            new = pa.Table.from_batches([batch]).select(columns)
            rows = new if tail is None else pa.concat_tables([tail, new])
            head = rows.slice(0, WINDOW) if seen < WINDOW else head
            seen += len(new)
            tail = rows.slice(max(0, len(rows) - WINDOW))
            a, b = neighbour_links(rows, cosine)
            ids = rows.column("id").combine_chunks()
            nothing = [pa.nulls(len(a), rows.schema.field(c).type) for c in columns]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a, pa.int64())), ids.take(pa.array(b, pa.int64())), *nothing], ["a", "b", *columns])
        if seen:
            edge = pa.concat_tables([head, tail.slice(len(tail) - min(len(tail), max(0, seen - WINDOW)))])
            nothing = pa.nulls(len(edge), edge.schema.field("id").type)
            yield from pa.table([nothing, nothing, *edge.columns], ["a", "b", *columns]).combine_chunks().to_batches()

    def across(edges: pa.Table) -> pa.Table:
        rows = edges.sort_by([(c, "ascending") for c in ("label", "code", "id")])
        a, b = neighbour_links(rows, cosine)
        return pa.table({"a": rows.column("id").take(pa.array(a, pa.int64())), "b": rows.column("id").take(pa.array(b, pa.int64()))})

    found = _ranked(vectors, cosine).mapInArrow(windows, f"a {id_type}, b {id_type}, pass int, label string, code binary, id {id_type}, unit binary").checkpoint()
    edges = found.where("pass is not null").select(*columns)
    return found.where("pass is null").select("a", "b").unionByName(edges.groupBy("pass").applyInArrow(across, f"a {id_type}, b {id_type}"))


def _all_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """Pairs of close vectors among all of each label; enough to connect all that are linked."""
    id_type = vectors.schema["first"].dataType.simpleString()

    def compare(tile: pa.Table) -> pa.Table:
        units = tile.column("unit").to_pylist()
        rows = np.frombuffer(b"".join(units)).reshape(len(units), -1)
        a, b = spanning_links(rows @ rows.T >= cosine)
        ids = tile.column("first").combine_chunks()
        return pa.table({"a": ids.take(pa.array(a, pa.int64())), "b": ids.take(pa.array(b, pa.int64()))})

    tiles = group_tiles(vectors.select("label", "width", "first", "unit"), ["label", "width"], "first", F.lit(1), TILE_VECTORS)
    return tiles.select("tile", "first", "unit").groupBy("tile").applyInArrow(compare, f"a {id_type}, b {id_type}")


def spanning_links(close: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect whatever the square matrix ``close`` connects, one for each row at most."""
    left, a, b = np.ones(len(close), bool), [], []
    for root in range(len(close)):
        reached = [root] if left[root] else []
        left[root] = False
        while reached:
            row = reached.pop()
            new = np.flatnonzero(close[row] & left).tolist()
            left[new] = False
            a += [row] * len(new)
            b += new
            reached += new
    return a, b


def neighbour_links(rows: pa.Table, cosine: float) -> tuple[list[int], list[int]]:
    """Close pairs at most ``WINDOW`` sorted rows apart that connect parts not yet connected."""
    units = rows.column("unit").to_pylist()
    group = np.unique([f"{p} {len(u)} {x}" for p, u, x in zip(rows.column("pass").to_pylist(), units, rows.column("label").to_pylist(), strict=True)], return_inverse=True)[1]
    width = max(map(len, units), default=0) // 8
    matrix = np.zeros((len(units), width))
    for i, u in enumerate(units):
        matrix[i, : len(u) // 8] = np.frombuffer(u, np.float64)
    parts, links = Parts(len(units)), []
    for apart in range(1, min(WINDOW + 1, len(units))):
        close = np.einsum("ij,ij->i", matrix[:-apart], matrix[apart:]) >= cosine
        for i in np.flatnonzero(close & (group[:-apart] == group[apart:])):
            if parts.union(int(i), int(i + apart)):
                links.append((int(i), int(i + apart)))
    return [a for a, _ in links], [b for _, b in links]
