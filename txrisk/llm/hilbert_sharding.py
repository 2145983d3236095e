"""Sharding along a Hilbert curve, so that every shard covers a small box of several metadata columns.

Each column is quantised at its own quantiles, the cells are visited in
Hilbert order, and the ordered rows are cut into runs of equal length. Rows
close in all columns land in few shards, whose min/max statistics then prune
well for filters on any of the columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.staging import stage

#: Each cell's rows are dealt into so many parts before they are numbered, so a
#: cell that holds most of the table is numbered by many tasks.
CELL_PARTS = 1024


def _curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """For each state (entry corner, direction) and sub-cube: its place on the curve, and the state within it."""
    full = (1 << dims) - 1

    def turned(x: int, by: int) -> int:
        by %= dims
        return ((x >> by) | (x << (dims - by))) & full

    places, states = [], []
    for entry in range(full + 1):
        for direction in range(dims):
            for cube in range(full + 1):
                gray = turned(cube ^ entry, direction + 1)
                place = 0
                while gray:
                    place, gray = place ^ gray, gray >> 1
                before = 2 * ((place - 1) // 2) if place else 0
                into = before ^ (before >> 1)
                odd = place if place % 2 else place - 1
                bend = 0 if place <= 0 else (~odd & odd + 1).bit_length() - 1
                new_entry = entry ^ turned(into, -(direction + 1))
                places.append(place)
                states.append(new_entry * dims + (direction + bend + 1) % dims)
    return places, states


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell given by ``bits``-bit coordinates."""
    dims = len(cells)
    places, states = (F.array(*map(F.lit, x)) for x in _curve_steps(dims))

    def step(at: Column, level: Column) -> Column:
        cube = sum((F.call_function("shiftright", c, level).bitwiseAND(1) * (1 << k) for k, c in enumerate(cells)), F.lit(0))
        i = at["state"] * (1 << dims) + cube
        return F.struct(F.get(states, i).alias("state"), (at["place"] * (1 << dims) + F.get(places, i)).alias("place"))

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("place"))
    levels = F.array(*(F.lit(k) for k in reversed(range(bits))))
    return F.aggregate(levels, start, step, lambda at: at["place"])


def _sortable(df: DataFrame, name: str) -> Column:
    """A number in the order of the column: text by its first seven bytes; null lowest."""
    if df.schema[name].dataType.typeName() != "string":
        return F.coalesce(F.col(name).cast("double"), F.lit(float("-inf")))
    head = F.hex(F.substring(F.encode(name, "UTF-8"), 1, 7))
    return F.coalesce(F.conv(F.rpad(head, 14, "0"), 16, 10).cast("double"), F.lit(float("-inf")))


def assign_shards(df: DataFrame, dimensions: Sequence[str], n_shards: int, ties: Sequence[str], bits: int = 5) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (place within it, gapless from 0) to every row.

    Shard sizes differ by one row at most. ``dimensions`` are text or number
    columns; a null is the lowest value. ``ties`` are columns that order rows
    of one cell; rows equal in all of them are interchangeable. With fewer
    rows than shards some shards stay empty. ``df`` is stored once, so pass
    only the columns that the result needs.
    """
    rows = stage(df, "shard-rows")
    cuts = rows.select(
        *(F.percentile_approx(_sortable(rows, d), [k / 2**bits for k in range(1, 2**bits)]).alias(str(i)) for i, d in enumerate(dimensions))
    ).first()
    if cuts[0] is None:
        return rows.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot")).limit(0)

    def cell(i: int, name: str) -> Column:
        edges = F.array(*(F.lit(x) for x in cuts[i]))
        return F.size(F.filter(edges, lambda e: e < _sortable(rows, name)))

    placed = rows.select(
        "*",
        F.struct(*(cell(i, d).alias(f"c{i}") for i, d in enumerate(dimensions))).alias("_cells"),
        F.pmod(F.xxhash64(*ties), F.lit(CELL_PARTS)).cast("int").alias("_part"),
    )
    placed = placed.withColumn("_curve", hilbert_index([F.col("_cells")[f"c{i}"] for i in range(len(dimensions))], bits)).drop("_cells")
    counts = stage(placed.groupBy("_curve", "_part").count(), "shard-counts")
    total = counts.agg(F.sum("count")).first()[0]

    # One row per cell: at most 2 ** (bits * dimensions), whatever the table's size.
    cells = counts.groupBy("_curve").agg(F.sum("count").alias("n"))
    cells = cells.select("_curve", (F.sum("n").over(Window.orderBy("_curve")) - F.col("n")).alias("_before"))
    within = Window.partitionBy("_curve").orderBy("_part")
    starts = counts.select("_curve", "_part", (F.sum("count").over(within) - F.col("count")).alias("_within")).join(cells, "_curve")
    numbered = placed.withColumn("_row", F.row_number().over(Window.partitionBy("_curve", "_part").orderBy(*ties)) - 1)
    place = F.col("_before") + F.col("_within") + F.col("_row")
    shard = F.expr(f"(_place * {n_shards}L) div {total}L")
    first = F.expr(f"(shard * {total}L + {n_shards - 1}L) div {n_shards}L")
    return (
        numbered.join(starts, ["_curve", "_part"])
        .withColumn("_place", place)
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("_place") - first)
        .select(*df.columns, "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(documents: DataFrame, n_shards: int = 40) -> DataFrame:
    """Shards of a corpus by language, source and size, with each document's size and checksum.

    A document's size is its UTF-8 bytes (none for a null text) plus 16 bytes of overhead.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = documents.select(
        "doc_id", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    out = assign_shards(rows, ["lang", "source", "size"], n_shards, ["doc_id", "size", "text_crc32"])
    return out.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
