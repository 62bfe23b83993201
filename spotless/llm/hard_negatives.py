"""Mine hard negatives: rows of another label that score nearly as high as a positive.

The rows are written as Parquet in blocks of one label each, in the order of a Hilbert
curve through the vectors, so that a block holds vectors that lie together. A zone map
keeps the least and greatest value of every dimension in each block. Interval
arithmetic turns these into bounds on the score of an anchor with any row of the block,
and so tells which blocks an anchor must read: for its positives those that can reach
its best so far, for its negatives those that can score within its windows.

Anchors are taken along the curve as well, a bounded number at a time, so the anchors of
one turn need the same few blocks. The bounds are exact: no row is missed. Where the
vectors have no clusters, every block is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spotless.session import run_dir, stored

CURVE_BITS = 4
MOST_RANGES = 50
SAMPLE_ROWS = 10_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of cell numbers, 0 to 2^bits - 1 in every dimension, along
    a Hilbert curve: big-endian bytes that sort like the place.

    Each bit, from the highest, says in which half of a dimension a row lies; the lower
    bits are mirrored or exchanged with those of the first dimension as the curve turns.
    """
    x = cells.astype(np.uint8).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = np.uint8((1 << bit) - 1)
        for i in range(len(x)):
            upper = (x[i] >> np.uint8(bit)) & np.uint8(1) == 1
            swap = np.where(upper, np.uint8(0), (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros(x.shape[1], np.uint8)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> np.uint8(bit)) & np.uint8(1) == 1, np.uint8((1 << bit) - 1), np.uint8(0))
    x ^= turned
    spread = np.stack([(x >> np.uint8(bit)) & np.uint8(1) for bit in range(bits - 1, -1, -1)])
    return np.packbits(spread.reshape(-1, x.shape[1]).T, axis=1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1).astype(np.float64)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest possible inner product of each anchor with vectors in each box."""
    plus, minus = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return plus @ low.T + minus @ high.T, plus @ high.T + minus @ low.T


def write_blocks(rows: DataFrame, path: str, block_rows: int) -> DataFrame:
    """Write ``id``, ``label``, ``v`` and ``block`` below ``path`` along the curve; returns the zone map.

    Mean and spread of the dimensions come from a bounded sample. They shape the curve,
    so how many blocks can be skipped, but not what is found. A row that repeats another
    in all three columns is written once.
    """
    sample = rows.select("v").limit(SAMPLE_ROWS).toPandas()["v"]
    if sample.empty:
        sample = [np.zeros(1)]
    seen = np.stack(list(sample)).astype(np.float64)
    mean, sd = seen.mean(0), seen.std(0)
    order, sd = np.argsort(-sd, kind="stable"), np.where(sd > 0, sd, 1.0)
    steps = 2**CURVE_BITS

    def place(vectors: pa.Array) -> pa.Array:
        cells = np.floor(((_matrix(vectors) - mean) / sd + 2) * (steps / 4))[:, order]
        return pa.array([k.tobytes() for k in hilbert_keys(np.clip(cells, 0, steps - 1), CURVE_BITS)], pa.binary())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, before = 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            here = pa.Table.from_batches([*([] if before is None else [before]), batch.select(["id", "label", "v"])])
            before = batch.select(["id", "label", "v"]).slice(batch.num_rows - 1)
            ids, labels, v = (here[c].combine_chunks() for c in ("id", "label", "v"))
            differ = lambda x: pc.not_equal(x[1:], x[:-1]).to_numpy(zero_copy_only=False)
            v = _matrix(v)
            new = differ(ids) | differ(labels) | (v[1:] != v[:-1]).any(1)
            if len(here) == batch.num_rows:
                new = np.concatenate([[True], new])
            kept = batch.select(["id", "label", "v"]).filter(pa.array(new))
            if not kept.num_rows:
                continue
            turn = np.concatenate([[True], differ(kept["label"])])
            at = np.arange(len(turn))
            at -= np.maximum.accumulate(np.where(turn, at, 0))
            blocks = number + np.cumsum(at % block_rows == 0)
            number = int(blocks[-1])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(blocks, pa.int64())], ["id", "label", "v", "block"])

    def zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                starts, low, high = _boxes(batch)
                found = [batch["block"].take(pa.array(starts)), batch["label"].take(pa.array(starts)), pa.array(low.tolist()), pa.array(high.tolist())]
                yield pa.RecordBatch.from_arrays(found, ["block", "label", "low", "high"])

    types = dict(rows.dtypes)
    along = stored(rows.withColumn("place", arrow_udf(place, "binary")("v")), "curve")
    along = along.repartitionByRange("label", "place", "id").sortWithinPartitions("label", "place", "id", "v")
    along = along.mapInArrow(cut, f"id {types['id']}, label {types['label']}, v {types['v']}, block bigint")
    # The blocks of a partition follow those of the partitions before it.
    along = along.withColumn("block", F.spark_partition_id().cast("bigint") * 2**32 + F.col("block"))
    along.write.option("parquet.block.size", 2**23).parquet(path)
    written = rows.sparkSession.read.parquet(path)
    return stored(written.mapInArrow(zones, f"block bigint, label {types['label']}, low array<double>, high array<double>"), "zones")


def _boxes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First rows, least and greatest values of the blocks in a batch."""
    block = batch["block"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
    v = _matrix(batch["v"])
    return starts, np.minimum.reduceat(v, starts), np.maximum.reduceat(v, starts)


def _ranges(blocks: np.ndarray) -> list[tuple[int, int]]:
    """Few ranges that hold all ``blocks``; what lies in the narrowest gaps is read along."""
    gaps = np.diff(blocks)
    wide = np.sort(np.argsort(-gaps, kind="stable")[: MOST_RANGES - 1])
    wide = wide[gaps[wide] > 1]
    return list(zip(blocks[np.concatenate([[0], wide + 1])].tolist(), blocks[np.concatenate([wide, [len(blocks) - 1]])].tolist()))


@dataclass
class _Windows:
    """Scores wanted by each anchor: its k best rows in each of its windows, which are
    the columns of ``low`` and ``high``, among the rows of its own label or of the others."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    own_label: bool
    k: int

    def needed(self, label: object, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The anchors that must read a block: some window may hold one of its scores."""
        lowest, highest = score_bounds(self.vectors, low[None], high[None])
        reach = (highest[:, 0] >= least.min(1)) & (lowest[:, 0] <= self.high.max(1))
        return np.flatnonzero(reach & ((self.labels == label) == self.own_label))


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The k best of each window: highest score first, then smallest id."""
    window, score, row = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((row, -score, window))
    ordered = window[order]
    order = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]
    return window[order], score[order], row[order]


def _search(written: DataFrame, zones: DataFrame, wanted: _Windows) -> DataFrame:
    """``window`` (anchor times windows each, plus the window's number), ``rank``, ``id`` and ``score``."""
    sent = written.sparkSession.sparkContext.broadcast(wanted)
    per = wanted.low.shape[1]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = sent.value
        for batch in batches:
            sides = zip(batch["block"].to_pylist(), batch["label"].to_pylist(), _matrix(batch["low"]), _matrix(batch["high"]))
            blocks = [block for block, label, low, high in sides if len(w.needed(label, low, high, w.low))]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64())], ["block"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = sent.value
        least = w.low.copy()  # rises once a window has k rows
        best = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            v, ids = _matrix(batch["v"]), batch["id"].to_numpy()
            starts, lows, highs = _boxes(batch)
            for start, end, low, high in zip(starts, [*starts[1:], len(ids)], lows, highs):
                near = w.needed(batch["label"][int(start)].as_py(), low, high, least)
                for some in np.array_split(near, -(-len(near) // 1000)) if len(near) else []:
                    scores = w.vectors[some] @ v[start:end].T
                    a, row = np.nonzero((scores >= least[some].min(1)[:, None]) & (scores <= w.high[some].max(1)[:, None]))
                    own, a, row = scores[a, row], some[a], ids[start + row]
                    found = [best]
                    for i in range(per):
                        fits = (own >= least[a, i]) & (own <= w.high[a, i]) & (row != w.ids[a])
                        found.append((a[fits] * per + i, own[fits], row[fits]))
                    best = _best(found, w.k)
                    full = np.flatnonzero(np.bincount(best[0], minlength=least.size) >= w.k)
                    last = np.searchsorted(best[0], full, "right") - 1
                    least.ravel()[full] = best[1][last]
        yield pa.RecordBatch.from_arrays([pa.array(best[0]), pa.array(best[1].astype(np.int64)), pa.array(best[2], pa.int64())], ["window", "score", "id"])

    blocks = np.array(sorted(r["block"] for r in zones.mapInArrow(choose, "block bigint").distinct().collect()), np.int64)
    read = F.lit(False)
    for first, last in _ranges(blocks) if len(blocks) else []:
        read = read | F.col("block").between(first, last)
    found = written.where(read).mapInArrow(score, "window bigint, score bigint, id bigint")
    rank = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= wanted.k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256, block_rows: int = 2048, turn_anchors: int = 20_000,
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score a little lower.

    Scores are inner products of the vectors times ``scale``, rounded down to integers.
    An anchor's positives are its ``positives`` best other rows of the same label. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score`` for the ``negatives`` best rows of other labels that score at least
    ``least_percent`` of the positive and no more than it. Ties go to the smaller key.

    ``anchors`` has a column ``key`` (bigint). Rows with a NULL key, label or vector, or a NULL
    or non-finite component, take no part; a row repeating all three counts once, and no
    row is matched with its own key. All vectors must have one length. The driver holds
    ``turn_anchors`` anchors at a time and the numbers of the blocks they read.
    """
    spark = vectors.sparkSession
    whole = "size(v) > 0 AND NOT exists(v, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))"
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(label).alias("label"), F.col(vector).alias("v"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL").where(whole)
    rows = rows.withColumn("v", F.transform("v", lambda x: F.floor(x.cast("double") * scale)))
    base = run_dir(spark, "hard_negatives")
    zones = write_blocks(rows, f"{base}/blocks", block_rows)
    written = spark.read.parquet(f"{base}/blocks")
    asking = stored(written.join(anchors.select(F.col(key).cast("bigint").alias("id")).distinct(), "id", "left_semi"), "anchors")
    kind = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    spark.createDataFrame([], kind).write.parquet(f"{base}/found/turn=0")
    turn, after = 1, F.lit(True)
    while True:
        some = asking.where(after).orderBy("block", "id", "v").limit(turn_anchors).toPandas()
        if some.empty:
            return spark.read.schema(kind).parquet(f"{base}/found").drop("turn")
        ids, v = some["id"].to_numpy(), np.stack(list(some["v"])).astype(np.float64)
        nowhere = np.full((len(ids), 1), -np.inf)
        same = _Windows(ids, some["label"].to_numpy(), v, nowhere, -nowhere, True, positives)
        # What stands in the anchors' own blocks tells how good the others must be.
        own = np.unique(some["block"].to_numpy())
        first = _search(written, zones.where(F.col("block").isin(own.tolist())), same).where(F.col("rank") == positives).toPandas()
        same.low[first["window"], 0] = first["score"]
        found = _search(written, zones, same).toPandas()
        at, rank = found["window"].to_numpy(), found["rank"].to_numpy() - 1
        score, positive = np.full((len(ids), positives), np.nan), np.zeros((len(ids), positives), np.int64)
        score[at, rank], positive[at, rank] = found["score"], found["id"]
        low = np.where(np.isnan(score), np.inf, np.ceil(least_percent * np.nan_to_num(score) / 100))
        other = _Windows(ids, same.labels, v, low, np.where(np.isnan(score), -np.inf, score), False, negatives)
        sides = pd.DataFrame({"window": np.arange(score.size), "anchor_id": np.repeat(ids, positives), "positive_id": positive.ravel(), "positive_score": score.ravel()})
        sides = spark.createDataFrame(sides.dropna().astype("int64"), "window bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
        result = _search(written, zones, other).join(sides, "window").withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        result.select(*[c.split()[0] for c in kind.split(", ")]).write.parquet(f"{base}/found/turn={turn}")
        block, row, v = some.iloc[-1][["block", "id", "v"]]
        here = F.struct(F.lit(int(block)).cast("bigint"), F.lit(int(row)).cast("bigint"), F.lit([int(x) for x in v]).cast("array<bigint>"))
        after = (F.col("block") >= int(block)) & (F.struct("block", "id", "v") > here)
        turn += 1
