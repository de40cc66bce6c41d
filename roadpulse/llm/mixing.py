"""Interleave sources by target weights with proportionate-fair (Pfair) scheduling.

Each source's documents form blocks of equal size.  One block is placed per
slot.  In an ideal mix all sources flow at once, each at its exact weight, and
when one runs out the others share its part by their weights.  A block may
not be placed before the slot in which the ideal mix begins it and is due by
the slot in which the ideal mix ends it; of the blocks that may be placed, the
one due first goes next.  So after any number of slots every source is less
than one block away from its target share.  All documents are placed, none
twice.

Weights are taken as written (0.1 is a tenth) and all slots are whole-number
arithmetic, so nothing is rounded.  The order of the blocks is worked out on
Spark's driver, one step and a few bytes for each block.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Mapping
from fractions import Fraction
from heapq import heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import free_name, number_rows

# Slots of a source's blocks, PART_BLOCKS in each row.
SCHEDULE = "source_key string, part long, places array<long>"
PART_BLOCKS = 1000


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> dict[str, array]:
    """Slots of each source's blocks, by earliest deadline among those the ideal mix has begun."""
    exact = {s: Fraction(str(weights[s])) for s, n in blocks.items() if n}
    scale = math.lcm(*(w.denominator for w in exact.values()))
    flow = {s: int(w * scale) for s, w in exact.items()}
    # While the sources from ``ends[k]`` on flow, block i of source s begins at before[k] + i * total[k] / flow[s].
    ends = sorted(flow, key=lambda s: (Fraction(blocks[s], flow[s]), s))
    before, total = [0], [sum(flow.values())]
    for s in ends:
        before.append(before[-1] + blocks[s])
        total.append(total[-1] - flow[s])
    phase = dict.fromkeys(flow, 0)
    places = {s: array("q") for s in flow}
    begun: dict[int, list[str]] = {0: sorted(flow)}
    due: list[tuple[int, str]] = []
    for slot in range(sum(blocks.values())):
        for s in begun.pop(slot, ()):
            done, k = len(places[s]) + 1, phase[s]
            while done * flow[ends[k]] > blocks[ends[k]] * flow[s]:
                k += 1
            phase[s] = k
            heappush(due, (before[k] - (-done * total[k] // flow[s]), s))
        _, s = heappop(due)
        places[s].append(slot)
        done, k = len(places[s]), phase[s]
        if done < blocks[s]:
            begun.setdefault(max(slot + 1, before[k] + done * total[k] // flow[s]), []).append(s)
    return places


def mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_rows: int = 16,
    power: float = 0.5,
) -> DataFrame:
    """``docs`` with ``slot`` and ``position``, the place of each document in the mixed order.

    ``weights`` gives the target weight of every value of ``source``, null
    included.  Without it a source's weight is its number of documents to the
    ``power``, which tones down sources that dominate the corpus.  Inside a
    source the order is shuffled, repeatably.  Clashing column names get
    underscores.  An empty table stays empty.
    """
    spark = docs.sparkSession
    key, number, slot, position = (free_name(docs, n) for n in ("source_key", "source_row", "slot", "position"))
    source_key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    keyed = docs.withColumn(key, source_key)
    counts = {r[0]: r[1] for r in keyed.groupBy(key).count().collect()}
    if weights is None:
        targets = {s: n**power for s, n in counts.items()}
    else:
        targets = {"" if s is None else f"={s}": w for s, w in weights.items()}
        if missing := [s for s in counts if targets.get(s, 0) <= 0]:
            raise ValueError(f"no positive target weight for {sorted(missing)}")
    placed = schedule({s: -(-n // block_rows) for s, n in counts.items()}, targets)
    rows = [
        (s, at // PART_BLOCKS, places[at : at + PART_BLOCKS].tolist())
        for s, places in placed.items() for at in range(0, len(places), PART_BLOCKS)
    ]
    parts = spark.createDataFrame(rows, SCHEDULE).alias("slots")
    numbered = number_rows(keyed, number, within=key).alias("doc")
    here = (F.col(f"doc.{key}") == F.col("slots.source_key")) & (F.expr(f"doc.{number} div {block_rows * PART_BLOCKS}") == F.col("slots.part"))
    at = F.expr(f"slots.places[cast(doc.{number} div {block_rows} % {PART_BLOCKS} as int)]")
    return numbered.join(F.broadcast(parts), here).select(
        *(F.col(f"doc.`{c}`") for c in docs.columns),
        at.alias(slot),
        (at * block_rows + F.col(f"doc.{number}") % block_rows).alias(position),
    )


def in_mixed_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None, **options) -> DataFrame:
    """``docs`` sorted into the mixed order, columns unchanged."""
    mixed = mix(docs, weights, **options)
    return mixed.orderBy(mixed.columns[-1]).select(*(f"`{c}`" for c in docs.columns))
