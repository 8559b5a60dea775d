"""Compare the members of groups with each other, however large a group is.

A large group is cut into blocks, and every pair of blocks becomes its own
piece of work; small groups are bundled.  No task holds more than two blocks of
one group, and what comes out are the links that hold a group together, not all
its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINK_SCHEMA = "a long, b long"


def deal_blocks(members: DataFrame, block: int) -> DataFrame:
    """Add ``low`` and ``high``, the pair of blocks in which a row is compared.

    ``members`` holds ``grp``, ``node`` and ``n``, the size of the group.  A
    row of a group with k blocks is repeated k times.
    """
    blocks = F.ceil(F.col("n") / block).cast("int")
    return (members.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("other", "n"))


def links_in_blocks(dealt: DataFrame, bundles: int,
                    similar: Callable[[list, list], np.ndarray]) -> DataFrame:
    """Links (a, b) that connect the similar members of each group.

    ``dealt`` holds ``grp, node, own, low, high, payload``.  ``similar(x, y)``
    gets the payloads of two blocks and returns a boolean matrix.
    """
    def compare(table: pa.Table) -> pa.Table:
        found = [np.zeros((0, 2), dtype=np.int64)]
        for rows in groups_of(table):
            node, own = table["node"].to_numpy()[rows], table["own"].to_numpy()[rows]
            payload = table["payload"].take(pa.array(rows)).to_pylist()
            left = own == own.min()
            right = ~left if not left.all() else left
            near = similar([p for p, k in zip(payload, left) if k], [p for p, k in zip(payload, right) if k])
            found.append(spanning_links(node[left], node[right], near))
        found = np.concatenate(found)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    bundle = F.pmod(F.xxhash64("grp", "low", "high"), F.lit(max(1, bundles)))
    return (dealt.withColumn("bundle", bundle).groupBy("bundle").applyInArrow(compare, LINK_SCHEMA))


def groups_of(table: pa.Table) -> Iterator[np.ndarray]:
    """Row numbers of each (grp, low, high) with at least two rows."""
    keys = [table[k].to_numpy() for k in ("high", "low", "grp")]
    order = np.lexsort(keys)
    new = np.zeros(len(order), dtype=bool)
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    for rows in np.split(order, np.flatnonzero(new)):
        if len(rows) > 1:
            yield rows


def spanning_links(left: np.ndarray, right: np.ndarray, near: np.ndarray) -> np.ndarray:
    """As few links as connect what the pairs marked in ``near`` connect."""
    near = near.copy()
    out = []
    for i in range(len(left)):
        if not near[i].any():
            continue
        rows, columns = {i}, near[i].copy()
        todo = columns.copy()
        near[i] = False
        while todo.any():
            more = np.flatnonzero(near[:, todo].any(axis=1))
            todo = near[more].any(axis=0) & ~columns
            columns |= todo
            near[more] = False
            rows.update(more.tolist())
        members = np.unique(np.concatenate([left[list(rows)], right[columns]]))
        out.append(np.stack([members[1:], np.full(len(members) - 1, members[0])], axis=1))
    return np.concatenate(out) if out else np.zeros((0, 2), dtype=np.int64)
