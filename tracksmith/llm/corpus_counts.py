"""Counts of very many keys over a whole corpus, brought back to the texts that use them.

Texts are dealt into blocks of bounded size.  Each block counts its own keys
and sends one quotient filter to every shard of the key space.  A shard adds
up the filters of all blocks and answers each with the totals of its keys, in
the order in which the block holds them, so no key travels back.  A key
reaches its shard once per block, however frequent it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tracksmith.llm.quotient_filter import QuotientFilter, filters, pack, unpack
from tracksmith.session import ship_package

#: Distinct keys of all blocks that one shard takes on average.
KEYS_PER_SHARD = 3_000_000
#: Role of the answers that hold a shard's summary rather than a block's totals.
SUMMARY = -2

FILTER_SCHEMA = "shard int, n long, runs binary, remainders binary, counts binary, block long, role int"
ANSWER_SCHEMA = "role int, block long, shard int, n long, width int, keys binary, totals binary"
_ANSWER = pa.schema([("role", pa.int32()), ("block", pa.int64()), ("shard", pa.int32()), ("n", pa.int64()),
                     ("width", pa.int32()), ("keys", pa.binary()), ("totals", pa.binary())])

Summary = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def block_numbers() -> Iterator[int]:
    """Numbers for the blocks of one task, different in all tasks of a stage."""
    context = TaskContext.get()
    first = (context.partitionId() if context else 0) << 32
    while True:
        yield first
        first += 1


def shard_bits(n_keys: int) -> int:
    """Bits that name a shard, for this many keys in all blocks together."""
    return max(0, n_keys // KEYS_PER_SHARD).bit_length()


def filter_rows(block: int, role: int, keys: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """The block's filters as rows of FILTER_SCHEMA."""
    found = filters(keys, counts, bits)
    columns = [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 5,
                                              [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()])]
    return pa.RecordBatch.from_arrays([*columns, pa.array([block] * len(found), pa.int64()), pa.array([role] * len(found), pa.int32())],
                                      names=["shard", "n", "runs", "remainders", "counts", "block", "role"])


def corpus_totals(sent: DataFrame, bits: int, roles: int, summarise: Summary,
                  answer: Callable[[int, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Add up the filters of all blocks, as rows of ANSWER_SCHEMA.

    Each filter is answered by the totals of its keys: those over the blocks of
    role 0, then those of role 1 and so on.  Blocks with a role below zero are
    answered but not counted.  ``summarise`` gets each shard's distinct keys and
    their totals (one row per role) and returns keys and one number for each,
    which come as a row of role SUMMARY.  ``answer`` may turn the totals into other
    rows of numbers for the blocks of a role.
    """
    ship_package(sent.sparkSession)

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        shard = rows[0]["shard"]
        parts = [QuotientFilter(shard, r["n"], r["runs"], r["remainders"], r["counts"]) for r in rows]
        keys, places = np.unique(np.concatenate([p.keys(bits) for p in parts]), return_inverse=True)
        totals, ends = np.zeros((roles, len(keys)), np.int64), np.cumsum([0, *(p.n for p in parts)])
        for row, part, a, b in zip(rows, parts, ends, ends[1:]):
            if row["role"] >= 0:
                totals[row["role"], places[a:b]] += unpack(part.counts, part.n).astype(np.int64)
        values = {r: answer(r, totals) if answer else totals for r in {row["role"] for row in rows}}
        answers = [(r["role"], r["block"], shard, p.n, len(values[r["role"]]), None, pack(values[r["role"]][:, places[a:b]].reshape(-1)))
                   for r, p, a, b in zip(rows, parts, ends, ends[1:])]
        found, numbers = summarise(keys, totals)
        answers.append((SUMMARY, None, shard, len(found), 1, pack(found), pack(numbers)))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*answers), _ANSWER)], schema=_ANSWER)

    return sent.groupBy("shard").applyInArrow(merge, ANSWER_SCHEMA)


def block_totals(answers: pa.Table) -> np.ndarray:
    """The rows of numbers for a block's ordered keys, from all answers to the block."""
    rows = sorted(answers.to_pylist(), key=lambda r: r["shard"])
    if not rows:
        return np.zeros((1, 0), np.int64)
    return np.concatenate([unpack(r["totals"], r["width"] * r["n"]).astype(np.int64).reshape(r["width"], -1) for r in rows], axis=1)


def with_answers(blocks: DataFrame, answers: DataFrame, step: Callable[[dict, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``step`` to every block, given as a dictionary of its columns, and the answers to it."""

    def run(block: pa.Table, given: pa.Table) -> pa.Table:
        return step(block.to_pylist()[0], given)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)
