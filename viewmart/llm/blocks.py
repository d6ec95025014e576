"""Documents dealt into blocks, which ask about the corpus on behalf of all their documents at once.

Joining a corpus-wide count back to each occurrence of an n-gram would send every occurrence of a common one to a
single task. A block asks for each n-gram once, however many of its documents hold it, and gets one answer. Documents
are dealt by a hash, so neither a source nor a group of copies can overload a block.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewmart.llm.arrays import find_in_sorted, run_starts
from viewmart.llm.exchange import PACKETS_SCHEMA, BucketShuffle, unpack_packets
from viewmart.llm.runtime import prepare_session

BLOCK_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 32
_KEY_BITS = 30


def estimate_text_bytes(docs: DataFrame) -> int:
    """The size of all texts, with an allowance for each row. There are at most half as many words."""
    return (
        docs.selectExpr(
            f"sum(coalesce(octet_length(text), 0) + {_ROW_OVERHEAD_BYTES}L)"
        ).first()[0]
        or 0
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class DocumentBlocks:
    """``docs`` in blocks of about ``block_bytes``.

    A block is an Arrow table with ``doc_id``, ``text``, its own number in ``block``, and a ``key`` that is equal for
    rows with the same id and text. A row lies in block ``key % count``. All steps of one query share one shuffle.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        prepare_session(docs.sparkSession)
        self.count = 1 + estimate_text_bytes(docs) // block_bytes
        self._columns = docs.columns
        doc_id = col("doc_id").cast("long")
        text = col("text").cast("string")
        key = xxhash64(doc_id, text)
        others = struct(
            *(_quote_identifier(name) for name in docs.columns if name != "text")
        )
        self._rows = docs.select(
            pmod(key, lit(self.count)), key, doc_id, text, others
        ).toDF("block", "key", "doc_id", "text", "others")

    def apply(self, function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """The rows that ``function`` makes of each block."""
        return self._rows.groupBy("block").applyInArrow(
            lambda block: function(block), schema
        )

    def apply_with(
        self,
        answers: DataFrame,
        function: Callable[[pa.Table, pa.Table], Mapping],
        schema: str | StructType,
    ) -> DataFrame:
        """The columns that ``function`` makes of each block and the ``answers`` whose ``bucket`` is its number."""
        columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        arrow_schema = to_arrow_schema(columns)

        def per_block(block: pa.Table, answered: pa.Table) -> pa.Table:
            return pa.table(function(block, answered), arrow_schema)

        return (
            self._rows.groupBy("block")
            .cogroup(answers.groupBy("bucket"))
            .applyInArrow(per_block, columns)
        )

    def annotate(
        self,
        answers: DataFrame,
        function: Callable[[pa.Table, pa.Table], Mapping],
        added: str,
    ) -> DataFrame:
        """The documents with the ``added`` columns, and any new ``text``, that ``function`` gives for a block."""
        new = StructType.fromDDL(added)
        schema = StructType(
            [self._rows.schema["others"], *StructType.fromDDL("text string"), *new]
        )

        def annotated(block: pa.Table, answered: pa.Table) -> Mapping:
            return {
                "others": block["others"],
                "text": block["text"],
                **function(block, answered),
            }

        made = ["text", *new.names]
        kept = {
            name: f"others.{_quote_identifier(name)}"
            for name in self._columns
            if name.lower() not in made
        }
        order = dict.fromkeys(
            [*(name if name in kept else name.lower() for name in self._columns), *made]
        )
        return self.apply_with(answers, annotated, schema).select(
            *(kept.get(name, name) for name in order)
        )


class SharedHashes(NamedTuple):
    """Which of some hashes are held by several documents, by how many, and the least of each label given for them."""

    found: np.ndarray
    holders: np.ndarray
    labels: list[np.ndarray]


@dataclass(frozen=True)
class DocumentFrequencyCounter:
    """Counts the documents that hold each hash, and tells every block about those of its hashes that are shared.

    Hashes are shortened so that about one in a thousand meets another. A count can therefore be too high but never
    too low, and equal hashes always get the same answer.
    """

    blocks: int

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes // np.uint64((1 << 64) // (self.blocks << _KEY_BITS) + 1)

    def take(
        self,
        blocks: DocumentBlocks,
        hashes_of: Callable[[pa.Table], Sequence[np.ndarray]],
    ) -> DataFrame:
        """The answers for all blocks. ``hashes_of`` gives a block's hashes, the row of each, and any labels."""
        exchange = BucketShuffle(self.blocks)

        def ask(block: pa.Table) -> pa.Table:
            hashes, rows, *labels = hashes_of(block)
            order = np.argsort(hashes, kind="stable")
            keys = self._keys(hashes[order])
            firsts = run_starts(keys)
            holdings = run_starts(keys, rows[order])
            holders = np.diff(run_starts(keys[holdings]), append=len(holdings))
            least = [np.minimum.reduceat(label[order], firsts) for label in labels]
            sender = np.full(len(firsts), block["block"][0].as_py())
            return pa.table(
                exchange.send(
                    keys[firsts] >> _KEY_BITS, [keys[firsts], sender, holders, *least]
                )
            )

        def answer(
            _bucket: int, batches: Iterator[pa.Array]
        ) -> Iterator[pa.RecordBatch]:
            keys, senders, holders, *labels = unpack_packets(
                chain.from_iterable(batches), 3
            )
            order = np.argsort(keys)
            firsts = run_starts(keys[order])
            totals = np.add.reduceat(holders[order], firsts)
            least = [np.minimum.reduceat(label[order], firsts) for label in labels]
            groups = np.repeat(
                np.arange(len(firsts)), np.diff(firsts, append=len(keys))
            )
            shared = totals[groups] > 1
            asked, groups = order[shared], groups[shared]
            yield exchange.send(
                senders[asked],
                [keys[asked], *(values[groups] for values in (totals, *least))],
            )

        return exchange.delivered(
            exchange.reduce(blocks.apply(ask, PACKETS_SCHEMA), answer, PACKETS_SCHEMA)
        )

    def read(
        self, answers: pa.Table, hashes: np.ndarray, labels: int = 0
    ) -> SharedHashes:
        """In a task: what a block's ``answers`` say about its ``hashes``."""
        keys, holders, *least = unpack_packets(answers["parcel"], 2 + labels)
        order = np.argsort(keys)
        found, places = find_in_sorted(keys[order], self._keys(hashes))
        places = order[places]
        return SharedHashes(
            found, holders[places].astype(np.int64), [label[places] for label in least]
        )
