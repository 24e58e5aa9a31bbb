"""Packing documents into fixed windows with minimum bin slack.

Every document is encoded once and cut at multiples of the window; only its
last piece is shorter than a window.  How the short pieces fill windows
depends on their lengths alone, so the plan is made on the histogram of
lengths (at most ``window`` numbers, however many documents there are).  For
each window the largest piece left goes in first, and a subset-sum table kept
as the bits of one integer finds the multiset of remaining lengths that comes
closest to the capacity.  That multiset repeats while its lengths last.  Spark
then ranks the pieces of each length and looks up where each rank goes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.frames import rank_in_groups, whole_text
from auditlens.llm.tokens import encoder, read_tokenizer
from auditlens.session import cut_lineage

END_OF_DOCUMENT = 1
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def document_pieces(docs: DataFrame, tokenizer: str, window: int, id_column: str = "doc_id",
                    text: str = "text", end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut them at multiples of ``window``."""
    definition = read_tokenizer(tokenizer)
    end, step = end_id.to_bytes(4, "little"), 4 * window

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(body.as_py()) + end
                for at in range(0, len(ids), step):
                    piece = ids[at : at + step]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col(id_column).cast("long"), whole_text(text)).mapInArrow(cut, PIECES)


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, at most ``counts`` of each, whose sum is closest below ``capacity``.

    Bit ``s`` of ``sums`` says that the sum ``s`` can be reached.  A length
    with many pieces enters in doubling packets, and the table before each
    packet is kept, so walking back tells which packets the best sum used.
    """
    sums, limit, packets = 1, (1 << (capacity + 1)) - 1, []
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        left, size = min(counts[length], capacity // length), 1
        while left > 0 and not sums >> capacity:
            size = min(size, left)
            packets.append((length, size, sums))
            sums |= (sums << (size * length)) & limit
            left, size = left - size, 2 * size
    at, chosen = sums.bit_length() - 1, {}
    for length, size, before in reversed(packets):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + size
            at -= size * length
    return chosen


def plan_windows(counts: dict[int, int], window: int) -> list[tuple[int, dict[int, int]]]:
    """``(repeats, lengths with counts)`` for all pieces, the largest piece left leading each window."""
    left, plan = {n: c for n, c in counts.items() if c > 0}, []
    while left:
        first = max(left)
        left[first] -= 1
        chosen = fill_window({n: c for n, c in left.items() if c > 0}, window - first)
        left[first] += 1
        chosen[first] = chosen.get(first, 0) + 1
        repeats = min(left[n] // c for n, c in chosen.items())
        plan.append((repeats, chosen))
        for n, c in chosen.items():
            left[n] -= repeats * c
            if not left[n]:
                del left[n]
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> dict[str, np.ndarray]:
    # Per length and run of ranks: the run's first window, pieces per window and first offset.
    rows, used, sequence = [], {}, 0
    for repeats, chosen in plan:
        offset = 0
        for length, each in chosen.items():
            start = used.get(length, 0)
            rows.append((length, start, sequence, each, offset))
            used[length] = start + repeats * each
            offset += length * each
        sequence += repeats
    columns = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T
    return dict(zip(("length", "start", "sequence", "each", "offset"), columns))


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, id_column: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per piece: where it comes from and where it lies.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``.  Each id of each document lies in exactly one piece, and the
    pieces of a sequence follow one another from offset 0.  A null or empty
    text is the end id alone.  Rows that repeat an id are packed one by one,
    a null id is carried along, an empty table gives no rows and other
    columns are ignored.
    """
    pieces = cut_lineage(document_pieces(docs, tokenizer, window, id_column, text))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = _places(plan_windows(counts, window))
    rank_bits = 48  # a length and a rank share one sorted key

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, nth = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        run = np.searchsorted((places["length"] << rank_bits) + places["start"], (size << rank_bits) + nth, "right") - 1
        nth = nth - places["start"][run]
        each = places["each"][run]
        return pd.DataFrame({
            "sequence_id": places["sequence"][run] + nth // each,
            "offset": places["offset"][run] + nth % each * size,
        })

    ranked = rank_in_groups(pieces, "length", ["doc_id", "start"])
    return ranked.withColumn("place", place("length", "rank")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset"
    )
