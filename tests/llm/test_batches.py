"""The helpers that tasks use on their batches."""

import random

import numpy as np
import pyarrow as pa

from chalkline.llm.batches import SLICE_BYTES, slice_batches, word_hashes
from chalkline.llm.parcels import pack_parcels, unpack_parcels


def test_word_hashes_are_equal_exactly_for_equal_words():
    draw = random.Random(1)
    bits = [b"a", b"b", b"\0", b"a" * 7, b"a" * 30, "é".encode(), b" ", b"\n\x0b"]
    texts = [
        b"".join(draw.choices(bits, k=size)) for size in (0, 1, 50, 0, 400_000, 3, 0)
    ]
    pairs = {
        pair
        for text, hashes in zip(texts, word_hashes(texts), strict=True)
        for pair in zip(text.split(), hashes.tolist(), strict=True)
    }
    words, hashes = zip(*pairs)
    assert len(pairs) == len(set(words)) == len(set(hashes))


def test_slices_keep_every_row_and_stay_small():
    texts = [None, "", *["x" * 100_000] * 50]
    batch = pa.record_batch({"text": texts})
    parts = [
        part["text"].to_pylist() for part in slice_batches([batch.slice(0, 0), batch])
    ]
    assert sum(parts, []) == texts
    assert max(map(len, parts)) * 100_000 < 2 * SLICE_BYTES


def test_parcels_hold_their_addresses_records_in_order():
    records = pa.table({"n": [5, None, 3, 2]})
    parcels = pack_parcels(records, np.array([7, 1, 7, 1]))
    assert parcels["address"].to_pylist() == [1, 7]
    assert unpack_parcels(parcels, records.schema)["n"].to_pylist() == [None, 2, 5, 3]
