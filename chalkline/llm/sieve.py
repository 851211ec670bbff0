"""A Bloom filter for pruning a large table before a selective join."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from chalkline.operators.frames import aggregate, project
from chalkline.storage.scratch import settle

# Each filter page is a 4 KB Spark bitmap, so this caps the broadcast at 64 MB.
MAX_PAGES = 2**14

_PAGE_BITS = 2**15
_BITS_PER_KEY = 16
_N_HASHES = 3


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `lookup` and the rest.

    The Bloom filter's false positive rate is about 1 in 200, and rises once `lookup` exceeds 33
    million keys. False positives only add work for the exact join that follows.
    """
    n_pages = min(
        math.ceil(max(lookup.count(), 1) * _BITS_PER_KEY / _PAGE_BITS), MAX_PAGES
    )
    page_expr = f"pmod(xxhash64({key}), {n_pages})"
    bit_exprs = [
        f"int(pmod(xxhash64({key}, {seed}), {_PAGE_BITS}))" for seed in range(_N_HASHES)
    ]
    bit_positions = project(
        lookup, sieve_page=page_expr, bit=f"explode(array({', '.join(bit_exprs)}))"
    )
    pages = aggregate(
        bit_positions, ["sieve_page"], sieve_bits="bitmap_construct_agg(bit)"
    )
    pages = broadcast(settle(pages))

    def is_bit_set(bit_expr: str) -> str:
        byte_expr = f"int(conv(hex(substring(sieve_bits, shiftright({bit_expr}, 3) + 1, 1)), 16, 10))"
        return f"getbit({byte_expr}, {bit_expr} % 8) = 1"

    might_contain = expr(
        " AND ".join([f"sieve_page = {page_expr}", *map(is_bit_set, bit_exprs)])
    )
    return df.join(pages, might_contain, "left_semi"), df.join(
        pages, might_contain, "left_anti"
    )
