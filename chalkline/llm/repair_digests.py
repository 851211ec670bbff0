"""Per-conversation repair summaries: metrics, audit trail and a digest of the repaired turns."""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.llm.chat_repair import REPAIR_METRICS, count_gaps, repair_conversations
from chalkline.operators.frames import project, union_by_name
from chalkline.operators.joins import join_lookup

_REPAIRS_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", *REPAIR_METRICS), pa.int64())
    | dict.fromkeys(("audit", "repaired_sha256"), pa.string())
)


def compute_repair_digests(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Return gaps, `REPAIR_METRICS`, audit and repaired_sha256 per distinct conv_id in `expected`.

    The digest covers the repaired turns as `role:text` lines. Conversations missing from `turns`
    get zero counts, an empty audit and the digest of the empty string. Multi-part conversations are
    hashed incrementally, in part order.
    """
    parts = project(
        repair_conversations(turns),
        "* EXCEPT (repaired)",
        text=r"concat_ws('\n', transform(repaired, it -> it.role || ':' || it.text))",
    )
    single_part = project(
        parts.filter("is_whole"),
        "conv_id",
        *REPAIR_METRICS,
        "audit",
        repaired_sha256="sha2(text, 256)",
    )
    partitioned = parts.filter("NOT is_whole").repartition("conv_id")
    multi_part = partitioned.sortWithinPartitions("conv_id", "part").mapInArrow(
        _digest_batches, single_part.schema
    )
    result = project(expected, conv_id="bigint(conv_id)").distinct()
    for summary in (count_gaps(turns), union_by_name([single_part, multi_part])):
        result = join_lookup(result, summary.hint("merge"), ["conv_id"])
    defaults = {"audit": "", "repaired_sha256": sha256().hexdigest()}
    return result.fillna(dict.fromkeys(("gaps", *REPAIR_METRICS), 0) | defaults)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
    conversations = (
        _digest_conversation(*group) for group in groupby(parts, itemgetter("conv_id"))
    )
    for chunk in batched(conversations, 256):
        yield pa.record_batch(list(zip(*chunk, strict=True)), _REPAIRS_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> Sequence:
    counts, audits, digest, separator = [0] * len(REPAIR_METRICS), [], sha256(), ""
    for part in parts:
        counts = [
            count + part[name]
            for count, name in zip(counts, REPAIR_METRICS, strict=True)
        ]
        audits.append(part["audit"])
        if part["text"]:
            digest.update((separator + part["text"]).encode())
            separator = "\n"
    return conv_id, *counts, "".join(audits), digest.hexdigest()
