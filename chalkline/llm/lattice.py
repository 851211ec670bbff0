"""Subword segmentation using joins and the higher-order `aggregate` function.

The substrings of a word that match vocabulary pieces form the edges of its lattice. The Viterbi
fold visits edges by end position, longest first, records the last edge of the best path to each
position, and backtracks from the end of the word. For a unigram model, the best path has the
highest total score. Byte-pair (BPE) scores are merge priorities and must not be summed. For BPE,
the path ends in the longest piece reachable by merging: one whose prefixes all merge to the right
before a merge with the text on their left can preempt them.
"""

import json

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from chalkline.functions.expressions import literal
from chalkline.llm.pieces import PieceModel
from chalkline.operators.frames import aggregate, project
from chalkline.storage.scratch import settle

_PIECES_SCHEMA = (
    "piece string, id int, score float, heads array<float>, tails array<float>"
)

# In the fold, `last[n]` is the last edge of the best path over the first n characters.
_PATH_SCORE = "coalesce(last[edge.start].score, 0F) + edge.score"
_UNIGRAM_STEP = f"""IF(get(last, edge.stop).score >= {_PATH_SCORE}, last, array_append(
    slice(last, 1, edge.stop), struct(edge.stop, edge.start, edge.id, {_PATH_SCORE} AS score)))"""

# Merges with equal scores apply left to right. A null in `last` represents a single character.
_IS_MERGE_PREEMPTED = """array_contains(
    transform(edge.heads, (head, k) -> get(get(last, edge.start + k + 1).tails, k) >= head),
    true)"""
_BYTE_PAIR_STEP = f"""IF(size(last) > edge.stop OR {_IS_MERGE_PREEMPTED}, last,
    array_insert(last, edge.stop + 1, edge))"""


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add an `ids` column with the token ids of `word`. Rows must be distinct and words non-empty.

    Out-of-vocabulary characters fall back to UTF-8 byte tokens. Edges are grouped without a
    shuffle if `words` is already partitioned by a subset of its columns.
    """
    max_len = pc.max(pc.utf8_length(model.pieces["piece"])).as_py()
    # The aggregation sorts the edges, which takes linear time if the words are presorted.
    sorted_words = words.sortWithinPartitions(*words.columns)
    stops = project(sorted_words, "*", stop="explode(sequence(1, length(word)))")
    if model.is_byte_pair:
        # Single characters are the fallback where no piece is reached, so only the first is listed.
        max_start = "greatest(stop - 2, 0)"
        weights = "heads, tails"
        step = _BYTE_PAIR_STEP
    else:
        max_start = "stop - 1"
        weights = "coalesce(score, 0F) AS score"
        step = _UNIGRAM_STEP
    spans = project(
        stops,
        "*",
        start=f"explode(sequence(greatest(stop - {max_len}, 0), {max_start}))",
    )
    substrings = project(spans, "*", piece="substring(word, start + 1, stop - start)")
    # Safe to broadcast: the piece table's size depends on the vocabulary, not the corpus.
    pieces = broadcast(_materialize_pieces(words.sparkSession, model.pieces))
    matched = substrings.join(pieces, "piece", "left").filter(
        "id IS NOT NULL OR stop = start + 1"
    )

    edges = f"sort_array(collect_list(struct(stop, start, id, {weights})))"
    initial = "array_append(slice(edges, 1, 0), NULL)"
    ids_expr = f"aggregate(edges, {initial}, (last, edge) -> {step}, last -> {_build_backtrack_expr(model)})"
    return project(
        aggregate(matched, words.columns, edges=edges), *words.columns, ids=ids_expr
    )


def _materialize_pieces(spark: SparkSession, pieces: pa.Table) -> DataFrame:
    """Write the pieces to a scratch table from an executor.

    This avoids `createDataFrame`, which embeds the rows in the query plan, where the driver copies
    them several times during optimisation.
    """
    batches = pieces.to_batches()
    one_row = spark.range(1, numPartitions=1)
    return settle(
        one_row.mapInArrow(
            lambda inputs: (batch for _ in inputs for batch in batches), _PIECES_SCHEMA
        )
    )


def _build_backtrack_expr(model: PieceModel) -> str:
    char_pieces = model.pieces.filter(
        pc.equal(pc.utf8_length(model.pieces["piece"]), 1)
    )
    ids = dict(
        zip(
            char_pieces["piece"].to_pylist(), char_pieces["id"].to_pylist(), strict=True
        )
    )
    char_to_id = f"from_json({literal(json.dumps(ids))}, 'map<string,int>')"
    character = "substring(word, stop, 1)"
    byte_ids = f"""transform(
        regexp_extract_all(hex({character}), '..', 0),
        digits -> {model.first_byte_id} + int(conv(digits, 16, 10)))"""
    token = f"coalesce(get(last, stop).id, {char_to_id}[{character}])"
    return f"""aggregate(
        sequence(length(word), 1, -1),
        struct(length(word) AS start, CAST(array() AS array<int>) AS ids),
        (path, stop) -> IF(stop > path.start, path, struct(
            coalesce(get(last, stop).start, stop - 1) AS start,
            IF({token} IS NULL, {byte_ids} || path.ids, array_prepend(path.ids, {token})) AS ids)),
        path -> path.ids)"""
