"""Encoding documents as SentencePiece token ids, and decoding them.

The lattice is built once for each distinct word in the corpus. Each bundle of documents emits a
request per distinct word. Requests are hash-partitioned by word, the words are segmented, and only
the tokens are shuffled back to the bundles. A frequent word therefore costs one request per bundle,
and no vocabulary is broadcast.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh32_intdigest

from chalkline.llm.batches import slice_batches
from chalkline.llm.lattice import segment_words
from chalkline.llm.long_words import MAX_WORD_CHARS, LongWordStitcher
from chalkline.llm.parcels import (
    AddressedRecords,
    apply_per_address,
    bundle_documents,
    map_and_shuffle,
    unpack_bundle,
    partition_by_address,
    unpack_parcels,
)
from chalkline.llm.pieces import PieceModel, Detokenizer, WordSplitter
from chalkline.operators.frames import project

# A lattice is hundreds of times larger than its word, so words need more partitions than texts.
_PARTITION_MULTIPLIER = 4

_REQUESTS_SCHEMA = pa.schema({"word": pa.string(), "bundle": pa.int32()})
_LEXICON_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})
_RESULT_SCHEMA = (
    "doc_id bigint, token_ids array<int>, n_tokens bigint, round_trip boolean"
)


def encode_documents(
    docs: DataFrame, model: PieceModel, bundle_bytes: int = 2**24
) -> DataFrame:
    """Return doc_id, token_ids, n_tokens and round_trip (whether the ids decode to the text) per row.

    The ids match the sentencepiece library's, without BOS and EOS tokens, for texts and words of
    any length. The one exception is a literal whitespace marker, U+2581, which is encoded as byte
    tokens rather than treated as a space so that it decodes exactly. Ties between merges go to the
    leftmost, and ties between unigram paths go to the one with the longer last piece.

    Null and empty texts have no tokens. Duplicate rows and null ids pass through, other columns are
    ignored, and empty input returns no rows.
    """
    bundles, n_bundles = bundle_documents(docs, bundle_bytes)
    n_addresses = _PARTITION_MULTIPLIER * n_bundles
    tokenizer_kwargs = {"splitter": model.splitter, "stitcher": model.stitcher}
    build_requests = partial(
        _build_word_requests, n_addresses=n_addresses, **tokenizer_kwargs
    )
    requests = map_and_shuffle(
        build_requests, bundles, n_addresses=n_addresses, spread=_PARTITION_MULTIPLIER
    )
    words = apply_per_address(
        _deduplicate_words, requests, returns="word string, address int"
    )
    lexicon = segment_words(partition_by_address(words, _PARTITION_MULTIPLIER), model)
    build_responses = partial(
        _build_token_responses, schema=_build_token_schema(model.speller)
    )
    responses = map_and_shuffle(
        build_responses, requests, lexicon, n_addresses=n_bundles
    )
    encode_bundle = partial(_encode_bundle, speller=model.speller, **tokenizer_kwargs)
    return apply_per_address(encode_bundle, bundles, responses, returns=_RESULT_SCHEMA)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each (doc_id, token_ids) row to (doc_id, text) using `Detokenizer.spell`.

    No shuffle is needed. Token lists may have any length, duplicate rows pass through, other
    columns are ignored, and empty input returns no rows. An out-of-vocabulary id fails the job.
    """
    detokenizer = model.speller

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = detokenizer.spell(batch["token_ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    typed = project(
        encoded, doc_id="bigint(doc_id)", token_ids="CAST(token_ids AS array<int>)"
    )
    return typed.mapInArrow(decode_batches, "doc_id bigint, text string")


def _build_word_requests(
    bundle: int,
    texts: pa.Table,
    splitter: WordSplitter,
    stitcher: LongWordStitcher,
    n_addresses: int,
) -> AddressedRecords:
    batches = slice_batches(unpack_bundle(texts).to_batches())
    words_per_batch = [
        splitter.split(batch["text"]).values.unique() for batch in batches
    ]
    words = pa.chunked_array(words_per_batch).unique()
    if long_words := words.filter(_is_long_word(words)).to_pylist():
        parts = pa.array(set().union(*map(stitcher.parts, long_words)))
        words = pa.chunked_array(
            [words.filter(pc.invert(_is_long_word(words))), parts]
        ).unique()
    # Sorted words compress better.
    words = words.sort()
    hashes = np.fromiter(
        map(xxh32_intdigest, words.cast(pa.binary()).to_numpy(False)), np.uint32
    )
    bundle_ids = np.full(len(words), bundle, np.int32)
    return pa.table([words, bundle_ids], schema=_REQUESTS_SCHEMA), hashes % n_addresses


def _deduplicate_words(address: int, requests: pa.Table) -> pa.Table:
    words = unpack_parcels(requests, _REQUESTS_SCHEMA)["word"].unique()
    return pa.table({"word": words, "address": np.full(len(words), address, np.int32)})


def _build_token_schema(speller: Detokenizer) -> pa.Schema:
    id_type = pa.from_numpy_dtype(np.min_scalar_type(len(speller.spellings)))
    return pa.schema({"id": id_type, "begins_word": pa.bool_()})


def _build_token_responses(
    address: int, requests: pa.Table, lexicon: pa.Table, schema: pa.Schema
) -> AddressedRecords:
    """Emit one record per token of each request. Words are omitted, as the tokens decode to them."""
    word_requests = unpack_parcels(requests, _REQUESTS_SCHEMA)
    ids = (
        lexicon["ids"]
        .take(pc.index_in(word_requests["word"], lexicon["word"]))
        .combine_chunks()
    )
    request_indices = ids.value_parent_indices().to_numpy()
    tokens = pa.table(
        [ids.flatten(), np.diff(request_indices, prepend=-1) > 0], schema=schema
    )
    return tokens, word_requests["bundle"].to_numpy()[request_indices]


def _responses_to_lexicon(answers: pa.Table, speller: Detokenizer) -> pa.Table:
    tokens = unpack_parcels(answers, _build_token_schema(speller))
    ids = tokens["id"].combine_chunks()
    offsets = np.flatnonzero(np.append(tokens["begins_word"].to_numpy(), True)).astype(
        np.int32
    )
    words = pc.binary_join(
        pa.ListArray.from_arrays(offsets, speller.spellings.take(ids)), b""
    )
    return pa.table(
        [words, pa.ListArray.from_arrays(offsets, ids)], schema=_LEXICON_SCHEMA
    )


def _encode_bundle(
    bundle: int,
    texts: pa.Table,
    answers: pa.Table,
    splitter: WordSplitter,
    stitcher: LongWordStitcher,
    speller: Detokenizer,
) -> pa.Table:
    batches = list(slice_batches(unpack_bundle(texts).to_batches()))
    words_per_batch = [splitter.split(batch["text"]) for batch in batches]
    all_words = pa.chunked_array(words.values for words in words_per_batch)
    lexicon = _add_long_words(
        _responses_to_lexicon(answers, speller), all_words, stitcher
    )
    indices = pc.index_in(all_words, lexicon["word"])
    lexicon_token_ids = lexicon["ids"].combine_chunks()
    encoded = []
    for batch, words in zip(batches, words_per_batch, strict=True):
        batch_indices = indices[: len(words.values)]
        indices = indices[len(words.values) :]
        ids_per_word = lexicon_token_ids.take(batch_indices.combine_chunks())
        token_ids = pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )
        columns = {
            "doc_id": batch["doc_id"],
            "token_ids": token_ids,
            "n_tokens": token_ids.value_lengths().cast(pa.int64()),
            "round_trip": pc.equal(
                speller.spell(token_ids), batch["text"].fill_null("")
            ),
        }
        encoded.append(pa.record_batch(columns))
    return pa.Table.from_batches(encoded)


def _add_long_words(
    lexicon: pa.Table, words: pa.ChunkedArray, stitcher: LongWordStitcher
) -> pa.Table:
    """Add the long words in `words` to a lexicon that already contains their parts."""
    long_words = words.filter(_is_long_word(words)).unique().to_pylist()
    if not long_words:
        return lexicon
    word_to_index = {
        word: index for index, word in enumerate(lexicon["word"].to_pylist())
    }
    lexicon_token_ids = lexicon["ids"].combine_chunks()

    def get_token_ids(part: str) -> np.ndarray:
        return lexicon_token_ids[word_to_index[part]].values.to_numpy()

    stitched_ids = [stitcher.stitch(word, get_token_ids) for word in long_words]
    return pa.concat_tables(
        [lexicon, pa.table([long_words, stitched_ids], schema=_LEXICON_SCHEMA)]
    )


def _is_long_word(words: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    return pc.greater(pc.utf8_length(words), MAX_WORD_CHARS)
