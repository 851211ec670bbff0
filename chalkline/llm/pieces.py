"""Load a SentencePiece model as a vocabulary table, with pre-tokenization and detokenization."""

import math
import os
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from chalkline.llm.long_words import LongWordStitcher

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_BATCH_SIZE = 1024
_PIECES_SCHEMA = pa.schema(
    {
        "piece": pa.string(),
        "id": pa.int32(),
        "score": pa.float32(),
        "heads": pa.list_(pa.float32()),
        "tails": pa.list_(pa.float32()),
    }
)


@dataclass(frozen=True)
class WordSplitter:
    """Pre-tokenizer that splits text between characters that are never adjacent in any piece.

    No token can span such a boundary, so each distinct word can be encoded once, independently.
    """

    letter_of: np.ndarray
    joins: np.ndarray
    prefix: str

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        """Split each text into words that concatenate to `prefix` + text. Empty texts yield []."""
        prefixed = [self.prefix + text if text else "" for text in texts.to_pylist()]
        text_starts = np.cumsum([0, *map(len, prefixed)])
        concatenated = "".join(prefixed)
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
        char_ids = self.letter_of.take(code_points, mode="clip")
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self.joins.take(
            char_ids[:-1] * len(self.joins) + char_ids[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        data = concatenated.encode() + b" "
        offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
            boundaries
        ]
        buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
        words = pa.StringArray.from_buffers(len(boundaries) - 1, *buffers)
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, text_starts).astype(np.int32), words
        )


@dataclass(frozen=True)
class Detokenizer:
    """Decodes token ids to text."""

    spellings: pa.BinaryArray
    prefix: str

    def spell(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids, returning null if the list is null or contains a null.

        Control tokens decode to an empty string, and invalid UTF-8 is replaced with U+FFFD.
        """
        token_ids = pa.concat_arrays([token_ids])
        pieces = self.spellings.take(token_ids.values)
        piece_lists = pa.ListArray.from_arrays(
            token_ids.offsets, pieces, mask=token_ids.is_null()
        )
        texts = (
            (
                None
                if data is None
                else data.decode(errors="replace").removeprefix(self.prefix)
            )
            for data in pc.binary_join(piece_lists, b"").to_pylist()
        )
        return pa.array(texts, pa.string())


@dataclass(frozen=True)
class PieceModel:
    """A unigram or byte-pair encoding (BPE) model with byte fallback.

    `pieces` has one row per piece (with space markers replaced by spaces) with its id and score.
    For BPE models it also records the merge history of multi-character pieces. `heads[k - 1]` is
    the score of the merge that consumes the symbol formed by the first k characters, or infinity if
    they never form one symbol. `tails` is the same for the last k characters, with minus infinity.
    """

    is_byte_pair: bool
    pieces: pa.Table
    first_byte_id: int
    splitter: WordSplitter
    stitcher: LongWordStitcher
    speller: Detokenizer


def resolve_model_path(path: str | None = None) -> str:
    """Return `path`, defaulting to `DEFAULT_MODEL` in TOKENIZER_DIR, after checking it exists."""
    if not path and not os.environ.get("TOKENIZER_DIR"):
        raise FileNotFoundError(
            f"set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
        )
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    if not os.path.isfile(path):
        raise FileNotFoundError(f"there is no SentencePiece model at {path}")
    return path


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the model at `resolve_model_path(path)`. Only loading uses the sentencepiece library.

    Raises ValueError unless the model is lossless, i.e. has byte fallback and no normalisation.
    """
    path = resolve_model_path(path)
    processor = SentencePieceProcessor(model_file=path)
    first_byte_id = processor.piece_to_id("<0x00>")
    sample = "A  ﬁ\tＡ "
    if (
        not processor.is_byte(first_byte_id)
        or processor.decode(processor.encode(sample)) != sample
    ):
        raise ValueError(f"{path} normalises text or lacks byte fallback")

    token_bytes, ids, scores = [], {}, {}
    for token_id in range(processor.vocab_size()):
        piece = processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
        if processor.is_byte(token_id):
            token_bytes.append(bytes([token_id - first_byte_id]))
        elif (
            processor.is_control(token_id)
            or processor.is_unknown(token_id)
            or processor.is_unused(token_id)
        ):
            token_bytes.append(b"")
        else:
            token_bytes.append(piece.encode())
            ids[piece], scores[piece] = token_id, processor.get_score(token_id)

    is_byte_pair = _is_byte_pair(processor)
    rows = (
        {"piece": piece, "id": ids[piece], "score": scores[piece], **history}
        for piece in ids
        if (history := _compute_merge_history(piece, scores) if is_byte_pair else {})
        is not None
    )
    # Convert in batches to limit memory: rows are much larger as Python objects than in Arrow.
    batches = [
        pa.RecordBatch.from_pylist(chunk, _PIECES_SCHEMA)
        for chunk in batched(rows, _BATCH_SIZE)
    ]
    prefix = (
        " " if processor.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else ""
    )
    # Count characters by skipping UTF-8 continuation bytes.
    n_chars = [sum(byte & 0xC0 != 0x80 for byte in encoded) for encoded in token_bytes]
    scores_by_id = np.zeros(len(token_bytes))
    scores_by_id[list(ids.values())] = list(scores.values())
    return PieceModel(
        is_byte_pair,
        pa.Table.from_batches(batches, _PIECES_SCHEMA),
        first_byte_id,
        _build_splitter(list(ids), prefix),
        LongWordStitcher(
            frozenset(ids),
            max(map(len, ids)),
            np.int16(n_chars),
            scores_by_id,
            is_byte_pair,
        ),
        Detokenizer(pa.array(token_bytes), prefix),
    )


def _is_byte_pair(processor: SentencePieceProcessor) -> bool:
    """Detect a BPE model by trying n-best encoding, which only unigram models support."""
    try:
        return not processor.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return True


def _compute_merge_history(piece: str, scores: dict[str, float]) -> dict | None:
    """Return a piece's `heads` and `tails` scores, or None if BPE merges cannot produce it."""
    symbols = list(piece)
    heads = [math.inf] * (len(piece) - 1)
    tails = [-math.inf] * (len(piece) - 1)
    while len(symbols) > 1:
        pair_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        if (score := max(pair_scores)) == -math.inf:
            return None
        index = pair_scores.index(score)
        if index == 0:
            heads[len(symbols[0]) - 1] = score
        if index == len(pair_scores) - 1:
            tails[len(symbols[-1]) - 1] = score
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return {"heads": heads or None, "tails": tails or None}


def _build_splitter(pieces: list[str], prefix: str) -> WordSplitter:
    pairs = {pair for piece in pieces for pair in pairwise(map(ord, piece))}
    code_points = np.array(sorted(pairs), np.int32).reshape(-1, 2)
    # Id 0 covers every character that appears in no pair, including code points past the table.
    alphabet = np.unique(code_points)
    char_to_id = np.zeros(alphabet.max(initial=0) + 2, np.int32)
    char_to_id[alphabet] = np.arange(1, len(alphabet) + 1)
    adjacency = np.zeros((len(alphabet) + 1, len(alphabet) + 1), bool)
    adjacency[char_to_id[code_points[:, 0]], char_to_id[code_points[:, 1]]] = True
    return WordSplitter(char_to_id, adjacency, prefix)
