"""Lattice tokenization matches SentencePiece, and decoding restores the original text."""

import os
import random
import subprocess
import sys
import tracemalloc
from dataclasses import replace
from itertools import combinations, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import chalkline
from chalkline.llm import long_words, parcels
from chalkline.llm.lattice import segment_words
from chalkline.llm.long_words import MAX_WORD_CHARS, LongWordStitcher
from chalkline.llm.pieces import DEFAULT_MODEL, load_piece_model
from chalkline.llm.queries import piece_encodings
from chalkline.llm.tokenizing import decode_documents, encode_documents
from tests.llm.support import (
    connect_corpus_db,
    create_documents_df,
    generate_text,
    uses_python_udf,
)
from tests.support import create_df, sort_rows, collect_by_key, get_physical_plan, rows


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


def test_token_ids_match_sentencepiece(spark, model, library):
    rng = random.Random(3)
    pieces = model.pieces["piece"].to_pylist()
    texts = [
        "Hello  world\nx\ty ",
        " leading, 12345 ﬁ ① 🙂 梦の中 é \x00 <s> <0x41> </s>",
        "if (a) {\r\n\treturn b;\r\n}",
        generate_text(1, 60_000),
        *(f"a{char * count}b" for char in " -=*.a" for count in range(1, 50)),
        *("".join(rng.choices(pieces, k=12)) for _ in range(1500)),
        *("".join(rng.choices("aeinrst ", k=40)) for _ in range(500)),
    ]
    encoded_df = encode_documents(
        create_documents_df(spark, enumerate(texts)), model, bundle_bytes=50_000
    )
    actual = collect_by_key(encoded_df, "doc_id", "token_ids", "n_tokens", "round_trip")
    assert actual == {
        i: (ids, len(ids), True) for i, ids in enumerate(library.encode(texts))
    }


def test_token_ids_match_sentencepiece_with_limited_fan_out(
    spark, model, library, monkeypatch
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 4)
    texts = [f"{generate_text(doc_id, 40)} 🙂{doc_id}" for doc_id in range(200)]
    encoded_df = encode_documents(
        create_documents_df(spark, enumerate(texts)), model, bundle_bytes=3000
    )
    assert collect_by_key(encoded_df, "doc_id", "token_ids") == dict(
        enumerate(library.encode(texts))
    )


def test_long_word_token_ids_match_sentencepiece(spark, model, library):
    rng = random.Random(8)
    lengths = (
        MAX_WORD_CHARS - 1,
        MAX_WORD_CHARS,
        MAX_WORD_CHARS + 1,
        2 * MAX_WORD_CHARS,
        3001,
    )
    texts = [
        "internationalisation" * 500,
        *(
            f"{prefix}{char * n} b"
            for prefix in ("", "é🙂 ")
            for char in " -=.aо"
            for n in lengths
        ),
        *(
            "".join(rng.choices(letters, k=n))
            for letters in ("ACGT", "aeinrst")
            for n in lengths
        ),
    ]
    encoded_df = encode_documents(create_documents_df(spark, enumerate(texts)), model)
    assert collect_by_key(encoded_df, "doc_id", "token_ids") == dict(
        enumerate(library.encode(texts))
    )
    words = model.splitter.split(pa.array(texts)).values.to_pylist()
    parts = set().union(*map(model.stitcher.parts, words))
    assert max(map(len, parts)) < 2 * MAX_WORD_CHARS


def test_bpe_stitching_is_exact_when_first_token_depends_on_last_character(monkeypatch):
    monkeypatch.setattr(long_words, "MAX_WORD_CHARS", 7)
    letters = "".join(map(chr, range(200, 261)))
    # Merges further right have higher priority, so pairs are merged from the end of the word.
    pieces = [*letters, *map("".join, pairwise(letters))]

    def encode(word):
        boundaries = sorted({0, *range(len(word), 0, -2)})
        return np.array([pieces.index(word[a:b]) for a, b in pairwise(boundaries)])

    piece_lengths = np.array([*map(len, pieces)])
    stitcher = LongWordStitcher(
        frozenset(pieces), 2, piece_lengths, np.arange(len(pieces)), is_byte_pair=True
    )
    for word in (letters, letters[:-1]):
        assert stitcher.stitch(word, encode).tolist() == encode(word).tolist()


def test_stitching_finds_best_unigram_path(monkeypatch):
    monkeypatch.setattr(long_words, "MAX_WORD_CHARS", 9)
    rng = random.Random(9)
    pieces = "a b aa ab ba aab bab bbb abab".split()
    scores = np.array([-rng.randint(1, 6) for _ in pieces], float)

    def encode(word):
        best_paths = [[]]
        for end in range(1, len(word) + 1):
            matching_ids = (
                i for i, piece in enumerate(pieces) if word.endswith(piece, 0, end)
            )
            paths = ([*best_paths[end - len(pieces[i])], i] for i in matching_ids)
            best_paths.append(max(paths, key=lambda ids: scores[ids].sum()))
        return np.array(best_paths[-1])

    stitcher = LongWordStitcher(
        frozenset(pieces), 4, np.array([*map(len, pieces)]), scores, False
    )
    for word in ("".join(rng.choices("ab", k=size)) for size in range(1, 120)):
        ids = stitcher.stitch(word, encode)
        assert "".join(pieces[i] for i in ids) == word
        assert scores[ids].sum() == scores[encode(word)].sum()


def test_missing_model_raises_descriptive_error(monkeypatch, tmp_path):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="set TOKENIZER_DIR"):
        load_piece_model()
    with pytest.raises(FileNotFoundError, match="absent.model"):
        load_piece_model(str(tmp_path / "absent.model"))


def test_workers_do_not_require_package_installed(tmp_path):
    script_lines = [
        f"import sys; sys.path.append({str(Path(chalkline.__file__).parents[1])!r})",
        "from chalkline.llm import pieces, tokenizing",
        "from chalkline.session import build_session",
        "spark = build_session('local[1]', {'spark.sql.shuffle.partitions': '1'})",
        "docs = spark.sql('SELECT 1 AS doc_id, repeat(chr(97), 999) AS text')",
        "assert tokenizing.encode_documents(docs, pieces.load_piece_model()).first().round_trip",
    ]
    command = [sys.executable, "-c", "\n".join(script_lines)]
    env = dict(os.environ)
    env.pop("PYTHONPATH", None)
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=300)


def test_edge_case_texts_round_trip(spark, model):
    records = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a ▁ b▁"),
        (5, "internationalisation" * 40 * MAX_WORD_CHARS),
        (6, " " * 3 * MAX_WORD_CHARS),
        (7, "twice"),
        (7, "twice"),
        (None, "no id"),
    ]
    decoded_df = decode_documents(
        encode_documents(create_documents_df(spark, records), model), model
    )
    assert rows(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in records
    )


def test_decodes_edge_case_token_ids(spark, model, library):
    hello_ids = library.encode("Hello")
    lead_byte_id = library.piece_to_id("<0xE2>")
    records = [
        (1, [1, *hello_ids, 2]),
        (2, [lead_byte_id]),
        (3, []),
        (4, None),
        (5, [*hello_ids, None]),
    ]
    decoded_df = decode_documents(
        create_df(spark, "doc_id int, token_ids array<bigint>", records), model
    )
    assert collect_by_key(decoded_df, "doc_id", "text") == {
        1: "Hello",
        2: "\ufffd",
        3: "",
        4: None,
        5: None,
    }


def test_handles_empty_table_and_null_text(spark, model):
    assert rows(encode_documents(create_documents_df(spark, []), model)) == []
    assert rows(encode_documents(create_documents_df(spark, [(1, None)]), model)) == [
        (1, [], 0, True)
    ]


def test_physical_plan_does_not_embed_vocabulary(spark, model, library):
    segmented_df = segment_words(
        spark.range(1).selectExpr("' unheard' || id AS word"), model
    )
    assert "LocalTableScan" not in get_physical_plan(segmented_df)
    assert rows(segmented_df) == [(" unheard0", library.encode("unheard0"))]


def test_loading_does_not_materialize_vocabulary_as_python_rows(model):
    tracemalloc.start()
    try:
        loaded_model = load_piece_model()
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert loaded_model.pieces == model.pieces
    assert peak_bytes - retained_bytes < 500 * len(model.pieces)


def test_unigram_model_selects_highest_scoring_segmentation(spark, model):
    rng = random.Random(4)
    strings = [
        "".join(chars) for size in range(1, 8) for chars in product("ab", repeat=size)
    ]
    scores = {
        piece: -rng.randint(1, 40) / 4
        for piece in ["a", "b", *rng.sample(strings[2:30], 12)]
    }
    vocab = [
        {"piece": piece, "id": i, "score": scores[piece]}
        for i, piece in enumerate(scores)
    ]
    pieces = pa.Table.from_pylist(vocab, model.pieces.schema)
    words_df = create_df(spark, "word string", [(word,) for word in strings])
    segmented_df = segment_words(
        words_df, replace(model, is_byte_pair=False, pieces=pieces)
    )
    assert not uses_python_udf(get_physical_plan(segmented_df))
    for word, ids in rows(segmented_df):
        split_points = (
            c for n in range(len(word)) for c in combinations(range(1, len(word)), n)
        )
        splits = (
            [word[a:b] for a, b in pairwise((0, *points, len(word)))]
            for points in split_points
        )
        best_score = max(
            sum(map(scores.get, split))
            for split in splits
            if scores.keys() >= set(split)
        )
        assert "".join(vocab[i]["piece"] for i in ids) == word
        assert sum(vocab[i]["score"] for i in ids) == best_score


def test_corpus_encoding_matches_sentencepiece(spark, tiny_dir, library):
    documents = (
        connect_corpus_db(tiny_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    actual = collect_by_key(
        piece_encodings(spark, tiny_dir), "doc_id", "token_ids", "round_trip"
    )
    assert actual == {
        doc_id: (library.encode(text), True) for doc_id, text in documents
    }
