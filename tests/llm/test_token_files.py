"""Exact round trips of token ids, on made-up texts and random ids."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from finpassage.llm import range_coder, token_files


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")]


def test_blocks_round_trip():
    rng = np.random.default_rng(0)
    blocks = [rng.zipf(1.3, n) % 60_000 for n in (5000, 5000, 4999, 1, 0, 77)]
    blocks += [np.zeros(3000), np.arange(3000) % 7, rng.integers(0, 1 << 30, 900), np.full(2000, range_coder.MAX_ID), np.array([65535, 65536])]
    for chosen in (blocks, blocks[:6], blocks[4:5], []):
        chosen = [block.astype(np.uint32) for block in chosen]
        coded = range_coder.encode(chosen)
        bits = range_coder.id_bits(np.array([block.max(initial=0) for block in chosen], dtype=np.int64))
        back = range_coder.decode(coded, np.array([len(block) for block in chosen], dtype=np.int64), bits)
        assert all(np.array_equal(a, b) for a, b in zip(chosen, back, strict=True))
    repeated = range_coder.encode([np.tile(rng.integers(0, 50_000, 60), 80).astype(np.uint32)])[0]
    assert len(repeated) < 2 * 4800 / 10  # what comes again is predicted
    with pytest.raises(ValueError, match="can't be coded"):
        range_coder.encode([np.array([1 << 30])])


def made_up_texts():
    rng = random.Random(8)
    parts = ["word", "Don't", " ", "  ", "\n", "\t", "\r\n", "\u00a0", "\x1c", "!", "!?", "12", "½", "été", "漢字", "_", "<|endoftext|>", "\u2003", "😀"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(400)] + ["", " ", "a " * 20_000]


def test_texts_encode_as_the_tokenizer_does(tokenizers, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_PIECES", 50)
    for path in tokenizers:
        plain, encoder, texts = Tokenizer.from_file(path), token_files.TextEncoder(path), made_up_texts()
        for at in range(0, len(texts), 100):
            ids, lengths = encoder(texts[at:at + 100])
            want = [encoding.ids for encoding in plain.encode_batch(texts[at:at + 100], add_special_tokens=False)]
            assert lengths.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])


def test_letters_of_many_scripts_next_to_signs(tokenizers):
    rng = random.Random(10)
    parts = ["ó", "Ж", "龥", "龦", "×", "÷", "ʯ", "ʰ", "\u0301", "½", "'s", "'S", "a", "7", "-", " ", "\n", "\x00", "\u00a0", "<|endoftext|>", "<|"]
    texts = ["".join(rng.choice(parts) for _ in range(9)) for _ in range(5000)]  # made up for the test
    ids, lengths = token_files.TextEncoder(tokenizers[0])(texts)
    want = [encoding.ids for encoding in Tokenizer.from_file(tokenizers[0]).encode_batch(texts, add_special_tokens=False)]
    assert lengths.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])


def test_a_full_group_needs_little_memory():
    n = token_files.BLOCK_IDS * token_files.SIDE_BY_SIDE
    ids = np.random.default_rng(2).integers(0, 50_000, n).astype(np.uint32)
    tracemalloc.start()
    try:
        data = token_files.pack_group(np.array([1]), np.array([n]), ids)
        assert np.array_equal(next(token_files.unpack_groups(data))[2], ids)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 80 << 20


def test_documents_round_trip_in_order(spark, tmp_path, tokenizers, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 100)
    monkeypatch.setattr(token_files, "SIDE_BY_SIDE", 7)
    rng = random.Random(9)
    rows = [(rng.randrange(-50, 10**12), text) for text in made_up_texts()] + [(5, None), (6, "twice"), (6, "twice"), (None, "left out")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, ids int").repartition(5)
    token_files.write_tokens(docs, str(tmp_path / "files"), tokenizers[0], 2)
    plain, start, want = Tokenizer.from_file(tokenizers[0]), 0, []
    for key, text in sorted((i, t or "") for i, t in rows if i is not None):
        ids = plain.encode(text, add_special_tokens=False).ids + [2]
        want.append((key, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()), ids))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_tokens(spark, str(tmp_path / "files")).collect()), key=lambda r: r[:2]) == want
    token_files.write_tokens(docs.limit(0), str(tmp_path / "none"), tokenizers[0], 2)
    assert token_files.read_tokens(spark, str(tmp_path / "none"), with_ids=False).count() == 0


def test_damage_is_found():
    ids = np.random.default_rng(1).integers(0, 900, 5000).astype(np.uint32)
    data = token_files.pack_group(np.array([3, 9]), np.array([2000, 3000]), ids) + b"\n"
    assert np.array_equal(next(token_files.unpack_groups(data))[2], ids)
    for damaged in (data[:60], b"x" + data, data[:-900] + bytes([data[-900] ^ 1]) + data[-899:]):
        with pytest.raises(ValueError, match="damaged|not a token file"):
            list(token_files.unpack_groups(damaged))
