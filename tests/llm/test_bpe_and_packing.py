"""Encoding against the tokenizer itself, and packing against its rules."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerframe.llm import bpe, packing
from ledgerframe.session import Workspace


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    odd = "aAbZ'sST019²½ \t\n\r\x0b\x1c\x1f\x85\xa0 　.,!?-_<>|éÉßẞİıσΣςÿŸµªº́̈한中😀\x00​﻿٣Ⅷ"
    parts = ["<|endoftext|>", "<|startoftext|>", "<|", "it's", "WE'LL", "l'été", "é", "́x", "I'M", "don't'd"]
    out = [None, "", " ", "\n\n", "word", "Word word, WORD.", "long text " * 20_000]
    out += ["".join(rng.choice(parts) if rng.random() < 0.1 else rng.choice(odd) for _ in range(rng.randrange(60)))
            for _ in range(3000)]
    return out + out[:9]


def test_ids_and_decoded_text_equal_the_tokenizer(spark, texts):
    plain = Tokenizer.from_file(bpe.tokenizer_path())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = bpe.encode(docs, "doc_id", "text", bpe.tokenizer_path())
    ids = {r.id: r.ids for r in encoded.collect()}
    back = {r.id: r.text for r in bpe.decode(encoded, bpe.tokenizer_path()).collect()}
    digests = {r.id: r for r in bpe.encoding_digests(docs, "doc_id", "text", bpe.tokenizer_path()).collect()}
    for i, text in enumerate(texts):
        want = plain.encode(text or "", add_special_tokens=False).ids
        assert ids[i] == want, repr(text)
        assert back[i] == plain.decode(want, skip_special_tokens=False)
        assert digests[i].n_tokens == len(want)
        assert digests[i].ids_sha256 == sha256(" ".join(map(str, want)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == sha256(back[i].encode()).hexdigest()


def test_words_with_regular_letters_are_told_apart(spark):
    # Thue-Morse order and its opposite: sums of powers of one base modulo 2**64 are equal for both.
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    other = word.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, f"{word} {other}"), (2, other), (3, word)], "doc_id long, text string").coalesce(1)
    plain = Tokenizer.from_file(bpe.tokenizer_path())
    for row in bpe.encode(docs, "doc_id", "text", bpe.tokenizer_path()).collect():
        text = {1: f"{word} {other}", 2: other, 3: word}[row.id]
        assert row.ids == plain.encode(text, add_special_tokens=False).ids


class Recorded:
    """A tokenizer that notes how many texts it gets."""

    def __init__(self, tokenizer, given):
        self._tokenizer, self._given = tokenizer, given

    def __getattr__(self, name):
        return getattr(self._tokenizer, name)

    def encode_batch_fast(self, texts, **options):
        self._given.append(len(texts))
        return self._tokenizer.encode_batch_fast(texts, **options)


def test_new_words_are_encoded_together():
    rng = random.Random(3)
    words = ["</w>", "a</w>b", "\x1c", "\xa0", "\x85é", "l'été", "Don't", "<|endoftext|>x", "naïve—so", "中文"]
    words += sorted({"".join(rng.choice("aeinorstÉüß.,'7") for _ in range(rng.randrange(1, 15))) for _ in range(3000)})
    encoder, given = bpe.WordEncoder(bpe.tokenizer_path()), []
    for name, value in list(vars(encoder).items()):
        if isinstance(value, Tokenizer):
            setattr(encoder, name, Recorded(value, given))
    plain = Tokenizer.from_file(bpe.tokenizer_path())
    for word, ids in zip(words, encoder.encode([w.encode() for w in words]), strict=True):
        assert np.frombuffer(ids, np.uint32).tolist() == plain.encode(word, add_special_tokens=False).ids, repr(word)
    assert sum(given) < 10


def test_pieces_fill_sequences_without_gaps(spark, texts):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    packed = packing.packed_documents(docs, "doc_id", "text", bpe.tokenizer_path(), Workspace(spark, "t"), True).collect()
    plain = Tokenizer.from_file(bpe.tokenizer_path())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        by_doc[r.id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == crc32(np.array(r.ids, dtype="<u4").tobytes()) and len(r.ids) == r.length
    for i, text in enumerate(texts):
        rows = sorted(by_doc[i], key=lambda r: r.piece)
        assert [x for r in rows for x in r.ids] == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in rows] == [2048 * k for k in range(len(rows))]
        assert all(r.length == 2048 for r in rows[:-1])
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(by_sequence) <= 1.02 * -(-sum(r.length for r in packed) // 2048) + 1


def test_bounded_packer_closes_the_fullest_bin():
    packer = packing.BestFit(10, 2)
    assert [packer.put(n) for n in (6, 7, 8, 4, 3)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def test_random_pieces_pack_tightly():
    rng = random.Random(1)
    lengths = [rng.randrange(1, 2049) if rng.random() < 0.5 else rng.randrange(1, 700) for _ in range(50_000)]
    packer = packing.BestFit(2048, packing.OPEN_BINS)
    for n in lengths:
        packer.put(n)
    assert packer.used <= 1.03 * sum(lengths) / 2048


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = bpe.tokenizer_path()
    assert bpe.encode(docs, "doc_id", "text", path).count() == 0
    assert packing.packed_documents(docs, "doc_id", "text", path, Workspace(spark, "t")).count() == 0
