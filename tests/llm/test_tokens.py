"""Byte-pair ids against the tokenizers library, and word-piece counts against plain greedy search."""

import os
import random

import pytest
from tokenizers import Tokenizer

from plain_versions import words
from shelfline.llm.bpe_codec import decode, encode, tokenizer_file
from shelfline.llm.lexicon import Lexicon, compile_lexicon
from shelfline.llm.token_counts import PieceCounter, count_tokens

SCHEMA = "doc_id long, text string, ids string, doc string"  # the last two clash with names used inside
TEXTS = [None, "", " \n\t ", "The quick brown fox's tail; isn't it?", "ÀÉÎ ÇA œuvre ΣΑΣ ß", "a" * 3000, "aaaa aaa aa a",
         "e\u0301 and é", "1234567 3.14 ½ ²", "日本語 текст 🙂👩\u200d👩\u200d👧", "<|endoftext|>x <|startoftext|> < |end", "tab\tand\x0bvertical\x0cfeed",
         "a\u00a0b\u2028c\u3000d", "\x00\x01 control", "don't we'll I'M YOU'RE", "word " * 20_000]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x", "y")], SCHEMA)


def test_ids_and_decoded_text_equal_the_library(docs):
    library = Tokenizer.from_file(tokenizer_file())
    library.no_truncation()
    library.no_padding()
    got = decode(encode(docs, tokenizer_file()), tokenizer_file()).collect()
    assert len(got) == len(TEXTS) + 1
    for row in got:
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids, TEXTS[row.doc_id]
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_lexicon_finds_its_words_alone(tmp_path):
    pick = random.Random(4)
    entries = {bytes(pick.choices(b"abc", k=pick.randrange(1, 9))): [pick.randrange(99) for _ in range(pick.randrange(4))]
               for _ in range(300)}
    path = tmp_path / "lexicon"
    path.write_bytes(compile_lexicon(entries))
    lexicon = Lexicon(str(path))
    tried = [*entries, b"", b"abd", b"aaaaaaaaaaaa"]
    for word, n in zip(tried, lexicon.find(tried)):
        assert (lexicon.ids[lexicon.bounds[n]:lexicon.bounds[n + 1]].tolist() if n >= 0 else None) == entries.get(word)


def greedy(text: str, pieces: set[bytes]) -> int:
    total = 0
    for word in words(text):
        left = b" " + word.encode()
        while left:
            left = left[max(n for n in range(1, len(left) + 1) if n == 1 or left[:n] in pieces):]
            total += 1
    return total


def test_piece_counts_equal_greedy_search(spark):
    pick = random.Random(6)
    pieces = {b" a", b" ab", b"abc", b"bcab", b"ca", b"cabba", b"bb", b" bbb", "é".encode()}
    texts = [None, "", "é éé", "abcabc" * 50] + [" ".join("".join(pick.choices("abcd", k=pick.randrange(1, 12)))
                                                         for _ in range(30)) for _ in range(20)]
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(frame, pieces).collect()}
    assert got == {i: (len(words(t)), greedy(t or "", pieces)) for i, t in enumerate(texts)}
    assert PieceCounter(pieces).link[0] == 0
    assert count_tokens(frame.limit(0), pieces).count() == 0


def test_no_rows(docs):
    assert os.path.exists(tokenizer_file())
    assert decode(encode(docs.limit(0), tokenizer_file()), tokenizer_file()).count() == 0
