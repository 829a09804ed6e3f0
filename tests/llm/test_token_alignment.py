"""Aligned tokens against merging their ends one by one, and counting pairs in a dictionary."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from shelfline.llm import token_alignment as T

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = ["The shop opens at nine.", "The shop", None, "", " ", "  two  blanks \n\n", "<|endoftext|> <s> </s> <unk>", "Grüße an 東京 🎉🎉", "a",
         "The shop opens at nine.", "\x00\x01", "▁under", "x" * 3_000, "The shop opens " * 400, "ﬁne café"]


def plain(texts):
    """Rows as the job returns them, without ids, by the tokenizers' own libraries."""
    first, second = tokenizers.Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters, docs, counts = T.byte_letters(), [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        spell_a = [bytes(letters[c] for c in first.id_to_token(k)) for k in a]
        spell_b = [bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode()
                   for k, p in ((k, second.id_to_piece(k)) for k in b)]
        links, groups = [], []
        if text and b"".join(spell_a) == b"".join(spell_b) == (" " + text).encode():
            i = j = at_a = at_b = 0
            end_a, end_b = len(spell_a[0]), len(spell_b[0])
            while True:
                links.append((a[i], b[j]))
                step_a, step_b = end_a <= end_b, end_b <= end_a
                i, j = i + step_a, j + step_b
                if step_a and step_b:
                    groups.append(",".join(map(str, a[at_a:i])) + "|" + ",".join(map(str, b[at_b:j])))
                    at_a, at_b = i, j
                if i == len(a) and j == len(b):
                    break
                end_a += len(spell_a[i]) if step_a else 0
                end_b += len(spell_b[j]) if step_b else 0
        else:
            a, b = [], []
        counts.update(set(links))
        docs.append((a, b, links, groups))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for a, b, links, groups in docs]


@pytest.mark.parametrize("held", [T.HELD, 40])
def test_texts_as_by_the_libraries(spark, monkeypatch, held):
    monkeypatch.setattr(T, "HELD", held)
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(TEXTS)], "doc_id long, text string, row int").repartition(3)
    found = sorted(tuple(r) for r in T.align_tokens(docs, *FILES).collect())
    assert found == [(k, *row) for k, row in enumerate(plain(TEXTS))]


def test_no_documents(spark):
    assert T.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []


@pytest.mark.parametrize("piece", [1, 3, 1_000])
def test_pieces_of_the_merge_fit_together(monkeypatch, piece):
    monkeypatch.setattr(T, "PIECE", piece)
    random = np.random.default_rng(piece)
    for _ in range(50):
        a, b = (np.append(np.sort(random.choice(60, random.integers(0, 30), replace=False)), 60) for _ in "ab")
        spans = [list(zip(np.append(-1, e[:-1]), e)) for e in (a, b)]
        want = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
        links, closing = T.overlaps(a, b)
        assert list(zip(*(x.tolist() for x in links))) == want
        assert a[closing[0]].tolist() == b[closing[1]].tolist() == sorted({*a.tolist()} & {*b.tolist()})
