"""Aligned tokens against a plain version that compares every pair of tokens."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from corpus import documents
from tokenizers import Tokenizer

from podium.llm import token_alignment
from podium.llm.queries import vocabulary_path


def _spans(pieces: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, pieces[: i + 1])) for i in range(len(pieces))]
    return list(zip([0, *ends], ends))


def _plain(texts: dict[int, str | None]) -> dict[int, tuple]:
    byte_level = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path())
    visible = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 173 or b >= 174]
    order = visible + [b for b in range(256) if b not in visible]
    byte_of = {(chr(b) if b in visible else chr(256 + order.index(b) - len(visible))): b for b in order}
    links, groups, sizes = {}, {}, {}
    for doc, text in texts.items():
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids
        b = model.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in byte_level.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, model.id_to_piece(b))]
        links[doc], groups[doc], sizes[doc] = [], "", (0, 0)
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {b" " + text.encode()}:
            continue
        spans_a, spans_b = _spans(a_bytes), _spans(b_bytes)
        links[doc] = [(x, y) for x, (i, j) in zip(a, spans_a) for y, (k, l) in zip(b, spans_b) if i < l and k < j]
        cuts = [0, *sorted({j for _, j in spans_a} & {j for _, j in spans_b})]
        inside = lambda ids, spans, low, high: ",".join(str(x) for x, (i, j) in zip(ids, spans) if low <= i and j <= high)
        groups[doc] = ";".join(f"{inside(a, spans_a, i, j)}|{inside(b, spans_b, i, j)}" for i, j in zip(cuts, cuts[1:]))
        sizes[doc] = len(a), len(b)
    count = Counter(x for found in links.values() for x in found)
    most = defaultdict(int)
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    return {
        d: (*sizes[d], groups[d].count(";") + 1 if groups[d] else 0, len(x), sum(count[p] == most[p[1]] for p in x), sum(count[p] for p in x), groups[d])
        for d, x in links.items()
    }


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 40, 0])
def test_alignments_equal_a_plain_version(spark, frequent, monkeypatch):
    monkeypatch.setattr(token_alignment, "LINKS_AT_ONCE", 500)
    _, rows = documents(spark, 60)
    texts = [t for _, t, *_ in rows if t is None or len(t) < 3000]
    # texts made up to hold special tokens, marks and characters that few vocabularies have
    texts += ["<|endoftext|> and </s>", "a▁b", "tab\t\r\n end ", "é é \U0001f600 漢字", "  \x00", "the cat " * 3, "the cat " * 3, "Hello, world's end!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    paths = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), vocabulary_path()
    out = token_alignment.alignments(docs, *paths, frequent_pairs=frequent)
    got = {r.id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in out.collect()}
    assert got == _plain(dict(enumerate(texts)))


def test_long_texts_and_empty_tables(spark):
    paths = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), vocabulary_path()
    long = [" " * 500_000 + "x", "." * 300_000, "漢" * 100_000, "\n" * 5000]
    docs = spark.createDataFrame([(None, t, "d") for t in long], "doc_id long, text string, digest string")
    out = token_alignment.alignments(docs, *paths).collect()
    assert len(out) == 4 and all(r.n_groups > 0 for r in out)
    assert token_alignment.alignments(docs.limit(0), *paths).count() == 0
