"""Alignments of two tokenizers against a comparison of whole texts, token by token."""

import hashlib
import os
from collections import Counter

import pytest

from tidepool.llm import token_alignment

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "one two three", "one two three", "  two  blanks \n\n lines\n", "漢字 \U0001f600 wörld ñandú́ ﷽ é", "▁ lower block",
         "a▁b fine", "<s> <|endoftext|> <0x41> </s>", "x\x1c y\x00z \x85  q", "tab\tend ", "word " * 4000 + "end", "é" * 5000,
         "the cat, the hat; the bat. The 1234567 things", "don't won't I'll"]


def whole_text(text, bpe, model):
    """Groups and links of one text, from the bytes of all its tokens."""
    letters = token_alignment.byte_letters()
    raw = (" " + text).encode()
    sides = [[(i, bytes(letters[c] for c in bpe.id_to_token(i))) for i in bpe.encode(" " + text, add_special_tokens=False).ids]]
    pieces = [(i, model.id_to_piece(i)) for i in model.encode(text)]
    sides.append([(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces])
    if any(b"".join(b for _, b in side) != raw for side in sides):
        return None
    owner, ends = [], []
    for side in sides:
        owner.append([n for n, (_, b) in enumerate(side) for _ in b])
        ends.append({sum(len(b) for _, b in side[:n + 1]) if len(side) < 200 else None for n in range(len(side))})
        if None in ends[-1]:
            at, ends[-1] = 0, set()
            for _, b in side:
                at += len(b)
                ends[-1].add(at)
    links = [(sides[0][x][0], sides[1][y][0]) for x, y in sorted(set(zip(*owner)))]
    groups, start = [], 0
    for end in sorted(ends[0] & ends[1]):
        groups.append("|".join(",".join(str(side[n][0]) for n in sorted(set(own[start:end]))) for side, own in zip(sides, owner)))
        start = end
    return len(sides[0]), len(sides[1]), groups, links


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 20])
def test_report_equals_whole_texts(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)  # with few frequent pairs, most links are shuffled
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    bpe, model = Tokenizer.from_file(BYTE_BPE), SentencePieceProcessor(model_file=PIECES)
    bpe.encode_special_tokens = True
    found = [whole_text(t, bpe, model) if t else None for t in TEXTS]
    assert found[7] is None and found[8] is None and sum(f is None for f in found) == 4
    totals = Counter(link for f in found if f for link in f[3])
    most = {}
    for (_, b), n in totals.items():
        most[b] = max(n, most.get(b, 0))
    want = {}
    for i, f in enumerate(found):
        if f is None:
            want[i] = (0, 0, 0, 0, 0, 0, "")
        else:
            n_a, n_b, groups, links = f
            want[i] = (n_a, n_b, len(groups), len(links), sum(totals[x] == most[x[1]] for x in links),
                       sum(totals[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest())
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, pair string")
    got = token_alignment.alignment_report(docs, BYTE_BPE, PIECES).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(TEXTS)
    kept = {r["doc_id"]: r["groups"] for r in token_alignment.align_tokens(docs, BYTE_BPE, PIECES).collect()}
    assert all(kept[i] == (";".join(f[2]) if f else "") for i, f in enumerate(found))


def test_rows_without_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "same text"), (None, "same text"), (1, "same text")], "doc_id long, text string")
    rows = [tuple(r)[1:] for r in token_alignment.alignment_report(docs, BYTE_BPE, PIECES).collect()]
    assert len(rows) == 3 and len(set(rows)) == 1 and rows[0][5] == 3 * rows[0][3]
    assert token_alignment.alignment_report(docs.limit(0), BYTE_BPE, PIECES).count() == 0
