"""Packed sequences hold every token once, within the length, and come near the fewest possible."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tradecast.llm import jobs
from tradecast.llm.packing import BestFit, pack_documents, sequences

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, " ", "Dogs' don't!!! it's 12ab34 a,b;c", "<|startoftext|> a<|ENDoftext|>b <|endoftext|>", "\n \t a\x1cb　c",
       "é é ﬁ İstanbul ΟΔΟΣ ẞßŸÿÐ×÷", "日本 語 x", "same words", "same words", "word " * 9000, "x" * 20000]


def expected(text, whole):
    return [*whole.encode(text or "", add_special_tokens=False).ids, 1]


def test_pieces_hold_the_exact_ids(spark):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("aA 'é.,<|>1\n\t́ßЖ") for _ in range(60)) for _ in range(300)]
    rows = [(None if i == 5 else i, t, -1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(3)
    packed = pack_documents(docs, FILE, capacity=512)
    out = packed.toPandas()
    whole = Tokenizer.from_file(FILE)
    for i, text in enumerate(texts):
        own = out[out.doc_id.isna() if i == 5 else out.doc_id == i].sort_values("piece")
        ids = np.frombuffer(b"".join(own.tokens), "<u4").tolist()
        assert ids == expected(text, whole), text
        assert (own.start == own.length.cumsum() - own.length).all() and (own.length[:-1] == 512).all()
    for _, seq in out.sort_values("offset").groupby("sequence_id"):
        assert seq.length.sum() <= 512 and (seq.offset == seq.length.cumsum() - seq.length).all()
    joined = sequences(packed).toPandas()
    assert joined.length.sum() == out.length.sum() and (joined.tokens.str.len() == 4 * joined.length).all()
    one = out[out.sequence_id == joined.sequence_id[0]].sort_values("offset")
    assert joined.tokens[0] == b"".join(one.tokens)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, FILE).count() == 0


@pytest.mark.parametrize("most_open", [1, 8, 500])
def test_best_fit_matches_a_plain_search(most_open):
    rng = random.Random(most_open)
    lengths = [min(100, int(rng.paretovariate(0.8) * 5)) for _ in range(4000)]
    fit, open_, begun = BestFit(100, most_open), {}, 0
    for n in lengths:
        sequence, offset = fit.place(n)
        fitting = [f for f in open_.values() if f >= n]
        if fitting:
            assert 100 - offset == min(fitting) == open_.pop(sequence)
        else:
            assert offset == 0 and sequence == begun
            begun += 1
        alive = {s for group in fit.open for s in group}
        for closed in open_.keys() - alive:
            assert len(alive) == most_open and open_[closed] == min(open_.values())
        open_ = {s: f for s, f in open_.items() if s in alive}
        if left := 100 - offset - n:
            assert sequence in alive
            open_[sequence] = left
    if most_open == 500:
        assert begun <= 1.02 * sum(lengths) / 100 + 1


def test_checksums_of_stored_documents(spark, odd):
    import zlib

    whole = Tokenizer.from_file(FILE)
    out = jobs.pack_sequences(spark, odd).toPandas()
    texts = jobs.documents(spark, odd).select("doc_id", "text").toPandas()
    want = sorted((d, zlib.crc32(np.array(expected(t, whole)[a : a + 4096], "<u4").tobytes()))
                  for d, t in texts.itertuples(index=False) for a in range(0, len(expected(t, whole)), 4096))
    assert sorted(zip(out.doc_id, out.ids_crc32, strict=True)) == want
