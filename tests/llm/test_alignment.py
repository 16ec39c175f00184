"""Token groups, links and corpus counts equal those of a plain alignment, one document at a time."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tradecast.llm.alignment import align_tokens, rate_links
from tradecast.llm.encoders import byte_letters

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = [None, "", " ", "\n", "a  b   c", "a\n   b \n c", " lead and trail ", "don't can't'll it's", "<|endoftext|> x<s>y</s>", "a▁b", "▁",
       "日本語テキスト mixed", "emoji 👩‍👩‍👧 end", "tab\t\tx\x1cy　z", "<0x41> \x00 z", "naïve café ß", "same text", "same text",
       "long " * 4000, "q" * 3000]


def tokens(text, a, b):
    """Ids and end positions of both tokenizers, or None where they do not give the text back."""
    if not text:
        return None
    value = {c: i for i, c in enumerate(byte_letters())}
    own = a.encode(" " + text, add_special_tokens=False)
    cut_a = [bytes(value[c] for c in t) for t in own.tokens]
    ids_b = b.encode(text)
    cut_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not b"".join(cut_a) == b"".join(cut_b) == (" " + text).encode():
        return None
    return [[(i, sum(map(len, c[:k])), sum(map(len, c[: k + 1]))) for k, i in enumerate(ids)] if len(ids) < 500 else place(ids, c)
            for ids, c in ((own.ids, cut_a), (ids_b, cut_b))]


def place(ids, cuts):
    out, at = [], 0
    for i, c in zip(ids, cuts, strict=True):
        out.append((i, at, at + len(c)))
        at += len(c)
    return out


def links(ta, tb):
    j = 0
    for i, low, high in ta:
        while tb[j][2] <= low:
            j += 1
        k = j
        while k < len(tb) and tb[k][1] < high:
            yield i, tb[k][0]
            k += 1


def expected(texts):
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    cut = [tokens(t, a, b) for t in texts]
    linked = [list(links(*c)) if c else [] for c in cut]
    count = Counter(p for own in linked for p in set(own))
    most = Counter()
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    for c, own in zip(cut, linked, strict=True):
        if not c:
            yield 0, 0, 0, 0, 0, 0, ""
            continue
        both = sorted({t[2] for t in c[0]} & {t[2] for t in c[1]})
        groups = [[[], []] for _ in both]
        for side in (0, 1):
            g = 0
            for i, _, high in c[side]:
                while high > both[g]:
                    g += 1
                groups[g][side].append(str(i))
        yield (len(c[0]), len(c[1]), len(both), len(own), sum(count[p] == most[p[0]] for p in own), sum(count[p] for p in own),
               ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups))


@pytest.mark.parametrize("chunk_bytes", [1 << 24, 9000])
def test_matches_a_plain_alignment(spark, chunk_bytes):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("aAé 'ts.,<|>1\n\tßЖ▁ ") for _ in range(50)) for _ in range(200)]
    texts += [" ".join(rng.choice(["thatre", "un", "Thing,", "ciónado.", "of\nthe", "12.5", "(x)"]) for _ in range(30)) for _ in range(100)]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, chunk int").repartition(3)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    got = [tuple(r)[1:] for r in sorted(rate_links(align_tokens(docs, *FILES, chunk_bytes=chunk_bytes)).select(columns).collect())]
    for text, found, want in zip(texts, got, expected(texts), strict=True):
        assert found == want, text


def test_null_keys_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (None, None)], "doc_id long, text string")
    assert sorted(r["count_sum"] for r in rate_links(align_tokens(docs, *FILES)).collect()) == [0, 4, 4]
    assert rate_links(align_tokens(docs.limit(0), *FILES)).count() == 0
