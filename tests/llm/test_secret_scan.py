"""Secrets in plain and encoded text. All credentials here are made up for the test."""

import base64
import bz2
import gzip
import io
import lzma
import re
import tarfile
from urllib.parse import quote

import pytest

from tradecast.llm.secret_scan import find_secrets, redact, redact_secrets, scan

KEY = "AKIA" + "MADEUPFORTEST0001"


def plain(text):
    out = []
    for m in re.finditer(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            out.append((m.start(), 0, m.end()))
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out)


@pytest.mark.parametrize("text", [
    "", "password=hunter22", 'Api_Key" : \'abc.def', "token=short", "tokens: passwd = = secret=abcdef",
    f"x{KEY} AKIA AKIA123 {'0a' * 12}z", "paſſword=abcdefgh toKen=abcdefg", "é漢 secret:1234567é",
    "token=token=abcdefgh password=secret=abcdefghi",
])
def test_plain_spans(text):
    assert [x[:3] for x in scan(text)[0] if x[3] == 0] == plain(text)


@pytest.mark.parametrize("wrap", [
    lambda s: base64.b64encode(s), lambda s: base64.urlsafe_b64encode(s).rstrip(b"="),
    lambda s: base64.b64encode(gzip.compress(s)), lambda s: base64.b64encode(bz2.compress(s)),
    lambda s: base64.b64encode(lzma.compress(s)), lambda s: quote(base64.b64encode(base64.b64encode(s))).encode(),
    lambda s: "".join(f"%{b:02X}" for b in s).encode(), lambda s: "".join(f"\\u{b:04x}" for b in s).encode(),
    lambda s: quote("".join(f"\\u{b:04x}" for b in s)).encode(),
])
def test_encoded_secret_has_the_span_of_its_wrapping(wrap):
    inner = wrap(f"here: {KEY}".encode()).decode()
    text = f"é before {inner} after"
    hits = [x for x in scan(text)[0] if x[1] == 1]
    assert len(hits) == 1 and hits[0][3] > 0
    assert text.index(inner) <= hits[0][0] < hits[0][2] <= text.index(inner) + len(inner)


def test_escape_inside_a_secret_maps_to_single_characters():
    text = "see password%3Dhunter22 here"
    assert (4, 0, 23, 1) in scan(text)[0]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_equal_encoded_secrets_are_all_found(pack):
    inner = base64.b64encode(pack(f"here: {KEY}".encode())).decode()
    text = f"one {inner} two {inner}\nthree {inner}%20"
    hits = [x for x in scan(text)[0] if x[1] == 1]
    assert len(hits) == 3
    assert [text[:end].count(inner[:12]) for _, _, end, _ in hits] == [1, 2, 3]
    assert len(re.findall(r"\[secret\]", redact(text, "[secret]"))) == 3


def tar(data):
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w") as archive:
        for name, content in (("picture", bytes(range(256))), ("settings", data)):
            entry = tarfile.TarInfo(name)
            entry.size = len(content)
            archive.addfile(entry, io.BytesIO(content))
    return out.getvalue()


NOISE = " ".join(str(i * i) for i in range(300)).encode()


@pytest.mark.parametrize("pack", [bytes, gzip.compress, bz2.compress, tar, lambda s: gzip.compress(tar(s))])
@pytest.mark.parametrize("around", [
    "{}", "data: {}", "-----BEGIN MADE UP CERTIFICATE-----\n{}\n-----END MADE UP CERTIFICATE-----",
    "-" * 76 + "\n{}\n" + "-" * 76, "a_heading_of_one_long_word\n{}\nRegards\n"])
@pytest.mark.parametrize("newline", ["\n", "\r\n", "\n  ", "\n> "])
def test_secret_in_wrapped_base64(pack, around, newline):
    for shift in range(0, 57, 8):
        code = base64.encodebytes(pack(NOISE + b"." * shift + f" {KEY} ".encode() + NOISE)).decode().strip()
        text = around.format(code.replace("\n", newline))
        low = text.index(code[:76])
        hits = [x for x in scan(text)[0] if x[1] == 1]
        assert hits and all(low <= a < b <= low + len(code.replace("\n", newline)) for a, _, b, _ in hits)


def test_wrapped_secret_has_its_own_span():
    code = base64.encodebytes(b"." * 50 + f" {KEY} ".encode() + b"." * 50).decode()
    (start, _, end, _), = (x for x in scan("é " + code)[0] if x[1] == 1)
    assert (start, end) == (2 + 51 // 3 * 4, 2 + 1 + 72 // 3 * 4)


@pytest.mark.parametrize("data", [f"\x1b[31m{KEY}\x1b[0m\x00", f"caf\xe9 {KEY} \xff"])
def test_secret_beside_control_characters_and_other_bytes(data):
    text = f"log {base64.b64encode(data.encode('latin-1')).decode()} end"
    assert [x[1] for x in scan(text)[0]] == [1]


def test_table(spark):
    docs = spark.createDataFrame([(1, f"a {KEY} b", "s"), (1, f"a {KEY} b", "s"), (None, None, None), (3, "", "x")],
                                 "doc_id long, text string, secrets string")
    got = find_secrets(docs).collect()
    assert sorted(len(r.secrets) for r in got) == [0, 0, 1, 1]
    clean = redact_secrets(docs).collect()
    assert [r.text for r in clean] == ["a [secret] b", "a [secret] b", None, ""]
    assert find_secrets(docs.limit(0)).count() == 0


# The credential is made up for the test.
@pytest.mark.parametrize("front", ["", "_", "a-", "id_", "key_", "/v1/"])
@pytest.mark.parametrize("pack", [
    lambda t: t, lambda t: t.decode().encode("utf-16-le"), lambda t: gzip.compress(b"first ") + gzip.compress(t)])
def test_codes_behind_joined_text_in_members_and_wide_characters(front, pack):
    code = base64.b64encode(pack(b"here is password=hunter2hunter2 for you")).decode()
    found, closed = scan(f"see {front}{code} now")
    assert closed == 0
    assert any(depth and kind == 0 and 4 + len(front) <= start < end <= 4 + len(front) + len(code) for start, kind, end, depth in found)
