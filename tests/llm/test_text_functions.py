"""Per-text functions against brute force, the original tokenizer, and hand-made cases.

All texts, keys and tokens here are made up for the tests.
"""

import base64
import json
import os
import random
import re
import time
import unicodedata

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from clicklens.llm import bpe, contamination, credentials, language, pages, simhash

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizers():
    from tokenizers import Tokenizer
    with open(WORD_FILE, encoding="utf-8") as file:
        return bpe.WordBPE(file.read()), Tokenizer.from_file(WORD_FILE)


#: Characters that all versions of the Unicode tables know alike.
SETTLED = st.characters(exclude_categories=["Cs"]).filter(lambda c: unicodedata.ucd_3_2_0.category(c) != "Cn")


@settings(max_examples=200, deadline=None)
@given(text=st.text(SETTLED, max_size=60))
def test_encoding_equals_the_tokenizer_on_any_text(tokenizers, text):
    own, original = tokenizers
    ids = own.encode_batch([text])[0]
    assert ids.tolist() == original.encode(text, add_special_tokens=False).ids
    assert own.decode(ids) == original.decode(ids.tolist(), skip_special_tokens=False)


def test_encoding_of_odd_texts(tokenizers, monkeypatch):
    own, original = tokenizers
    texts = ["", None, "aaaaaaa aaa aa", "ΑΣ ΟΔΟΣ", "x<|endoftext|>Y", "<|ENDOFTEXT|> <|endoftext|>", "it's We'LL 12 3", "a\x1cb\x85c", "same", "same"]
    monkeypatch.setattr(bpe, "MAX_WORDS", 4)
    for text, ids in zip(texts, own.encode_batch(texts)):
        assert ids.tolist() == original.encode(text or "", add_special_tokens=False).ids


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The cat sat\ton the  mat the cat sat on the mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]), 42) for k in range(len(words) - 3)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 4) == expected
    assert simhash.fingerprint("one two", 4) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0


def test_bk_tree_finds_all_near_values():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2 ** 63, 30, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (600, 3)).astype(np.uint64)
    values = np.unique(np.repeat(centres, 20) ^ np.bitwise_xor.reduce(flips, axis=1))
    found = {(int(a), int(b)) for q, v in simhash.BKTree(values).near(values, 4) for a, b in zip(q, v)}
    apart = np.bitwise_count(values[:, None] ^ values[None, :])
    assert found == {(int(a), int(b)) for a, b in zip(*np.nonzero(apart <= 4))}


def test_benchmark_passages_and_original_offsets():
    item = "One two, three four five six seven eight nine ten eleven"
    index = contamination.PassageIndex([("7", item), ("8", "short item"), ("9", "..."), ("10", item)], 10)
    text = "zero ONE two three four five six seven eight nine ten! and a Short-item."
    hit, ids = index.find(contamination.normalised_words(text))
    assert hit.tolist() == [False] + [True] * 10 + [False] * 2 + [True] * 2
    assert ids == {"7", "8", "10"}
    spans = contamination._original_spans(text, hit)
    assert [text[s["start"]:s["end"]] for s in spans] == ["ONE two three four five six seven eight nine ten", "Short-item"]
    assert not contamination.PassageIndex([], 10).find([b"a"])[0].any()


#: Header, three fields and the number of keys of a private SSH key.
SSH_START = b"openssh-key-v1\0" + b"\0\0\0\x04none" * 2 + b"\0\0\0\0" + b"\0\0\0\x01"


def test_base_spans_match_a_plain_search():
    """Counts and places of the plain kinds against one regular expression each, on made-up texts."""
    draw = random.Random(8)
    pieces = ["password", "Secret", "api_key", "apikey", "TOKEN", "passwd", "=", ":", " ", '"', "'", "\n", "AKIA", "ABCD1234EFGH5678", "AB",
              "0123456789abcdef", "deadbeef", "hunter2", "é", "ſecret", "x/+._-"]
    patterns = {"assign": r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}
    least = {"assign": 6, "access": 20, "hex": 24}
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randrange(25)))
        expected = {(kind, *m.span()) for kind, p in patterns.items() for m in re.finditer(p, text, re.ASCII) if len(m[1]) >= least[kind]}
        assert {s for s in credentials.find_secrets(text) if s[0] in patterns} == expected


def test_time_grows_with_the_length_of_a_text():
    encoded = base64.b64encode(json.dumps([{"id": k, "name": "x"} for k in range(70_000)]).encode()).decode()
    start = time.process_time()
    for text in (encoded, "eyJ" * 700_000, "M" * 2_000_000, "MIIE" + "A" * 60 + "\n" * 2, "MII\n" * 200_000, "ab12" * 500_000):
        credentials.find_secrets(text)
    assert time.process_time() - start < 20


def test_secrets_are_confirmed_by_structure():
    integer = b"\x02\x20" + bytes(range(32))
    # A version and an octet string, as in an elliptic-curve key.
    key = b"\x30\x43" + b"\x02\x01\x01\x04\x3e" + bytes(range(62))
    head = base64.urlsafe_b64encode(json.dumps({"alg": "HS256", "typ": "JWT"}).encode()).decode().rstrip("=")
    other = base64.urlsafe_b64encode(json.dumps({"colour": "blue", "size": 12}).encode()).decode().rstrip("=")
    kinds = lambda text: [s[0] for s in credentials.find_secrets(text)]
    assert kinds(base64.b64encode(key).decode()) == ["der"]
    assert kinds(base64.b64encode(b"\x30\x7f" + key[2:]).decode()) == []
    signature = b"\x30" + bytes([2 * len(integer)]) + 2 * integer
    public = b"\x30\x2c\x30\x07\x06\x05\x2b\x0e\x03\x02\x1a\x03\x21" + bytes(33)
    assert kinds(base64.b64encode(signature).decode()) == kinds(base64.b64encode(public).decode()) == []
    assert kinds("ssh-ed25519 " + base64.b64encode(b"\0\0\0\x0bssh-ed25519\0\0\0\x20" + bytes(32)).decode()) == []
    for spaced in ('{ "alg": "HS256"}', '{\n  "alg": "HS256"}', '{\r\n"alg": "none"}'):
        assert kinds(f"a {base64.urlsafe_b64encode(spaced.encode()).decode().rstrip('=')}.eyJzdWIiOiIxIn0.c2ln") == ["jwt"]
    assert kinds(f"{head}.eyJzdWIiOiIxIn0.c2ln") == ["jwt"]
    assert kinds(f"{other}.eyJzdWIiOiIxIn0.c2ln") == []
    assert kinds("b" * 23) == [] and kinds("b" * 24) == ["hex"]
    # A match that is too short still uses up its characters.
    assert kinds("secret=token:abcdefgh") == []
    text = 'é PASSWORD = "hunter22" x AKIA' + "A" * 16
    assert credentials.find_secrets(text) == [("assign", 2, 22), ("access", 26, 46)]
    assert credentials.redact(text, credentials.find_secrets(text)) == 'é [SECRET]" x [SECRET]'
    assert credentials.find_secrets(None) == credentials.find_secrets("") == []


@pytest.mark.parametrize("spare", [0, 1, 2])
def test_encoded_keys_end_where_their_structure_ends(spare):
    # Made-up keys: an ASN.1 sequence of a version and octets, and an SSH key of one public and one private field.
    parts = b"\x02\x01\x01\x04" + bytes([80 + spare]) + bytes(80 + spare)
    field = lambda data: len(data).to_bytes(4) + data
    for kind, key in (("der", b"\x30" + bytes([len(parts)]) + parts), ("ssh", SSH_START + field(b"public") + field(bytes(60 + spare)))):
        lines = base64.encodebytes(key).decode().strip()
        for before, own, after in (("-----BEGIN KEY-----\n", lines, "\n-----END KEY-----"), ("see ", lines, "\nThe next line"),
                                   ("key: |\n    ", lines.replace("\n", "\n    "), "\n  other: 1"),
                                   ('"KEY\\n', lines.replace("\n", "\\n"), '\\nEND\\n"')):
            assert credentials.find_secrets(before + own + after) == [(kind, len(before), len(before + own))]


def test_every_key_of_a_list_is_found():
    # Made-up keys, with and without padding: ASN.1 sequences of 48 bytes and SSH keys.
    field = lambda data: len(data).to_bytes(4) + data
    keys = {"der": [b"\x30\x2e\x02\x01\x01\x04\x29" + bytes([k]) * 41 for k in range(3)],
            "ssh": [SSH_START + field(b"public") + field(bytes([k]) * (32 + k % 2)) for k in range(3)]}
    for kind, own in keys.items():
        lines = [base64.b64encode(key).decode().rstrip("=") for key in own]
        for first in ([], ["f" * 63 + "Z"], ["usr/share/some/long/path/to/a/file/of/keys"], ["word" * 8, "next"]):
            for end in ("\n", "\r\n  ", "\\n"):
                text = end.join([*first, *lines, "end"])
                spans = [s for s in credentials.find_secrets(text) if s[0] != "hex"]
                assert [(k, text[a:b]) for k, a, b in spans] == [(kind, line) for line in lines]


def test_codewords_tell_languages_apart():
    for n in (2, 4, 7, 12):
        code = language.codewords(n)
        assert len({tuple(row) for row in code}) == n and (np.abs(code.sum(0)) < n).all()
    assert language.gram_counts("12 !") is None and language.gram_counts(None) is None
    assert (language.gram_counts("Ab, cd") == language.gram_counts("aB cD")).all()


def test_article_is_kept_whole_and_the_rest_dropped():
    model = pages.fit_page_model(pages=300)
    html = ("<html><head><title>t</title><script>var x='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><p>First  <b>bold</b>\n text."
            "<p>Second paragraph, with words.</article><aside class='sidebar'><p>More stories here</p></aside>"
            "<section id='comments'><p>Nice article, thanks.</p></section><footer>&copy; site</footer></body></html>")
    assert pages.extract_text(html, model) == "A & B\n\nFirst bold text.\n\nSecond paragraph, with words."
    # The tags of head and body may be left out.
    for left_out in (["</head>"], ["</head>", "<body>"], ["<head>", "</head>"], ["<html>", "<head>", "</head>", "<body>"]):
        short = html
        for tag in left_out:
            short = short.replace(tag, "")
        assert pages.extract_text(short, model) == pages.extract_text(html, model)
    assert pages.extract_text(None, model) == pages.extract_text("", model) == ""
    texts = lambda page: [data for *_, data in pages.PageTree(page).pieces]
    assert texts("<head><title>a <b>b</b></title><noscript><p>c</p></noscript> <meta>d<p>e") == ["d", "e"]
    chance = np.array([0.9, 0.1, 0.9, 0.6])
    tree = pages.PageTree("<div><div></div></div><p></p>")
    kept = tree.kept(chance)
    assert all(kept[tree.parent[k]] for k in range(1, 4) if kept[k])


def test_articles_without_a_named_element():
    # Made-up pages: a title in a plain element or a table, a section named like comments, and share buttons.
    model = pages.fit_page_model()
    title, first, last = "<h1>The title of it</h1>", "First words, of the article here. They go on, and on.", "Second part of the same text, with more words."
    around = ("<html><head><title>t</title></head><body><nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav>",
              "<footer>&copy; site</footer></body></html>")
    text = lambda body: pages.extract_text(body.join(around), model).split("\n\n")
    whole = ["The title of it", first, last]
    assert text(f"<div>{title}<p>{first}</p><p>{last}</p></div>") == whole
    menu = "<td><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></td>"
    table = f"<html><body><table><tr>{menu}<td>{title}<p>{first}</p><p>{last}</p></td></tr></table></body></html>"
    assert pages.extract_text(table, model).split("\n\n") == whole
    section = f"<section class='discussion-of-results'><h2>Discussion</h2><p>{first}</p></section>"
    assert text(f"<article>{title}<p>{first}</p>{section}<p>{last}</p></article>") == whole[:2] + ["Discussion", first, last]
    share = "<div class='share'><a href='/x'>Share it</a><button>Copy link</button></div>"
    assert text(f"<article>{title}<p>{first}</p>{share}<p>{last}</p></article>") == whole


def test_unclosed_tags_take_linear_time():
    started = time.monotonic()
    tree = pages.PageTree("<b>x" * 100_000 + "</i>" * 100_000)
    assert len(tree.pieces) == 100_000 and time.monotonic() - started < 20
