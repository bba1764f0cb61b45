"""Texts of a megabyte that are all one line, one word or one broken tag are read whole and in time that grows with their length."""

import random
import re
import time

import pytest

from pitlane.llm import byte_bpe, language_id, secret_scan

SIZE = 1_000_000
# Texts made up for the test; the passwords in them are none.
LONG_TEXTS = {
    "settings in an address": "a=1&user_b=2&" * (SIZE // 13) + "db_pwd=Zx81qLmP77",
    "a constant doubled on every line": 'x0 = "Zx81qLmP77"\n' + "".join(f"x{i + 1} = x{i} + x{i}\n" for i in range(40_000)) + "db_pwd = x40000\n",
    "a name that grows": 'db_pwd = "Zx81qLmP77"\n' + 'db_pwd = db_pwd + ""\n' * (SIZE // 21),
    "signs without blanks": "a=" * (SIZE // 2) + '\ndb_pwd = "Zx81qLmP77"',
    "quotes that never end": '"' + '\\"' * (SIZE // 2) + '\ndb_pwd = "Zx81qLmP77"',
    "comments within comments": "x=1 # " * (SIZE // 6) + '\ndb_pwd = "Zx81qLmP77"',
}


@pytest.mark.parametrize("kind", LONG_TEXTS)
def test_secrets_in_long_texts(kind):
    text, start = LONG_TEXTS[kind], time.monotonic()
    assert {text[a:b] for a, b, _ in secret_scan.literal_spans(text)} == {"Zx81qLmP77"}
    assert time.monotonic() - start < 60


def test_inner_settings_are_found():
    text = "url: http://example.org/?db_pwd=Zx81qLmP77&size=3\nenv: db_pwd=Qx99aLmP31\n"
    assert {"Zx81qLmP77", "Qx99aLmP31"} <= {text[a:b] for a, b, _ in secret_scan.literal_spans(text)}


@pytest.mark.parametrize("piece", ["<script ", "<", "<html ", "<!--", "<nav></script>"])
def test_broken_pages(piece):
    page, start = piece * (SIZE // len(piece)), time.monotonic()
    language_id.visible_text(page)
    assert language_id.declared_language(page) == ""
    assert time.monotonic() - start < 30


def test_pages_read_like_one_plain_pattern():
    unread = re.compile(r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
    parts = ["<", ">", "<script", "</script >", "<!--", "-->", "<nav>", "</NAV>", "x", "/", " ", "<b>"]
    chosen = random.Random(5)
    for _ in range(20_000):
        page = "".join(chosen.choices(parts, k=chosen.randrange(20)))
        assert language_id.visible_text(page) == unread.sub(" ", page)


def test_pieces_merged_alone_equal_pieces_merged_together():
    letters = [bytes([b]) for b in range(256)]
    encoder = byte_bpe.BytePairEncoder([*letters, b"ab", b"aa", b"ba", b"aba", b"abab", b"bb", b"aab", b"babb"])
    chosen = random.Random(7)
    pieces = ["".join(chosen.choices("abc", k=chosen.randrange(2, 60))).encode() for _ in range(3_000)]
    assert encoder._merge(pieces) == [encoder._merge_alone(piece) for piece in pieces]
