"""Splitting the UTF-8 bytes of long texts into words, a bounded block at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

BLOCK_BYTES = 1 << 20

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_BLANKS = b"\x09\x0a\x0b\x0c\x0d"

#: Lower-cases A-Z and leaves blanks as the only separators.
BLANK_SEPARATED = bytes.maketrans(_UPPER + _BLANKS, _UPPER.lower() + b" " * len(_BLANKS))

_SYMBOLS = bytes(b for b in range(0x80) if not chr(b).isalnum())

#: Lower-cases A-Z and separates at every ASCII byte that is neither a letter nor a digit.
ALPHANUMERIC = bytes.maketrans(_UPPER + _SYMBOLS, _UPPER.lower() + b" " * len(_SYMBOLS))

#: Characters of scripts written without blanks between words: those of South East Asia, Tibetan, kana, Chinese and Yi.
_UNSPACED = re.compile(
    "[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u1b00-\u1b7f\u3005-\u3007\u3021-\u302f\u3031-\u303c\u3041-\u30fa\u30fc-\u312f"
    "\u31a0-\u31bf\u31f0-\u31ff\u3400-\u4dbf\u4e00-\ua4cf\ua980-\ua9ff\uaa60-\uaa7f\uf900-\ufaff\uff66-\uff9f\U0001b000-\U0001b16f\U00020000-\U0003ffff]")
_PUNCTUATION = re.compile(
    "[\xa0\xa1\xab\xb7\xbb\xbf\u060c\u061b\u061f\u06d4\u0964\u0965\u2000-\u200b\u2010-\u205f\u3000-\u3004\u3008-\u3020\u3030\u303d-\u303f\u30fb"
    "\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def with_blanks(text: str | None) -> str:
    """The text with blanks for punctuation beyond ASCII and around each character of a script that sets none."""
    if not text or text.isascii():
        return text or ""
    return _UNSPACED.sub(r" \g<0> ", _PUNCTUATION.sub(" ", text))


def word_blocks(text: str | None, table: bytes, block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of ``text`` in order, in lists of about ``block_bytes`` bytes; no word is cut."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(table)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + block_bytes)
        end = len(data) if end < 0 else end
        words = data[start:end].split()
        if words:
            yield words
        start = end


def shingle_blocks(text: str | None, table: bytes, length: int, block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """All runs of ``length`` words, space-joined, repeats included, in lists.

    A text with fewer words gives one run of all its words; one without words gives nothing.
    """
    carried: list[bytes] = []
    found = False
    for words in word_blocks(text, table, block_bytes):
        carried += words
        if len(carried) >= length:
            found = True
            yield list(map(b" ".join, zip(*(carried[i:] for i in range(length)))))
            carried = carried[len(carried) - length + 1 :]
    if not found and carried:
        yield [b" ".join(carried)]
