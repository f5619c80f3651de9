"""Split messages into original and quoted text by quote depth, and hash their passages."""

import re
import unicodedata
from collections import defaultdict

import xxhash

_QUOTE_MARKERS = re.compile(r"(?:[ \t]*>)*")
# Attribution lines that email clients put before a quote, in English, German, French and Spanish.
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b.{0,120}:\s*$"
)
_SENTENCE_BREAK = re.compile(r"[.?!]\s|。|\n\s*\n")
# Characters stripped from sentences. ASCII uses a deletion table, which is much faster; non-ASCII uses a regex.
_ASCII_NON_ALNUM = bytes(byte for byte in range(1, 128) if not chr(byte).isalnum())
_UNICODE_NON_WORD = re.compile(r"[^\x00-\x7f\w]")
_CODE_FENCE = "```"


def quote_levels(text: str) -> dict[int, str]:
    """Group a message's text by quote depth, stripping the ``>`` markers. Level 0 is the author's own text.

    Attribution lines such as ``Ann wrote:`` are dropped when they introduce a deeper level. Lines in
    the author's own fenced code blocks are never treated as quotes.
    """
    lines, in_code_block = [], False
    for line in text.replace("\r\n", "\n").split("\n"):
        markers = "" if in_code_block else _QUOTE_MARKERS.match(line).group()
        in_code_block ^= (
            not markers
            and line.lstrip().startswith(_CODE_FENCE)
            and line.count(_CODE_FENCE) == 1
        )
        lines.append((markers.count(">"), line[len(markers) :]))

    lines_by_level, next_level = defaultdict(list), 0
    for level, line in reversed(lines):
        if next_level <= level or not _ATTRIBUTION.search(line):
            # Add a blank line at each level change so passages separated by another level stay distinct.
            lines_by_level[level].append(
                line + "\n" * (next_level != level and bool(line.strip()))
            )
        next_level = level if line.strip() else next_level
    text_by_level = {
        level: "\n".join(reversed(parts)).strip()
        for level, parts in lines_by_level.items()
    }
    if len(text_by_level) > 1 and 0 in text_by_level:
        text_by_level[0] = re.sub(r"\n{3,}", "\n\n", text_by_level[0])
    return text_by_level


def hash_passages(text: str) -> dict[int, int]:
    """Map the hash of each sentence, and of the full text, to its normalised length in bytes.

    Case, punctuation and whitespace are ignored, so rewrapped quotes still match.
    """
    delimited = _SENTENCE_BREAK.sub(
        "\0", unicodedata.normalize("NFKC", text).casefold()
    )
    delimited = (
        delimited if delimited.isascii() else _UNICODE_NON_WORD.sub("", delimited)
    )
    sentences = delimited.encode().translate(None, _ASCII_NON_ALNUM).split(b"\0")
    passages = filter(None, [*sentences, b"".join(sentences)])
    return {
        xxhash.xxh3_64_intdigest(passage) - (1 << 63): len(passage)
        for passage in passages
    }
