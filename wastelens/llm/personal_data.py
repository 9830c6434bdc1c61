"""Finding personal data, also where it is disguised.

Plain identifiers are matched in the text as it stands. Disguised ones are matched
in a normalised copy: lookalike letters become ASCII, spelled digits become digits,
and "at" and "dot" in their usual disguises become @ and full stops. Each step keeps,
for every character that it writes, the source characters it came from, so what is
found in the copy is reported by its place in the source.
"""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wastelens.llm.common import id_and_text, output_schema, text_blocks

# In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters that look like ASCII ones: Cyrillic, then Greek.
LOOKALIKES = dict(
    zip(
        "АВЕЅІЈКМНОРСТУХаесіјорѕухԁԛԝһ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧονι",
        "ABESIJKMHOPCTYXaecijopsyxdqwh" "ABEZHIKMNOPTYXovi",
        strict=True,
    )
)
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")

_DIGIT = f"(?:{'|'.join(DIGIT_WORDS)}|oh)"
# Three or more digits or groups of digits in a row, some of them spelled, perhaps after "plus".
_SPELLED = re.compile(rf"(?i)(?:\bplus[ -]+)?\b(?:{_DIGIT}|[0-9]+)(?:[ -]+(?:{_DIGIT}|[0-9]+)){{2,}}\b")
# Beside groups as in "555 zero one zero 9999", so many digits must be spelled: fewer may belong to the sentence.
_SPELLED_BESIDE_GROUPS = 3
# The second and third digit of such a row, which are quicker to look for.
_DIGITS_INSIDE = re.compile(rf"(?i)[ -](?:{_DIGIT}|[0-9])[ -]+(?:{_DIGIT}|[0-9])")
_SPELLED_PART = re.compile(rf"(?i)plus|{_DIGIT}|[ -]+")
_OPEN, _CLOSE = r"[\[({<]\s*", r"\s*[\])}>]"
_AT = rf"(?:\s*{_OPEN}(?:at|@){_CLOSE}\s*|\s+at\s+|\s+@\s*|@\s+)"
_DOT = rf"(?:\s*{_OPEN}(?:dot|\.){_CLOSE}\s*|\s+dot\s+)"
_NAME, _LABEL = r"[A-Za-z0-9%+_-]+", r"[A-Za-z0-9-]+"
# How addresses end: common endings, or a country's two letters in the same case (unlike the "It" of a new sentence).
ENDINGS = ("com", "org", "net", "edu", "gov", "mil", "int", "info", "biz", "name", "pro", "app", "dev", "online", "site", "shop")
_ENDING = rf"(?:{'|'.join(ENDINGS)}|(?-i:[a-z]{{2}}|[A-Z]{{2}}))(?![A-Za-z0-9-])"
# Words that stand before "at" where a site follows and not the rest of an address, as in "visit us at".
WORDS_BEFORE_SITES = (
    ["me", "you", "him", "her", "it", "us", "them", "this", "that", "these", "those", "all", "more", "one"]
    + ["is", "are", "was", "were", "be", "been", "am", "look", "looked", "looking", "see", "read", "here", "now", "today"]
    + ["available", "online", "found", "posted", "published", "hosted", "listed", "sold", "free", "only", "out", "up"]
    + ["website", "site", "page", "pages", "blog", "store", "shop", "work", "works", "working", "and", "or"]
)
# An address with a disguised sign. Unless "at" stands in brackets, its ending must be a usual one.
_DISGUISED_ADDRESS = re.compile(
    rf"(?i)(?<![A-Za-z0-9._%+-])(?!(?:{'|'.join(WORDS_BEFORE_SITES)})\s+at\s){_NAME}(?:(?:\.|{_DOT}){_NAME}){{0,4}}(?:"
    rf"(?:{_AT}|@){_LABEL}(?:\.{_LABEL}){{0,4}}{_DOT}(?:{_LABEL}(?:\.|{_DOT})){{0,3}}{_ENDING}"
    rf"|\s*{_OPEN}(?:at|@){_CLOSE}\s*{_LABEL}(?:\.{_LABEL})+"
    rf"|(?:\s+at\s+|\s+@\s*|@\s+)(?:{_LABEL}\.){{1,5}}{_ENDING})"
)
_SIGNS = re.compile(rf"(?i)(?P<at>{_AT})|(?P<dot>{_DOT})")
# What every text with a disguised sign has: a bare "dot", a sign in brackets, a lone @, or "at" before a name with a full stop.
_MARKS = re.compile(rf"(?i)dot|{_OPEN}(?:at|@|\.){_CLOSE}|\s@|@\s|\sat\s+{_LABEL}\.[a-z0-9-]")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str):
    last = 0
    while (at := text.find("@", last)) >= 0:
        start = last + len(text[last:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            yield start, last


def find_plain(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all identifiers that stand in the text undisguised, in order.

    Those of one kind don't overlap; a match that fails its check (an address part over
    255, a wrong check digit, too many digits) is not tried again in part.
    """
    found = [(start, end, "email") for start, end in _emails(text)]
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match.group().split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((*match.span(), "ip"))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14 and 14 <= len(digits := _digits(match.group())) <= 19 and _luhn(digits):
            found.append((*match.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


class _Lookalikes(dict):
    """Character table for str.translate: lookalikes and compatible forms of one ASCII character."""

    def __missing__(self, code: int) -> int:
        plain = LOOKALIKES.get(chr(code)) or unicodedata.normalize("NFKC", chr(code))
        self[code] = ord(plain) if len(plain) == 1 and plain.isascii() else code
        return self[code]


_TO_ASCII = _Lookalikes()


class Tape:
    """A text being rewritten, with the source start and end of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.starts = list(range(len(text)))
        self.ends = list(range(1, len(text) + 1))

    def rewrite(self, changes: list[tuple[int, int, str]]) -> None:
        """Put other characters in place of parts given in order; each stands for its whole part."""
        text, starts, ends, last = [], [], [], 0
        for start, end, new in changes:
            text += [self.text[last:start], new]
            starts += self.starts[last:start] + [self.starts[start]] * len(new)
            ends += self.ends[last:start] + [self.ends[end - 1]] * len(new)
            last = end
        self.text = "".join([*text, self.text[last:]])
        self.starts = starts + self.starts[last:]
        self.ends = ends + self.ends[last:]


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    changes = []
    for run in _SPELLED.finditer(text):
        spelled = len(re.findall(f"(?i){_DIGIT}", run.group()))
        if spelled < (_SPELLED_BESIDE_GROUPS if re.search("[0-9]{2}", run.group()) else 1):
            continue
        for part in _SPELLED_PART.finditer(text, *run.span()):
            word = part.group().lower()
            new = "+" if word == "plus" else "" if word[0] in " -" else "0" if word == "oh" else word
            changes.append((*part.span(), str(DIGIT_WORDS.index(new)) if new in DIGIT_WORDS else new))
    return changes


def _disguised_signs(text: str) -> list[tuple[int, int, str]]:
    return [
        (*sign.span(), "@" if sign["at"] else ".")
        for address in _DISGUISED_ADDRESS.finditer(text)
        for sign in _SIGNS.finditer(text, *address.span())
    ]


def find_disguised(text: str, plain: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Identifiers that only the normalised text shows, by their place in the source.

    Where a part of an address is plain, as in one that begins with a lookalike letter,
    the whole address is found too. Other finds that overlap plain ones are left out.
    """
    lookalike = not text.isascii() and (ascii_text := text.translate(_TO_ASCII)) != text
    current = ascii_text if lookalike else text
    spelled = _spelled_digits(current) if _DIGITS_INSIDE.search(current) else []
    signs = _MARKS.search(current)
    if not (lookalike or spelled or signs):
        return []
    tape = Tape(current)
    tape.rewrite(spelled)
    if signs:
        tape.rewrite(_disguised_signs(tape.text))
    if tape.text == text:
        return []
    found = [(tape.starts[start], tape.ends[end - 1], kind) for start, end, kind in find_plain(tape.text)]
    # A spelled phone number often lacks the plus sign.
    for match in re.finditer(r"(?<![0-9+])[0-9]{10,15}(?![0-9])", tape.text):
        start, end = tape.starts[match.start()], tape.ends[match.end() - 1]
        if re.search("(?i)[a-z]{3}", text[start:end]):
            found.append((start, end, "phone"))

    def is_new(start: int, end: int, kind: str) -> bool:
        parts = [x for x in plain if start < x[1] and x[0] < end]
        return all(kind == x[2] == "email" and start <= x[0] and x[1] <= end and (start, end) != x[:2] for x in parts)

    return [x for x in dict.fromkeys(found) if is_new(*x)]


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, spans: start, end (in code points, end exclusive), kind and whether it was disguised.

    Spans are in order of their start, then of KINDS. Null and empty texts have none, and
    every row is searched by itself.
    """

    def find(batches):
        for block in text_blocks(batches):
            spans = []
            for text in block.column("text").to_pylist():
                plain = find_plain(text)
                found = [(*x, False) for x in plain] + [(*x, True) for x in find_disguised(text, plain)]
                found.sort(key=lambda x: (x[0], KINDS.index(x[2])))
                spans.append([dict(zip(("start", "end", "kind", "disguised"), x, strict=True)) for x in found])
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(spans, kind)], schema.names)

    schema = output_schema(docs, id_column, "spans array<struct<start: int, end: int, kind: string, disguised: boolean>>")
    kind = to_arrow_schema(schema).types[1]
    return id_and_text(docs, id_column, text_column).mapInArrow(find, schema)
