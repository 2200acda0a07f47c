"""Personal data replaced by keyed surrogates of the same type and format.

A value and its surrogate are tied by a keyed permutation of all values of that form, so equal
values get equal surrogates in every document and different values different ones, without a
table of them. The permutation works on what identifies the value, not on how it is written: a
phone number with other spaces or an address in capitals keeps its surrogate.
"""

from __future__ import annotations

import hmac
import ipaddress
import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.first_names import FIRST_NAMES
from keyloom.llm.words import pieces

_DIGITS = "0123456789"
_HEX = "0123456789abcdef"
#: Letters that replace each other, so that a name stays pronounceable and in its script.
_LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "àâäáãåæèéêëìíîïòóôöõøœùúûüÿý", "çñßðþ", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщъь", "αεηιουω", "βγδζθκλμνξπρσςτφχψ",
            "āăąēėęěīįōőūůűų", "ćčďđğģķļľłńņňřśşšťţźżž", "іїєґў", "άέήίόύώ", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
            "王李张刘陈杨黄赵吴周徐孙马朱胡林郭何高罗郑梁谢宋唐许邓冯韩曹曾彭萧蔡潘田董袁于余叶蒋杜苏魏程吕丁沈任姚卢傅钟姜崔谭廖范汪陆金石戴贾韦夏邱方侯邹熊孟秦白江阎薛尹段雷黎史龙陶贺顾毛郝龚邵万钱严武",
            "伟芳娜敏静丽强磊军洋勇艳杰娟涛明超秀霞平刚桂英华玉兰红建文国志海燕春梅小大子美太郎一二三田中山本村木川野原"]


def _letter_classes() -> dict[str, str]:
    """The signs that may replace each sign: the groups above, and for all other letters those of their script nearby."""
    known: dict[str, str] = {}
    for group in (_DIGITS, *_LETTERS):
        own = "".join(x for x in dict.fromkeys(group) if x not in known)
        known |= dict.fromkeys(own, own)
    others: dict[tuple[str, int], list[str]] = {}
    for code in range(0xC0, 0xFB00):
        letter = chr(code)
        if letter not in known and unicodedata.category(letter) in ("Ll", "Lo") and letter.upper().lower() == letter == unicodedata.normalize("NFC", letter):
            others.setdefault((unicodedata.name(letter, "").split(" ")[0], code >> 12), []).append(letter)
    return known | {letter: group for letters in others.values() for group in ["".join(letters)] for letter in letters}


def _signs_of(*kinds: str) -> str:
    return "".join(x for x in map(chr, range(0x80, 0xFB00)) if unicodedata.category(x) in kinds)


_CLASS = _letter_classes()
_TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
#: A name may hold vowel signs, which are no letters, and starts with a capital if its script has any.
_LETTER = rf"(?:[^\W\d_]|[{_signs_of('Mn', 'Mc')}])"
_CAPITAL = rf"(?=[^\W\d_a-z{_signs_of('Ll')}])"
_NAME = rf"{_CAPITAL}[^\W\d_]{_LETTER}+(?:-{_LETTER}+)?"

_PATTERNS = {
    "email": r"[A-Za-z0-9](?:[\w.%+-]*[\w%+-])?@(?:[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z]{2,}",
    "secret": r"(?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b\s*[:=]\s*)(?P<quote>[\"']?)(?P<value>(?=[A-Za-z+/_-]*\d)[A-Za-z0-9+/_-]{8,})(?P=quote)",
    "iban": r"\b(?=[A-Z]{2}\d\d(?:[ A-Z]{0,6}\d){8})[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b",
    "ipv6": r"(?<![\w:.])(?=[0-9A-Fa-f]{3,4}:)(?=(?:[0-9A-Fa-f]*:){2,7}[0-9A-Fa-f]+(?![\w:]))(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<![\d.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7})(?![\d-])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3}[ .-]\d{4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d){7,12}(?!\d)",
}


def _one_of(names: Sequence[str]) -> str:
    """A pattern for any of the names that parts them letter by letter, so that long lists cost little."""
    by_first: dict[str, list[str]] = {}
    for name in names:
        by_first.setdefault(name[:1], []).append(name[1:])
    ends = "" in by_first
    parts = [re.escape(first) + (re.escape(rest[0]) if len(rest) == 1 else _one_of(rest)) for first, rest in by_first.items() if first]
    return f"(?:{'|'.join(parts)}){'?' * ends}" if parts else ""


@lru_cache(8)
def _searches(first_names: tuple[tuple[str, ...], ...]) -> tuple[re.Pattern, re.Pattern]:
    """A search for all entities, and one for their signs: most texts have none and are not searched further."""
    titles, listed = _one_of(_TITLES), _one_of([x for names in first_names for x in names])
    person = rf"\b{_CAPITAL}(?:{titles}\b\.?[ ]+(?P<titled>{_NAME}(?:[ ]+{_NAME})?)|(?P<named>{listed}[ ]+{_NAME}))"
    kinds = "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in (_PATTERNS | {"person": person}).items())
    return re.compile(kinds), re.compile(rf"[@0-9]|\b{_CAPITAL}(?:{titles}|{listed})\b")


class Entity(NamedTuple):
    """A detected value: its type, place in the text, identity and surrogate."""

    kind: str
    start: int
    end: int
    identity: str
    surrogate: str


class Surrogates:
    """Keyed permutations; the key decides all surrogates and must be kept secret.

    ``first_names`` has groups of names that replace each other; a name counts in its first group.
    """

    def __init__(self, key: bytes, first_names: Sequence[Sequence[str]] = FIRST_NAMES) -> None:
        self.key = key
        groups, seen = [], set()
        for names in first_names:
            groups.append(tuple(x for x in dict.fromkeys(names) if x.lower() not in seen))
            seen.update(x.lower() for x in names)
        self.search, self.signs = _searches(tuple(groups))
        self.first = {name.lower(): (number, place, names) for number, names in enumerate(groups) if len(names) > 1 for place, name in enumerate(names)}
        self.of = lru_cache(100_000)(self._of)

    def permuted(self, number: int, size: int, use: str, back: bool = False) -> int:
        """A number below ``size`` by a Feistel network, repeated until it is in range; ``back`` undoes it."""
        half = max(1, (size - 1).bit_length() + 1 >> 1)
        mask = (1 << half) - 1
        while True:
            left, right = (number & mask, number >> half) if back else (number >> half, number & mask)
            for turn in reversed(range(8)) if back else range(8):
                digest = hmac.digest(self.key, f"{use}/{size}/{turn}/{right}".encode(), "sha256")
                left, right = right, left ^ (int.from_bytes(digest) & mask if half <= 256 else int.from_bytes(digest * (half // 256 + 1)) & mask)
            number = right << half | left if back else left << half | right
            if number < size:
                return number

    def moved(self, number: int, size: int, use: str) -> int:
        """Another number below ``size``, never the same where that would happen by chance: the next one in permuted order."""
        if size > 1 << 24:
            return self.permuted(number, size, use)
        return self.permuted((self.permuted(number, size, use) + 1) % size, size, use, back=True)

    def spelled(self, text: str, use: str) -> str:
        """Permute all letters and digits of lower-case ``text``, each within its own kind."""
        groups = [_CLASS.get(x) for x in text]
        number, size = 0, 1
        for letter, group in zip(text, groups, strict=True):
            if group:
                number, size = number * len(group) + group.index(letter), size * len(group)
        number = self.moved(number, size, use) if size > 1 else number
        out = list(text)
        for at in range(len(text) - 1, -1, -1):
            if group := groups[at]:
                number, rest = divmod(number, len(group))
                out[at] = group[rest]
        return "".join(out)

    def _of(self, kind: str, identity: str) -> str:
        return getattr(self, f"_{kind}")(identity)

    def _email(self, identity: str) -> str:
        name, _, domain = identity.partition("@")
        reserved = re.search(r"(?:^|\.)example\.(?:com|net|org)$", domain)
        own, ending = (domain[: reserved.start()], domain[reserved.start() :]) if reserved else (domain, ".example")
        return self.spelled(f"{name}@{own}", f"email{len(name)}{ending}") + ending

    def _ip(self, identity: str) -> str:
        number = self.permuted(int.from_bytes(bytes(map(int, identity.split(".")))), 1 << 32, "ip")
        return ".".join(map(str, number.to_bytes(4)))

    def _ipv6(self, identity: str) -> str:
        return str(ipaddress.IPv6Address(self.permuted(int(ipaddress.IPv6Address(identity)), 1 << 128, "ipv6")))

    def _iban(self, identity: str) -> str:
        """Country and what the check digits are off by stay."""
        country, given, body = identity[:2], int(identity[2:4]), identity[4:]
        moved = self.spelled(body, f"iban{country}")
        return f"{country}{(given - _iban_check(country, body) + _iban_check(country, moved)) % 100:02}{moved}"

    def _card(self, identity: str) -> str:
        """What the check digit is off by stays, so valid numbers stay valid."""
        body = self.spelled(identity[:-1], "card")
        return body + str((int(identity[-1]) - _check_digit(identity[:-1]) + _check_digit(body)) % 10)

    def _phone(self, identity: str) -> str:
        """Country code and the exchange 555, which is never given out, stay."""
        country, _, rest = identity.rpartition(" ")
        if len(rest) == 10 and rest[3:6] == "555":
            moved = self.spelled(rest[:3] + rest[6:], "phone555")
            return moved[:3] + "555" + moved[3:]
        return self.spelled(rest, f"phone{country}")

    def _ssn(self, identity: str) -> str:
        return self.spelled(identity, "ssn")

    def _secret(self, identity: str) -> str:
        if set(identity) <= set(_HEX):
            return f"{self.permuted(int(identity, 16), 16 ** len(identity), 'hex'):0{len(identity)}x}"
        return self.spelled(identity, "secret")

    def _person(self, identity: str) -> str:
        words = identity.split(" ")
        if words[0] in self.first:
            number, place, names = self.first[words[0]]
            shift = 1 + self.permuted(number, 1 << 16, "first") % (len(names) - 1)
            return " ".join([names[(place + shift) % len(names)].lower(), *(self.spelled(x, "last") for x in words[1:])])
        return " ".join(self.spelled(x, "last") for x in words)


def _check_digit(digits: str) -> int:
    """The Luhn digit that closes a number."""
    total = 0
    for i, x in enumerate(reversed(digits)):
        total += int(x) if i % 2 else sum(divmod(2 * int(x), 10))
    return -total % 10


def _iban_check(country: str, body: str) -> int:
    """The two digits that make an account number valid."""
    return 98 - int("".join(str(int(x, 36)) for x in body + country) + "00") % 97


def _written_like(value: str, surrogate: str, of: Callable[[str], bool]) -> str:
    """Put the signs of ``surrogate`` where ``of`` holds in ``value``, in the case found there."""
    signs = iter(surrogate)
    return "".join((x.upper() if y.isupper() else x) if of(y) and (x := next(signs, "")) else "" if of(y) else y for y in value)


def _is_unspaced(word: str) -> bool:
    """Whether names of this script may stand right next to other letters."""
    return "\u0e00" <= word[0] <= "\u0eff" or "\u3040" <= word[0] <= "\ud7ff"


def _mentions(text: str, found: list[Entity]) -> Iterator[Entity]:
    """Further places of the parts of found names, with the matching parts of their surrogates.

    A part that the text also has in lower case is an everyday word and stays.
    """
    parts: dict[str, str] = {}
    for entity in found:
        if entity.kind == "person":
            for old, new in zip(text[entity.start : entity.end].split(), entity.surrogate.split(), strict=False):
                pairs = [(old, new), *(zip(old.split("-"), new.split("-"), strict=True) if old.count("-") == new.count("-") else ())]
                for a, b in pairs:
                    parts.setdefault(a, b)
                    parts.setdefault(a.upper(), b.upper())
    if not parts:
        return
    everyday = {x for x in re.findall(r"[^\W\d_]+", text) if x.islower()}
    parts = {a: b for a, b in parts.items() if len(a) > 1 and a.lower() not in everyday}
    spaced, unspaced = [x for x in parts if not _is_unspaced(x)], [x for x in parts if _is_unspaced(x)]
    forms = [rf"(?<!{_LETTER}){_one_of(spaced)}(?!{_LETTER})"] * bool(spaced) + [_one_of(unspaced)] * bool(unspaced)
    if forms:
        search, at = re.compile("|".join(forms)), 0
        for start, end in [*((x.start, x.end) for x in found), (len(text), len(text))]:
            for more in search.finditer(text, at, start):
                yield Entity("person", *more.span(), f"person {unicodedata.normalize('NFC', more[0]).lower()}", parts[more[0]])
            at = end


def entities(text: str, surrogates: Surrogates) -> list[Entity]:
    """Entities from left to right; where types compete, the earlier one in the list of patterns wins.

    Once a name is found, its parts are replaced wherever they stand in the text.
    """
    if not surrogates.signs.search(text):
        return []
    found = list(_patterned(text, surrogates))
    return sorted([*found, *_mentions(text, found)], key=lambda x: x.start)


def _patterned(text: str, surrogates: Surrogates) -> Iterator[Entity]:
    for found in surrogates.search.finditer(text):
        kind = found.lastgroup
        part = {"secret": "value", "person": "titled" if found["titled"] else "named"}.get(kind, kind)
        value, start, end = found[part], *found.span(part)
        if kind in ("email", "ip"):
            identity = value.lower() if kind == "email" else ".".join(str(int(x)) for x in value.split("."))
            new = surrogates.of(kind, identity)
            new = new.upper() if value.isupper() and kind == "email" else new
        elif kind == "ipv6":
            identity = ipaddress.IPv6Address(value).compressed
            new = surrogates.of(kind, identity)
            new = new.upper() if value.isupper() else new
        elif kind == "iban":
            identity = value.replace(" ", "").lower()
            new = _written_like(value, surrogates.of(kind, identity), str.isalnum)
        elif kind in ("card", "ssn", "phone"):
            digits = "".join(x for x in value if x in _DIGITS)
            code = re.match(r"\+(\d{1,3}?)(?=[ .(-])", value) if kind == "phone" else None
            identity = f"{code[1]} {digits[len(code[1]) :]}" if code else digits
            new = (code[0] if code else "") + _written_like(value[code.end() :] if code else value, surrogates.of(kind, identity), _DIGITS.__contains__)
        else:
            identity = unicodedata.normalize("NFC", value).lower() if kind == "person" or value.isupper() else value
            new = surrogates.of(kind, identity)
            new = " ".join(x.upper() if y.isupper() else x.title() for x, y in zip(new.split(" "), value.split(), strict=False)) if kind == "person" else new.upper() if value.isupper() else new
        yield Entity(kind, start, end, f"{kind} {identity}", new)


def replace_personal_data(docs: DataFrame, *, key: bytes, text: str = "text", found: str | None = None, first_names: Sequence[Sequence[str]] = FIRST_NAMES) -> DataFrame:
    """Return all rows and columns of ``docs`` with surrogates in ``text``; a null text stays null.

    ``found`` names a column to add, or to replace, with the type, the place in the old text and the
    surrogate of each entity. Names are found after a title or if they start with one of
    ``first_names``, which come in groups that replace each other; then their parts are found
    wherever they stand in that text.
    """
    names = [x for x in docs.columns if x != found]
    listed = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("surrogate", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key, first_names)
        for batch in pieces(batches, text):
            at, texts, lists = names.index(text), [], []
            for old in batch.column(at).to_pylist():
                own = entities(old, surrogates) if old else []
                texts.append(_replaced(old, own))
                lists.append([{"kind": x.kind, "start": x.start, "end": x.end, "surrogate": x.surrogate} for x in own])
            columns = [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1 :]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lists, listed)] if found else columns, names=[*names, found] if found else names)

    chosen = docs.select(*(F.col(f"`{x}`") for x in names))
    fields = ", ".join(f"`{name}` {kind}" for name, kind in chosen.dtypes)
    return chosen.mapInArrow(run, fields + (f", `{found}` array<struct<kind string, start long, end long, surrogate string>>" if found else ""))


def _replaced(text: str | None, found: list[Entity]) -> str | None:
    parts, at = [], 0
    for entity in found:
        parts += [text[at : entity.start], entity.surrogate]
        at = entity.end
    return "".join([*parts, text[at:]]) if found else text


def collisions(docs: DataFrame, *, key: bytes, text: str = "text", first_names: Sequence[Sequence[str]] = FIRST_NAMES) -> DataFrame:
    """Surrogates that stand for more than one value, as ``kind, surrogate, n_values``; none are expected.

    Values are compared by a keyed digest. Partial sums precede the shuffle, so a value that many
    documents share costs little.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key, first_names)
        for batch in pieces(batches, text):
            rows = [(x.kind, surrogates.of(*x.identity.split(" ", 1)), hmac.digest(key, x.identity.encode(), "sha256")[:16])
                    for old in batch.column(0).to_pylist() if old for x in entities(old, surrogates)]
            kinds = (pa.string(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True) if rows else ((), (), ()), kinds, strict=True)], names=["kind", "surrogate", "value"])

    values = docs.select(F.col(text)).mapInArrow(run, "kind string, surrogate string, value binary").distinct()
    return values.groupBy("kind", "surrogate").agg(F.count("*").alias("n_values")).where("n_values > 1")
