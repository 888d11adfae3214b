"""Replacing personal data by keyed surrogates of the same kind.

Addresses, numbers, secrets and names are found in the text and replaced by
others of the same format, script and, for names, gender. Replacements are
permutations of all values of a format under a secret key: equal entities
always get equal surrogates, different ones never share one, and none stays
as it was. Numbers with a check sum (cards, bank accounts) count only if it is
right, so article numbers and times stay.

A name is found after a title (Mr, Frau, г-жа and so on), after words that
introduce or close with it ("my name is", "Best regards,"), before a mail address
in angle brackets, or if it is a given name of GIVEN_NAMES followed by a
capitalised surname. It is then replaced wherever it stands capitalised in the
same text, also where it means something else ("Brown bread" beside Mr Brown):
what is left would give the name away. Other names stay.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.tables import map_batches


def _letters(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Letters and digits that may stand for each other.
ALPHABETS = [_letters("0", "9"), _letters("a", "z"), _letters("A", "Z"), _letters("ß", "ö"), _letters("À", "Ö"),
             _letters("а", "я"), _letters("А", "Я"), _letters("α", "ω").replace("ς", ""), _letters("Α", "Ρ")]
HEX = "0123456789abcdef"
_ALPHABET_OF = {c: a for a in ALPHABETS for c in a}

# In names, vowels stand for vowels only.
_NAME_ALPHABETS = _ALPHABET_OF | {
    c: group for group in ("aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ") for c in group}

# Common given names by script and gender; one of a list is replaced by another of it.
GIVEN_NAMES = [
    "James Robert John Michael David William Richard Joseph Thomas Charles Peter Paul Hans Karl Pierre Jean Carlos Juan Miguel Luis".split(),
    "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Anna Maria Sophie Marie Claire Carmen Laura Ingrid Greta Lucia".split(),
    "Александр Дмитрий Сергей Андрей Алексей Михаил Иван Николай Павел Олег".split(),
    "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия".split(),
]
_LIST_OF = {name: names for names in GIVEN_NAMES for name in names}


class Surrogates:
    """Keyed permutations of formatted values."""

    def __init__(self, key: bytes) -> None:
        self.key = key

    def _mixed(self, value: int, bits: int, kind: str, rounds: range) -> int:
        """A keyed permutation of the numbers of 2 * ``bits`` bits; the rounds in reverse undo it."""
        mask = (1 << bits) - 1
        left, right = value >> bits, value & mask
        for r in rounds:
            word = hmac.digest(self.key, f"{kind}:{bits}:{r}:{right if r % 2 else left}".encode(), "sha256")
            part = int.from_bytes(word * (bits // 256 + 1), "big") & mask
            if r % 2:
                left ^= part
            else:
                right ^= part
        return left << bits | right

    def next_value(self, value: int, size: int, kind: str, same_class: Callable[[int], bool] = lambda x: True) -> int:
        """The value after ``value`` on a keyed ring of all of 0 .. size-1 that are in its class.

        One ring goes through every number, so values keep apart, and none
        is followed by itself unless it is alone in its class.
        """
        bits = max(1, ((size - 1).bit_length() + 1) // 2)
        while True:
            place = (self._mixed(value, bits, kind, range(8)) + 1) % (1 << 2 * bits)
            value = self._mixed(place, bits, kind, range(7, -1, -1))
            if value < size and same_class(value):
                return value

    def text(self, text: str, kind: str, same_class: Callable[[str], bool] = lambda x: True,
             alphabets: dict[str, str] | None = None) -> str:
        """``text`` with every letter and digit replaced by one of its script and case; other characters stay."""
        alphabets = alphabets or _ALPHABET_OF
        places = [(k, alphabets[c]) for k, c in enumerate(text) if c in alphabets]
        size = value = 0
        for k, alphabet in places:
            value = value * len(alphabet) + alphabet.index(text[k])
            size = (size or 1) * len(alphabet)
        if not places:
            return text
        shape = "".join(c if c not in alphabets else alphabets[c][0] for c in text)

        def spell(number: int) -> str:
            out = list(text)
            for k, alphabet in reversed(places):
                number, digit = divmod(number, len(alphabet))
                out[k] = alphabet[digit]
            return "".join(out)

        return spell(self.next_value(value, size, f"{kind}:{shape}", lambda x: same_class(spell(x))))

    def digits(self, text: str, kind: str, same_class: Callable[[str], bool], keep: int = 0) -> str:
        """``text`` with its digits after the first ``keep`` replaced; the punctuation has no influence."""
        digits = "".join(c for c in text if c.isdigit())
        new = iter(digits[:keep] + self.text(digits[keep:], kind, lambda x: same_class(digits[:keep] + x)))
        return "".join(next(new) if c.isdigit() else c for c in text)

    def email(self, text: str) -> str:
        """Another address; capitals stay in place but have no influence, as do they in mail. The last label stays."""
        head, _, tail = text.rpartition(".")
        new = self.text(head.lower(), "email")
        return "".join(n.upper() if o.isupper() else n for o, n in zip(head, new)) + "." + tail

    def card(self, text: str) -> str:
        """Another valid number with the same first digit."""
        return self.digits(text, "card", is_card, keep=1)

    def iban(self, text: str) -> str:
        """Another account of the same country with the right check digits."""
        plain = text.replace(" ", "")
        account = self.text(plain[4:], f"iban:{plain[:2]}")
        check = 98 - _remainder(f"{account}{plain[:2]}00")
        new = iter(f"{plain[:2]}{check:02}{account}")
        return "".join(c if c == " " else next(new) for c in text)

    def phone(self, text: str) -> str:
        """Another number of the same country; the last ten digits are replaced."""
        count = sum(map(str.isdigit, text))
        keep = max(0, count - 10)
        high = re.sub(r"\D", "", text)[keep] > "1"
        return self.digits(text, "phone", lambda x: (x[keep] > "1") == high, keep)

    def ip(self, text: str) -> str:
        """Another address of the same network class."""
        def kind(x: int) -> tuple:
            a = ipaddress.IPv4Address(x)
            return a.is_private, a.is_multicast or a.is_reserved, x & 255 in (0, 255)
        old = int(ipaddress.IPv4Address(text))
        own = kind(old)
        return str(ipaddress.IPv4Address(self.next_value(old, 1 << 32, "ip", lambda x: kind(x) == own)))

    def ipv6(self, text: str) -> str:
        """Another address with the same first 16 bits, which tell what kind of address it is."""
        head, tail = divmod(int(ipaddress.IPv6Address(text)), 1 << 112)
        return str(ipaddress.IPv6Address(head << 112 | self.next_value(tail, 1 << 112, f"ipv6:{head}")))

    def secret(self, text: str) -> str:
        hexadecimal = all(c in HEX for c in text)
        return self.text(text, "secret", alphabets=dict.fromkeys(HEX, HEX) if hexadecimal else None)

    def name(self, text: str) -> str:
        """Another name: a listed given name of the same list, or letters of the same script."""
        if names := _LIST_OF.get(text):
            return names[self.next_value(names.index(text), len(names), f"name:{names[0]}")]
        return self.text(text, "name", lambda x: x not in _LIST_OF, _NAME_ALPHABETS)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for a payment card."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


# First digits and lengths of payment cards.
_CARD = re.compile(r"4[0-9]{12}(?:[0-9]{3}){0,2}|5[0-9]{15}|2[2-7][0-9]{14}|3[47][0-9]{13}|3[0689][0-9]{12}|35[0-9]{14}|6[0-9]{15,18}")


def is_card(digits: str) -> bool:
    """Whether ``digits`` are a payment card's: of a known issuer, with the right check digit."""
    return _CARD.fullmatch(digits) is not None and luhn(digits)


def _remainder(characters: str) -> int:
    """``characters`` as a number, with letters read as 10 to 35, modulo 97."""
    return int("".join(str(int(c, 36)) for c in characters)) % 97


def is_iban(text: str) -> bool:
    """Whether ``text`` is an international bank account number with the right check digits."""
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and _remainder(plain[4:] + plain[:4]) == 1


_LOCAL = re.compile(r"[A-Za-z0-9._%+\-]+\Z")
_DOMAIN = re.compile(r"(?:[A-Za-z0-9\-]+\.)+[A-Za-z]{2,}")
_FIRST_OF_NUMBER = re.compile(r"[0-9+(]")
_DIGITS = re.compile(r"[0-9]+")
_NUMBER = re.compile(
    r"(?:(?P<card>[0-9]{13,19}|[0-9]{4}(?P<a>[ -])[0-9]{4}(?P=a)[0-9]{4}(?P=a)[0-9]{1,7}"
    r"|3[47][0-9]{2}(?P<c>[ -])[0-9]{6}(?P=c)[0-9]{5})|(?P<ip>(?:[0-9]{1,3}\.){3}[0-9]{1,3})"
    r"|(?P<id>[0-9]{3}-[0-9]{2}-[0-9]{4})|(?P<phone>\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,3}"
    r"|\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|(?:1[.-])?[0-9]{3}(?P<b>[ .-])[0-9]{3}(?P=b)[0-9]{4}))(?![0-9A-Za-z])")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_IPV6 = re.compile(r"[0-9A-Fa-f]{1,4}:(?:[0-9A-Fa-f]{0,4}:){1,7}(?:[0-9A-Fa-f]{1,4})?(?![\w:]|\.[0-9])")
# A word for a secret and the value assigned to it, or the credentials of an Authorization header. The first letter
# stands alone so that the search skips to it.
_SECRET = re.compile(
    r"[TtSsPpAaBb](?i:(?:(?<=t)oken|(?<=s)ecret(?:[_\- ]?key)?|(?<=p)assw(?:or)?d|(?<=p)wd|(?:(?<=a)pi|(?<=a)ccess|(?<=p)rivate)[_\- ]?key"
    r"|(?<=b)earer)[\"']?\s*[=:]\s*[\"']?|(?<=a)uthorization[\"']?\s*[=:]\s*[\"']?(?:bearer|basic|token)\s+|(?P<bearer>(?<=b)earer\s+))"
    r"(?P<value>[A-Za-z0-9_\-/+.~!@#$%^*?]{7,}[A-Za-z0-9_\-/+]=*)")
_CAPITALISED = r"[^\W\d_a-zа-я][^\W\d_]+"
# Words that a person's own name follows.
_INTRODUCTIONS = ["My name is ", "my name is ", "ch heiße ", "ein Name ist ", "e m'appelle ", "e m’appelle ", "e llamo ", "i nombre es ",
                  "еня зовут ", "egards,\n", "incerely,\n", "Grüßen\n", "ordialement,\n", "aludos,\n", "уважением,\n"]
_OWN_NAME = re.compile(f"{_CAPITALISED}(?:[ -]{_CAPITALISED}){{0,2}}")
_MAIL_NAME = re.compile(f'({_CAPITALISED} {_CAPITALISED})"? ?<\\Z')
_KNOWN_SECRET = re.compile(r"AKIA[0-9A-Z]{16}")
_TITLED = re.compile(
    r"[DFHMSГг](?:(?<=D)r|(?<=F)rau|(?<=H)err|(?<=M)(?:rs?|s|iss|onsieur|adame|me)|(?<=S)eñora?|(?<=[Гг])(?:-н|-жа|осподин|оспожа))"
    r"\b\.? ((?:[^\W\d_a-zа-я][^\W\d_]+)(?: [^\W\d_a-zа-я][^\W\d_]+)?)")
# A listed given name, initials and particles, and a surname, which may be of two parts.
_FULL_NAME = re.compile(
    "(" + "|".join(_LIST_OF) + r")(?= (?:[A-ZА-Я]\. )*(?:v[ao]n (?:de[mnr]? )?|de(?:l| la)? |di )?"
    r"((?:[OD]['’])?[^\W\d_a-zа-я][^\W\d_]+(?:-[^\W\d_]+)?))")


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the personal data in ``text``, in order and without overlaps."""
    found: list[tuple[int, int, str]] = []
    names: set[str] = set()
    at = text.find("@")
    while at >= 0:
        local, domain = _LOCAL.search(text, max(0, at - 64), at), _DOMAIN.match(text, at + 1)
        if local and domain:
            found.append((local.start(), domain.end(), "email"))
            if m := _MAIL_NAME.search(text[max(0, local.start() - 80) : local.start()]):
                names.update(m[1].split())
        at = text.find("@", at + 1)
    for m in _KNOWN_SECRET.finditer(text):
        found.append((*m.span(), "secret"))
    for m in _SECRET.finditer(text):
        # "Bearer" in running text, or a colon at a line's end, may precede any word.
        if not (m["bearer"] or "\n" in text[m.start() : m.start("value")]) or re.search(r"\d", m["value"]):
            found.append((*m.span("value"), "secret"))
    at = 0
    while first := _FIRST_OF_NUMBER.search(text, at):
        at = first.start()
        m = _NUMBER.match(text, at)
        if not m or at and text[at] != "(" and (text[at - 1].isalnum() or text[at - 1] in "._-/") or (
                m["card"] and not is_card(re.sub(r"\D", "", m[0]))) or (
                m["ip"] and (max(map(int, m[0].split("."))) > 255 or text[max(0, at - 8) : at].lower() == "version ")):
            at = _DIGITS.match(text, at).end() if text[at] not in "+(" else at + 1
            continue
        found.append((*m.span(), next(k for k in ("card", "ip", "id", "phone") if m[k])))
        at = m.end()
    for m in _IBAN.finditer(text):
        # What follows an account may look like a part of it.
        end = m.end()
        while end > m.start() and not is_iban(text[m.start() : end]):
            end = text.rfind(" ", m.start(), end)
        if end > m.start() and not text[m.start() - 1 : m.start()].isalnum():
            found.append((m.start(), end, "iban"))
    for m in _IPV6.finditer(text):
        address = m[0] if m[0].endswith("::") else m[0].rstrip(":")
        if not re.match(r"[\w:.]", text[m.start() - 1 : m.start()]) and re.search("[0-9]", address) and _is_ipv6(address):
            found.append((m.start(), m.start() + len(address), "ipv6"))
    # A name found once is the same person wherever it stands in the text.
    for m in _TITLED.finditer(text):
        if not text[m.start() - 1 : m.start()].isalnum():
            names.update(m[1].split())
    for words in _INTRODUCTIONS:
        at = text.find(words)
        while at >= 0:
            if m := _OWN_NAME.match(text, at + len(words)):
                names.update(re.split("[ -]", m[0]))
            at = text.find(words, at + 1)
    for m in _FULL_NAME.finditer(text):
        if m[2][0].isupper() and (not m.start() or not text[m.start() - 1].isalnum()):
            names.update(m.groups())
    names = {name for name in names if name[0].isupper()}
    if names:
        for m in re.finditer(r"\b(?:" + "|".join(map(re.escape, sorted(names, reverse=True))) + r")\b", text):
            found.append((*m.span(), "name"))
    out: list[tuple[int, int, str]] = []
    for span in sorted(found, key=lambda x: (x[0], -x[1])):
        if not out or span[0] >= out[-1][1]:
            out.append(span)
    return out


def replace_entities(text: str, surrogates: Surrogates) -> tuple[str, list[tuple[str, str, str]]]:
    """``text`` with surrogates, and (kind, keyed digest of the original, surrogate) of each."""
    replace = {"email": surrogates.email, "card": surrogates.card, "phone": surrogates.phone, "ip": surrogates.ip,
               "iban": surrogates.iban, "ipv6": surrogates.ipv6, "secret": surrogates.secret, "name": surrogates.name,
               "id": lambda x: surrogates.digits(x, "id", lambda _: True)}
    parts, entities, at = [], [], 0
    for start, end, kind in find_entities(text):
        old = text[start:end]
        new = replace[kind](old)
        parts += [text[at:start], new]
        entities.append((kind, hmac.new(surrogates.key, old.encode(), hashlib.sha256).hexdigest()[:32], new))
        at = end
    return "".join([*parts, text[at:]]), entities


def replace_personal_data(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_column``, and a column ``entities`` that tells what was replaced.

    Names are replaced only where something shows that they are names, see above.
    entities lists kind, original (a keyed digest) and surrogate in text
    order, and replaces a column of that name. Texts without personal data
    stay as they are; a null text stays null and has no entities. The same
    ``key`` gives the same surrogates in every run; keep it secret. An empty
    key is an error.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    others = [c for c in docs.columns if c not in (text_column, "entities")]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("doc"), F.col(text_column).alias("text"))
    entity = pa.struct([("kind", pa.string()), ("original", pa.string()), ("surrogate", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key.encode())
        for batch in batches:
            texts, found = [], []
            for text in batch.column("text").to_pylist():
                new, entities = (None, []) if text is None else replace_entities(text, surrogates)
                texts.append(new)
                found.append([dict(zip(("kind", "original", "surrogate"), e)) for e in entities])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(texts, pa.string()), pa.array(found, pa.list_(entity))],
                ["doc", "text", "entities"])

    kept = rows.schema["doc"].dataType.simpleString()
    out = map_batches(rows, run, f"doc {kept}, text string, "
                                 "entities array<struct<kind:string,original:string,surrogate:string>>")
    columns = [F.col("text").alias(c) if c == text_column else F.col("doc")[c].alias(c)
               for c in docs.columns if c != "entities"]
    return out.select(*columns, "entities")


def surrogate_collisions(replaced: DataFrame) -> DataFrame:
    """(kind, surrogate, originals): surrogates in ``replaced`` that stand for several originals.

    Spellings that mean the same (capitals of an address, the punctuation of
    a number) count as several originals only where their surrogates are
    spelled alike, so the result is empty if distinct entities stayed so.
    """
    entities = replaced.select(F.explode("entities").alias("e")).select("e.*")
    return entities.groupBy("kind", "surrogate").agg(F.count_distinct("original").alias("originals")).where("originals > 1")
