"""Personal data replaced by keyed surrogates of the same kind and format.

Every entity is a number in the domain of all values of its format: the same letters, digits and marks
in the same places. A keyed permutation without fixed points moves it to another number there. So one
entity has the same surrogate in every document, different entities never share one, and nothing has to
be looked up or remembered. Values that a format allows but the kind doesn't, such as a card number whose
check digit no longer fits, are passed over by permuting again until the check holds.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from changefold.llm.tables import columns_of
from changefold.llm.text import slices

#: Given names by gender and script; one name takes the place of another in its list.
GIVEN_NAMES = {
    ("female", "latin"): """Agnes Alice Amanda Amelia Amy Andrea Angela Anita Anna Anne Antonia Astrid Barbara Beatriz Birgit Brigitte Camille Carla Carmen Carolina
        Caroline Catherine Cecilia Charlotte Christina Christine Claire Clara Claudia Cristina Deborah Diana Dorothea Elena Elisabeth Elizabeth Ella Emily Emma Esther Eva
        Fatima Florence Franziska Gabriela Gisela Greta Hannah Heike Helen Helena Helga Inés Ingrid Irene Isabel Isabella Jane Janet Jennifer Jessica Johanna Josefina
        Juana Judith Julia Juliette Karen Katharina Kathleen Katrin Laura Lena Linda Lisa Lucia Lucy Luisa Manon Margaret Maria María Marie Marta Martha Mary Mathilde
        Melissa Mercedes Michelle Monica Monika Nancy Natalia Natalie Nicole Nina Olivia Patricia Paula Pauline Petra Rachel Rebecca Renate Rosa Ruth Sabine Sandra Sara
        Sarah Sofia Sophie Stephanie Susan Susanne Sylvie Teresa Ursula Valentina Vanessa Véronique""".split(),
    ("male", "latin"): """Adam Alan Albert Alejandro Alexander Alfred Andreas Andrew Anthony Antoine Antonio Arthur Benjamin Bernd Brian Carlos Charles Christian
        Christopher Daniel David Dennis Diego Dieter Edward Emil Enrique Eric Ernst Felix Fernando Francisco François Frank Franz Frédéric Friedrich Gabriel George Georg
        Gerald Gerhard Günter Guillaume Gustav Hans Harald Heinrich Helmut Henri Henry Hugo Jack Jacob Jacques Jakob James Jan Javier Jean Jeffrey Joachim Johann John
        Jonas Jonathan José Joseph Juan Julien Jürgen Karl Kevin Klaus Laurent Lars Louis Lukas Luis Manuel Mark Markus Martin Matthew Matthias Michael Michel Miguel
        Mohammed Nicholas Nicolas Oliver Oscar Pablo Patrick Paul Pedro Peter Philip Philippe Pierre Rafael Raymond Richard Robert Roberto Roger Rolf Ronald Samuel Sebastian
        Sergio Simon Stefan Stephen Steven Thomas Timothy Tobias Ulrich Uwe Walter Werner William Wolfgang Xavier""".split(),
    ("female", "cyrillic"): "Александра Анастасия Анна Вера Виктория Галина Дарья Екатерина Елена Ирина Ксения Людмила Мария Наталья Нина Ольга Светлана Софья Татьяна Юлия".split(),
    ("male", "cyrillic"): "Александр Алексей Андрей Антон Борис Василий Виктор Владимир Григорий Дмитрий Евгений Иван Игорь Константин Михаил Николай Олег Павел Пётр Сергей Юрий".split(),
}
_GIVEN = {name: (kind, k) for kind, names in GIVEN_NAMES.items() for k, name in enumerate(names)}
#: Given names that mean something else too; by themselves they are no sign of a person.
_OTHER_MEANINGS = set("Florence Frank Jack Jean Mark Mercedes Olivia Oscar Rosa Sandra Victoria Вера".split())
TITLES = "Mrs Ms Miss Frau Madame Mme Señora Sra Doña Mr Herr Monsieur Señor Sr Don Dr Prof Professor госпожа господин Госпожа Господин".split()
INTRODUCTIONS = ["my name is", "ich heiße", "mein name ist", "je m'appelle", "je m’appelle", "mon nom est", "me llamo", "mi nombre es", "меня зовут"]

#: Letters stay in their class, so that surrogates can be pronounced like the originals.
_CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "äöüáéíóúàèìòùâêîôû", "ÄÖÜÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛ",
            "аеиоуыэюя", "бвгджзклмнпрстфхцчш", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШ"]
_CLASS_OF = {letter: (letters, k) for letters in _CLASSES for k, letter in enumerate(letters)}

_NAME = r"[^\W\d_a-zà-ÿа-я][^\W\d_]+"
_WORD = re.compile(r"[^\W\d_]+")
_CAPITALISED = re.compile(rf"(?<!\w){_NAME}(?!\w)")
_BEFORE_NAME = re.compile(rf"(?<!\w)(?:(?:(?:{'|'.join(TITLES)})\.? )+|(?i:{'|'.join(INTRODUCTIONS)}) )(?={_NAME})")
#: Between the parts of a name: a blank or hyphen, with an initial or a particle.
_WITHIN_NAME = re.compile(r"-| (?:[^\W\d_a-z]\. )?(?:(?:von|van|der|den|zu|de|la|del|di|da|du) ){0,2}")
_NUMBER = re.compile(r"(?<![\w.])\+?\(?\d[\d().\- ]{5,}\d(?!\w)")
_ADDRESS = re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)")
_SOCIAL = re.compile(r"\d{3}-\d{2}-\d{4}")
_CARD = re.compile(r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?:\1\d{3})?|\d{4}([ -])\d{6}\2\d{5}")
_PHONE = re.compile(r"(?:\+\d{1,3}[ .-]?|[178][ .-])?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}|0\d(?:[ .-]\d\d){4}")
_GROUP = re.compile("[^ ]+")
#: Groups of digits that one number has at most, when several numbers stand side by side.
_GROUPS = 8
_ACCOUNT = re.compile(r"(?<!\w)([A-Z]{2}\d{2})((?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)")
_LOCAL, _DOMAIN = re.compile(r"[\w.+-]+$"), re.compile(r"[\w-]+(?:\.[\w-]+)+")


class Surrogates:
    """Replacements under one key."""

    def __init__(self, key: bytes) -> None:
        self.key = key

    def _round(self, kind: str, turn: int, value: int, bits: int) -> int:
        message = f"{kind}:{turn}:{bits}:{value}".encode()
        return int.from_bytes(hashlib.blake2b(message, key=self.key, digest_size=(bits + 7) // 8 if bits <= 512 else 64).digest()) & ((1 << bits) - 1)

    def _shuffled(self, kind: str, value: int, size: int, back: bool = False) -> int:
        """A keyed permutation of 0 .. size-1, or its inverse: Feistel rounds, repeated while outside."""
        half = max(1, (size - 1).bit_length() + 1 >> 1)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for turn in reversed(range(6)) if back else range(6):
                if back:
                    left, right = right ^ self._round(kind, turn, left, half), left
                else:
                    left, right = right, left ^ self._round(kind, turn, right, half)
            value = left << half | right
            if value < size:
                return value

    def moved(self, kind: str, value: int, size: int) -> int:
        """A keyed permutation in which no value stays in place (if there is more than one)."""
        return self._shuffled(kind, (self._shuffled(kind, value, size) + 1) % size, size, back=True)

    def same_format(self, kind: str, text: str, fits: Callable[[str], bool] = lambda x: True) -> str:
        """Other letters and digits in the same places; fits: a check that holds before and after."""
        places = [(at, *_CLASS_OF[x]) for at, x in enumerate(text) if x in _CLASS_OF]
        shape = "".join(_CLASS_OF[x][0][0] if x in _CLASS_OF else x for x in text)
        value, size = 0, 1
        for _, letters, k in places:
            value, size = value * len(letters) + k, size * len(letters)
        while size > 1:
            value = rest = self.moved(f"{kind}:{shape}", value, size)
            out = list(text)
            for at, letters, _ in reversed(places):
                rest, k = divmod(rest, len(letters))
                out[at] = letters[k]
            if fits("".join(out)):
                return "".join(out)
        return text

    def address(self, text: str) -> str:
        parts = [int(x) for x in text.split(".")]
        value = self.moved("address", int.from_bytes(bytes(parts)), 1 << 32)
        return ".".join(map(str, value.to_bytes(4)))

    def number(self, text: str) -> str:
        """A single network address, social security, card or phone number; other numbers stay."""
        if _ADDRESS.fullmatch(text):
            return self.address(text) if all(int(x) < 256 for x in text.split(".")) else text
        if any(x.count(".") == 1 for x in text.split()):
            return text  # decimal numbers
        digits = sum(x.isdigit() for x in text)
        if _SOCIAL.fullmatch(text):
            return self.same_format("social", text)
        if 13 <= digits <= 19 and text[0].isdigit() and "." not in text:
            valid = _check_digit_fits(text)
            return self.same_format("card", text, lambda x: _check_digit_fits(x) == valid)
        if 10 <= digits <= 15 or digits >= 7 and text[0] in "+(":
            start = len(text) - len(text.lstrip("+0123456789")) if text[0] == "+" and " " in text[:5] else 0
            return text[:start] + self.same_format("phone", text[start:])
        return text

    def numbers(self, text: str) -> tuple[str, int]:
        """Each of the numbers that stand side by side is replaced by itself."""
        out, done, found = [], 0, 0
        for start, end in _single_numbers(text):
            new = self.number(text[start:end])
            found += new != text[start:end]
            out += [text[done:start], new]
            done = end
        return "".join([*out, text[done:]]), found

    def name(self, word: str) -> str:
        """A known given name gets another of its gender and script, any other name new letters."""
        if word.isupper():
            return self.name(word.capitalize()).upper()
        if word in _GIVEN:
            kind, k = _GIVEN[word]
            return GIVEN_NAMES[kind][self.moved("".join(kind), k, len(GIVEN_NAMES[kind]))]
        return self.same_format("name", word, lambda x: x not in _GIVEN)

    def persons(self, text: str) -> tuple[str, int]:
        """Names, and all other mentions of their parts in the text."""
        places, mentioned = _names(text)
        if not places:
            return text, 0
        out, done, found = [], 0, 0
        for match in _CAPITALISED.finditer(text):
            if match.start() in places or _plain(match[0]) in mentioned:
                between = text[done : match.start()]
                found += not (done and _WITHIN_NAME.fullmatch(between))
                out += [between, self.name(match[0])]
                done = match.end()
        return "".join([*out, text[done:]]), found

    def mail(self, text: str) -> tuple[str, int]:
        """Local parts change; domains stay."""
        out, done, found = [], 0, 0
        at = text.find("@")
        while at >= 0:
            local, domain = _LOCAL.search(text[max(done, at - 64) : at]), _DOMAIN.match(text, at + 1, at + 255)
            if local and domain:
                start = at - len(local[0])
                out += [text[done:start], self.same_format("mail:" + domain[0], local[0]), "@", domain[0]]
                done, found = domain.end(), found + 1
            at = text.find("@", max(done, at + 1))
        return "".join([*out, text[done:]]), found

    def replace(self, text: str) -> tuple[str, int]:
        """The text with surrogates, and how many entities were replaced."""
        text, found = self.mail(text)
        for pattern, put in ((_ACCOUNT, lambda m: m[1] + self.same_format("account", m[2])), (_NUMBER, lambda m: self.numbers(m[0]))):
            changed = 0

            def count(match: re.Match[str], put: Callable[[re.Match[str]], str | tuple[str, int]] = put) -> str:
                nonlocal changed
                new = put(match)
                new, n = new if isinstance(new, tuple) else (new, int(new != match[0]))
                changed += n
                return new

            text = pattern.sub(count, text)
            found += changed
        text, changed = self.persons(text)
        return text, found + changed


def _plain(word: str) -> str:
    return word.capitalize() if word.isupper() else word


def _names(text: str) -> tuple[set[int], set[str]]:
    """Where the parts of names begin, and which parts mean the person elsewhere in the text too.

    A name follows a title or an introduction, or begins with a known given name.
    """
    announced = {match.end() for match in _BEFORE_NAME.finditer(text)}
    if not announced and _GIVEN.keys().isdisjoint(map(_plain, _CAPITALISED.findall(text))):
        return set(), set()
    words = list(_CAPITALISED.finditer(text))
    counts = Counter(_WORD.findall(text))
    ordinary = lambda word: counts[word.lower()] > counts[word]
    places: set[int] = set()
    mentioned: set[str] = set()
    for k, first in enumerate(words):
        sure = first.start() in announced
        if first.start() in places or not sure and (_plain(first[0]) not in _GIVEN or ordinary(first[0])):
            continue
        parts = [first]
        for word in words[k + 1 : k + 6]:
            gap = text[parts[-1].end() : word.start()]
            if not _WITHIN_NAME.fullmatch(gap) or word[0] in TITLES or gap == " " and ordinary(word[0]):
                break
            if gap != "-" and len(parts) > 1 and _plain(parts[-1][0]) not in _GIVEN:
                break
            parts.append(word)
        if sure or len(parts) > 1 or not first[0].isupper() and first[0] not in _OTHER_MEANINGS:
            places.update(x.start() for x in parts)
            mentioned.update(_plain(x[0]) for x in parts if x is first and sure or not ordinary(x[0]))
    return places, mentioned


def _single_numbers(text: str) -> Iterator[tuple[int, int]]:
    """Where each number begins and ends in a run of digits, marks and blanks."""
    done = 0
    for match in _ADDRESS.finditer(text):
        yield from _split(text, done, match.start())
        yield match.span()
        done = match.end()
    yield from _split(text, done, len(text))


def _split(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The division of text[start:end] at blanks that leaves the fewest groups without a number they belong to."""
    groups = [_trimmed(text, *x.span()) for x in _GROUP.finditer(text, start, end)]
    groups = [x for x in groups if x[0] < x[1]]
    most = len(groups) if len(groups) <= 19 else _GROUPS
    best: list[tuple[float, int]] = [(0, 0)]
    for last in range(len(groups)):
        best.append(min((best[first][0] + _doubt(text[groups[first][0] : groups[last][1]], last - first == len(groups) - 1), first)
                        for first in range(max(0, last + 1 - most), last + 1)))
    out, last = [], len(groups)
    while last:
        first = best[last][1]
        out.append((groups[first][0], groups[last - 1][1]))
        last = first
    return out[::-1]


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """Without the marks around a group that don't belong to a number."""
    while start < end and not (text[start].isdigit() or text[start] == "+" or text[start] == "(" and text.find(")", start) > 0):
        start += 1
    while start < end and not (text[end - 1].isdigit() or text[end - 1] == ")" and text.find("(", start, end) >= 0):
        end -= 1
    return start, end


def _doubt(text: str, whole: bool) -> float:
    """0 for what has the format of one number; more for what may be one; most for what is none.

    whole: nothing else stands beside it, so that its count of digits is enough.
    """
    digits, groups = sum(x.isdigit() for x in text), text.count(" ") + 1
    none = 1.0 if groups == 1 else 99.0
    if digits < 7 or digits > 19 or any(x.count(".") == 1 for x in text.split()):
        return none
    if _SOCIAL.fullmatch(text) or _PHONE.fullmatch(text) or groups == 1 and digits >= 10:
        return 0.0
    if _CARD.fullmatch(text) and text[0] in "23456":
        return 0.0 if _check_digit_fits(text) else 0.5 if digits <= 16 else 1.5
    if text[0] in "+(" and digits <= 15 or digits >= 10 and (whole or text[0] == "0" and digits <= 12):
        return 2.0
    return none


def _check_digit_fits(text: str) -> bool:
    digits = [int(x) for x in text if x.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * x, 10)) for x in digits[1::2])) % 10 == 0


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """Put surrogates for personal data in ``text`` and add ``n_entities``; all other columns stay.

    Covers mail and network addresses, phone, card, social security and bank account numbers, and names
    that follow a title or an introduction or begin with a known given name, with all further mentions of
    them in the same text. A name without any of these signs stays. Null texts stay null, with no entities. Whoever has the key can undo the replacement.
    """
    docs = docs.drop("n_entities")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in slices(batches):
            found = [(None, 0) if x is None else surrogates.replace(x) for x in batch.column("text").to_pylist()]
            columns = batch.columns
            columns[at] = pa.array([x for x, _ in found], pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array([x for _, x in found], pa.int64())], [*batch.schema.names, "n_entities"])

    return docs.mapInArrow(run, f"{columns_of(docs)}, n_entities long")
