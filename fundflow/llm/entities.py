"""Detect PII in text: contact details, account numbers, secrets and person names."""

import re
from collections.abc import Iterator
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

# Common given names in Latin, Cyrillic and Greek script, by gender.
GIVEN_NAMES = {
    "female": [
        """Alice Amanda Ana Angela Anna Barbara Camille Carmen Catherine Charlotte Claire Elena Elizabeth Emily Emma
        Fatima Giulia Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret
        Maria Marie Mary María Monika Nancy Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula""".split(),
        "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
        "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία".split(),
    ],
    "male": [
        """Ahmed Alejandro Andrew Anthony Antonio Carlos Charles Christopher Daniel David Diego Edward François George
        Giovanni Hans Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Marco Matthew Michael
        Miguel Mohammed Nicolas Omar Pablo Paul Peter Pierre Rahul Richard Robert Stefan Thomas William""".split(),
        "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей Юрий".split(),
        "Αθανάσιος Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
    ],
}

# Honorifics, by implied gender.
TITLES = {
    "female": "Mrs Ms Miss Madame Mme Mlle Frau Señora Sra Srta Госпожа Κυρία".split(),
    "male": "Mr Sir Monsieur Herr Señor Sr Господин Κύριος".split(),
    "person": "Dr Prof".split(),
}

# Particles that may precede a surname.
PARTICLES = (
    "al bin da das de del della den der di dos du el la le ten ter van von zu".split()
)

# Capture groups are named by identifier kind. If two match at the same offset, the first alternative takes precedence.
_IDENTIFIER = re.compile(
    r"""(?<![^\W_])(?:
      (?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']?\ ?[:=]\ ?["']?
        (?=[^\s"']{0,64}[0-9])(?P<secret>[^\s"',;]{7,}[\w=])
    | (?:AKIA|ghp_|sk_live_|xox[bp]-)(?P<key>[A-Za-z0-9-]{16,})
    | (?P<email>\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,63})
    | (?P<iban>[A-Z]{2}[0-9]{2}(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[0-9]{1,3})?)
    | (?P<ipv6>(?ai:(?:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe80)(?:::?[0-9a-f]{1,4}){2,7}))(?!\.[0-9])
    | (?<![0-9]\.)(?:
        (?P<card>[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})
      | (?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})
      | (?P<ip>[0-9]{1,3}(?:\.[0-9]{1,3}){3})
      | (?P<phone>(?:(?<=\()[0-9]{3}\)\ ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})
      | (?<=\+)(?:[17]|[0-9]{2,3}?)[ .-]?\(?(?P<dialled>[0-9](?:\)?[ .-]?[0-9]){6,8}(?:[ .-]?[0-9]{1,3})?)
      )(?!\.[0-9])
    )(?![^\W_])""",
    re.VERBOSE,
)
_KIND_ALIASES = {"key": "secret", "dialled": "phone"}
_DIGIT_OR_AT = re.compile("[0-9@]")
_CAPITAL = f"[{''.join(filter(str.isupper, map(chr, range(0x2000))))}]"
_CAPITALIZED = re.compile(rf"{_CAPITAL}(?<!\w.)(?:['’-]?[^\W\d_](?<!['’][sS]\b))+")
_NAME_GAP = re.compile(
    rf"[ \xa0](?:{_CAPITAL}\. ?|(?:{'|'.join(PARTICLES)})[ -]){{0,3}}"
)
_NAME_GENDERS = {
    name: gender
    for gender, scripts in GIVEN_NAMES.items()
    for names in scripts
    for name in names
}
_TITLE_GENDERS = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
_NAME_CUES = frozenset(
    [*_NAME_GENDERS, *map(str.upper, _NAME_GENDERS), *_TITLE_GENDERS]
)


class Mention(NamedTuple):
    """An entity mention at ``[start, end)``, with ``value`` normalized for spacing, punctuation and case."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return entity mentions in text order, resolving overlaps by earliest start, then longest span."""
    mentions: list[Mention] = []
    for mention in sorted(
        [*_find_identifiers(text), *_find_names(text)], key=lambda m: (m.start, -m.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum remainder, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_identifiers(text: str) -> Iterator[Mention]:
    """Yield valid identifier mentions.

    Every identifier contains a digit or ``@`` and fits on one line, so only those lines are scanned.
    """
    line_end = 0
    while trigger := _DIGIT_OR_AT.search(text, line_end):
        line_start = text.rfind("\n", 0, trigger.start()) + 1
        line_end = text.find("\n", trigger.end()) + 1 or len(text)
        for match in _IDENTIFIER.finditer(text, line_start, line_end):
            kind = _KIND_ALIASES.get(match.lastgroup, match.lastgroup)
            if value := _validate_and_normalize(kind, match[match.lastgroup]):
                yield Mention(*match.span(match.lastgroup), kind, value)


def _validate_and_normalize(kind: str, raw_value: str) -> str | None:
    compact = "".join(filter(str.isalnum, raw_value))
    match kind:
        case "card":
            return compact if luhn_remainder(compact) == 0 else None
        case "iban":
            return compact if iban_remainder(compact) == 1 else None
        case "ip":
            return (
                raw_value
                if all(int(octet) < 256 for octet in raw_value.split("."))
                else None
            )
        case "ipv6":
            try:
                return IPv6Address(raw_value).compressed
            except AddressValueError:
                return None
        case "phone" | "ssn":
            return compact
        case "email":
            return raw_value.lower()
    return raw_value


def _find_names(text: str) -> Iterator[Mention]:
    """Detect names that start with a title or listed given name, and yield every occurrence of their parts."""
    if _NAME_CUES.isdisjoint(_CAPITALIZED.findall(text)):
        return
    words = list(_CAPITALIZED.finditer(text))
    kinds = {}
    values = [word[0].title() for word in words]
    for index, (cue, value) in enumerate(zip(words, values)):
        if cue[0] not in _NAME_CUES:
            continue
        # In all-caps text, case does not mark the end of a name, so assume two words.
        parts = _find_name_continuation(
            text, words[index : index + (2 if cue[0].isupper() else 3)]
        )
        if parts and value in _NAME_GENDERS:
            parts.insert(0, value)
        gender = _NAME_GENDERS.get(value) or _TITLE_GENDERS[value]
        for part in parts:
            kinds.setdefault(
                part,
                _NAME_GENDERS.get(part, "surname" if part == parts[-1] else gender),
            )
    yield from (
        Mention(*word.span(), kinds[value], value)
        for word, value in zip(words, values)
        if value in kinds
    )


def _find_name_continuation(text: str, words: list[re.Match]) -> list[str]:
    """Return the name parts after the first word, skipping initials and particles."""
    parts = []
    for previous, word in zip(words, words[1:]):
        gap = text[previous.end() : word.start()].removeprefix(
            "." if previous[0] in _TITLE_GENDERS else ""
        )
        if not _NAME_GAP.fullmatch(gap) or word[0] in _TITLE_GENDERS:
            break
        parts.append(word[0].title())
    return parts
