"""Replacing personal data by pseudonyms of the same format.

E-mail addresses, telephone, card, bank account and social security numbers, IP
addresses and dates are found and validated.  Each stands for a number in a known range, which a
keyed Feistel network permutes within that range; the result is written back in
the value's own format.  Equal values get equal pseudonyms in all documents, and
two values never share one.
"""

from __future__ import annotations

import datetime
import ipaddress
import itertools
import re
import secrets
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType

from conveyance.session import ship_package

ROUNDS = 8
#: First days of the spans of time within which dates are permuted.
SPANS = [datetime.date(1, 1, 1).toordinal(), datetime.date(1900, 1, 1).toordinal(), datetime.date(2100, 1, 1).toordinal(),
         datetime.date.max.toordinal() + 1]
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November",
          "December"]
_MONTH = "(?:" + "|".join(f"{name[:3]}(?:{name[3:]})?" for name in MONTHS) + ")"

# No pattern may read a long run of characters again from each of its characters: all start at
# the edge of a run, or are short.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)|(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
    "date": r"(?<![\w-])\d{4}-\d\d-\d\d(?!-|\w(?<!T)|T\D)|(?<![\w/])(?:\d\d?/\d\d?/\d{4}|\d{4}/\d\d?/\d\d?)(?![\w/])"
            r"|(?<![\w.])\d\d?\.\d\d?\.\d{4}(?!\w|\.\d)"
            rf"|(?<!\w)(?:\d\d? {_MONTH}|{_MONTH} \d\d?,) \d{{4}}(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?!\w|-[^\W\d])",
    "phone": r"(?<!\w)(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}(?!\w)"
             r"|(?<!\w)\+[1-9]\d(?:[ .-]?\(?\d\)?){6,13}(?!\w)",
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
_EACH = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
_KINDS = list(PATTERNS)
_LOCAL_PHONE = re.compile(r"(?:\+1[ .-]?)?((?:\D*\d){10})")
#: Sum of the digits of twice each digit.
_DOUBLED = {"0": 0, "1": 2, "2": 4, "3": 6, "4": 8, "5": 1, "6": 3, "7": 5, "8": 7, "9": 9}
#: How the digits of printed card numbers are grouped.
_CARD_GROUPS = ([4, 4, 4, 4], [4, 6, 5], [4, 6, 4])
#: Every value that can be found holds one of these; texts with none are passed on as they are.
_HINT = re.compile(r"[0-9@]|::")


def permute(number: int, size: int, key: bytes, kind: str) -> int:
    """Permute the numbers 0 to size - 1 by a Feistel network, walking on until the result is in the range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = number >> half, number & mask
        for turn in range(ROUNDS):
            data = b"%s|%d|%d|%d" % (kind.encode(), size, turn, right)
            left, right = right, left ^ (int.from_bytes(blake2b(data, key=key, digest_size=32).digest(), "big") & mask)
        number = left << half | right
        if number < size:
            return number


def luhn_digit(digits: str) -> int:
    """The check digit that completes a card number."""
    return -(sum(map(_DOUBLED.__getitem__, digits[::-2])) + sum(map(int, digits[-2::-2]))) % 10


def _fill(form: str, digits: str) -> str:
    """The digits of ``form`` replaced in order, all else kept."""
    left = iter(digits)
    return "".join(next(left) if "0" <= char <= "9" else char for char in form)


def _email(value: str, key: bytes) -> str:
    """Letters and digits before the last two labels of the host are replaced by their like."""
    tail = ".".join(value.rsplit(".", 2)[-2:]) if value.split("@")[1].count(".") > 1 else value.split("@")[1]
    head = value[:-len(tail)]
    kinds = [(n, 10, 48) if c.isdigit() else (n, 26, 65 if c.isupper() else 97) for n, c in enumerate(head) if c.isalnum()]
    number, size = 0, 1
    for n, base, first in kinds:
        number, size = number * base + ord(head[n]) - first, size * base
    if size == 1:
        return value
    number, out = permute(number, size, key, "email"), list(head)
    for n, base, first in reversed(kinds):
        number, digit = divmod(number, base)
        out[n] = chr(first + digit)
    return "".join(out) + tail


def _ip(value: str, key: bytes) -> str | None:
    """Addresses of version 6 without a network part, as ``::1``, belong to no one and stay."""
    try:
        number = int(ipaddress.IPv6Address(value) if ":" in value else ipaddress.IPv4Address(
            ".".join(str(int(part)) for part in value.split("."))))
    except ValueError:
        return None
    if ":" not in value:
        return str(ipaddress.IPv4Address(permute(number, 1 << 32, key, "ip")))
    if number < 1 << 64:
        return None
    while True:
        number = permute(number, 1 << 128, key, "ip6")
        if number >= 1 << 64:
            return str(ipaddress.IPv6Address(number))


def _written_date(value: str) -> tuple[datetime.date, Callable[[datetime.date], str], bool] | None:
    """The date, how to write another one like it, and whether it has the month before the day in digits."""
    fields = re.findall(r"\w+", value)
    padded = min(len(field) for field in fields) > 1
    named = next((n for n, field in enumerate(fields) if field.isalpha()), None)
    if named is not None:
        orders = [("d", "m", "y") if named else ("m", "d", "y")]
    elif len(fields[0]) == 4:
        orders = [("y", "m", "d")]
    else:
        orders = [("d", "m", "y")] + [("m", "d", "y")] * ("/" in value)
    for order in orders:
        at = dict(zip(order, fields, strict=True))
        month = int(at["m"]) if named is None else [name[:3] for name in MONTHS].index(at["m"][:3]) + 1
        try:
            day = datetime.date(int(at["y"]), month, int(at["d"]))
        except ValueError:
            continue

        def write(new: datetime.date, order: tuple[str, ...] = order) -> str:
            digits = "02" if padded else ""
            name = MONTHS[new.month - 1]
            if named is not None:
                name = name[:3] if len(fields[named]) == 3 else name
            parts = {"d": f"{new.day:{digits}}", "m": f"{new.month:{digits}}" if named is None else name,
                     "y": f"{new.year:04}"}
            left = iter([parts[part] for part in order])
            return re.sub(r"\w+", lambda _: next(left), value)

        return day, write, named is None and order[0] == "m"
    return None


def _date(value: str, key: bytes) -> str | None:
    """Dates with slashes are read as day/month, or as month/day if only that gives a date."""
    found = _written_date(value)
    if found is None:
        return None
    date, write, month_first = found
    day = date.toordinal()
    first, end = next((a, b) for a, b in zip(SPANS, SPANS[1:], strict=False) if day < b)
    while True:
        day = first + permute(day - first, end - first, key, "date")
        new = datetime.date.fromordinal(day)
        # a month/day pseudonym must not read as day/month, where it could be another date's
        if not month_first or new.day > 12:
            return write(new)


def _iban_check(country: str, account: str) -> int:
    """The two check digits of an international bank account number."""
    return 98 - int("".join(str(int(char, 36)) for char in f"{account}{country}00")) % 97


def _iban(value: str, key: bytes) -> str | None:
    """Country and places of letters and digits stay, and the check digits are made anew."""
    plain = value.replace(" ", "")
    country, account = plain[:2], plain[4:]
    if not 15 <= len(plain) <= 34 or _iban_check(country, account) != int(plain[2:4]):
        return None
    number, size = 0, 1
    for char in account:
        base, first = (10, 48) if char.isdigit() else (26, 65)
        number, size = number * base + ord(char) - first, size * base
    number, new = permute(number, size, key, "iban"), ""
    for char in reversed(account):
        base, first = (10, 48) if char.isdigit() else (26, 65)
        number, digit = divmod(number, base)
        new = chr(first + digit) + new
    left = iter(f"{country}{_iban_check(country, new):02}{new}")
    return "".join(" " if char == " " else next(left) for char in value)


def _ssn(value: str, key: bytes) -> str | None:
    def valid(digits: str) -> bool:
        return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"

    return _digits(value, value.replace("-", ""), valid, key, "ssn")


def _phone(value: str, key: bytes) -> str:
    """The written form alone makes a telephone number, so any digits stand for any others.

    Ten digits are permuted after +1 or without a country; elsewhere all but the first two are.
    """
    local = _LOCAL_PHONE.fullmatch(value)
    at = local.start(1) if local else 3
    rest = value[at:]
    digits = re.sub(r"\D", "", rest)
    new = permute(int(digits), 10 ** len(digits), key, "phone")
    return value[:at] + _fill(rest, str(new).zfill(len(digits)))


def _digits(form: str, digits: str, valid: Callable[[str], bool], key: bytes, kind: str) -> str | None:
    """Walk through the permutation of all numbers of that length until one is valid again."""
    if not valid(digits):
        return None
    new = digits
    while True:
        new = str(permute(int(new), 10 ** len(digits), key, kind)).zfill(len(digits))
        if valid(new):
            return _fill(form, new)


def _card_span(value: str) -> tuple[int, int]:
    """Where in a run of digit groups a valid card number stands; all of the run if nowhere.

    Groups as on printed cards come first, then the earliest and longest number.
    """
    groups = [match.span() for match in re.finditer(r"[0-9]+", value)]
    digits = "".join(value[a:b] for a, b in groups)
    starts = [0, *itertools.accumulate(b - a for a, b in groups)]
    spans = []
    for first, begin in enumerate(starts[:-1]):
        if len(digits) - begin < 13:
            break
        for last in range(first + 1, len(starts)):
            if 13 <= starts[last] - begin <= 19 and luhn_digit(digits[begin:starts[last] - 1]) == int(digits[starts[last] - 1]):
                sizes = [b - a for a, b in groups[first:last]]
                spans.append((sizes not in _CARD_GROUPS, groups[first][0], -groups[last - 1][1]))
    _, start, end = min(spans, default=(True, 0, -len(value)))
    return start, -end


def _card(value: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", value)
    if luhn_digit(digits[:-1]) != int(digits[-1]):
        return None
    body = str(permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, "card")).zfill(len(digits) - 1)
    return _fill(value, body + str(luhn_digit(body)))


_REPLACE = {"email": _email, "ip": _ip, "date": _date, "iban": _iban, "ssn": _ssn, "card": _card, "phone": _phone}


def _first_valid(text: str, match: re.Match, key: bytes) -> tuple[int, int, str, str] | None:
    """Start, end, kind and pseudonym of the value at a match, read as each kind that fits there until one is valid."""
    for kind in _KINDS[_KINDS.index(match.lastgroup):]:
        found = _EACH[kind].match(text, match.start())
        if found:
            start, end = found.span()
            if kind == "card":
                start, end = (found.start() + at for at in _card_span(found.group()))
            new = _REPLACE[kind](text[start:end], key)
            if new is not None:
                return start, end, kind, new
    return None


def pseudonymised(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with every valid value replaced, and the kinds of the values in order.

    A match without a valid value is searched again from its second character.
    """
    if not _HINT.search(text):
        return text, []
    kinds: list[str] = []
    parts: list[str] = []
    done = at = 0
    while match := _ANY.search(text, at):
        valid = _first_valid(text, match, key)
        if valid is None:
            at = match.start() + 1
            continue
        start, at, kind, new = valid
        parts += [text[done:start], new]
        kinds.append(kind)
        done = at
    return "".join([*parts, text[done:]]), kinds


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and a column found with the kinds replaced, in order.

    Without ``secret`` a pseudonym can't be traced to its value; with the same one,
    reruns agree.  Numbers that fail validation stay.  A null text stays null and a
    column already named found is replaced.
    """
    ship_package(docs.sparkSession)
    key = blake2b(secret.encode(), digest_size=32).digest()
    names = [name for name in docs.columns if name not in ("text", "found")]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, []) if text is None else pseudonymised(text, key) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array([text for text, _ in done], pa.string()),
                 pa.array([kinds for _, kinds in done], pa.list_(pa.string()))], [*names, "text", "found"])

    schema = docs.select(*names, "text").schema.add("found", ArrayType(StringType()))
    return docs.mapInArrow(replace, schema).select(*[c for c in docs.columns if c != "found"], "found")


def documents_with_pseudonyms(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """doc_id, the text with personal data replaced, and the kinds of what was found.

    Without a ``secret`` the session's setting spark.conveyance.pseudonymSecret counts.  If that
    is unset too, a secret is drawn for this call alone and can't be recovered.
    """
    secret = secret or spark.conf.get("spark.conveyance.pseudonymSecret", None) or secrets.token_hex(32)
    return replace_personal_data(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), secret)
