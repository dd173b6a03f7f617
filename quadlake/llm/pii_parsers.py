"""Parsers that expand an anchor match into a full PII span.

Each parser takes the text, the anchor's span and ``floor``, the offset up to which that parser has
already consumed the text. It returns (start, end, valid). The returned ``end`` becomes the next
call's ``floor`` whether or not the span is valid, so matches are leftmost, non-overlapping and
never retried.
"""

import ipaddress
from string import ascii_letters, ascii_uppercase, digits, hexdigits

ParseResult = tuple[int, int, bool]

_DIGITS = frozenset(digits)
_ALPHANUMERIC = frozenset(ascii_letters + digits)
_CAPITALS_AND_DIGITS = frozenset(ascii_uppercase + digits)
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_LOCAL_PART_CHARS = _ALPHANUMERIC | set("._%+-")
_USER_INFO_CHARS = _LOCAL_PART_CHARS | set("~!$&*=:")
_PHONE_CHARS = _DIGITS | set(" ().-")
_IPV6_CHARS = frozenset(hexdigits + ":")
_GROUP_SEPARATORS = frozenset(" -")
_KEYWORD_SEPARATORS = frozenset(" \t:#=.")
_KEYWORD_FILLERS = ("number", "no", "nr", "is")
_STREET_NAME_WORDS = 3
# Digit group sizes of common card number formats.
_CARD_LAYOUTS = ((4, 4, 4, 4), (4, 6, 5), *((size,) for size in range(13, 20)))


def _skip_forward(text: str, pos: int, allowed: frozenset) -> int:
    while text[pos : pos + 1] in allowed:
        pos += 1
    return pos


def _skip_backward(text: str, pos: int, allowed: frozenset, floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str, pos: int, allowed: frozenset, separators, most: int = -1
) -> tuple[list, int]:
    """Return runs of ``allowed`` characters delimited by single separators, and the end offset."""
    groups, end = [], pos
    while (
        len(groups) != most and (group_end := _skip_forward(text, pos, allowed)) > pos
    ):
        groups.append(text[pos:group_end])
        end = group_end
        pos = group_end + (text[group_end : group_end + 1] in separators)
    return groups, end


def _is_whole_word(text: str, start: int, end: int) -> bool:
    return not (
        text[max(start - 1, 0) : start].isalpha() or text[end : end + 1].isalpha()
    )


def _find_value_start(text: str, pos: int) -> int:
    """Return the offset of the value that follows a keyword such as ``Account no.:``."""
    pos = _skip_forward(text, pos, _KEYWORD_SEPARATORS)
    for filler in _KEYWORD_FILLERS:
        filler_end = pos + len(filler)
        if (
            text[pos:filler_end].lower() == filler
            and text[filler_end : filler_end + 1] in _KEYWORD_SEPARATORS
        ):
            pos = _skip_forward(text, filler_end, _KEYWORD_SEPARATORS)
    return pos


def _passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _scan_phone_digits(text: str, pos: int) -> tuple[int, int]:
    """Scan phone characters and return the offset after the last digit and the digit count."""
    number = text[pos : _skip_forward(text, pos, _PHONE_CHARS)].rstrip(" ().-")
    return pos + len(number), sum(char in _DIGITS for char in number)


def email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an email address around an at-sign: a local part and at least two domain labels."""
    span_start = _skip_backward(text, start, _LOCAL_PART_CHARS, floor)
    labels, span_end = _scan_groups(text, end, _DOMAIN_LABEL_CHARS, {"."})
    return (
        (span_start, span_end, True)
        if span_start < start and len(labels) > 1
        else (start, end, False)
    )


def ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv4 address starting at a digit: four octets of at most 255."""
    octets, span_end = _scan_groups(text, start, _DIGITS, {"."}, most=4)
    if len(octets) < 4:
        return start, start + len(octets[0]), False
    return (
        start,
        span_end,
        all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets),
    )


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a Luhn-valid card number starting at a digit: 13 to 19 digits, optionally grouped."""
    groups, span_end = _scan_groups(text, start, _DIGITS, _GROUP_SEPARATORS)
    number = "".join(groups)
    return start, span_end, 13 <= len(number) <= 19 and _passes_luhn(number)


def phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an international phone number of 9 to 15 digits, starting at its plus sign."""
    span_end, digit_count = _scan_phone_digits(text, start + 1)
    return start, span_end, 9 <= digit_count <= 15


def embedded_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a card number in a common format that `card` misses due to an adjacent number."""
    groups, _ = _scan_groups(text, start, _DIGITS, _GROUP_SEPARATORS, most=5)
    prefix = text[max(start - 2, 0) : start]
    follows_number = prefix[:1] in _DIGITS and prefix[1:] in _GROUP_SEPARATORS
    for layout in _CARD_LAYOUTS:
        card_groups = groups[: len(layout)]
        if tuple(map(len, card_groups)) == layout and _passes_luhn(
            "".join(card_groups)
        ):
            return (
                start,
                start + sum(layout) + len(layout) - 1,
                follows_number or card_groups != groups,
            )
    return start, start + len(groups[0]), False


def embedded_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number that `phone` misses because another number follows after a space."""
    scan_end, total_digits = _scan_phone_digits(text, start + 1)
    span_end, span_digits = start - 1, 0
    for part in text[start:scan_end].split(" "):
        if span_digits + (part_digits := sum(char in _DIGITS for char in part)) > 15:
            break
        span_end = span_end + 1 + len(part)
        span_digits = span_digits + part_digits
    return (
        (start, span_end, True)
        if total_digits > 15 and span_digits >= 9
        else (start, scan_end, False)
    )


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv6 address around a colon, requiring 3+ groups to exclude code like ``a::b``."""
    span_start = _skip_backward(text, start, _IPV6_CHARS, floor)
    span_end = _skip_forward(text, end, _IPV6_CHARS)
    address = text[span_start:span_end]
    if sum(map(bool, address.split(":"))) < 3 or not _is_whole_word(
        text, span_start, span_end
    ):
        return span_start, span_end, False
    try:
        return span_start, span_end, bool(ipaddress.IPv6Address(address))
    except ValueError:
        return span_start, span_end, False


def url_login(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the username and optional password between a URL's scheme and host."""
    span_end = _skip_forward(text, end, _USER_INFO_CHARS)
    return end, span_end, span_end > end and text[span_end : span_end + 1] == "@"


def local_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number after a keyword: 7 to 15 digits without a country code."""
    span_end, digit_count = _scan_phone_digits(
        text, span_start := _find_value_start(text, end)
    )
    return (
        span_start,
        span_end,
        7 <= digit_count <= 15 and _is_whole_word(text, start, end),
    )


def iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the longest well-formed IBAN after a keyword that passes the mod-97 checksum."""
    span_start = _find_value_start(text, end)
    groups, scan_end = _scan_groups(
        text, span_start, _CAPITALS_AND_DIGITS, {" "}, most=9
    )
    for group_count in range(len(groups), 0, -1):
        number = "".join(groups[:group_count])
        if 15 <= len(number) <= 34 and number[:2].isalpha() and number[2:4].isdigit():
            if (
                int("".join(str(int(char, 36)) for char in number[4:] + number[:4]))
                % 97
                == 1
            ):
                return span_start, span_start + len(number) + group_count - 1, True
    return span_start, span_start + len(groups[0]) if groups else scan_end, False


def social_security(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an SSN after a keyword: nine digits with valid area, group and serial numbers."""
    groups, span_end = _scan_groups(
        text,
        span_start := _find_value_start(text, end),
        _DIGITS,
        _GROUP_SEPARATORS,
        most=3,
    )
    number = "".join(groups)
    is_issuable = "000" < number[:3] < "900" and number[:3] != "666"
    is_issuable = is_issuable and number[3:5] != "00" and number[5:] != "0000"
    return (
        span_start,
        span_end,
        len(number) == 9 and is_issuable and _is_whole_word(text, start, end),
    )


def account(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an account number of 6 to 17 digits after a keyword."""
    groups, span_end = _scan_groups(
        text, span_start := _find_value_start(text, end), _DIGITS, _GROUP_SEPARATORS
    )
    return (
        span_start,
        span_end,
        6 <= sum(map(len, groups)) <= 17 and _is_whole_word(text, start, end),
    )


def street(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a street address ending in a suffix such as ``Street``.

    Scans backward over capitalized words to the house number.
    """
    span_start = start
    for word_count in range(_STREET_NAME_WORDS + 1):
        if span_start <= floor or text[span_start - 1] != " ":
            break
        span_start = _skip_backward(text, span_start - 1, _ALPHANUMERIC, floor)
        if word_count and text[span_start] in _DIGITS:
            return span_start, end, _is_whole_word(text, start, end)
        if text[span_start] not in _CAPITALS_AND_DIGITS:
            break
    return start, end, False
