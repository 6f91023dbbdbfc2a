"""Detection patterns and format-preserving surrogate generators for structured PII."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    sha2,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from mailtremor.functions.arrays import evaluate_once

# The digits 0 to 9 in ASCII, Arabic, Persian, Devanagari and full-width forms.
_DIGITS = "".join(chr(ord(zero) + value) for zero in "0٠۰०０" for value in range(10))
_DIGIT_CLASS = "[0-9٠-٩۰-۹०-९０-９]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_COUNTRY_CODE = r"^\+(?:[17]|\d{3}(?=\D)|\d\d)"
_KEY_PREFIX = "AIza|AKIA|eyJ|gh[pousr]_|glpat-|sk-|[rs]k_live_|xox[abpr]-"
_KEY_LABEL = r"""(?i:token|secret|password|passwd|key)["']? ?[=:] ?["']?|Bearer """

# Street types follow the name in English, are suffixed to it in German, and precede it in French and Spanish.
_ENGLISH_STREET = "Avenue|Boulevard|Drive|Lane|Road|Street|Ave|Blvd|Rd|St"
_GERMAN_STREET = "allee|gasse|strasse|straße"
_FRENCH_STREET = "avenue|boulevard|rue"
_SPANISH_STREET = "Avenida|Calle|Paseo"
_PARTICLE = "de la|de|del|des|du"
_STREET_NAME = r"\p{Lu}\p{Ll}{2,30}+(?: \p{Lu}\p{Ll}{2,30}+)?"

# (pattern, alphabet) pairs: a character's replacement is drawn from the alphabet of the first matching pattern.
_ALPHABETS = (
    (r"\p{Nd}", "0123456789"),
    ("[aeiou]", "aeiou"),
    (r"\p{IsCyrillic}", "абвгдежзиклмнопрстуф"),
    (r"\p{IsGreek}", "αβγδεζηθικλμνξοπρτυφ"),
    (r"\p{IsArabic}", "ابتجحدرزسشعفقكلمنهوي"),
    (r"\p{IsHebrew}", "אבגדהוזחטיכלמנסעפקרש"),
    (r"\p{IsDevanagari}", "कखगचजटडतदनपबमयरलवशसह"),
    (r"\p{IsHan}", "一山川日月木水火金土明林森天文安平和永光"),
    (r"\p{IsHiragana}", "あいうえおかきくけこさしすせそたちつてと"),
    (r"\p{IsKatakana}", "アイウエオカキクケコサシスセソタチツテト"),
    (r"\p{IsHangul}", "가나다라마바사아자차카타파하"),
    (r"\p{L}", "bcdfghjklmnpqrstvwxyz"),
)
_HEX_ALPHABETS = ((r"\d", "0123456789"), ("[a-f]", "abcdef"))

# A text with none of these characters cannot match any PII format.
PII_PREFILTER_PATTERN = f"[@:{_DIGIT_CLASS[1:-1]}]"


@dataclass(frozen=True)
class SurrogateRng:
    """Deterministic random number generator for one attempt at generating a surrogate.

    `seed` depends on the secret, the value and the attempt; `shared_seed` only on the secret. `extra` is
    the number of characters to add after surrogates of the original length have collided.
    """

    seed: Column
    shared_seed: Column
    extra: int

    def below(self, bound: Column | int, position: Column | int) -> Column:
        return pmod(xxhash64(self.seed, lit(position)), lit(bound)).cast("int")

    def letter(self, alphabet: Column, position: Column | int) -> Column:
        return evaluate_once(
            alphabet,
            lambda chars: substr(
                chars, self.below(length(chars), position) + 1, lit(1)
            ),
        )

    def scramble(self, value: Column) -> Column:
        """Randomise every letter and digit, preserving script and case. Hexadecimal values stay hexadecimal."""
        value = concat(value, lit("0" * self.extra))

        def scramble_with(alphabets: tuple[tuple[str, str], ...]) -> Column:
            def replace_char(char: Column, position: Column) -> Column:
                alphabet = case_when(
                    (lower(char).rlike(pattern), lit(chars))
                    for pattern, chars in alphabets
                )
                return coalesce(
                    _copy_char_case(char, self.letter(alphabet, position)), char
                )

            return array_join(transform(_split_chars(value), replace_char), "")

        is_hex = value.rlike(r"^[\p{XDigit}:-]{8,}$")
        return when(is_hex, scramble_with(_HEX_ALPHABETS)).otherwise(
            scramble_with(_ALPHABETS)
        )


@dataclass(frozen=True)
class PiiFormat:
    """Detection and replacement rules for one type of PII.

    Attributes:
        kind: The name of the PII type.
        pattern: Regex matching a value that starts and ends at a word boundary.
        canonical: Normalises all representations of a value to one canonical form.
        invent: Generates a canonical surrogate that resembles the given value.
        render: Formats a canonical surrogate (second argument) like the original value (first argument).
    """

    kind: str
    pattern: str
    canonical: Callable[[Column], Column]
    invent: Callable[[SurrogateRng, Column], Column]
    render: Callable[[Column, Column], Column]


def case_when(cases: Iterable[tuple[Column, Column]]) -> Column:
    """Return the value of the first (condition, value) pair whose condition is true, or null."""
    expr = F
    for condition, value in cases:
        expr = expr.when(condition, value)
    return expr


def interleave(outer: Column, inner: Column | str) -> Column:
    """Concatenate alternating elements of two arrays into a string. `outer` has one more element than `inner`."""
    return array_join(
        zip_with(outer, inner, lambda left, right: concat_ws("", left, right)), ""
    )


def _split_chars(value: Column) -> Column:
    return regexp_extract_all(value, lit("(?s)."), 0)


def _copy_char_case(model: Column, char: Column) -> Column:
    return when(model != lower(model), upper(char)).otherwise(char)


def _copy_case(value: Column, surrogate: Column) -> Column:
    return array_join(
        zip_with(_split_chars(value), _split_chars(surrogate), _copy_char_case), ""
    )


def _to_ascii_digits(value: Column) -> Column:
    return translate(value, _DIGITS, _DIGITS[:10] * (len(_DIGITS) // 10))


def _extract_alphanumerics(value: Column) -> Column:
    return regexp_replace(_to_ascii_digits(value), "[^0-9A-Z]", "")


def _national_number(value: Column) -> Column:
    """Return a phone number without its country code or trunk prefix (the leading zero)."""
    digits = _extract_alphanumerics(
        regexp_replace(_to_ascii_digits(value), _COUNTRY_CODE, "")
    )
    return F.right(regexp_replace(digits, "^0", ""), lit(10))


def _render_with_separators(value: Column, symbols: Column) -> Column:
    """Format `symbols` with the separators of `value`, using the script of its last digit."""
    script_index = (F.position(F.right(value, lit(1)), lit(_DIGITS)) - 1) / 10
    script_digits = substr(lit(_DIGITS), script_index.cast("int") * 10 + 1, lit(10))
    translated_chars = _split_chars(
        call_function("translate", symbols, lit(_DIGITS[:10]), script_digits)
    )
    return interleave(split(value, f"[A-Z{_DIGIT_CLASS}]"), translated_chars)


def _render_phone(value: Column, surrogate: Column) -> Column:
    prefix = F.left(
        _extract_alphanumerics(value),
        length(_extract_alphanumerics(value)) - length(_national_number(value)),
    )
    return _render_with_separators(value, concat(prefix, surrogate))


def _generate_email(draw: SurrogateRng, address: Column) -> Column:
    """Generate an email address with the same TLD. Addresses that share a domain get the same surrogate domain."""
    local_part, domain, tld = (
        regexp_extract(address, r"(.*)(@.*)(\..*)", group) for group in (1, 2, 3)
    )
    domain_rng = SurrogateRng(
        sha2(concat(draw.shared_seed, domain), 256), draw.shared_seed, 0
    )
    return concat(draw.scramble(local_part), domain_rng.scramble(domain), tld)


def _generate_digits(draw: SurrogateRng, digits: Column) -> Column:
    positions = sequence(lit(1), length(digits) + draw.extra)
    return array_join(
        transform(positions, lambda position: draw.below(10, position).cast("string")),
        "",
    )


def _generate_phone(draw: SurrogateRng, number: Column) -> Column:
    """Generate a phone number that does not start with 0 or 1, which would be read as a dialling prefix."""
    return concat(
        (2 + draw.below(8, 0)).cast("string"),
        _generate_digits(draw, substr(number, lit(2))),
    )


def _generate_street(draw: SurrogateRng, address: Column) -> Column:
    """Randomise the street name and house number, preserving street types and particles."""
    keyword_pattern = f"(?<![^ ])(?:{_ENGLISH_STREET}|{_FRENCH_STREET}|{_SPANISH_STREET}|{_PARTICLE})|{_GERMAN_STREET}".lower()
    keyword_pattern = f"(?:{keyword_pattern})(?![^ ])"
    address = regexp_replace(address, r"\d+", "1" * draw.extra + "$0")

    def scramble_part(part: Column, position: Column) -> Column:
        return SurrogateRng(
            concat_ws(":", draw.seed, position), draw.shared_seed, 0
        ).scramble(part)

    parts = transform(split(address, keyword_pattern), scramble_part)
    keywords = regexp_extract_all(address, lit(keyword_pattern), 0)
    return regexp_replace(interleave(parts, keywords), r"(?<!\d)0", "1")


def _render_street(value: Column, surrogate: Column) -> Column:
    """Copy the case of `value`, substituting the house number first because the surrogate's may be longer."""
    return _copy_case(
        regexp_replace(value, lit(r"\d+"), regexp_extract(surrogate, r"\d+", 0)),
        surrogate,
    )


def _render_mac(value: Column, surrogate: Column) -> Column:
    return replace(_copy_case(value, surrogate), lit(":"), substring(value, 3, 1))


def _generate_card(draw: SurrogateRng, number: Column) -> Column:
    """Generate a card number with the same first digit (the card network) and a valid Luhn check digit."""

    def with_check_digit(payload: Column) -> Column:
        weighted = transform(
            _split_chars(reverse(payload)),
            lambda digit, position: digit.cast("int") * (2 - position % 2),
        )
        checksum = aggregate(
            weighted, lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int")
        )
        return concat(payload, pmod(-checksum, 10).cast("string"))

    return evaluate_once(
        concat(F.left(number, lit(1)), _generate_digits(draw, substr(number, lit(3)))),
        with_check_digit,
    )


def _generate_iban(draw: SurrogateRng, iban: Column) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country = F.left(iban, lit(2))

    def with_check_digits(account: Column) -> Column:
        remainder = aggregate(
            _split_chars(concat(account, country, lit("00"))),
            lit(0),
            lambda acc, char: concat(acc.cast("string"), conv(char, 36, 10)).cast("int")
            % 97,
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    return evaluate_once(draw.scramble(substr(iban, lit(5))), with_check_digits)


def _generate_ipv4(draw: SurrogateRng, address: Column) -> Column:
    """Generate an IPv4 address, initially preserving octet widths. Fall back to IPv6 if collisions persist."""
    if draw.extra > 4:
        hextets = (lower(F.hex(draw.below(1 << 16, position))) for position in range(6))
        return concat_ws(":", lit("2001:db8"), *hextets)

    def generate_octet(octet: Column, position: Column) -> Column:
        width = lit(0) if draw.extra else length(octet)
        return (
            lit([1, 1, 10, 100])[width]
            + draw.below(lit([254, 9, 90, 155])[width], position)
        ).cast("string")

    return array_join(transform(split(address, r"\."), generate_octet), ".")


def _generate_secret(draw: SurrogateRng, secret: Column) -> Column:
    prefix, body = (
        regexp_extract(secret, f"^({_KEY_PREFIX}|)(.*)", group) for group in (1, 2)
    )
    return concat(prefix, draw.scramble(body))


# If two patterns match at the same position, the earlier one wins. Secrets are detected by context, so they come last.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        lower,
        _generate_email,
        _copy_case,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}| (?![A-Z]{4})[A-Z\d]{4}){2,6}(?: ?\d{1,3})?",
        _extract_alphanumerics,
        _generate_iban,
        _render_with_separators,
    ),
    PiiFormat(
        "card",
        rf"(?<!\b0\.)(?:{_DIGIT_CLASS}{{14,19}}|{_DIGIT_CLASS}{{4}}(?:(?:[ -]{_DIGIT_CLASS}{{4}}){{3}}|[ -]{_DIGIT_CLASS}{{6}}[ -]{_DIGIT_CLASS}{{5}}))",
        _extract_alphanumerics,
        _generate_card,
        _render_with_separators,
    ),
    PiiFormat(
        "national_id",
        r"\d{3}-\d\d-\d{4}",
        _extract_alphanumerics,
        _generate_digits,
        _render_with_separators,
    ),
    PiiFormat(
        "ipv4",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        lower,
        _generate_ipv4,
        _copy_case,
    ),
    PiiFormat(
        "ipv6",
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
        lower,
        SurrogateRng.scramble,
        _copy_case,
    ),
    PiiFormat(
        "mac_address",
        r"(?:\p{XDigit}{2}:){5}\p{XDigit}{2}|(?=[\d-]{0,16}+[a-fA-F])(?:\p{XDigit}{2}-){5}\p{XDigit}{2}",
        lambda value: translate(lower(value), "-", ":"),
        SurrogateRng.scramble,
        _render_mac,
    ),
    PiiFormat(
        "phone",
        rf"(?:\+1[ .-]?|1-)?(?:\({_DIGIT_CLASS}{{3}}\) ?|{_DIGIT_CLASS}{{3}}[ .-]){_DIGIT_CLASS}{{3}}[ .-]{_DIGIT_CLASS}{{4}}"
        rf"|\+{_DIGIT_CLASS}{{1,3}}(?:[ .-]?\({_DIGIT_CLASS}{{1,4}}\))?(?:[ .-]?{_DIGIT_CLASS}){{7,11}}"
        r"|0(?<!\d[ .]0)[1-9](?:(?:[ .]\d\d){4}|\d{1,2} \d{3,4} \d{4}|\d{1,3}[ /]\d{6,8})(?![ .]\d)",
        _national_number,
        _generate_phone,
        _render_phone,
    ),
    PiiFormat(
        "street_address",
        rf"[1-9]\d{{0,4}}+(?: {_STREET_NAME} (?:{_ENGLISH_STREET})"
        rf"|,? (?:{_FRENCH_STREET}) (?:(?:{_PARTICLE}) )?{_STREET_NAME})"
        rf"|(?:\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_GERMAN_STREET})"
        rf"|(?:{_SPANISH_STREET}) (?:(?:{_PARTICLE}) )?{_STREET_NAME},?) [1-9]\d{{0,3}}+",
        lower,
        _generate_street,
        _render_street,
    ),
    PiiFormat(
        "secret",
        rf"(?=[A-Za-z_+/.-]{{0,99}}+\d)(?:(?:{_KEY_PREFIX})[\w-]{{16,}}(?:\.[\w-]{{16,}}){{0,2}}"
        rf"|(?<={_KEY_LABEL})[\w+/.-]{{7,}}\w|(?=\d*+[a-fA-F])\p{{XDigit}}{{32,}}+)",
        lambda value: value,
        _generate_secret,
        lambda _, surrogate: surrogate,
    ),
)
