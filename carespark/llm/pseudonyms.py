"""Format-preserving pseudonyms for personal data, in Spark SQL expressions only.

Card, account (IBAN), phone and social security numbers, IP addresses, dates, e-mail
addresses and credentials are replaced by others of the same format. A keyed Feistel network
permutes each format's values, so equal values get equal pseudonyms in every document and
different ones stay apart, without a table of replacements. Separators take no part: a
number has the same pseudonym however it is written, and a phone number also with and
without its country code. Numbers that fail their validation (a check digit, an address
part over 255, a 31st of June) are left as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.llm.tables import table

ROUNDS = 8
KEY_SETTING = "spark.carespark.pseudonymKey"

# What may follow a card or phone number: other numbers too, but not the rest of a longer code.
END = r"(?!\w|-\w{5})"
# Cards by the groups they are written in. Groups of four can run on into other groups of
# four and a last short one; card() finds the cards among them.
CARD = (
    r"(?<![\w.+-])(?:\d{4}(?:[ -]\d{4}){3}(?:[ -](?!\d{4}[/-]\d\d[/-]\d\d(?!\d)|(?:\d{4}[ -]){1,2}\d{5})\d{4})*"
    r"(?:[ -]\d{1,3}(?![\w/-]|\.\d))?|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}[ -]\d{4}[ -]\d{5}"
    rf"|\d{{4}}(?:[ -]\d{{3}}){{3}}|\d{{6}}[ -]\d{{13}}|\d{{8}}[ -]\d{{8}}|\d{{13,19}}){END}"
)
# Countries whose phone numbers all have the same number of digits.
PHONE_DIGITS = {8: "45|47|65", 9: "31|33|34|41|48|61|351", 10: "1|7|44|52|90|91", 11: "86"}
FIXED_PHONE = "|".join(rf"(?:{c})(?:[ .-]?\(0\))?(?:[ .()-]{{0,2}}\d){{{n}}}{END}" for n, c in PHONE_DIGITS.items())
# Numbers of their own after a phone number of any other length.
NEXT_NUMBER = (
    r"(?:\d+/\d|(?:\d{1,3}(?:\.\d{1,3}){3}|\d{4}-\d\d-\d\d|\d\d[.-]\d\d[.-]\d{4}|\d{3}-\d\d-\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
    r"|\d{4}(?:[ -]\d{4}){3}(?![ -]\d{4})|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19})(?!\d))"
)
PHONE = (
    rf"(?<![\w.])\+(?:{FIXED_PHONE}"
    rf"|\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}(?:(?:[.-]?| (?!{NEXT_NUMBER}))\d{{2,4}}){{1,4}}(?![\w-]))"
    r"|(?<![\w.+-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\w-])"
)
SOCIAL_SECURITY = r"(?<![\w.+-])\d{3}-\d{2}-\d{4}(?![\w-])"
# Country, check digits and an account of 8 to 31 letters and digits, with or without spaces.
ACCOUNT = r"(?<![\w.+-])[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\w-])"
# IPv6 addresses in use begin with 2000 to 3fff or fc00 to feff; '::' stands for groups of zeros.
ADDRESS_6 = (
    r"(?<![\w:.])(?i:[23][0-9a-f]{3}|f[c-e][0-9a-f]{2})(?i:(?::[0-9a-f]{1,4}){7}"
    r"|(?::[0-9a-f]{1,4}){0,5}::(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,5})?)(?![\w:])"
)
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
DATE = r"(?<![\w./-])(?:\d{4}([-/])\d{2}\1\d{2}|\d{2}([./-])\d{2}\2\d{4})(?![\w/-]|\.\d)"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,63}"
# What stands before a credential, and the credential.
BEFORE_CREDENTIAL = (
    r"(?<![A-Za-z0-9])AKIA|(?i:password|passwd|pwd|secret|token|(?:api|access|secret|private)[_-]?key)"
    r"[\x22']?\s{0,2}[=:]\s{0,2}[\x22']?"
)
CREDENTIAL = rf"(?:{BEFORE_CREDENTIAL})[A-Za-z0-9+/_-]{{8,}}"
NUMBERS = "|".join([EMAIL, ADDRESS_6, DATE, SOCIAL_SECURITY, ADDRESS, PHONE, ACCOUNT, CARD])
# Country codes of one and two digits; all others have three.
COUNTRY = "^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
# Where a date matches several of these, the first one counts.
DATE_FORMATS = ["yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "dd-MM-yyyy", "MM/dd/yyyy", "dd/MM/yyyy"]
# The calendar repeats after 400 years of 146,097 days, which is 627 * 233. Dates from 1800
# to 2199 stay in this range.
CYCLE, CYCLE_PARTS = 146_097, (627, 233)


def text_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(value: str, name: str, result: str) -> str:
    """SQL for ``result`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {result})[0]"


def permuted(parts: str, key: str) -> str:
    """SQL: an array of (x, size, c) with each x replaced within 0 .. size - 1.

    In every round the parts at even or at odd places are shifted by a keyed hash of the
    others. This can be undone with the key, so different values never meet.
    """
    others = "array_join(transform(filter(s, (e, i) -> i % 2 <> r % 2), e -> cast(e.x AS string)), ',')"
    shifted = "pmod(e.x + pmod(xxhash64(h, i), e.size), e.size)"
    moved = f"transform(s, (e, i) -> struct(if(i % 2 = r % 2, {shifted}, e.x) AS x, e.size AS size, e.c AS c))"
    digest = f"sha2(concat_ws(',', {text_literal(key)}, cast(r AS string), {others}), 256)"
    return f"aggregate(sequence(0, {ROUNDS - 1}), {parts}, (s, r) -> {let(digest, 'h', moved)})"


def characters(value: str, key: str, first: str = "0", last: str = "0", letters: str = "26L") -> str:
    """SQL: ``value`` with its digits and letters permuted, but for ``first`` and ``last`` characters."""
    inside = f"i >= {first} AND i < length({value}) - {last}"
    parts = f"""transform(filter(split({value}, ''), c -> c <> ''), (c, i) -> CASE
        WHEN {inside} AND c BETWEEN '0' AND '9' THEN struct(ascii(c) - 48L AS x, 10L AS size, c AS c)
        WHEN {inside} AND c BETWEEN 'a' AND 'z' THEN struct(ascii(c) - 97L AS x, {letters} AS size, c AS c)
        WHEN {inside} AND c BETWEEN 'A' AND 'Z' THEN struct(ascii(c) - 65L AS x, {letters} AS size, c AS c)
        ELSE struct(0L AS x, 1L AS size, c AS c) END)"""
    back = """CASE WHEN e.size = 1 THEN e.c WHEN e.size = 10 THEN char(e.x + 48)
        WHEN e.c >= 'a' THEN char(e.x + 97) ELSE char(e.x + 65) END"""
    return f"array_join(transform({permuted(parts, key)}, e -> {back}), '')"


def digits(value: str, key: str, first: str = "0", last: str = "0") -> str:
    """SQL: ``value`` with its digits permuted, but for its ``first`` and ``last`` ones.

    Only the digits count; what stands between them stays where it is.
    """
    only = lambda text: f"regexp_replace({text}, '[^0-9]', '')"
    inside = f"filter(split(substring(d, {first} + 1, length(d) - {first} - {last}), ''), c -> c <> '')"
    parts = permuted(f"transform({inside}, c -> struct(ascii(c) - 48L AS x, 10L AS size, '' AS c))", key)
    new = f"concat(substring(d, 1, {first}), array_join(transform({parts}, e -> cast(e.x AS string)), ''), right(d, {last}))"
    place = f"length({only(f'substring({value}, 1, i + 1)')})"
    put = f"transform(filter(split({value}, ''), c -> c <> ''), (c, i) -> if(c BETWEEN '0' AND '9', substring(n, {place}, 1), c))"
    return let(only(value), "d", let(new, "n", f"array_join({put}, '')"))


def phone(value: str, key: str) -> str:
    """SQL: ``value`` with its national number permuted; a country code and the (0) after it stay."""
    country = f"length(regexp_extract(regexp_replace({value}, '[^0-9]', ''), {text_literal(COUNTRY)}, 0))"
    kept = f"if({value} LIKE '+%', {country} + if({value} LIKE '%(0)%', 1, 0), 0)"
    return let(kept, "k", digits(value, key, first="k"))


def social_security(value: str, key: str) -> str:
    """SQL: another valid number. Areas 000, 666 and from 900 on, group 00 and serial 0000 are never given out."""
    area, group, serial = (f"cast(substring({value}, {at}, {n}) AS bigint)" for at, n in ((1, 3), (5, 2), (8, 4)))
    parts = f"""array(struct({area} - if({area} > 666, 2, 1) AS x, 898L AS size, '' AS c),
        struct({group} - 1 AS x, 99L AS size, '' AS c), struct({serial} - 1 AS x, 9999L AS size, '' AS c))"""
    pad = lambda number, n: f"lpad(cast({number} AS string), {n}, '0')"
    new = f"concat_ws('-', {pad('p[0].x + if(p[0].x >= 665, 2, 1)', 3)}, {pad('p[1].x + 1', 2)}, {pad('p[2].x + 1', 4)})"
    valid = f"{value} RLIKE '^(?!000|666|9)[0-9]{{3}}-(?!00)[0-9]{{2}}-(?!0000)'"
    return f"if({valid}, {let(permuted(parts, key), 'p', new)}, {value})"


def account(value: str, key: str) -> str:
    """SQL: ``value`` with its account permuted and new check digits, if its own are right."""

    def rest(number: str) -> str:
        """The remainder by 97 of the account, the country and the check digits, letters being 10 to 35."""
        step = "if(c < 'A', a * 10 + cast(c AS int), a * 100 + ascii(c) - 55) % 97"
        return f"aggregate(filter(split(concat(substring({number}, 5), left({number}, 4)), ''), c -> c <> ''), 0, (a, c) -> cast({step} AS int))"

    body = characters("plain", key, first="4")
    checked = f"concat(left(m, 2), lpad(cast(98 - {rest('b')} AS string), 2, '0'), substring(m, 5))"
    place = f"length(replace(substring({value}, 1, i + 1), ' ', ''))"
    put = f"array_join(transform(filter(split({value}, ''), c -> c <> ''), (c, i) -> if(c = ' ', c, substring(n, {place}, 1))), '')"
    new = let(body, "m", let("concat(left(m, 2), '00', substring(m, 5))", "b", let(checked, "n", put)))
    return let(f"replace({value}, ' ', '')", "plain", f"if({rest('plain')} = 1, {new}, {value})")


def address_6(value: str, key: str) -> str:
    """SQL: all eight groups of an IPv6 address, the first as it is and the others permuted."""
    colons = f"length({value}) - length(replace({value}, ':', ''))"
    zeros = f"concat(':', repeat('0:', 8 - ({colons}) + if({value} LIKE '%::', 1, 0)))"
    whole = f"filter(split(replace({value}, '::', {zeros}), ':'), g -> g <> '')"
    parts = "transform(slice(w, 2, 7), g -> struct(cast(conv(g, 16, 10) AS bigint) AS x, 65536L AS size, '' AS c))"
    new = f"concat(lower(w[0]), ':', array_join(transform({permuted(parts, key)}, e -> lower(hex(e.x))), ':'))"
    return let(whole, "w", f"if(size(w) = 8, {new}, {value})")


def check_digit(number: str) -> str:
    """SQL: the digit that completes the digits of ``number`` (its last one aside) by the Luhn rule."""
    digits = f"reverse(filter(split(substring({number}, 1, length({number}) - 1), ''), c -> c BETWEEN '0' AND '9'))"
    twice = "if(i % 2 = 0, cast(c AS int) * 2 - if(c >= '5', 9, 0), cast(c AS int))"
    return f"cast(pmod(-aggregate(transform({digits}, (c, i) -> {twice}), 0, (a, x) -> a + x), 10) AS string)"


def card(value: str, key: str) -> str:
    """SQL: ``value`` with the cards in it replaced, which are those whose check digit is right.

    In groups of four, a card can begin at any group. It has four groups or also the short
    last one; the longer reading comes first only for issuers of such long numbers.
    """
    body = digits("card", key, first="1", last="1")
    new = let(body, "n", f"concat(substring(n, 1, length(n) - 1), {check_digit('n')})")
    four, more = "struct(g * 5 + 1 AS a, 19 AS n)", f"struct(g * 5 + 1 AS a, length({value}) - g * 5 AS n)"
    long_first = f"substring({value}, g * 5 + 1, 2) RLIKE '^(5[06-8]|6)'"
    groups = f"sequence(0, cast((length({value}) - 19) div 5 AS int))"
    spans = f"""if({value} RLIKE '^[0-9]{{4}}([ -][0-9]{{4}}){{3}}',
        filter(flatten(transform({groups}, g -> if({long_first}, array({more}, {four}), array({four}, {more})))), x -> x.n < 24),
        array(struct(1 AS a, length({value}) AS n)))"""
    taken = f"struct(concat(s.done, substring({value}, s.at, x.a - s.at), {new}) AS done, x.a + x.n AS at)"
    found = let(f"substring({value}, x.a, x.n)", "card", f"if(x.a >= s.at AND right(card, 1) = {check_digit('card')}, {taken}, s)")
    return f"""aggregate({spans}, struct('' AS done, 1 AS at), (s, x) -> {found},
        s -> concat(s.done, substring({value}, s.at)))"""


def address(value: str, key: str) -> str:
    parts = f"transform(split({value}, '[.]'), o -> struct(cast(o AS bigint) AS x, 256L AS size, '' AS c))"
    new = f"array_join(transform({permuted(parts, key)}, e -> cast(e.x AS string)), '.')"
    return f"if(forall(split({value}, '[.]'), o -> cast(o AS int) < 256), {new}, {value})"


def date(value: str, key: str) -> str:
    size, width = CYCLE_PARTS
    parts = f"""array(struct(pmod(d, {CYCLE}) div {width} AS x, {size}L AS size, '' AS c),
        struct(pmod(d, {CYCLE}) % {width} AS x, {width}L AS size, '' AS c))"""
    moved = let(permuted(parts, key), "p", f"d - pmod(d, {CYCLE}) + p[0].x * {width} + p[1].x")
    choices = []
    for style in DATE_FORMATS:
        day = f"cast(try_to_timestamp({value}, '{style}') AS date)"
        days = f"cast(datediff({day}, DATE'1800-01-01') AS bigint)"
        new = f"date_format(date_add(DATE'1800-01-01', cast({let(days, 'd', moved)} AS int)), '{style}')"
        choices.append(f"WHEN {day} IS NOT NULL THEN {new}")
    return f"CASE {' '.join(choices)} ELSE {value} END"


def number(value: str, key: str) -> str:
    """SQL: the pseudonym of anything that NUMBERS matches."""
    whole = {k: text_literal(f"^(?:{p})$") for k, p in [
        ("date", DATE), ("ssn", SOCIAL_SECURITY), ("ip", ADDRESS), ("phone", PHONE), ("account", ACCOUNT), ("ipv6", ADDRESS_6)
    ]}
    domain_end = f"length(substring_index({value}, '.', -1))"
    return f"""CASE
        WHEN {value} LIKE '%@%' THEN {characters(value, key + "/email", last=domain_end)}
        WHEN {value} RLIKE {whole["date"]} THEN {date(value, key + "/date")}
        WHEN {value} RLIKE {whole["ssn"]} THEN {social_security(value, key + "/ssn")}
        WHEN {value} RLIKE {whole["ip"]} THEN {address(value, key + "/address")}
        WHEN {value} RLIKE {whole["phone"]} THEN {phone(value, key + "/phone")}
        WHEN {value} RLIKE {whole["account"]} THEN {account(value, key + "/account")}
        WHEN {value} RLIKE {whole["ipv6"]} THEN {address_6(value, key + "/address")}
        ELSE {card(value, key + "/card")} END"""


def credential(value: str, key: str) -> str:
    """SQL: the pseudonym of what CREDENTIAL matches; hexadecimal ones stay hexadecimal."""
    before = f"regexp_extract({value}, {text_literal(f'^(?:{BEFORE_CREDENTIAL})')}, 0)"
    new = characters("secret", key + "/credential", letters="if(secret RLIKE '^([0-9a-f]+|[0-9A-F]+)$', 6L, 26L)")
    return let(before, "start", f"concat(start, {let(f'substring({value}, length(start) + 1)', 'secret', new)})")


def replaced(text: str, pattern: str, new: str) -> Column:
    """Column ``text`` with every match ``v`` of ``pattern`` replaced by the SQL ``new``."""
    pattern = text_literal(pattern)
    found = let(
        f"regexp_extract_all({text}, {pattern}, 0)",
        "found",
        f"transform(split({text}, {pattern}, -1), (p, i) -> if(i < size(found), concat(p, {let('found[i]', 'v', new)}), p))",
    )
    return F.expr(f"CASE WHEN {text} RLIKE {pattern} THEN array_join({found}, '') ELSE {text} END")


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``; all other columns and all other text stay.

    Null and empty texts stay too. The result depends on each text and the key alone, so
    repeated rows stay equal. ``n_chars``, if there is one, is the length of the new text.
    """
    out = docs.withColumn("text", replaced("text", CREDENTIAL, credential("v", key)))
    out = out.withColumn("text", replaced("text", NUMBERS, number("v", key)))
    if "n_chars" in docs.columns:
        same = F.col("n_chars").isNull() | F.col("text").isNull()
        out = out.withColumn("n_chars", F.when(same, F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out


def pseudonym_key(spark: SparkSession) -> str:
    """The secret in KEY_SETTING. Without one, pseudonyms are stable but anyone can undo them."""
    return spark.conf.get(KEY_SETTING, "no secret")


def run_pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` with pseudonyms in place of personal data."""
    return pseudonymised(table(spark, data_dir, "documents"), pseudonym_key(spark))
