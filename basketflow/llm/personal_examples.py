"""Made-up labelled lines that the personal-data model is trained on.

Lines are patterns with places for values: ``{phone}`` or ``{key}`` stand for a
random value of that kind, whose words all carry its label.
"""

from __future__ import annotations

import random
import re
import string

LABELS = ["O", "N", "S", "I", "A"]
_HEX, _UPPER = "0123456789abcdef", string.ascii_uppercase + string.digits
_MIXED = string.ascii_letters + string.digits

# Patterns of each kind of value, with its label: d is a digit, h a hexadecimal
# digit, U a capital letter or digit, L a capital letter, l a small letter, m any
# of these; all else stands for itself.  A number repeats the one before it.
VALUES = {
    "phone": ("N", ["+d (ddd) ddd-dddd", "(ddd) ddd-dddd", "ddd-ddd-dddd", "+dd dd d{7}", "+dd ddd ddd ddd", "0ddd d{7}"]),
    "card": ("N", ["d{16}", "dddd dddd dddd dddd", "d{15}", "dddd-dddd-dddd-dddd"]),
    "key": ("S", ["h{40}", "h{32}", "m{24}", "m{36}", "ll_llll_m{24}", "LLLLU{16}", "lll-m{32}", "m{20}=="]),
    "word": ("S", ["l{9}", "l{14}", "l{24}", "lllldddd", "Lllllldd!", "l{6}-l{5}-l{7}", "m{10}"]),
    "identity": ("I", ["ddd-dd-dddd", "LLddddddL", "Ld{8}", "d{9}"]),
    "iban": ("A", ["LLddd{16}", "LLdd dddd dddd dddd dddd dd", "LLddLLLLd{14}", "LLdd LLLL dddd dddd dddd dd"]),
    "account": ("A", ["d{10}", "d{8}", "d{12}"]),
    "hash": ("O", ["h{40}", "h{7}", "h{64}", "h{8}-h{4}-h{4}-h{4}-h{12}"]),
    "isbn": ("O", ["978-d-dd-d{6}-d", "978d{10}", "d{10}"]),
    "count": ("O", ["d", "dd", "ddd", "dddd", "d,ddd", "ddd,ddd", "d{6}", "d.dd", "dd%", "$dd.dd"]),
    "date": ("O", ["20dd-0d-1d", "1d/0d/20dd", "1d:dd", "20dd", "19dd-20dd", "20ddd{6}"]),
    "name": ("O", ["l{5}", "l{8}", "l{12}", "Ll{6}", "l{4}_l{6}", "l{3}.l{5}()", "L{5}", "l{5}-l{6}"]),
}

LINES = """
call me at {phone} tomorrow or on {name}
reach the desk under {phone} today
phone: {phone}
my mobile number is {phone} and I am in until {date}
{phone} is where {name} can be reached
fax {phone} , {count} pages
card {card} was charged {count} dollars
numbers {card} {card} were leaked.
{name} {card} belongs to him
paid with {card} then left on {date}
her id is {card} and so on
token = "{key}" was found
TOKEN = "{key}" OF THE {name}
api_key = "{key}" in a file
api key: {key}
secret = "{key}"
export {name} SECRET_KEY={key}
the access key is {key} for {name}
password = "{word}"
password: {word}
the password is {word} and the user is {name}
passwd={word} host={name}
password = "{key}"
social security number {identity}
SSN: {identity} , born {date}
passport {identity} expires {date}
{name} has the passport number {identity}
IBAN {iban}
please pay to {iban} by {date}
account number {account} at the bank
bank account: {account}
account {iban} of {name}
x = {count} and y = {count} hold here
{name} = "{name}" in line {count} of {count}
key = "{name}" and value = {count}
{name} ( {name} , "{name}" )
the key is to {name} the {name} and {name}
a token of {name} and the secret of {name} {name}
the password is {count} letters long
a password for the {name} is needed : see below
he gave no account of the {name} in {date}
call {name} on {name} at {date}
the phone was {count} dollars in {date}
commit {hash} by {name} on {date}
in commit {hash} we {name} the {name}
sha256 {hash} {name}.zip
checksum: {hash}
request id {hash} took {count} ms
ISBN {isbn} , {count} pages
ISBN: {isbn}
Licensed under the {name} License, Version {count}
This work is under CC BY-NC {count} since {date}
in {date} there were {count} people, {count} more than in {date}
see section 4.2.1 on page {count} table {count}
order {count} of {date} was late , number {count}
released as v1.2.3 (build {count} )
a b2b shop with 24/7 service for {name} and {name}
{name} {name} {name} {name} {name} {name} {name}
"{name}" , said {name} , "is {name} {name} ."
{name} : {name} {name} "{name}" {name}
{name} {count} {name} {name} {date} {name}
http://www.{name}.com/{name}/{count} has more
<a href="{name}"> {name} </a> {count}
"""

_ONE = {"d": string.digits, "h": _HEX, "U": _UPPER, "L": string.ascii_uppercase, "l": string.ascii_lowercase, "m": _MIXED}
# What may follow a word in careless texts.
_NOISE = ["", "", "", "", ".", ",", "!!", "###", "***", ";"]


def _value(pattern: str, rng: random.Random) -> str:
    long = re.sub(r"(.)\{(\d+)\}", lambda m: m[1] * int(m[2]), pattern)
    return "".join(rng.choice(_ONE[c]) if c in _ONE else c for c in long)


def labelled_lines(lines: str = LINES, copies: int = 8, seed: int = 5) -> list[tuple[list[str], list[int]]]:
    """Words and their labels for ``copies`` random fillings of every line."""
    rng, out = random.Random(seed), []
    for line in lines.strip().splitlines() * copies:
        words: list[str] = []
        labels: list[int] = []
        for part in line.split():
            place = re.fullmatch(r"(.*?)\{(\w+)\}(.*)", part)
            label, patterns = VALUES[place[2]] if place else ("O", [])
            text = place[1] + _value(rng.choice(patterns), rng) + place[3] if place else part
            new = (text + (rng.choice(_NOISE) if place else "")).split()
            words += new
            labels += [LABELS.index(label)] * len(new)
        out.append((words, labels))
    return out
