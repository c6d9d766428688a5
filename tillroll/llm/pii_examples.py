"""Generate PII training examples for unannotated corpora by adding synthetic values to passages."""

import random
import string
from collections.abc import Iterator, Sequence

from tillroll.llm import pii_candidates
from tillroll.llm.pii_candidates import Span

Example = tuple[str, Sequence[Span]]

# Value templates. `#` stands for a digit, `%` for a digit from 2 to 9, `^` for a hexadecimal digit,
# and `~` for a short word. Check digits are set afterwards.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~@~.com",
        "~.~##@~.~.org",
        "~_~@~#.de",
        "~é~@~.fr",
        "~ [at] ~ [dot] com",
        "~(at)~.org",
        "~.~[at]~[dot]net",
        "~ at ~ dot com",
        "~ @ ~.es",
    ),
    "ip": (
        "1##.%#.#.1##",
        "%#.1##.1##.%#",
        "20#.#.1##.%",
        "2001:db8:^^^^::^^^",
        "fe80::^^^^:^^^:^^^^",
        "2^^^:^^^:^^^^:^^^^:^^^^:^^:^^^^:^^^^",
    ),
    "card": (
        "4###############",
        "5###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "37## ###### #####",
        "6011 #### #### ####",
    ),
    "phone": (
        "+1 (%##) %##-####",
        "+%# %## ### ####",
        "+%#%########",
        "+33 % ## ## ## ##",
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-800-%##-####",
        "0% ## ## ## ##",
        "0%# #### ####",
        "(0%#) #######",
        "0%##/#######",
    ),
    "ssn": ("%##-##-####", "0##-##-####", "1##-##-####"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "ES00 #### #### #### #### ####",
        "GB00 BANK #### #### #### ##",
    ),
}
# Formats that count as PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ("4############",),
    "phone": ("%##%######", "%##-####", "%## ### ###", "0%#########"),
    "ssn": ("%########", "%## ## ####"),
}
# Dates, times, amounts, versions, article numbers, tables and handles.
_NON_PII_TEMPLATES = (
    "20##-0%-1#",
    "1#.0%.20##",
    "0%/2#/19##",
    "19##-20##",
    "20##-0%-2# 1#:3#:0#",
    "1#:4#:2#",
    "$%######",
    "% ### ###",
    "%#.###.###",
    "%.########",
    "%#.###### %#.######",
    "%.#.%###.###",
    "978-#-###-#####-#",
    "1############",
    "%#######",
    "%###########",
    "1#################",
    "%# %# %# %# %# %#",
    "%## %## %## %## %##",
    "19## 19## 20## 20##",
    "% % % % % % % % % %",
    "%####-####",
    "AB-%######",
    "~%#########",
    "XY## #### #### ####",
    "^^:^^:^#:^^:^^:^^",
    "~@%",
    "~@~",
    "~ @ %.##",
)


def generate_synthetic_examples(
    passages: Sequence[str], n_examples: int, seed: int = 0
) -> Iterator[Example]:
    """Yield passages with synthetic PII or non-PII values added, and their ground-truth spans.

    Some examples get two consecutive values. Base spans already in a passage are labelled as PII,
    and its other numbers are treated as non-PII.
    """
    rng = random.Random(seed)
    for i in range(n_examples):
        passage = passages[i % len(passages)] if passages else ""
        segments = [
            (passage + rng.choice(" \n"), pii_candidates.find_base_spans(passage))
        ]
        for suffix in [" "] * (rng.random() < 0.25) + [
            rng.choice([" ", ". ", ", ", "\n"])
        ]:
            prefix, value, kind = _sample_labelled_value(rng)
            spans = [Span(kind, len(prefix), len(prefix + value))] if kind else []
            segments.append((prefix + value + suffix, spans))
        text, true_spans = "", []
        for segment, spans in rng.choice([segments, segments[1:] + segments[:1]]):
            true_spans += [
                Span(kind, len(text) + start, len(text) + end)
                for kind, start, end in spans
            ]
            text += segment
        yield text, true_spans


def _sample_labelled_value(rng: random.Random) -> tuple[str, str, str | None]:
    """Sample a context prefix, a value, and its PII kind (`None` for non-PII values)."""
    kind = rng.choice(pii_candidates.KINDS + ("phone",))
    draw = rng.random()
    if draw < 0.4:
        prefix = _sample_context_prefix(rng, pii_candidates.CONTEXT_KEYWORDS[kind]) * (
            rng.random() < 0.4
        )
        return prefix, _fill_template(rng, kind, _UNAMBIGUOUS_TEMPLATES[kind]), kind
    non_pii_prefix = _sample_context_prefix(rng, pii_candidates.NON_PII_KEYWORDS) * (
        rng.random() < 0.4
    )
    if draw < 0.75:
        return non_pii_prefix, _fill_template(rng, None, _NON_PII_TEMPLATES), None
    kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
    value = _fill_template(rng, kind, _AMBIGUOUS_TEMPLATES[kind])
    if draw < 0.88:
        return (
            _sample_context_prefix(rng, pii_candidates.CONTEXT_KEYWORDS[kind]),
            value,
            kind,
        )
    return non_pii_prefix, value, None


def _sample_context_prefix(rng: random.Random, keywords: Sequence[str]) -> str:
    return rng.choice(keywords) + rng.choice([" ", ": ", " is ", " no. ", " number "])


def _fill_template(
    rng: random.Random, kind: str | None, templates: Sequence[str]
) -> str:
    def fill_placeholder(symbol: str) -> str:
        if symbol == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        choices = {
            "#": string.digits,
            "%": string.digits[2:],
            "^": string.hexdigits[:16],
        }
        return rng.choice(choices.get(symbol, symbol))

    value = "".join(map(fill_placeholder, rng.choice(templates)))
    if kind == "card":
        payload = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            d for d in string.digits if pii_candidates.passes_luhn(payload + d)
        )
    if kind == "iban":
        check_digits = 98 - pii_candidates.iban_remainder(value.replace(" ", ""))
        return f"{value[:2]}{check_digits:02d}{value[4:]}"
    return value
