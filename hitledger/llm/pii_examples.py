"""Synthetic labelled examples for bootstrapping the PII model when no training data is available.

All names, numbers and secrets are randomly generated. The context phrases are in English,
German, French and Spanish. Use `union` to add your own examples.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from hitledger.llm.pii import SPANS_TYPE
from hitledger.llm.pii_patterns import Span

# Placeholders: 9 = digit, N = number, W = capitalised word, w = lowercase word, H = hex key, K = alphanumeric key.
_VALUE_TEMPLATES = {
    "name": ("W W", "W W", "W W W", "W W-W"),
    "address": (
        "N W Street",
        "N W Road",
        "N W Avenue, W 99999",
        "W Straße N, 99999 W",
        "N rue W",
        "Calle W N",
    ),
    "telephone": (
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "0999 9999999",
        "09 99 99 99 99",
    ),
    "ssn": ("999-99-9999",),
    "birthdate": ("99/99/9999", "9999-99-99", "99.99.9999", "N W 9999"),
    "secret": ("H", "H", "K"),
}
_CONTEXT_TEMPLATES = {
    "name": (
        *(
            "Mr. {}",
            "Mrs. {}",
            "Ms. {}",
            "Dr. {}",
            "Prof. {}",
            "Dear {},",
            "my name is {}",
            "Name: {}",
            "signed by {}",
        ),
        *(
            "Herr {}",
            "Frau {}",
            "ich heiße {}",
            "Monsieur {}",
            "Madame {}",
            "je m'appelle {}",
        ),
        *("Sra. {}", "me llamo {}"),
    ),
    "address": (
        "lives at {}",
        "Address: {}",
        "ship to {}",
        "wohnt in {}",
        "Adresse: {}",
        "habite au {}",
        "vive en {}",
    ),
    "telephone": (
        "call {}",
        "call me at {}",
        "Phone: {}",
        "Tel. {}",
        "Telefon: {}",
        "mobile {}",
        "teléfono {}",
    ),
    "ssn": ("SSN {}", "SSN: {}", "social security number {}", "{}"),
    "birthdate": (
        "born on {}",
        "DOB: {}",
        "date of birth {}",
        "geboren am {}",
        "naissance: {}",
        "nacido el {}",
    ),
    "secret": (
        *(
            'token = "{}"',
            'api_key = "{}"',
            "secret = '{}'",
            '"password": "{}"',
            "password: {}",
            "API_KEY={}",
        ),
        *("token={}", "Authorization: Bearer {}", "access key {}"),
    ),
}
# Hard negatives: values that only resemble PII, and PII that the regex patterns already detect.
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "N",
        "9999",
        "in 9999",
        "version 9.9",
        "version 9.",
        "9.99.9",
        "page N of N",
        "N %",
        "$99.99",
        "99:99",
        "N-N",
    ),
    *(
        "on 9999-99-99",
        "updated 99/99/9999",
        "N W 9999",
        "commit H",
        "W W",
        "W W W",
        "W-W 9.9.",
        "(c) 9999 W W",
    ),
    *(
        "W: W W",
        'w = "w"',
        "w (w)",
        "order 9999999999999999",
        "9999999999999999",
        "9999 9999 9999 9999",
    ),
    *(
        "w.N@w9.w.com",
        "N.N.N.N",
        "https://w.w.org/w/N",
        "the name is w",
        "a token of w",
        "call w",
        "W's",
    ),
)
_COMMON_WORDS = (
    "a and at by in is of on the to am der die und au de je le la el en me y".split()
)
_PUNCTUATION = (",", ",", ".", ".", ".", "!", "?", ";", ":")
_NOISE = ("!!", "...", "***", "###", "$$$", "%%%", "&&&", " |", " -")


def _generate_word(rng: random.Random) -> str:
    return "".join(
        rng.choices(
            string.ascii_lowercase, k=min(1 + int(rng.gammavariate(2.5, 2.5)), 28)
        )
    )


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(1, 10 ** rng.randint(1, 3))),
        "W": lambda: _generate_word(rng).capitalize(),
        "w": lambda: _generate_word(rng),
        "H": lambda: "".join(
            rng.choices("0123456789abcdef", k=rng.choice((32, 40, 64)))
        ),
        "K": lambda: "".join(
            rng.choices(string.ascii_letters + string.digits * 3, k=rng.randint(12, 44))
        ),
    }
    return re.sub(
        r"9|(?<![a-z])[NWwHK](?![a-z])", lambda match: generators[match[0]](), template
    )


def _generate_prose(rng: random.Random, num_words: int, noisy: bool) -> list[str]:
    words, is_sentence_start = [], rng.random() < 0.5
    for _ in range(num_words):
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.35 else _generate_word(rng)
        punctuation = rng.choice(_PUNCTUATION) if rng.random() < 0.25 else ""
        word = word.capitalize() if is_sentence_start or rng.random() < 0.05 else word
        words.append(word + punctuation + (rng.choice(_NOISE) if noisy else ""))
        is_sentence_start = punctuation in (".", "!", "?")
    return words


def _generate_keyword_line(rng: random.Random) -> str:
    """Generate an unpunctuated heading, menu or keyword-stuffed line as a negative example for long names."""
    vocabulary = [
        _generate_word(rng)[: rng.choice((1, 2, 28, 28))]
        for _ in range(rng.choice((1, 1, 20)))
    ]
    apply_case = rng.choice((str.lower, str.upper, str.title, str.title))
    return apply_case(" ".join(rng.choices(vocabulary, k=rng.randint(2, 40))))


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    if rng.random() < 0.08:
        return _generate_keyword_line(rng), []
    noisy = rng.random() < 0.1
    kind = rng.choice([*_VALUE_TEMPLATES, "name", *[None] * 7])
    prefix, suffix = (
        rng.choice(_CONTEXT_TEMPLATES[kind]).split("{}") if kind else ("", "")
    )
    value = _fill_template(
        rng.choice(_VALUE_TEMPLATES[kind] if kind else _HARD_NEGATIVE_TEMPLATES), rng
    )
    trailing_words = _generate_prose(rng, rng.randrange(8), noisy)
    if trailing_words and trailing_words[0][0].isupper():
        suffix += "."
    parts = (
        " ".join([*_generate_prose(rng, rng.randrange(8), noisy), prefix]),
        value,
        " ".join([suffix, *trailing_words]),
    )
    if kind not in ("name", "address") and rng.random() < 0.1:
        parts = [part.upper() for part in parts]
    return "".join(parts), (
        [Span(kind, len(parts[0]), len(parts[0]) + len(parts[1]))] if kind else []
    )


def generate_synthetic_examples(
    spark: SparkSession, rows: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate synthetic `text` and `spans` rows, about half of which contain one labelled PII span."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        [_generate_example(rng) for _ in range(rows)],
        f"text string, spans {SPANS_TYPE}",
    )
