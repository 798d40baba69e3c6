"""Synthetic training examples for the PII tagger, built by inserting mentions into passages of an unlabelled corpus.

All names, passwords and numbers are randomly generated, so the tagger can learn only their contexts and formats.
Non-PII values in the same formats are inserted as hard negatives, and the passages provide examples of ordinary text.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator, Sequence

from kibblefit.llm.skip_chain import Span

# Phrases that introduce each kind of PII in English, German, French and Spanish.
CUES = {
    "name": (
        "my name is ",
        "Name: ",
        "Mr. ",
        "Mrs. ",
        "Ms. ",
        "Dr. ",
        "Prof. ",
        "Dear ",
        "signed by ",
        "written by ",
        "Regards, ",
        "Herr ",
        "Frau ",
        "ich heiße ",
        "Monsieur ",
        "Madame ",
        "je m'appelle ",
        "Señor ",
        "Señora ",
        "me llamo ",
    ),
    "number": (
        "SSN ",
        "SSN: ",
        "passport ",
        "passport no. ",
        "account ",
        "phone ",
        "phone: ",
        "Tel. ",
        "mobile ",
        "call me at ",
        "Telefon ",
        "téléphone ",
        "teléfono ",
        "born on ",
    ),
    "password": (
        "password=",
        "password: ",
        "password is ",
        "passwd=",
        "pwd=",
        "Passwort: ",
        "mot de passe : ",
        "contraseña: ",
    ),
}
# Phrases that introduce a non-PII value in the same format; {} is a placeholder for any word.
NON_PII_CUES = {
    "name": ("", "", "{} ", "{}. ", "{}. ", "{}. ", "{}, ", "{}: ", "{} by ", "{} is "),
    "number": ("", "", "{} ", "{}. ", "{}: ", "{} no. ", "{} on ", "{} at ", "+"),
    "password": ("", "{} ", "{}: ", "{}=", "{} is "),
}

_NUMBER_FORMATS = (
    "###-##-####",
    "###-###-####",
    "(###) ###-####",
    "#########",
    "#### ######",
    "##.##.####",
    "###-####",
)

# Extra mentions per value. PII values repeat more often, so that repetition is never learned as evidence against PII.
_PERSONAL_REPEATS = (0, 0, 1, 1, 2, 3, 4, 7)
_HARMLESS_REPEATS = (0, 0, 0, 1, 1, 2, 3)

Phrase = tuple[str, str, str | None]


def generate_synthetic_examples(
    passages: Sequence[str], n_examples: int, seed: int
) -> list[tuple[str, list[Span]]]:
    """Generate (text, PII spans) examples, each by inserting a few phrases between the words of one of ``passages``."""
    rng, examples = random.Random(seed), []
    for index in range(n_examples):
        words = (
            passages[index % len(passages)].split(" ")
            if passages
            else [_word(rng) for _ in range(20)]
        )
        phrases: list[Phrase] = [(word, "", None) for word in words]
        for phrase in _generate_phrases(rng):
            phrases.insert(rng.randint(0, len(phrases)), phrase)
        text, spans = "", []
        for prefix, value, kind in phrases:
            text += prefix
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + (
                rng.choice([" ", " ", " ", ", ", ". ", "\n"]) if value else " "
            )
        examples.append((text, spans))
    return examples


def _generate_phrases(rng: random.Random) -> Iterator[Phrase]:
    """Yield a cued PII value, two hard negatives, any uncued repeats of each, and sometimes a cue with no value."""
    kinds = ["name", "name", "name", "number", "number", "password"]
    for cues in (CUES, NON_PII_CUES, NON_PII_CUES):
        kind = rng.choice(kinds)
        value = _generate_value(kind, rng)
        label = kind if cues is CUES else None
        cue = rng.choice(cues[kind]).format(_word(rng))
        yield rng.choice([cue, cue, cue.capitalize(), cue.lower()]), value, label
        for _ in range(rng.choice(_PERSONAL_REPEATS if label else _HARMLESS_REPEATS)):
            mention = (
                rng.choice([value, value.upper(), *value.split() * 2])
                if kind == "name"
                else value
            )
            yield f"{_word(rng)} ", mention, label
    if rng.random() < 0.3:
        yield rng.choice(CUES[rng.choice(kinds)]).strip(" =:") + " " + _word(
            rng
        ), "", None


def _generate_value(kind: str, rng: random.Random) -> str:
    if kind == "name":
        return " ".join(_word(rng).capitalize() for _ in range(rng.choice([1, 2, 2])))
    if kind == "number":
        return "".join(
            rng.choice(string.digits) if c == "#" else c
            for c in rng.choice(_NUMBER_FORMATS)
        )
    alphabet = rng.choice(
        [
            string.hexdigits[:16],
            string.ascii_letters + string.digits,
            string.ascii_lowercase,
        ]
    )
    return "".join(rng.choices(alphabet, k=rng.randint(5, 24))) + rng.choice(
        string.digits
    )


def _word(rng: random.Random) -> str:
    letters = (
        rng.choice("aeiou" if position % 2 else "bcdfghjklmnprstvwz")
        for position in range(rng.randint(3, 9))
    )
    return "".join(letters)
