"""PII detection: regular expressions for fixed formats and a skip-chain CRF for context-dependent entities."""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibblefit.llm.batches import make_text_udf
from kibblefit.llm.corpus import lowest, random_passage, select_texts, uniform
from kibblefit.llm.pii_examples import CUES, generate_synthetic_examples
from kibblefit.llm.skip_chain import SkipChainTagger, Span

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind does not affect the matches. It avoids retrying at every position in a long run of digits.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_TAGGER_BLOCK_BYTES = 256 * 1024
_PASSAGE_CHARS = 200


def fit_tagger(
    docs: DataFrame, *, n_examples: int = 3072, seed: int = 0
) -> SkipChainTagger:
    """Train the tagger for names, passwords and personal numbers on passages from at most ``n_examples`` documents.

    Documents are sampled by a hash of doc_id, and each id, including null, counts once. Passages that already contain
    a cue are excluded because the text after it is unlabelled. If there are no passages, e.g. for an empty table,
    random words are used. If labelled texts are available, call :meth:`SkipChainTagger.fit` instead.
    """
    sample = lowest(select_texts(docs), uniform(seed, "doc_id"), n_examples)
    sample = sample.select(
        F.xxhash64("doc_id"), random_passage(_PASSAGE_CHARS, seed)
    ).collect()
    cue_pattern = "|".join(
        re.escape(cue.strip(" .,:=")) for cues in CUES.values() for cue in cues
    )
    has_cue = re.compile(rf"\b(?:{cue_pattern})\b", re.IGNORECASE).search
    passages = [text for _, text in sorted(sample) if not has_cue(text)]
    return SkipChainTagger.fit(generate_synthetic_examples(passages, n_examples, seed))


def detect_pii(text: Column | str, tagger: SkipChainTagger) -> Column:
    """Return an array of PII spans (kind, start, end), with offsets in code points.

    The :func:`pattern_spans` come first, followed by the tagger's spans sorted by kind and start. Tagged spans that
    overlap a regex match are dropped. The text is never truncated and no other column is read, so identical texts
    and duplicate rows get identical spans. A null or empty text has no spans.
    """

    def detect_in_block(block: pa.Array) -> pa.Array:
        texts = block.to_pylist()
        return pa.array(
            map(_combined, map(pattern_spans, texts), tagger.spans(texts)),
            pa.list_(_SPAN_TYPE),
        )

    return make_text_udf(
        detect_in_block,
        "array<struct<kind: string, start: long, end: long>>",
        _TAGGER_BLOCK_BYTES,
    )(text)


def pattern_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers, ordered by kind and start.

    Each kind uses its leftmost non-overlapping matches. A match that fails validation is dropped and not retried.
    """
    spans = [("email", start, end) for start, end in _find_email_spans(text)]
    spans += [
        ("ip", *match.span())
        for match in _IP_PATTERN.finditer(text)
        if _has_valid_octets(match[0])
    ]
    spans += [
        ("card", *match.span())
        for match in _CARD_PATTERN.finditer(text)
        if _is_card_number(_extract_digits(match[0]))
    ]
    return spans + [
        ("phone", *match.span())
        for match in _PHONE_PATTERN.finditer(text)
        if 9 <= len(_extract_digits(match[0])) <= 15
    ]


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Find emails by scanning backwards from each ``@``, since a forward search is quadratic on long runs of letters."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start() + 1


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _has_valid_octets(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_card_number(digits: list[int]) -> bool:
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _combined(matched: list[Span], tagged: list[Span]) -> list[Span]:
    matched_ranges = sorted((start, end) for _, start, end in matched)
    max_ends = [0, *accumulate((end for _, end in matched_ranges), max)]
    return matched + sorted(
        span
        for span in tagged
        if max_ends[bisect_left(matched_ranges, (span[2],))] <= span[1]
    )
