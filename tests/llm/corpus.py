"""Synthetic texts and pure-Python reference implementations of the operators."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "a\x00 b\x00\x00",
    "no\u00a0break\u2028here É é 😀",
    "x" * 300_000,
    "7" * 300_000,
    "again " * 50_000,
    "line.\n" * 20_000,
]


def documents(spark, texts, partitions=3):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).repartition(
        partitions
    )


def generate_text(seed, num_words=100):
    """Generate sentences of random words. Texts from different seeds share no shingles."""
    rng = random.Random(seed)
    word_lengths = (rng.randint(3, 11) for _ in range(num_words))
    words = ("".join(rng.choices("ghilmnoprstu", k=length)) for length in word_lengths)
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words)) + "."


def apply_random_edits(text, num_edits, seed):
    """Return the text with words randomly replaced, inserted or removed."""
    rng, words = random.Random(seed), text.split()
    for edit in range(num_edits):
        index = rng.randrange(len(words) or 1)
        words[index : index + rng.randint(0, 1)] = [f"w{seed}x{edit}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingle_set(words, width=5):
    return set(ngrams(words, min(width, len(words)))) if words else set()


def find_similar_pairs(texts, threshold_pct=75):
    sets = [
        shingle_set([word.encode().lower() for word in split_words(text)])
        for text in texts
    ]
    return sets, {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= threshold_pct * len(sets[a] | sets[b])
    }


def components(num_nodes, edges):
    labels = list(range(num_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def base_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(eight_grams := ngrams(words, 8))
    repeat_starts = [
        start for start, ngram in enumerate(eight_grams) if counts[ngram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def extract_digits(match):
    return re.sub("[^0-9]", "", match[0])


def is_luhn_valid(number):
    weighted_digits = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(number[::-1])
    )
    return sum(map(int, weighted_digits)) % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19
        and is_luhn_valid(extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def span_digest(text, rules):
    """Return the span count for each kind, followed by the SHA-256 of the serialised spans."""
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in filter(is_valid, re.finditer(pattern, text or ""))
    )
    serialised = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = Counter(span[2] for span in spans)
    return (
        *(counts[kind] for kind in rules),
        hashlib.sha256(serialised.encode()).hexdigest(),
    )
