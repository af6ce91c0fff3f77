"""Generate synthetic training examples for the personal data tagger from an unlabelled corpus.

Synthetic names and identifiers are injected into corpus lines: once after a cue phrase, and a few
more times without one. Negative examples are injected the same way but without a positive cue.
Names are random, so the tagger cannot memorise them and must learn to propagate the label from the
cued mention to the others.
"""

import re
import string
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, length, split, struct, transform, xxhash64

from crestline.llm.frames import sample_documents
from crestline.llm.spans import Span

# Phrases in English, German, French and Spanish that precede a personal name or identifier.
CUES = {
    "name": (
        "Mr|Mr.|Mrs|Mrs.|Ms|Ms.|Miss|Dr|Dr.|Prof.|Dear|my name is|Name:|signed by|written by|"
        "Regards,|Sincerely,|patient|Herr|Frau|ich heiße|Monsieur|Madame|Mme|je m'appelle|"
        "Señor|Señora|Sr.|Sra.|me llamo"
    ).split("|"),
    "id": (
        "SSN|SSN:|passport|passport number|account number|customer number|ID:|IBAN|IBAN:|"
        "tax ID|licence number|Tel.|phone:|Kontonummer|Ausweis|passeport|DNI|pasaporte"
    ).split("|"),
}
# Phrases that precede capitalised words and numbers that are not personal data.
NEGATIVE_CUES = {
    "name": "in|at|by|the|is|near|Mount|Lake|Hotel|Title:|nach|dans|en".split("|"),
    "id": "page|version|in|of|ISBN|model|part number|Total:|Seite|año".split("|"),
}

_LINE_CHARS = (40, 800)
_FILLER_TEXT = "the report was sent on. It is said that all went well"


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``n_examples`` texts with labelled spans from at most that many sampled lines."""
    lines = F.filter(
        split("text", "\n"), lambda line: length(line).between(*_LINE_CHARS)
    )
    sampled_line = array_min(transform(lines, _with_sample_key)).alias("drawn")
    line_per_doc = sample_documents(docs, 2 * n_examples).select(sampled_line)
    sample = (
        line_per_doc.select("drawn.*").dropna().orderBy("lot", "line").limit(n_examples)
    )
    return generate_examples_from_lines(
        [row.line for row in sample.collect()] or [_FILLER_TEXT], n_examples, seed
    )


def generate_examples_from_lines(
    lines: list[str], n_examples: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``n_examples`` texts with labelled spans, each from two randomly chosen lines."""
    rng = Random(seed)
    return [
        _inject_entities("\n".join(rng.choices(lines, k=2)), rng)
        for _ in range(n_examples)
    ]


def _with_sample_key(line: Column) -> Column:
    return struct(xxhash64("doc_id", line).alias("lot"), line.alias("line"))


def _generate_entity_variants(kind: str, rng: Random) -> list[str]:
    """Return a random entity's full form, followed by variants for repeat mentions."""

    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    if kind == "name":
        n_parts = rng.choice([1, 2, 2, 3])
        parts = [
            random_string(string.ascii_lowercase, 3, 9).title() for _ in range(n_parts)
        ]
        full_name = " ".join(parts)
        inflected = [part + "s" for part in parts[-1:] if len(part) > 4]
        return [full_name, full_name, parts[0], parts[-1], *inflected]
    digit_groups = [
        random_string(string.digits, 2, 6) for _ in range(rng.randint(1, 3))
    ]
    return [
        random_string(string.ascii_uppercase, 0, 2)
        + rng.choice("- ").join(digit_groups)
    ] * 2


def _inject_entities(passage: str, rng: Random) -> tuple[str, list[Span]]:
    mentions = []
    for kind in rng.choices(list(CUES), weights=[2, 1], k=rng.randint(0, 3)):
        full_form, *variants = _generate_entity_variants(kind, rng)
        label = kind if rng.random() < 0.5 else None
        distractor = _generate_entity_variants("name", rng)[-1] + rng.choice(
            [".", ",", ":", "!", " |"]
        )
        cue = rng.choice(
            CUES[kind] if label else [*NEGATIVE_CUES[kind], *["", distractor] * 8]
        )
        repeats = rng.choices(variants, k=rng.choice([0, 1, 2, 3, 6]))
        mentions += [
            (cue and f"{cue} ", full_form, label),
            *(("", variant, label) for variant in repeats),
        ]

    words = re.findall(r"\S+\s", f"{passage} ") or ["- "]
    words *= len(mentions) // len(words) + 1
    mentions_by_position = dict(
        zip(rng.sample(range(len(words)), len(mentions)), mentions)
    )
    text, spans = "", []
    for position, word in enumerate(words):
        if position in mentions_by_position:
            cue, variant, label = mentions_by_position[position]
            if text[-2:-1].isalpha():
                text = text[:-1] + rng.choice([" ", " ", ", ", ". ", ". ", ".\n"])
            text += cue
            spans += [Span(label, len(text), len(text) + len(variant))] if label else []
            text += variant + (
                ". " if word[0].isupper() else rng.choice([" "] * 6 + [", ", "'s "])
            )
        text += word
    return text, spans
