"""Synthetic training data for an unlabeled corpus.

Synthetic PII values and similar-looking hard negatives are inserted into corpus snippets.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.arrays import Batches
from quoteloom.llm.pii.candidates import Span, extract_digits, passes_luhn
from quoteloom.llm.relational import bounded_sample
from quoteloom.llm.tables import select_keyed_texts

# Templates and preceding context keywords for each kind. Placeholders: N = digit, P = digit 2-9,
# H = hex digit, B = byte, W = word, T = top-level domain, Y = year, M = month, L = Luhn digit.
_PII_TEMPLATES = {
    "email": (
        "W.W@W.T|W [at] W [dot] T|W(at)W(dot)T|W at W dot T|W dot W at W dot T|W[at]W.T|W @ W.T|"
        "Wé@W.T|W.WNN {at} W.T|W@WüW.T",
        "email:|e-mail|write to|contact|mail me:|correo|courriel",
    ),
    "ip": (
        "B.B.B.B|B[.]B[.]B[.]B|B.B.B[.]B|B dot B dot B dot B|2HHH:HHH:HHHH::HHHH|fe80::HHH:HHHH:HH|"
        "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
        "IP|ip address|host|client|login from|server",
    ),
    "card": (
        "4NNNNNNNNNNNNNNL|4NNN NNNN NNNN NNNL|51NN-NNNN-NNNN-NNNL|55NNNNNNNNNNNNNL|"
        "37NN NNNNNN NNNNL|34NNNNNNNNNNNNL|4NNN.NNNN.NNNN.NNNL|30NN NNNNNN NNNL|"
        "6011 NNNN NNNN NNNL",
        "card|credit card:|Visa|Amex|card no.|Karte|tarjeta",
    ),
    "phone": (
        "+1 (PNN) PNN-NNNN|(PNN) PNN-NNNN|PNN-PNN-NNNN|PNN.PNN.NNNN|1-PNN-PNN-NNNN|"
        "+PN PN NNNN NNNN|"
        "0P NN NN NN NN|0PN NNNNNNNN|0PNN/NNNNNNN|0PN NNNN NNNN|00PN PNN NNNNNNN|+PNNNNNNNNNN",
        "Tel.|phone:|call|call me on|fax|mobile|Telefon|teléfono",
    ),
}
_NON_PII_TEMPLATES = (
    "Y-M-M|M.M.Y|M/M/Y|Y-M-M M:PN:PN|M:PN:PN|Y-Y|Y Y Y|P NNN NNN|PN.NNN.NNN|PNN NNN NNN NNN|"
    "978-N-NNN-NNNNN-N|N.NNNNNNNN|NN.NNNNN NN.NNNNN|NN NN NN NN NN NN|NNN NN NNNN N NNN|PNNNN-NNNN|"
    "N.N.9NN.NNN|N.NN.NNNN.NN|HH:HH:HH:HH:HH:HH|W at W.T|W@N.N.N|W-PNN-NNN-NNNN|#NNNNNNNNN|"
    "$PNNNNNN|1NNNNNNNNNNNN|9NNN NNNN NNNN NNNN|NNNNNNNNNNNNNNNNNNNNNN|aNNNNNNNNNNbHH|"
    "fNNNNNNNNNNNNNNc",
    "order|invoice no.|ISBN|serial|version|build|tracking|ref|id|total|on|since|see",
)
# Formats that count as phone numbers only when preceded by a phone keyword.
_AMBIGUOUS_TEMPLATES = "PNNNNNNNNN|PNN NNN NNN|PNN-NNNN|PNNN NNNN"

_PLACEHOLDERS = {
    "N": string.digits,
    "P": string.digits[2:],
    "H": string.hexdigits[:16],
    "B": range(256),
    "T": ("com", "org", "net", "de", "fr", "es", "io", "info"),
    "Y": range(1950, 2030),
    "M": [f"{month:02}" for month in range(1, 13)],
}
_SNIPPET_CHARACTERS = 200
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def _generate_value(templates: str, rng: random.Random) -> str:
    def expand_placeholder(symbol: str) -> str:
        if symbol == "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return str(rng.choice(_PLACEHOLDERS.get(symbol, symbol)))

    value = "".join(map(expand_placeholder, rng.choice(templates.split("|"))))
    if not value.endswith("L"):
        return value
    candidates = (value[:-1] + digit for digit in string.digits)
    return next(card for card in candidates if passes_luhn(extract_digits(card)))


def make_example(snippet: str, seed: int) -> tuple[str, list[Span]]:
    """Mix synthetic values with words from ``snippet`` and return the text and its PII spans."""
    rng = random.Random(seed)
    words = re.findall(r"[^\s\d@]+", snippet) or ["and"]
    text, spans = "", []
    for _ in range(3):
        kind = rng.choice([*_PII_TEMPLATES, "phone", None, None, None, None])
        templates, keywords = _PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES)
        has_keyword = rng.random() < 0.4
        if kind in ("phone", None) and rng.random() < 0.15:
            templates = _AMBIGUOUS_TEMPLATES
            has_keyword = has_keyword or kind == "phone"
        filler_words = rng.choices(words, k=rng.choice([0, 3, 6, 9]))
        text = " ".join(
            [text, *filler_words, *rng.choices(keywords.split("|"), k=has_keyword), ""]
        )
        value = _generate_value(templates, rng)
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice(["", "", "", ",", "."])
    return " ".join([text, *rng.choices(words, k=2)]), spans


def generate_synthetic_examples(documents: DataFrame, count: int = 3000) -> DataFrame:
    """Generate ``count`` rows of ``(doc_id, text, spans)`` from up to ``count`` sampled texts."""
    sample = bounded_sample(select_keyed_texts(documents), count)
    sample = sample.select(F.substring("text", 1, _SNIPPET_CHARACTERS))
    snippets = [snippet for (snippet,) in sample.collect()] or [""]

    def generate_batches(batches: Batches) -> Batches:
        for batch in batches:
            seeds = batch["id"].to_pylist()
            texts, spans = zip(
                *(make_example(snippets[n % len(snippets)], n) for n in seeds)
            )
            columns = [batch["id"], pa.array(texts), pa.array(spans, _SPANS_ARROW_TYPE)]
            yield pa.record_batch(columns, ["doc_id", "text", "spans"])

    return documents.sparkSession.range(count).mapInArrow(
        generate_batches,
        "doc_id long, text string, spans array<struct<kind string, start long, end long>>",
    )
