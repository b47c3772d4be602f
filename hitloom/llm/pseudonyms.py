"""Replace PII with format-preserving pseudonyms generated by a keyed permutation.

The mapping is one-to-one and consistent across documents, and needs no lookup table or shuffle.
Anyone with the key can reverse it, so the output is pseudonymized, not anonymized.
"""

from collections.abc import Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from hitloom.functions.columns import unique_column_name
from hitloom.llm.batches import limit_arrow_batch_size
from hitloom.llm.feistel import Feistel
from hitloom.llm.personal_data import PII_TYPES, PiiType

Span = tuple[int, int, str]

_SPANS_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("length", pa.int64()), ("kind", pa.string())])
)
_PREFILTER_PATTERN = "|".join(dict.fromkeys(pii_type.hint for pii_type in PII_TYPES))


def pseudonymize(documents: DataFrame, key: bytes, inverse: bool = False) -> DataFrame:
    """Pseudonymize PII in each document's full ``text``, or restore the original values if ``inverse`` is set.

    Covers card numbers (Luhn), IBANs (mod 97), social security numbers, IP addresses, phone numbers,
    dates, email addresses, keys and passwords. Numbers that fail validation are left unchanged. Adds or
    overwrites a ``pseudonyms`` column listing the ``start`` (zero-based code point offset), ``length``
    and ``kind`` of each replacement in the output text.

    Null or empty text is returned unchanged with an empty list. Duplicate rows get the same result, other
    columns pass through, and empty input gives empty output. The inverse recovers every value, although
    a date may come back with different zero padding or with its month name spelled out.
    """
    if not key:
        raise ValueError("the key must not be empty")
    limit_arrow_batch_size(documents.sparkSession)
    cipher = Feistel(key, inverse)

    @arrow_udf(
        "struct<text: string, spans: array<struct<start: long, length: long, kind: string>>>"
    )
    def replace_personal_data(texts: pa.Array) -> pa.Array:
        return _pseudonymize_batch(texts.cast(pa.string()), cipher)

    result_col = unique_column_name(documents, "replaced")
    pseudonymized = documents.withColumn(
        result_col, replace_personal_data(make_valid_utf8("text"))
    )
    return pseudonymized.withColumns(
        {"text": col(result_col)["text"], "pseudonyms": col(result_col)["spans"]}
    ).drop(result_col)


def pseudonymize_text(
    text: str, cipher: Feistel, pii_types: Iterable[PiiType] = PII_TYPES
) -> tuple[str, list[Span]]:
    """Return the pseudonymized text and a ``(start, length, kind)`` span for each replacement."""
    replacements, masked_text = [], text
    for pii_type in pii_types:
        position, type_replacements = 0, []
        while match := pii_type.pattern.search(masked_text, position):
            pseudonym = pii_type.permute(match, cipher)
            position = match.end() if pseudonym else match.start() + 1
            if pseudonym:
                type_replacements.append(
                    (*match.span("value"), pseudonym, pii_type.name)
                )
        masked_text, _ = _apply_replacements(
            masked_text,
            [
                (start, end, "\0" * (end - start), name)
                for start, end, _, name in type_replacements
            ],
        )
        replacements += type_replacements
    return _apply_replacements(text, sorted(replacements))


def _apply_replacements(
    text: str, replacements: list[tuple[int, int, str, str]]
) -> tuple[str, list[Span]]:
    parts, spans, position, shift = [], [], 0, 0
    for start, end, replacement, name in replacements:
        parts += [text[position:start], replacement]
        spans.append((start + shift, len(replacement), name))
        position = end
        shift = shift + len(replacement) - (end - start)
    return "".join(parts) + text[position:], spans


def _pseudonymize_batch(texts: pa.Array, cipher: Feistel) -> pa.Array:
    """Pseudonymize a batch, prefiltering in Arrow so Python scans each text only for PII types it may contain."""
    is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
    candidates = texts.filter(is_candidate)
    type_masks = zip(
        *(
            pc.match_substring_regex(candidates, pii_type.hint).to_pylist()
            for pii_type in PII_TYPES
        )
    )
    pseudonymized = []
    spans = [[] for _ in range(len(texts))]
    for row_index, text, type_mask in zip(
        np.flatnonzero(is_candidate), candidates.to_pylist(), type_masks
    ):
        text, spans[row_index] = pseudonymize_text(
            text, cipher, compress(PII_TYPES, type_mask)
        )
        pseudonymized.append(text)
    texts = pc.replace_with_mask(
        texts, is_candidate, pa.array(pseudonymized, pa.string())
    )
    return pa.StructArray.from_arrays(
        [texts, pa.array(spans, _SPANS_TYPE)], ["text", "spans"]
    )
