"""Language-independent text statistics used as features by the quality classifier."""

import numpy as np
import pyarrow as pa

from chainlog.llm.batches import (
    Terms,
    segment_sums,
    run_starts,
    split_lines,
    split_words,
)

_LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL, _SPACE = range(7)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return an array of per-text values for each statistic. Ratios with a zero denominator are 0."""
    words = split_words(texts)
    lines = split_lines(texts)
    char_classes, offsets = words.spelling(_character_class)
    class_counts = [
        segment_sums(char_classes == char_class, offsets)
        for char_class in range(_SPACE)
    ]
    lengths = np.diff(offsets) - 1
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    n_characters = words.totals(lengths)
    per_word, per_line, per_character = (
        1 / np.maximum(count, 1) for count in (n_words, n_lines, n_characters)
    )
    n_repeated_words, top_word_count = _count_repeated_ngrams(words, 1)
    return {
        "words": n_words,
        "lines": n_lines,
        "word_length": n_characters * per_word,
        "line_length": n_words * per_line,
        "upper_share": words.totals(class_counts[_UPPER]) * per_character,
        "digit_share": words.totals(class_counts[_DIGIT]) * per_character,
        "symbol_share": words.totals(class_counts[_SYMBOL]) * per_character,
        "stops_per_word": words.totals(class_counts[_STOP]) * per_word,
        "pauses_per_word": words.totals(class_counts[_PAUSE]) * per_word,
        "lettered_word_share": words.totals(
            class_counts[_LOWER] + class_counts[_UPPER] > 0
        )
        * per_word,
        "short_word_share": words.totals(
            (lengths <= 3) & (class_counts[_LOWER] == lengths)
        )
        * per_word,
        "long_word_share": words.totals(lengths > 12) * per_word,
        "top_word_share": top_word_count * per_word,
        "repeated_word_share": n_repeated_words * per_word,
        "repeated_pair_share": _count_repeated_ngrams(words, 2)[0] * per_word,
        "repeated_phrase_share": _count_repeated_ngrams(words, 5)[0] * per_word,
        "repeated_line_share": _count_repeated_ngrams(lines, 1)[0] * per_line,
    }


def _character_class(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    if character in ".!?。":
        return _STOP
    if character in ",;:'\"()-":
        return _PAUSE
    return _SPACE if character == " " else _SYMBOL


def _count_repeated_ngrams(terms: Terms, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, how many n-grams of ``width`` terms repeat an earlier one, and the highest n-gram count."""
    n_texts = len(terms.offsets) - 1
    text_ids = np.repeat(np.arange(n_texts, dtype=np.uint64), np.diff(terms.offsets))
    n_ngrams = max(len(text_ids) - width + 1, 0)
    hashes = np.zeros(n_ngrams, np.uint64)
    for shift in range(width):
        hashes += terms.codes[shift : shift + n_ngrams].view(np.uint32)
        hashes *= _HASH_MULTIPLIER
    id_bits = np.uint64(n_texts.bit_length())
    hash_bits = np.uint64(64) - id_bits
    keys = np.sort(
        (text_ids[:n_ngrams] << hash_bits | hashes >> id_bits)[
            text_ids[:n_ngrams] == text_ids[width - 1 :]
        ]
    )
    starts = run_starts(keys)
    ngram_text_ids = (keys[starts] >> hash_bits).view(np.int64)
    counts = np.diff(starts, append=len(keys))
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, ngram_text_ids, counts)
    return np.bincount(ngram_text_ids, counts - 1, n_texts), max_counts
